"""Benchmark decontamination using spaced seeds (Ma, Tromp and Li, 2002).

A seed is the hash of the tokens at a mask's 1 positions. The 0 positions are ignored, so substitutions there do not
change the seed. The masks are chosen so that, wherever the allowed substitutions fall in a window, at least one mask
avoids them all. Joining documents to benchmark items on seeds therefore finds every overlap. Each hit is then
verified against its surrounding tokens.

The benchmark is joined rather than collected. Tasks receive only a Bloom filter of its seeds (at most 16 MB), which
drops nearly all document seeds before the shuffle. A very large benchmark raises the filter's false positive rate
but never causes missed matches.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.errors import RowmintError
from rowmint.llm.frames import clean_text, select_id_and_text, materialize
from rowmint.llm.words import (
    Words,
    slice_batches,
    pad_word_hashes,
    split_words,
    hash_windows,
)

# Three masks of weight 7 that together cover any 2 substitutions in 13 tokens.
SPACED_SEED_MASKS = ("11110111", "1110110011", "11010010111")

_BLOOM_LOG2_SIZES = range(16, 28)
_BLOOM_BITS_PER_SEED = 512
_MAX_WINDOW = 32
_SEED_SCHEMA = "owner long, at long, seed long, around array<int>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    substitutions: int = 2,
    masks: Sequence[str] = SPACED_SEED_MASKS,
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_overlap_tokens` and the smallest matching `item_id` for each row of `docs`.

    A document is contaminated if `window` consecutive tokens differ in at most `substitutions` positions from an
    equally long span of a `benchmark` item (`item_id`, `text`). Tokens are lowercased words with punctuation and
    symbols removed. Positions past the end of either text count as substitutions, so a text with fewer than
    `window - substitutions` tokens, including a null or empty one, never matches. `n_overlap_tokens` counts the
    document tokens that match an item within such windows.

    Rows with the same id, or with null ids, share one combined result. Masks that could miss an overlap raise
    `RowmintError`. Empty input returns no rows, and extra columns are ignored.
    """
    if window > _MAX_WINDOW or not is_lossless_mask_set(masks, window, substitutions):
        raise RowmintError(
            f"the masks must cover {substitutions} substitutions in {window} <= {_MAX_WINDOW} tokens"
        )
    extract_seeds = partial(_extract_seeds, masks=masks, window=window)

    item_seeds = benchmark.select(
        F.col("item_id").cast("long"), clean_text("text")
    ).mapInArrow(extract_seeds, _SEED_SCHEMA)
    item_seeds = materialize(
        item_seeds.groupBy("seed", F.col("around").alias("wanted")).agg(
            F.min("owner").alias("item_id")
        ),
        "seeds",
    )
    hits = (
        select_id_and_text(docs)
        .mapInArrow(
            partial(extract_seeds, bit_filter=_build_bloom_filter(item_seeds)),
            _SEED_SCHEMA,
        )
        .join(item_seeds, "seed")
    )

    overlaps = (
        _find_matching_tokens(
            hits, window, substitutions, _max_seed_offset(masks, window)
        )
        .groupBy("owner")
        .agg(
            F.count_distinct("token").alias("tokens"), F.min("item_id").alias("item_id")
        )
    )
    return (
        docs.select(F.col("doc_id").cast("long"))
        .join(overlaps, F.expr("doc_id <=> owner"), "left")
        .selectExpr(
            "doc_id",
            "tokens IS NOT NULL AS contaminated",
            "nvl(tokens, 0) AS n_overlap_tokens",
            "item_id",
        )
    )


def is_lossless_mask_set(masks: Sequence[str], window: int, substitutions: int) -> bool:
    """Return whether, for every set of substituted positions, some mask fits in the window with no 1 on any of them."""
    placements = [
        {start + offset for offset in _mask_offsets(mask)}
        for mask in masks
        for start in range(window - len(mask) + 1)
    ]
    return all(
        any(positions and positions.isdisjoint(substituted) for positions in placements)
        for substituted in combinations(range(window), min(window, substitutions))
    )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


def _max_seed_offset(masks: Sequence[str], window: int) -> int:
    """Return the maximum offset of a seed from the start of a window that contains it."""
    return window - min(map(len, masks))


def _tokenize(texts: pa.Array) -> Words:
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[\p{P}\p{S}]+", ""
    )
    return words._replace(vocabulary=normalized).only(
        pc.binary_length(normalized).to_numpy() > 0
    )


def _extract_seeds(
    batches: Iterator[pa.RecordBatch],
    masks: Sequence[str],
    window: int,
    bit_filter: np.ndarray | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds that pass the Bloom filter, each with its token position and zero-padded context (`around`)."""
    max_offset = _max_seed_offset(masks, window)
    for batch in slice_batches(batches, "text"):
        hashes, starts = pad_word_hashes(_tokenize(batch["text"]), window)
        hashes32 = np.where(hashes != 0, hashes.astype(np.int32) | 1, 0)
        for mask in masks:
            offsets = _mask_offsets(mask)
            seeds = hash_windows(hashes, offsets)
            positions = (
                np.arange(len(seeds))
                if bit_filter is None
                else _probe_bloom_filter(seeds, bit_filter)
            )
            positions = positions[
                (hashes32[positions] != 0) & (hashes32[positions + offsets[-1]] != 0)
            ]
            row_indices = np.searchsorted(starts, positions, side="right") - 1
            context = sliding_window_view(hashes32, max_offset + window)[
                positions - max_offset
            ].ravel()
            yield pa.record_batch(
                {
                    "owner": batch.column(0).take(row_indices),
                    "at": positions - starts[row_indices],
                    "seed": seeds[positions].view(np.int64),
                    "around": pa.FixedSizeListArray.from_arrays(
                        context, max_offset + window
                    ).cast(pa.list_(pa.int32())),
                }
            )


def _build_bloom_filter(item_seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter that sets two bits per seed, indexed by the high bits of the seed's two 32-bit halves."""
    log2_size = int(
        np.clip(
            (item_seeds.count() * _BLOOM_BITS_PER_SEED).bit_length(),
            _BLOOM_LOG2_SIZES[0],
            _BLOOM_LOG2_SIZES[-1],
        )
    )
    bit_indices = f"array(shiftrightunsigned(seed, {64 - log2_size}), shiftrightunsigned(shiftleft(seed, 32), {64 - log2_size}))"
    bitmap_words = (
        item_seeds.selectExpr(f"explode({bit_indices}) AS bit")
        .groupBy(F.expr("bit DIV 64 AS cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS value"))
        .toArrow()
    )
    bitmap = np.zeros(1 << log2_size - 6, "<i8")
    bitmap[bitmap_words["cell"].to_numpy()] = bitmap_words["value"].to_numpy()
    return bitmap.view(np.uint8)


def _probe_bloom_filter(seeds: np.ndarray, bit_filter: np.ndarray) -> np.ndarray:
    unused_bits = 65 - (8 * len(bit_filter)).bit_length()

    def is_set(hashes: np.ndarray) -> np.ndarray:
        bit_indices = (hashes >> np.uint64(unused_bits)).view(np.int64)
        return (
            bit_filter[bit_indices >> 3] >> (bit_indices & 7).astype(np.uint8) & 1
        ).view(bool)

    positions = np.flatnonzero(is_set(seeds))
    return positions[is_set(seeds[positions] << np.uint64(32))]


def _find_matching_tokens(
    hits: DataFrame, window: int, substitutions: int, max_offset: int
) -> DataFrame:
    """Verify seed hits and return a row per matching document `token` in windows within the substitution limit."""
    match_bits = " | ".join(
        f"IF(around[{i}] = nullif(wanted[{i}], 0), {1 << i}L, 0L)"
        for i in range(max_offset + window)
    )
    window_matches = (
        f"equal & {(1 << window) - 1 << start}L" for start in range(max_offset + 1)
    )
    verified_bits = " | ".join(
        f"IF(bit_count({bits}) >= {window - substitutions}, {bits}, 0L)"
        for bits in window_matches
    )
    positions = f"filter(sequence(0, {max_offset + window - 1}), place -> bit_get(agreed, place) = 1)"
    return (
        hits.selectExpr("owner", "at", "item_id", f"{match_bits} AS equal")
        .selectExpr("owner", "at", "item_id", f"{verified_bits} AS agreed")
        .groupBy("owner", "at")
        .agg(
            F.bit_or("agreed").alias("agreed"),
            F.expr("min(item_id) FILTER (WHERE agreed != 0) AS item_id"),
        )
        .selectExpr(
            "owner",
            "item_id",
            f"explode(transform({positions}, place -> at - {max_offset} + place)) AS token",
        )
    )
