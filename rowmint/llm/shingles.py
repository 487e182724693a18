"""Word shingle sets and their similarity join profiles: each set's rarest shingles and its count vector.

Ranking by rarity requires a corpus-wide count of every shingle. One row per shingle would be several times the size
of the corpus, so blocks of documents shuffle packed arrays (messages, or `parcels`) instead:

1. Each block hash-partitions its distinct shingles into buckets, sending a four-byte key and a count for each.
   Even a shingle that occurs in every document is therefore sent only once per block.
2. Each bucket sums the counts and returns a one-byte frequency level per shingle to each block.
3. The levels are combined with the block's inverted index, which maps each shingle to the documents containing it.

A *token* is a shingle's bucket plus its four-byte key. Shingles whose tokens collide appear to be shared, which can
add a false candidate pair but never drops a true one.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.llm.words import (
    slice_batches,
    lengths_to_offsets,
    find_run_boundaries,
    mix_hash64,
    pad_word_hashes,
    positions_within_runs,
    sum_runs,
    split_words,
    hash_windows,
)

_SHINGLES_PER_BUCKET = 1_000_000
# Buckets are hash-partitioned across tasks, so each task needs several buckets to avoid skew.
_BUCKET_COUNT_RANGE = range(1024, 1 << 23)
_LEVEL_SHIFT = 55
# The inverted index stores document indices and counts as uint16.
_MAX_BLOCK_ROWS = (1 << 16) - 1
_DOC_INDEX_PARTS = 32

_SHUFFLE_MESSAGE_SCHEMA = (
    "bucket long, block long, keys binary, counts binary, holders binary"
)


def compute_shingle_digests(texts_df: DataFrame, width: int) -> DataFrame:
    """Return `doc_id`, `n_shingles` and a 128-bit `digest` for each row. Equal shingle sets have equal digests."""

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in slice_batches(batches, "text"):
            doc_indices, hashes = _hash_shingle_sets(block["text"], width)
            sizes = np.bincount(doc_indices, minlength=len(block))
            digest_halves = np.column_stack(
                [
                    sum_runs(terms, lengths_to_offsets(sizes))
                    for terms in (hashes, mix_hash64(hashes))
                ]
            )
            digests = [pair.tobytes() for pair in digest_halves]
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "n_shingles": sizes, "digest": digests}
            )

    return texts_df.mapInArrow(
        digest_batches, "doc_id long, n_shingles long, digest binary"
    )


def compute_shingle_profiles(
    texts_df: DataFrame,
    width: int,
    threshold_pct: int,
    n_groups: int,
    total_shingles: int,
) -> DataFrame:
    """Profile each text that shares at least `threshold_pct` percent of its shingles. No other text can have a match.

    `size` is the shingle count, `shared` is the number of shingles also found in other texts, and `counts` is the
    count vector of those shared shingles over `n_groups` groups. With tokens sorted by ascending frequency, two similar
    sets have a common token among the first `size - ceil(size * threshold_pct / 100) + 1` of each. `prefix` lists the
    shared tokens in that range in frequency order, which is also their numeric order.
    """
    buckets = int(
        np.clip(
            total_shingles // _SHINGLES_PER_BUCKET,
            _BUCKET_COUNT_RANGE[0],
            _BUCKET_COUNT_RANGE[-1],
        )
    )
    # Sort so that a retried task produces the same blocks.
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text").withColumn(
        "task", F.spark_partition_id()
    )
    block_counts_df = sorted_df.mapInArrow(
        partial(_partition_shingles, width, buckets), _SHUFFLE_MESSAGE_SCHEMA
    )

    def profile_block(parcels: pa.Table) -> pa.Table:
        return _build_block_profiles(parcels.sort_by("bucket"), threshold_pct, n_groups)

    frequency_levels_df = block_counts_df.groupBy("bucket").applyInArrow(
        _compute_frequency_levels, _SHUFFLE_MESSAGE_SCHEMA
    )
    schema = "doc_id long, size int, shared int, counts array<int>, prefix array<long>"
    return frequency_levels_df.groupBy("block").applyInArrow(profile_block, schema)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return distinct ASCII-lowercased `width`-word shingles. A shorter text yields one, or none if it has no words."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's document index (ascending) and 64-bit hash, as a vectorized form of `shingle_set`."""
    words = split_words(pc.ascii_lower(texts))
    padded_hashes, starts = pad_word_hashes(words, width)
    window_counts = np.where(
        words.counts() > 0, np.maximum(words.counts() - width + 1, 1), 0
    )
    doc_indices = np.repeat(np.arange(len(texts)), window_counts)
    hashes = hash_windows(padded_hashes, range(width))[
        starts[doc_indices] + positions_within_runs(window_counts)
    ]
    is_first_occurrence = (
        ~pd.Series(hashes + doc_indices.view(np.uint64)).duplicated().to_numpy()
    )
    return doc_indices[is_first_occurrence], hashes[is_first_occurrence]


def _partition_shingles(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each block, emit one message per bucket, plus its inverted index split across unique negative bucket IDs."""
    capped_batches = (
        batch.slice(offset, _MAX_BLOCK_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _MAX_BLOCK_ROWS)
    )
    for block_index, block in enumerate(slice_batches(capped_batches, "text")):
        block_id = block["task"][0].as_py() << 32 | block_index
        doc_indices, hashes = _hash_shingle_sets(block["text"], width)
        high_bits = hashes >> np.uint64(32)
        low_bits = hashes & np.uint64(0xFFFFFFFF)
        tokens = (
            high_bits * np.uint64(buckets) >> np.uint64(32) << np.uint64(32) | low_bits
        ).view(np.int64)
        order = np.argsort(tokens)
        run_bounds = find_run_boundaries(tokens[order])
        distinct_tokens = tokens[order[run_bounds[:-1]]]
        doc_counts = np.diff(run_bounds).astype(np.uint16)

        bucket_bounds = find_run_boundaries(distinct_tokens >> 32)
        bucket_ids = np.append(
            distinct_tokens[bucket_bounds[:-1]] >> 32,
            np.arange(_DOC_INDEX_PARTS) - (block_id + 1) * _DOC_INDEX_PARTS,
        )
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "block": np.full(len(bucket_ids), block_id),
                "keys": _serialize_slices(
                    distinct_tokens.astype(np.uint32), bucket_bounds
                )
                + _serialize_parts(block["doc_id"].to_numpy()),
                "counts": _serialize_slices(doc_counts, bucket_bounds)
                + _serialize_parts(doc_counts),
                "holders": [b""] * (len(bucket_bounds) - 1)
                + _serialize_parts(doc_indices[order].astype(np.uint16)),
            }
        )


def _compute_frequency_levels(parcels: pa.Table) -> pa.Table:
    """Replace counts with corpus frequency levels (0 for single-document tokens) and keep only the shared keys."""
    if parcels["bucket"][0].as_py() < 0:
        return parcels
    keys = _deserialize_array(parcels["keys"], np.uint32)
    offsets = lengths_to_offsets(
        pc.binary_length(parcels["keys"]).to_numpy() // keys.itemsize
    )
    key_codes, _ = pd.factorize(keys)
    frequencies = np.bincount(
        key_codes, _deserialize_array(parcels["counts"], np.uint16)
    )
    levels = np.ceil(4 * np.log2(frequencies)).astype(np.uint8)[key_codes]
    updated_columns = {
        "keys": _serialize_slices(
            keys[levels > 0], lengths_to_offsets(levels > 0)[offsets]
        ),
        "counts": _serialize_slices(levels, offsets),
    }
    return pa.table(
        {
            name: updated_columns.get(name, parcels[name])
            for name in parcels.column_names
        }
    )


def _build_block_profiles(
    parcels: pa.Table, threshold_pct: int, n_groups: int
) -> pa.Table:
    inverted_index = parcels[:_DOC_INDEX_PARTS]
    level_messages = parcels[_DOC_INDEX_PARTS:]
    doc_ids = _deserialize_array(inverted_index["keys"], np.int64)
    doc_counts = _deserialize_array(inverted_index["counts"], np.uint16)
    doc_indices = _deserialize_array(inverted_index["holders"], np.uint16)
    sizes = np.bincount(doc_indices, minlength=len(doc_ids))

    levels = _deserialize_array(level_messages["counts"], np.uint8).astype(np.int64)
    bucket_ids = np.repeat(
        level_messages["bucket"].to_numpy(),
        pc.binary_length(level_messages["keys"]).to_numpy() // 4,
    )
    tokens = (
        levels[levels > 0] << _LEVEL_SHIFT
        | bucket_ids << 32
        | _deserialize_array(level_messages["keys"], np.uint32)
    )
    tokens = np.repeat(tokens, doc_counts[levels > 0])
    doc_indices = doc_indices[np.repeat(levels > 0, doc_counts)]

    shared_counts = np.bincount(doc_indices, minlength=len(doc_ids))
    prefix_lengths = shared_counts - -(-sizes * threshold_pct // 100) + 1
    is_candidate = (prefix_lengths > 0) & (sizes > 0)
    tokens = tokens[is_candidate[doc_indices]]
    row_indices = lengths_to_offsets(is_candidate)[
        doc_indices[is_candidate[doc_indices]]
    ]
    shared_counts = shared_counts[is_candidate]
    prefix_lengths = prefix_lengths[is_candidate]

    group_counts = np.bincount(
        row_indices * n_groups + tokens % n_groups,
        minlength=len(shared_counts) * n_groups,
    ).astype(np.int32)
    prefixes = tokens[np.lexsort((tokens, row_indices))][
        positions_within_runs(shared_counts) < np.repeat(prefix_lengths, shared_counts)
    ]
    return pa.table(
        {
            "doc_id": doc_ids[is_candidate],
            "size": sizes[is_candidate].astype(np.int32),
            "shared": shared_counts.astype(np.int32),
            "counts": pa.ListArray.from_arrays(
                np.arange(len(shared_counts) + 1, dtype=np.int32) * n_groups,
                group_counts,
            ),
            "prefix": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths).astype(np.int32), prefixes
            ),
        }
    )


def _serialize_slices(values: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [values[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]


def _serialize_parts(values: np.ndarray) -> list[bytes]:
    return [part.tobytes() for part in np.array_split(values, _DOC_INDEX_PARTS)]


def _deserialize_array(binary_column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(binary_column.to_pylist()), dtype)
