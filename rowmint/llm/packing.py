"""Best-fit packing: tokenize documents and pack them into fixed-size sequences, splitting only oversized ones.

Chunks of equal length are interchangeable, so packing is planned from the length histogram, which has at most
`capacity` entries regardless of corpus size. The result matches packing all chunks on a single node, and
partitioning never leaves a sequence underfilled.
"""

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rowmint.errors import RowmintError
from rowmint.functions.sql import lookup
from rowmint.llm.frames import broadcast_if_small, select_id_and_text, materialize
from rowmint.llm.words import slice_batches, positions_within_runs, split_words

MAX_SEQUENCE_LENGTH = 4096

_TOKEN_ID_DTYPE = np.dtype("<u4")
_BLOCK_BYTES = 4 << 20
_WORD_CACHE_SIZE = 500_000
_ENCODE_BATCH_WORDS = 400
_WORD_SEPARATOR = "^"
_SHARDS, _SHARD_SIZES = 1000, range(50, 500_000)
_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize each text, append `eos_id`, and split it every `capacity` tokens. Does not shuffle.

    Returns `doc_id`, `piece` (zero-based chunk index), `start` (token offset in the document), `length` and `ids`
    (little-endian uint32 values). `tokenizer_path` points to a `tokenizers` JSON file. A null or empty text yields
    only `eos_id`. Every row produces chunks, even if its id is null or duplicated.
    Empty input returns no rows, and other columns are ignored.
    """
    state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _BLOCK_BYTES):
            # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
            if "encoder" not in state.value:
                state.value["encoder"] = _CachingEncoder(state.value["definition"])
            encoded = state.value["encoder"].encode(batch["text"])
            ids = encoded.values.to_numpy().astype(_TOKEN_ID_DTYPE, copy=False)
            offsets = encoded.offsets.to_numpy()
            yield _split_into_chunks(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                capacity,
            )

    return select_id_and_text(docs).mapInArrow(tokenize, _CHUNK_SCHEMA)


def pack(chunks: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each row of `chunks`, which must have `doc_id`, `piece` and `length`.

    Chunks longer than a third of the capacity are placed first, at most two per sequence: the longest remaining one
    is paired with the longest that still fits. The rest are placed using best-fit decreasing. Sequences are numbered
    from 0 and filled contiguously. Ties are broken by id, so the result is independent of partitioning.

    Other columns are passed through, except that the two added columns replace any of the same name. Duplicate rows
    are placed separately. Raises `RowmintError` if a length is null or outside 1 to `capacity`.
    """
    passthrough = chunks.drop("sequence_id", "offset")
    keyed = materialize(
        passthrough.select(F.struct("*").alias("row"), "doc_id", "piece", "length"),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(keyed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise RowmintError(f"every piece needs a length from 1 to {capacity}")

    placements = np.array(plan_packing(histogram, capacity), np.int64).reshape(
        -1, len(Placement._fields)
    )
    plan = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, placements.T)))
    )
    return (
        _rank_within_length(keyed, histogram)
        .join(F.broadcast(plan), "length")
        .filter("rank >= first_rank AND rank < first_rank + sequences * per_sequence")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_and_chunk` output into one row per sequence, with `ids`, `doc_ids` and `offsets`."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    concat_ids_sql = (
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids"
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_chunks)
    return grouped.selectExpr(
        "sequence_id",
        concat_ids_sql,
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


class Placement(NamedTuple):
    """Assignment of equal-length chunks to consecutive sequences, `per_sequence` each, starting at `first_rank`."""

    length: int
    first_rank: int
    per_sequence: int
    first_sequence: int
    sequences: int
    first_offset: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements for all chunks from their length histogram.

    Each length creates or splits at most a few groups of sequences with the same layout, and a sequence holds fewer
    than sqrt(2 * capacity) distinct lengths, so the plan size is bounded by the capacity alone.
    """
    packer = _Packer(histogram, capacity)
    packer.match_large(sorted(length for length in histogram if 3 * length > capacity))
    for length in sorted(
        (length for length in histogram if 3 * length <= capacity), reverse=True
    ):
        packer.best_fit(length)
    return packer.placements


class _SequenceGroup(NamedTuple):
    """Consecutive sequences with the same layout, each with `gap` tokens of remaining capacity."""

    gap: int
    first: int
    count: int


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._left = dict(histogram)
        self._runs: list[_SequenceGroup] = []
        self._opened = 0

    def match_large(self, sorted_lengths: list[int]) -> None:
        while sorted_lengths:
            longest = sorted_lengths[-1]
            n_candidates = bisect_right(sorted_lengths, self._capacity - longest)
            if n_candidates == len(sorted_lengths) and self._left[longest] == 1:
                n_candidates -= 1
            chunk_lengths = (
                [longest, sorted_lengths[n_candidates - 1]]
                if n_candidates
                else [longest]
            )
            group = self._open(
                min(
                    self._left[length] // chunk_lengths.count(length)
                    for length in chunk_lengths
                )
            )
            for length in chunk_lengths:
                group = self._fill(group, length, 1)
                if not self._left[length]:
                    sorted_lengths.remove(length)
            insort(self._runs, group)

    def best_fit(self, length: int) -> None:
        while n_remaining := self._left[length]:
            index = bisect_left(self._runs, (length,))
            best_group = self._runs.pop(index) if index < len(self._runs) else None
            per_sequence = min(
                n_remaining,
                (best_group.gap if best_group else self._capacity) // length,
            )
            n_sequences = n_remaining // per_sequence
            group = best_group or self._open(n_sequences)
            if group.count > n_sequences:
                insort(
                    self._runs,
                    _SequenceGroup(
                        group.gap, group.first + n_sequences, group.count - n_sequences
                    ),
                )
            insort(
                self._runs,
                self._fill(
                    group._replace(count=min(group.count, n_sequences)),
                    length,
                    per_sequence,
                ),
            )

    def _open(self, count: int) -> _SequenceGroup:
        self._opened += count
        return _SequenceGroup(self._capacity, self._opened - count, count)

    def _fill(
        self, group: _SequenceGroup, length: int, per_sequence: int
    ) -> _SequenceGroup:
        n_placed = self._histogram[length] - self._left[length]
        self.placements.append(
            Placement(
                length,
                n_placed,
                per_sequence,
                group.first,
                group.count,
                self._capacity - group.gap,
            )
        )
        self._left[length] -= group.count * per_sequence
        return group._replace(gap=group.gap - length * per_sequence)


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each length. Frequent lengths are split into bounded shards to limit skew."""
    shard_size = int(
        np.clip(sum(histogram.values()) // _SHARDS, _SHARD_SIZES[0], _SHARD_SIZES[-1])
    )
    shard_counts = [
        1 + histogram.get(length, 0) // shard_size
        for length in range(1 + max(histogram, default=0))
    ]
    sharded = chunks.withColumn(
        "shard",
        F.expr(f"pmod(xxhash64(doc_id, piece), {lookup(shard_counts, 'int(length)')})"),
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - F.col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", rank_offset.alias("before"))
    )
    rank_in_shard = (
        F.row_number().over(
            Window.partitionBy("length", "shard").orderBy("doc_id", "piece")
        )
        - 1
    )
    with_offsets = sharded.join(
        broadcast_if_small(materialize(shard_offsets, "shard-starts")),
        ["length", "shard"],
    )
    return with_offsets.withColumn("rank", F.col("before") + rank_in_shard)


class _CachingEncoder:
    """Text encoder that caches token ids per distinct word when the tokenizer discards whitespace."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core, so tokenizer threads would only contend for CPU.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._encoded = pa.array([], pa.large_list(pa.uint32()))
        self._divider_ids = self._ids(_WORD_SEPARATOR)
        probe = " One,  two\nof the\t3 \x0b\x0c.\r\n"
        per_word_ids = [
            token_id for word in probe.split() for token_id in self._ids(word)
        ]
        self._by_word = self._ids(probe) == per_word_ids and len(self._divider_ids) == 1

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return self._each(texts.to_pylist())
        words = split_words(texts.cast(pa.large_string()))
        cache_indices = self._rows_of(words.vocabulary)
        encoded = self._encoded.take(cache_indices).take(words.ids)
        return pa.LargeListArray.from_arrays(
            encoded.offsets.take(words.bounds), encoded.values
        )

    def _rows_of(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's cache index, adding any misses. Eviction keeps the earliest, mostly common, words."""
        cached_words = self._words[:_WORD_CACHE_SIZE]
        cached_ids = self._encoded[:_WORD_CACHE_SIZE]
        positions = pc.index_in(cached_words, vocabulary).fill_null(-1).to_numpy()
        indices = np.full(len(vocabulary), -1)
        indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        misses = vocabulary.filter(indices < 0)
        new_ids = (
            self._together(misses[i : i + _ENCODE_BATCH_WORDS].to_pylist())
            for i in range(0, len(misses), _ENCODE_BATCH_WORDS)
        )
        self._words, self._encoded = pa.concat_arrays(
            [cached_words, misses]
        ), pa.concat_arrays([cached_ids, *new_ids])
        return np.where(
            indices < 0, len(cached_words) + np.cumsum(indices < 0) - 1, indices
        )

    def _together(self, words: list[str]) -> pa.LargeListArray:
        """Encode delimited words in one tokenizer call, falling back to `_each` if a word contains the separator."""
        ids = np.array(self._ids(f" {_WORD_SEPARATOR} ".join([*words, ""])), np.uint32)
        ends = np.flatnonzero(ids == self._divider_ids[0])
        if len(ends) != len(words):
            return self._each(words)
        return pa.LargeListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )

    def _each(self, texts: list[str]) -> pa.LargeListArray:
        return pa.array(map(self._ids, texts), self._encoded.type)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _split_into_chunks(
    doc_ids: pa.Array, token_ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = positions_within_runs(chunk_counts)
    lengths = np.minimum(capacity, doc_lengths[doc_indices] - chunk_indices * capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": lengths,
            "ids": [
                chunk.tobytes()
                for chunk in np.split(token_ids, np.cumsum(lengths)[:-1])
            ],
        }
    )
