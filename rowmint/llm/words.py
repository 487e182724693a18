"""Vectorized tokenization of text batches, so Python code runs once per distinct word rather than per occurrence."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The arrays derived from a block use about 20 times its size in memory.
BLOCK_BYTES = 2 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch. The words of text `i` are `vocabulary[ids[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.ids]

    def totals(self, vocab_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum the values of each text's words, given one value per vocabulary entry."""
        values = np.asarray(vocab_values)
        return sum_runs(
            values.astype(np.result_type(values, np.int64))[self.ids], self.bounds
        )

    def only(self, vocab_mask: np.ndarray) -> "Words":
        """Filter each text to the words selected by a boolean mask over the vocabulary."""
        word_mask = vocab_mask[self.ids]
        return Words(
            self.vocabulary,
            self.ids[word_mask],
            lengths_to_offsets(word_mask)[self.bounds],
        )


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts into words matching `WORD_PATTERN`. The input must not contain nulls."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary, encoded.indices.to_numpy(), tokens.offsets.to_numpy()
    )
    return words.only(pc.binary_length(words.vocabulary).to_numpy() > 0)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `max_bytes` in `column`. An oversized value gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < len(batch):
            stop = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1,
            )
            yield batch.slice(start, stop - start)
            start = stop
            # Arrow's memory pool would otherwise retain freed memory for the lifetime of the worker.
            pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_run_boundaries(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    change_indices = np.flatnonzero(sorted_values[1:] != sorted_values[:-1]) + 1
    return (
        np.concatenate([[0], change_indices, [len(sorted_values)]])
        if len(sorted_values)
        else np.zeros(1, np.int64)
    )


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each run. Empty runs sum to 0."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def pad_word_hashes(words: Words, pad_width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes with `pad_width` zeros before, between and after the texts, and each text's start offset."""
    start_offsets = words.bounds + pad_width * np.arange(1, len(words.bounds) + 1)
    padded = np.zeros(start_offsets[-1], np.uint64)
    padded[np.arange(len(words.ids)) + pad_width * (words.owners() + 1)] = (
        words.hashes()
    )
    return padded, start_offsets[:-1]


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64, copy=False) * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    return mixed


def hash_windows(hashes: np.ndarray, offsets: Iterable[int]) -> np.ndarray:
    """Compute an order-sensitive hash of the values at `offsets` within each full sliding window."""
    offsets = list(offsets)
    window_hashes = np.zeros(max(0, len(hashes) - max(offsets)), np.uint64)
    for offset in offsets:
        window_hashes += hashes[offset : offset + len(window_hashes)]
        window_hashes = mix_hash64(window_hashes)
    return window_hashes
