"""Subword segmentation lattice with forward-backward computations in log space."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from rowmint.llm.vocabularies import WORD_START
from rowmint.llm.words import lengths_to_offsets, find_run_boundaries


class PieceTrie:
    """Byte-level trie that matches vocabulary pieces, vectorized over all start positions."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        transitions: dict[int, int] = {}
        terminal_nodes = {}
        for piece_id, piece in enumerate(pieces):
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes[node] = piece_id
        self._steps = pd.Index(list(transitions), dtype=np.int64)
        self._piece_at = np.array(
            [terminal_nodes.get(node, -1) for node in range(len(transitions) + 1)]
        )

    def matches(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, end offset and piece id of every match in `data`."""
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        results = []
        while len(starts):
            length = len(results) + 1
            nodes = self._steps.get_indexer(nodes << 8 | data[starts + length - 1]) + 1
            piece_ids = self._piece_at[nodes]
            is_match = piece_ids >= 0
            results.append(
                (starts[is_match], starts[is_match] + length, piece_ids[is_match])
            )
            is_active = (nodes > 0) & (starts + length < len(data))
            starts = starts[is_active]
            nodes = nodes[is_active]
        return tuple(np.concatenate(column) for column in zip(*results))


class Lattice:
    """Segmentation graph with a node at each byte boundary of each word and an edge for each matching piece.

    Words are prefixed with `WORD_START`. Pieces may contain it only as a prefix, so no edge spans two words.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array) -> None:
        word_bytes = [(WORD_START + word).encode() for word in words.to_pylist()]
        lengths = np.fromiter(map(len, word_bytes), np.int64, len(word_bytes))
        offsets = lengths_to_offsets(lengths)
        starts, ends, self._pieces = trie.matches(
            np.frombuffer(b"".join(word_bytes), np.uint8)
        )
        self._words = np.repeat(np.arange(len(word_bytes)), lengths)[starts]
        self._sources, self._targets = starts + self._words, ends + self._words
        self._firsts = offsets[:-1] + np.arange(len(word_bytes))
        self._lasts = self._firsts + lengths

    def log_marginals(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of all segmentations of each word."""
        return self._forward(log_weights[self._pieces])[self._lasts]

    def expected_uses(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighting words by `word_counts`."""
        edge_weights = log_weights[self._pieces]
        alpha = self._forward(edge_weights)
        beta = self._sweep(self._lasts, self._targets, self._sources, edge_weights)
        posteriors = np.exp(
            alpha[self._sources]
            + edge_weights
            + beta[self._targets]
            - alpha[self._lasts][self._words]
        )
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(log_weights)
        )

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        return self._sweep(self._firsts, self._sources, self._targets, weights)

    def _sweep(
        self,
        origins: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Return, for each node, the log of the total weight of all paths to it from its word's origin.

        Edges that start at the same distance from their origins have distinct targets, so they are processed as a batch.
        """
        distances = np.abs(sources - origins[self._words])
        order = np.argsort(
            distances.astype(np.min_scalar_type(distances.max())), kind="stable"
        )
        sources = sources[order]
        targets = targets[order]
        weights = weights[order]
        log_sums = np.full(self._lasts[-1] + 1, -np.inf)
        log_sums[origins] = 0
        for start, end in pairwise(find_run_boundaries(distances[order]).tolist()):
            nodes = targets[start:end]
            log_sums[nodes] = np.logaddexp(
                log_sums[nodes], log_sums[sources[start:end]] + weights[start:end]
            )
        return log_sums
