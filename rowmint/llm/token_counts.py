"""Count greedy longest-match subword tokens in linear time, without building the token strings."""

from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowmint.llm.frames import select_id_and_text
from rowmint.llm.vocabularies import WORD_START
from rowmint.llm.words import slice_batches, split_words

_WORD_CACHE_SIZE = 1 << 18
_ROOT, _DEAD_END = 0, -1


def count_tokens(docs: DataFrame, pieces: Iterable[str]) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each row of `docs`, without a shuffle.

    Words are split on ASCII whitespace, with no normalization or length limit. Each is tokenized left to right using
    the longest match in `pieces` (see `vocabularies.load_word_pieces`). As in WordPiece, a word that cannot be fully
    matched counts as one unknown token. Null or empty text has zero counts; null and duplicate IDs are preserved.
    An empty input returns no rows, and other columns are ignored.
    """
    automaton = LongestMatchAutomaton(pieces)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        count_pieces = lru_cache(_WORD_CACHE_SIZE)(automaton.count)
        for block in slice_batches(batches, "text"):
            words = split_words(block["text"])
            piece_counts = np.fromiter(
                map(count_pieces, words.vocabulary.to_numpy(zero_copy_only=False)),
                np.int64,
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_words": words.counts(),
                    "n_tokens": words.totals(np.maximum(piece_counts, 1)),
                    "n_unknown": words.totals(piece_counts == 0),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        count_batch_tokens, "doc_id long, n_words long, n_tokens long, n_unknown long"
    )


class LongestMatchAutomaton:
    """A vocabulary trie with failure links (LinMaxMatch; Song et al., 2021), simplified to count pieces only.

    When a node has no transition for the next character, greedy matching pops pieces from the front of the node's
    string and continues with the remaining suffix. Each node stores that pop count and a link to the suffix's node.
    """

    def __init__(self, pieces: Iterable[str]) -> None:
        self._children: list[dict[str, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in pieces if piece}
        self._failure = [_DEAD_END] * len(self._children)
        self._popped = [0] * len(self._children)

        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _ROOT, 1
                else:
                    self._failure[node], pop_count = self._read(
                        self._failure[parent], character
                    )
                    self._popped[node] = self._popped[parent] + pop_count
                queue.append(node)

    def count(self, word: str) -> int:
        """Return the number of pieces in `word`, or 0 if greedy matching fails."""
        node, pop_count = self._read(_ROOT, WORD_START + word)
        while node > _ROOT:
            pop_count += self._popped[node]
            node = self._failure[node]
        return pop_count if node == _ROOT else 0

    def _insert(self, piece: str) -> int:
        node = _ROOT
        for character in piece:
            node = self._children[node].setdefault(character, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _read(self, node: int, characters: str) -> tuple[int, int]:
        """Consume `characters` starting at `node`, and return the final node and the number of pieces popped."""
        children, pop_count = self._children, 0
        for character in characters:
            while node != _DEAD_END and character not in children[node]:
                pop_count += self._popped[node]
                node = self._failure[node]
            if node == _DEAD_END:
                break
            node = children[node][character]
        return node, pop_count
