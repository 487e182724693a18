"""A character-level BiLSTM-CRF span tagger (Lample et al., 2016), trained on labelled spans.

Spans use BIO tagging: each kind has a begin tag and an inside tag. Texts of any length are scored in overlapping
windows. Each character takes its scores from the window with context on both sides of it. A single Viterbi path is
then decoded for the whole text, so spans are not split at window boundaries.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from rowmint.llm.bilstm import (
    BiLstmWeights,
    compute_gradients,
    init_weights,
    compute_tag_scores,
)
from rowmint.llm.crf import (
    viterbi_decode,
    compute_nll_gradient,
    find_certain_outside_tags,
)
from rowmint.llm.frames import bounded_sample, clean_text
from rowmint.llm.words import (
    lengths_to_offsets,
    find_run_boundaries,
    positions_within_runs,
)

# Each window scores `CORE` characters, with `MARGIN` characters of context on either side.
CORE, MARGIN = 384, 32

# The vocabulary is the ASCII codes plus one symbol for all other characters. Texts are padded with newlines.
_OTHER, _BEYOND = 128, ord("\n")
_INFERENCE_BATCH_SIZE = 512
_CROP, _CROPS_PER_STEP = 96, 48


class Span(NamedTuple):
    """A character range from `start` (inclusive) to `end` (exclusive), measured in code points."""

    kind: str
    start: int
    end: int


class SpanTagger(NamedTuple):
    """A trained tagger. The kind at index `k` uses tags `2k + 1` (begin) and `2k + 2` (inside)."""

    kinds: tuple[str, ...]
    network: BiLstmWeights
    transitions: np.ndarray

    def find(self, texts: Sequence[str], core_size: int = CORE) -> list[list[Span]]:
        """Return the spans of each text, in order. Each text is tagged independently of the others."""
        lengths = np.array([len(text) for text in texts], np.int64)
        window_counts = -(-lengths // core_size)
        text_offsets = lengths_to_offsets(window_counts * core_size + MARGIN) + MARGIN
        symbols = np.full(text_offsets[-1] + core_size + MARGIN, _BEYOND, np.uint8)
        for text_offset, text in zip(text_offsets, texts):
            symbols[text_offset : text_offset + len(text)] = _encode_chars(text)

        window_offsets = positions_within_runs(window_counts) * core_size
        positions, scores = self._open_places(
            symbols,
            np.repeat(text_offsets[:-1], window_counts) + window_offsets,
            np.repeat(lengths, window_counts) - window_offsets,
            core_size,
        )
        segment_lengths = np.diff(
            find_run_boundaries(positions - np.arange(len(positions)))
        )
        tags = viterbi_decode(scores, segment_lengths, self.transitions)
        return self._spans(positions[tags > 0], tags[tags > 0], text_offsets)

    def _open_places(
        self,
        symbols: np.ndarray,
        window_starts: np.ndarray,
        remaining_chars: np.ndarray,
        core_size: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score all windows and return the positions that could be in a span, in ascending order, with their scores."""
        positions = [np.zeros(0, np.int64)]
        candidate_scores = [np.zeros((0, len(self.transitions)), np.float32)]
        for batch_start in range(0, len(window_starts), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows = sliding_window_view(symbols, core_size + 2 * MARGIN)[
                window_starts[batch_slice] - MARGIN
            ]
            scores = compute_tag_scores(self.network, np.ascontiguousarray(windows.T))[
                MARGIN:-MARGIN
            ]
            in_text = np.arange(core_size)[:, None] < remaining_chars[batch_slice]
            window_indices, offsets = np.nonzero(
                (in_text & ~find_certain_outside_tags(scores, self.transitions)).T
            )
            positions.append(window_starts[batch_slice][window_indices] + offsets)
            candidate_scores.append(scores[offsets, :, window_indices])
        return np.concatenate(positions), np.concatenate(candidate_scores)

    def _spans(
        self, positions: np.ndarray, tags: np.ndarray, text_offsets: np.ndarray
    ) -> list[list[Span]]:
        kind_indices = (tags - 1) // 2
        is_span_start = tags % 2 == 1
        is_span_start[1:] |= (np.diff(positions) > 1) | (np.diff(kind_indices) != 0)
        bounds = find_run_boundaries(np.cumsum(is_span_start))
        spans = [[] for _ in text_offsets[1:]]
        for run_start, run_end in zip(bounds, bounds[1:]):
            text_index = (
                np.searchsorted(text_offsets, positions[run_start], side="right") - 1
            )
            start = int(positions[run_start] - text_offsets[text_index])
            spans[text_index].append(
                Span(
                    self.kinds[kind_indices[run_start]],
                    start,
                    start + int(run_end - run_start),
                )
            )
        return spans


def train_tagger(
    labelled_df: DataFrame,
    max_rows: int = 6000,
    max_chars: int = 2000,
    hidden_size: int = 12,
    steps: int = 600,
    seed: int = 0,
) -> SpanTagger:
    """Train a tagger on rows of `text` and `spans`, a list of (`kind`, `start`, `end`), using Adam on random crops.

    To bound the sample, texts are split into chunks of `max_chars` characters and the `max_rows` chunks with the lowest
    hashes are used. Null text and null spans are treated as empty. A tagger trained without spans predicts none.
    """
    chunks_df = (
        labelled_df.select(clean_text("text"), "spans")
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(length(text) - 1, 0), {max_chars})) AS skipped",
        )
        .selectExpr(
            f"substr(text, skipped + 1, {max_chars}) AS part",
            f"""transform(
                filter(spans, span -> span.kind != '' AND span.end > skipped AND span.start < skipped + {max_chars}),
                span -> (span.kind, span.start - skipped AS start, span.end - skipped AS end)) AS marks""",
        )
    )
    sample = bounded_sample(chunks_df, max_rows, "part", "marks").collect()
    return fit_tagger(
        [(chunk, [Span(*span) for span in spans or ()]) for chunk, spans in sample],
        hidden_size,
        steps,
        seed,
    )


def fit_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]],
    hidden_size: int,
    steps: int,
    seed: int,
) -> SpanTagger:
    """Train a tagger on in-memory (text, spans) pairs. See `train_tagger`."""
    rng = np.random.default_rng(seed)
    kinds = tuple(sorted({span.kind for _, spans in examples for span in spans}))
    network = init_weights(_init_embedding(rng), hidden_size, 1 + 2 * len(kinds), rng)
    transitions = np.zeros((len(network.bias), len(network.bias)), np.float32)
    all_symbols, all_tags = _build_training_stream(examples, kinds)

    params = [*network, transitions]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, 1 + (steps if kinds else 0)):
        crop_indices = np.arange(_CROP)[:, None] + rng.integers(
            len(all_symbols) - _CROP + 1, size=_CROPS_PER_STEP
        )
        symbols, tape = all_symbols[crop_indices], []
        scores = compute_tag_scores(network, symbols, tape)
        score_grad, transition_grad = compute_nll_gradient(
            scores, transitions, all_tags[crop_indices]
        )
        # Auxiliary emission-only loss: with transitions clipped, the scores alone can then identify non-span text.
        score_grad += compute_nll_gradient(
            scores, np.zeros_like(transitions), all_tags[crop_indices]
        )[0]
        grads = [
            *compute_gradients(network, symbols, tape, score_grad),
            transition_grad,
        ]

        clip_scale = 1 / max(
            1,
            np.sqrt(sum(np.square(grad).sum() for grad in grads))
            / (10 * _CROPS_PER_STEP),
        )
        learning_rate = (
            0.04
            * min(1, 2.05 - 2 * step / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, first_moment, second_moment, grad in zip(
            params, first_moments, second_moments, grads
        ):
            first_moment += 0.1 * (clip_scale * grad - first_moment)
            second_moment += 0.01 * (np.square(clip_scale * grad) - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
        np.clip(transitions, -1.5, 1, out=transitions)
    return SpanTagger(kinds, network, transitions)


def _encode_chars(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), _OTHER).astype(
        np.uint8
    )


def _init_embedding(rng: np.random.Generator) -> np.ndarray:
    """Draw random embeddings clustered by class (letter, digit, whitespace) so rare symbols behave like their class."""
    embedding = rng.normal(0, 1, (6, _OTHER + 1))
    for char_class in (
        string.ascii_letters + chr(_OTHER),
        string.digits,
        string.whitespace,
    ):
        codes = [ord(char) for char in char_class]
        embedding[:, codes] = embedding[:, codes[:1]] + rng.normal(
            0, 0.05, (len(embedding), len(codes))
        )
    return embedding


def _build_training_stream(
    examples: Sequence[tuple[str, Sequence[Span]]], kinds: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Concatenate the examples, separated by newlines, into symbol and tag arrays at least one crop long."""
    symbols = [np.full(_CROP, _BEYOND, np.uint8)]
    tags = [np.zeros(_CROP, np.int16)]
    for index, (text, spans) in enumerate(examples):
        symbols.append(
            _encode_chars(text + chr(_BEYOND) * (MARGIN if index % 8 == 0 else 1))
        )
        tags.append(np.zeros(len(symbols[-1]), np.int16))
        for kind, start, end in spans:
            span_positions = np.arange(max(start, 0), min(end, len(text)))
            tags[-1][span_positions] = (
                2 * kinds.index(kind) + 1 + (span_positions > start)
            )
    return np.concatenate(symbols), np.concatenate(tags)
