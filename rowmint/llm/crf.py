"""A linear-chain conditional random field (CRF). A tag sequence's score is the sum of its emission and transition scores.

Tag 0 is the outside tag, used for plain text. `transitions[a, b]` is the score of a transition from tag `a` to tag `b`.
"""

import numpy as np

from rowmint.llm.words import lengths_to_offsets


def compute_nll_gradient(
    emissions: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood of `tags` with respect to `emissions` and `transitions`.

    `emissions` has shape (position, tag, sequence). Each gradient is the expected counts, computed with the
    forward-backward algorithm, minus the counts observed in `tags`.
    """
    weights = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    transition_weights = np.exp(transitions)
    forward = np.empty_like(weights)
    backward = np.ones_like(weights)
    incoming = 1
    for position in range(len(weights)):
        weights[position] /= (incoming * weights[position]).sum(axis=0)
        forward[position] = incoming * weights[position]
        incoming = transition_weights.T @ forward[position]
    for position in reversed(range(len(weights) - 1)):
        backward[position] = transition_weights @ (
            weights[position + 1] * backward[position + 1]
        )

    observed = (tags[:, None] == np.arange(len(transition_weights))[:, None]).astype(
        emissions.dtype
    )
    sum_axes = ([0, 2], [0, 2])
    expected_transitions = transition_weights * np.tensordot(
        forward[:-1], (weights * backward)[1:], sum_axes
    )
    return forward * backward - observed, expected_transitions - np.tensordot(
        observed[:-1], observed[1:], sum_axes
    )


def find_certain_outside_tags(
    emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where tag 0 scores highest regardless of the neighbouring tags.

    `emissions` has shape (position, tag, sequence). The best path always has tag 0 at these positions, so the
    segments between them can be decoded independently.
    """
    max_gain_in = (transitions - transitions[:, :1]).max(axis=0)
    max_gain_out = (transitions - transitions[:1]).max(axis=1)
    return emissions[:, 0] > (
        emissions[:, 1:] + (max_gain_in + max_gain_out)[1:, None]
    ).max(axis=1, initial=-np.inf)


def viterbi_decode(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode consecutive segments of `emissions` (position, tag), assuming tag 0 before and after each segment."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[:-1][order]
    lengths = lengths[order]
    # Segments are sorted longest first, so those longer than `offset` are the first `active_counts[offset]`.
    active_counts = np.searchsorted(
        -lengths, -np.arange(lengths.max(initial=0))
    ).tolist()

    best_scores = emissions.astype(np.float64)
    backpointers = np.zeros(emissions.shape, np.int16)
    best_scores[starts] += transitions[0]
    for offset in range(1, len(active_counts)):
        positions = starts[: active_counts[offset]] + offset
        candidate_scores = best_scores[positions - 1, :, None] + transitions
        backpointers[positions] = candidate_scores.argmax(axis=1)
        best_scores[positions] += candidate_scores.max(axis=1)

    tags = np.zeros(len(emissions), np.int16)
    ends = starts + lengths - 1
    tags[ends] = (best_scores[ends] + transitions[:, 0]).argmax(axis=1)
    for offset in reversed(range(1, len(active_counts))):
        positions = starts[: active_counts[offset]] + offset
        tags[positions - 1] = backpointers[positions, tags[positions]]
    return tags
