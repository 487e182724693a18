"""A yes-or-no decision tree (CART with Gini impurity) that is small enough to be applied inside any task."""

from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A leaf's `answer`, or a question: rows whose `feature` is at most `threshold` go to `low`, others to `high`."""

    answer: bool
    feature: int = -1
    threshold: float = 0.0
    low: "Tree | None" = None
    high: "Tree | None" = None

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The answer for each row of features."""
        answers = np.full(len(rows), self.answer)
        if self.low and len(rows):
            is_low = rows[:, self.feature] <= self.threshold
            answers[is_low], answers[~is_low] = self.low.predict(
                rows[is_low]
            ), self.high.predict(rows[~is_low])
        return answers


def fit_tree(
    rows: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Grow a tree greedily. A tied leaf, and so the tree of no rows, says yes; of tied splits the first is taken."""
    leaf = Tree(bool(2 * labels.sum() >= len(labels)))
    if max_depth == 0 or len(labels) < 2 * min_leaf or labels.all() or not labels.any():
        return leaf

    order = np.argsort(rows, axis=0, kind="stable")
    values = np.take_along_axis(rows, order, axis=0)
    low_rows = np.arange(1, len(labels))[:, None]
    low_yes = np.cumsum(labels[order], axis=0)[:-1]
    high_rows = len(labels) - low_rows
    high_yes = labels.sum() - low_yes
    impurity = low_yes * (1 - low_yes / low_rows) + high_yes * (
        1 - high_yes / high_rows
    )
    impurity[
        (values[:-1] == values[1:]) | (np.minimum(low_rows, high_rows) < min_leaf)
    ] = np.inf
    if np.isinf(impurity.min()):
        return leaf

    feature, place = np.unravel_index(impurity.T.argmin(), impurity.T.shape)
    threshold = values[place : place + 2, feature].mean()
    is_low = rows[:, feature] <= threshold
    low, high = (
        fit_tree(rows[side], labels[side], max_depth - 1, min_leaf)
        for side in (is_low, ~is_low)
    )
    return (
        low
        if low == high
        else Tree(leaf.answer, int(feature), float(threshold), low, high)
    )
