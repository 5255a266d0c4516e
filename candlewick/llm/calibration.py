"""Decision thresholds for classifiers that report scores between 0 and 1."""

from __future__ import annotations

import numpy as np

CUT = 0.3  # the score from which a text belongs to the class


def best_threshold(odds: np.ndarray, label: np.ndarray, count: np.ndarray | None = None) -> float:
    """The log-odds that separates the classes with the best F1.

    Of equally good cuts, the one in the middle of the widest gap. ``count`` tells
    how many texts each entry stands for, one if it isn't given.
    """
    order = np.argsort(-odds, kind="stable")
    count = np.ones(len(odds), int) if count is None else count[order]
    odds, label = odds[order], label[order] * count
    f1 = 2 * np.cumsum(label) / (np.cumsum(count) + label.sum())
    below = np.append(odds[1:], odds[-1] - 2)
    apart = odds > below
    good = np.flatnonzero(apart & (f1 >= f1[apart].max() - 1e-12))
    at = good[np.argmax((odds - below)[good])]
    return float((odds[at] + below[at]) / 2)


def scores(odds: np.ndarray, threshold: float | np.ndarray) -> np.ndarray:
    """Scores that reach ``CUT`` where the log-odds reach ``threshold``."""
    return 1 / (1 + np.exp(-np.clip(odds - threshold + np.log(CUT / (1 - CUT)), -30, 30)))
