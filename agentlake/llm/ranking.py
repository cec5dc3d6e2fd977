"""The best rows of many groups at once."""

from __future__ import annotations

import numpy as np


def best_of_groups(group: np.ndarray, score: np.ndarray, number: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group, equal scores by ascending number; groups in ascending order."""
    order = np.lexsort((number, -score, group))
    ranked = group[order]
    return order[np.arange(len(ranked)) - np.searchsorted(ranked, ranked) < k]
