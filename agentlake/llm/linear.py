"""Hashed bag-of-features logistic models: features per word, fitting on a bounded sample, scoring in blocks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from agentlake.llm.words import BYTE_CODES, Words, mix, span_hashes

BUCKETS = 1 << 16

#: Bytes by kind, so that a word's shape is the order of kinds in it: capital, small, digit, then each mark by itself.
SHAPES = np.arange(256, dtype=np.uint8)
SHAPES[ord("A"):ord("Z") + 1] = ord("A")
SHAPES[ord("a"):ord("z") + 1] = ord("a")
SHAPES[ord("0"):ord("9") + 1] = ord("0")
SHAPES[128:] = ord("a")


def word_features(block: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) rows: for each word its spelling, its shape, and whether it repeats the word before."""
    owner = np.repeat(np.arange(len(block.counts)), block.counts)
    shape = SHAPES[block.data]
    turn = np.ones(len(shape), bool)
    turn[1:] = shape[1:] != shape[:-1]
    turn[block.starts] = True
    at = np.flatnonzero(turn)
    shapes = span_hashes(BYTE_CODES[shape[at]], np.searchsorted(at, block.starts), np.searchsorted(at, block.ends))
    again = np.zeros(len(owner), bool)
    again[1:] = (block.hashes[1:] == block.hashes[:-1]) & (owner[1:] == owner[:-1])
    keys = np.concatenate([block.hashes, mix(shapes, seed=2), mix(again.astype(np.uint64), seed=3)])
    return np.tile(owner, 3), (keys % np.uint64(BUCKETS)).astype(np.int32)


@dataclass
class LinearModel:
    """Probability of label 1 from the mean weight of a text's features."""

    weights: np.ndarray
    bias: float

    def score(self, text: np.ndarray, bucket: np.ndarray, n: int) -> np.ndarray:
        size = np.maximum(np.bincount(text, minlength=n), 1)
        return 1 / (1 + np.exp(-(np.bincount(text, self.weights[bucket], n) / size + self.bias)))


def fit(text: np.ndarray, bucket: np.ndarray, target: np.ndarray, steps: int = 80, rate: float = 2.0,
        decay: float = 1e-6) -> LinearModel:
    """Logistic regression on soft targets by full-batch gradient steps scaled per feature; without rows, all scores are 0.5."""
    n = len(target)
    share = 1 / np.maximum(np.bincount(text, minlength=n), 1)
    model = LinearModel(np.zeros(BUCKETS), 0.0)
    squares, bias_squares = np.full(BUCKETS, 1e-8), 1e-8
    for _ in range(steps if n else 0):
        error = model.score(text, bucket, n) - target
        slope = np.bincount(bucket, (error * share)[text], BUCKETS) / n + decay * model.weights
        squares += slope ** 2
        bias_squares += error.mean() ** 2
        model.weights -= rate * slope / np.sqrt(squares)
        model.bias -= 0.1 * rate * error.mean() / np.sqrt(bias_squares)
    return model
