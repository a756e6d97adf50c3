"""A linear-chain conditional random field with two labels over many short sequences.

With two labels a message is one number, the log-odds of label 1. The only edge weight is
``stay``, the reward for keeping the neighbour's label. All sequences of a call advance
together, longest first, so the Python loop is as long as the longest sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chain:
    """Weights of the features (the last is the bias) and of keeping the label."""

    weights: np.ndarray
    stay: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights[:-1] + self.weights[-1]


def _message(odds: np.ndarray, stay: float) -> np.ndarray:
    return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)


def marginals(scores: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of label 1 at each place, and the chance that it keeps the label before it.

    ``first`` holds the first place of each sequence and the end of the last. The chance is 1
    at the first place of a sequence.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    start, lengths = first[:-1][order], lengths[order]
    forward, backward = scores.astype(float), np.zeros(len(scores))
    alive = np.searchsorted(-lengths, -np.arange(1, lengths[0] + 1 if len(lengths) else 1), "right")
    for t in range(1, len(alive)):
        at = start[:alive[t]] + t
        forward[at] += _message(forward[at - 1], stay)
    for t in range(len(alive) - 1, 0, -1):
        at = start[:alive[t]] + t
        backward[at - 1] = _message(scores[at] + backward[at], stay)
    kept = np.ones(len(scores))
    inner = np.ones(len(scores), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    at = np.flatnonzero(inner)
    before, here = forward[at - 1], scores[at] + backward[at]
    kept[at] = 1 / (1 + np.exp(np.logaddexp(before, here) - np.logaddexp(before + here, 0) - stay))
    return forward + backward, kept


def viterbi(scores: np.ndarray, stay: float) -> np.ndarray:
    """The likeliest labels of one sequence."""
    labels = np.zeros(len(scores), bool)
    best, back = [0.0, 0.0], []
    for i, score in enumerate(scores.tolist()):
        change = 0.0 if i else stay
        from_one = [best[1] + change > best[0] + stay, best[1] + stay > best[0] + change]
        best = [max(best[0] + stay, best[1] + change), max(best[0] + change, best[1] + stay) + score]
        back.append(from_one)
    label = best[1] > best[0]
    for i in range(len(scores) - 1, -1, -1):
        labels[i] = label
        label = back[i][label]
    return labels


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray, weights: np.ndarray,
        steps: int = 300, rate: float = 0.05, decay: float = 1e-3) -> Chain:
    """Maximum-likelihood weights for labelled sequences, by Adam; ``weights`` weigh places."""
    inputs = np.column_stack([features, np.ones(len(features))])
    total = max(weights.sum(), 1e-9)
    same = np.ones(len(labels))
    same[1:] = labels[1:] == labels[:-1]
    inner = np.ones(len(labels), bool)
    inner[first[:-1][np.diff(first) > 0]] = False
    value = np.zeros(inputs.shape[1] + 1)
    mean, spread = np.zeros_like(value), np.zeros_like(value)
    for step in range(1, steps + 1):
        odds, kept = marginals(inputs @ value[:-1], first, value[-1])
        error = weights * (labels - 1 / (1 + np.exp(-np.clip(odds, -50, 50))))
        slope = np.append(error @ inputs, (weights * (same - kept))[inner].sum()) / total - decay * value
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        value += rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return Chain(value[:-1], float(value[-1]))
