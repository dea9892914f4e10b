"""A linear-chain conditional random field for short runs of tokens, in numpy.

Runs of equal length are handled together, so that every step of the forward,
backward and Viterbi recursions is one array operation over all of them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

FORBIDDEN = -1e4


def by_length(runs: Sequence[Sequence]) -> list[np.ndarray]:
    """The numbers of the non-empty runs, one array for each length."""
    groups = defaultdict(list)
    for i, run in enumerate(runs):
        if len(run):
            groups[len(run)].append(i)
    return [np.array(numbers) for numbers in groups.values()]


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)


class ConditionalRandomField:
    """Weights of (feature, tag) and (tag, next tag).

    A token is a fixed number of feature texts. Tag 0 surrounds every run.
    ``allowed[a, b]`` tells whether tag ``b`` may follow tag ``a``. ``doubt`` is
    what a token's features must outweigh for another tag than 0, so that
    tokens unlike any in training get 0.
    """

    def __init__(self, allowed: np.ndarray, doubt: float = 0.0):
        self.doubt = np.where(np.arange(len(allowed)) == 0, doubt, 0.0)
        self.fixed = np.where(allowed, 0.0, FORBIDDEN)
        self.steps = np.zeros(allowed.shape)
        self.features: dict[str, int] = {}
        self.weights = np.zeros((1, len(allowed)))  # row 0: features not seen in training

    def number(self, runs: Sequence[Sequence[Sequence[str]]]) -> np.ndarray:
        """Feature numbers of runs of equal length: (run, token, feature)."""
        return np.array([[[self.features.get(f, 0) for f in token] for token in run] for run in runs])

    def score(self, features: np.ndarray) -> np.ndarray:
        """The score of every tag for tokens given by their feature numbers."""
        return self.weights[features].sum(-2) + self.doubt

    def decode(self, runs: Sequence[Sequence[Sequence[str]]]) -> list[np.ndarray]:
        """The likeliest tags of every run (Viterbi)."""
        steps, tags = self.steps + self.fixed, [np.zeros(0, int)] * len(runs)
        for group in by_length(runs):
            scores = self.score(self.number([runs[i] for i in group]))
            best, back = scores[:, 0] + steps[0], []
            for t in range(1, scores.shape[1]):
                paths = best[:, :, None] + steps
                back.append(paths.argmax(1))
                best = paths.max(1) + scores[:, t]
            last = (best + steps[:, 0]).argmax(1)
            path = [last]
            for pointers in reversed(back):
                path.append(pointers[np.arange(len(group)), path[-1]])
            for i, found in zip(group, np.stack(path[::-1], 1)):
                tags[i] = found
        return tags

    def fit(self, runs: Sequence[Sequence[Sequence[str]]], tags: Sequence[Sequence[int]], rounds: int = 150,
            rate: float = 0.1, decay: float = 0.02) -> ConditionalRandomField:
        """Maximise the likelihood of the tags, less a penalty on large weights, by Adam."""
        for run in runs:
            for token in run:
                for feature in token:
                    self.features.setdefault(feature, len(self.features) + 1)
        self.weights = np.zeros((len(self.features) + 1, len(self.steps)))
        groups = [(self.number([runs[i] for i in g]), np.array([tags[i] for i in g])) for g in by_length(runs)]
        parameters = [self.weights, self.steps]
        mean, square = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
        for done in range(1, rounds + 1):
            slopes = [decay * p for p in parameters]
            for features, target in groups:
                self._add_slopes(features, target, *slopes)
            for p, g, m, s in zip(parameters, slopes, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= rate * (m / (1 - 0.9 ** done)) / (np.sqrt(s / (1 - 0.99 ** done)) + 1e-8)
        self.weights[0] = 0
        return self

    def _add_slopes(self, features: np.ndarray, target: np.ndarray, of_weights: np.ndarray, of_steps: np.ndarray) -> None:
        """Add what the weights of a group of runs expect, less what its tags hold."""
        steps, scores = self.steps + self.fixed, self.score(features)
        n, length, kinds = scores.shape
        forward, backward = [scores[:, 0] + steps[0]], [np.broadcast_to(steps[:, 0], (n, kinds))]
        for t in range(1, length):
            forward.append(log_sum(forward[-1][:, :, None] + steps, 1) + scores[:, t])
            backward.append(log_sum(steps + (scores[:, length - t] + backward[-1])[:, None, :], 2))
        backward.reverse()
        whole = log_sum(forward[-1] + steps[:, 0], 1)
        expected = np.exp(np.stack(forward, 1) + np.stack(backward, 1) - whole[:, None, None])
        off = expected - np.eye(kinds)[target]
        np.add.at(of_weights, features, off[:, :, None, :])
        of_steps[0] += off[:, 0].sum(0)
        of_steps[:, 0] += off[:, -1].sum(0)
        for t in range(1, length):
            pairs = forward[t - 1][:, :, None] + steps + (scores[:, t] + backward[t])[:, None, :] - whole[:, None, None]
            of_steps += np.exp(pairs).sum(0)
            np.subtract.at(of_steps, (target[:, t - 1], target[:, t]), 1)
