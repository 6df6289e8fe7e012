"""Linear-chain conditional random fields over many short sequences at once.

Sequences lie one after another in one feature matrix. They are ordered by length, so that
step t of the recursions runs over all sequences that are longer than t in one array
operation. Longer sequences are cut into blocks that hand each other messages, so a single one of
a million rows takes a few thousand such steps. The only state is two small arrays, which travel
with a task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Rows of a sequence that the recursions walk through one by one.
BLOCK = 1000


def _log_sum(scores: np.ndarray, axis: int) -> np.ndarray:
    top = scores.max(axis=axis, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis=axis)) + np.squeeze(top, axis)


def _steps(lengths: np.ndarray) -> list[np.ndarray]:
    """For each step, the rows that the sequences long enough for it have there, longest first."""
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    active = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    return [starts[:n] + t for t, n in enumerate(active)]


def blocks(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of at most `BLOCK` rows for each sequence, and the length of every block."""
    counts = -(-lengths // BLOCK)
    sizes = np.full(counts.sum(), BLOCK)
    some = counts > 0
    sizes[np.cumsum(counts)[some] - 1] = (lengths - (counts - 1) * BLOCK)[some]
    return counts, sizes


@dataclass(frozen=True)
class LinearChainCRF:
    """weights: features x labels. transitions: scores from a label to the next row's label."""

    weights: np.ndarray
    transitions: np.ndarray

    def _recursions(self, emissions: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        forward, backward = emissions.copy(), np.zeros_like(emissions)
        for before, rows in zip(steps, steps[1:], strict=False):
            forward[rows] += _log_sum(forward[before[: len(rows)], :, None] + self.transitions, 1)
        for before, rows in zip(steps[-2::-1], steps[:0:-1], strict=False):
            ahead = (emissions[rows] + backward[rows])[:, None, :] + self.transitions
            backward[before[: len(rows)]] = _log_sum(ahead, 2)
        return forward, backward

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The probability of each label on each row, given its whole sequence (forward-backward)."""
        return self.marginals_of(features @ self.weights, lengths)

    def marginals_of(self, emissions: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """As `marginals`, from the rows' features times `weights`."""
        lengths = np.asarray(lengths)
        if lengths.max(initial=0) > BLOCK:
            emissions, lengths = self._with_messages(emissions, lengths)
        forward, backward = self._recursions(emissions, _steps(lengths))
        both = forward + backward
        return np.exp(both - _log_sum(both, 1)[:, None])

    def _with_messages(self, emissions: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Emissions and lengths of blocks that, each taken alone, have the marginals of the whole.

        What the rows before a block say of its first label is added to its first row, and what
        the rows after it say of its last label to its last.
        """
        counts, sizes = blocks(lengths)
        steps = _steps(sizes)
        # Of each block, all paths from a label on its first row to a label on its last.
        through = np.where(np.eye(emissions.shape[1], dtype=bool), emissions[steps[0]][:, None, :], -np.inf)
        for rows in steps[1:]:
            through[: len(rows)] = _log_sum(through[: len(rows), :, :, None] + self.transitions, 2) + emissions[rows][:, None, :]
        through = through[np.argsort(steps[0])]
        before, after = np.zeros((2, len(sizes), emissions.shape[1]))
        chain = _steps(counts)
        for left, right in zip(chain, chain[1:], strict=False):
            left = left[: len(right)]
            leaving = _log_sum(before[left][:, :, None] + through[left], 1)
            before[right] = _log_sum(leaving[:, :, None] + self.transitions, 1)
        for left, right in zip(chain[-2::-1], chain[:0:-1], strict=False):
            ahead = _log_sum(through[right] + after[right][:, None, :], 2)
            after[left[: len(right)]] = _log_sum(ahead[:, None, :] + self.transitions, 2)
        emissions = emissions.copy()
        ends = np.cumsum(sizes)
        emissions[ends - sizes] += before
        emissions[ends - 1] += after
        return emissions, sizes

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The labels of the likeliest path through each sequence (Viterbi)."""
        best, steps = features @ self.weights, _steps(np.asarray(lengths))
        came_from = np.zeros(best.shape, np.int8)
        for before, rows in zip(steps, steps[1:], strict=False):
            paths = best[before[: len(rows)], :, None] + self.transitions
            came_from[rows] = paths.argmax(1)
            best[rows] += paths.max(1)
        labels = best.argmax(1)
        for before, rows in zip(steps[-2::-1], steps[:0:-1], strict=False):
            labels[before[: len(rows)]] = came_from[rows, labels[rows]]
        return labels

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, n_labels: int = 2, rounds: int = 150, rate: float = 0.1, l2: float = 1e-4
    ) -> LinearChainCRF:
        """Maximise the likelihood of the labelled sequences by gradient steps with momentum (Adam)."""
        steps = _steps(np.asarray(lengths))
        truth = np.eye(n_labels)[labels]
        pairs = [(before[: len(rows)], rows) for before, rows in zip(steps, steps[1:], strict=False)]
        before = np.concatenate([p[0] for p in pairs] or [np.zeros(0, int)])
        after = np.concatenate([p[1] for p in pairs] or [np.zeros(0, int)])
        seen = truth[before].T @ truth[after]
        split = features.shape[1] * n_labels
        point = np.zeros(split + n_labels**2)
        mean, spread = np.zeros_like(point), np.zeros_like(point)
        for k in range(1, rounds + 1):
            model = cls(point[:split].reshape(-1, n_labels), point[split:].reshape(n_labels, n_labels))
            emissions = features @ model.weights
            forward, backward = model._recursions(emissions, steps)
            both = forward + backward
            total = _log_sum(both, 1)
            joint = forward[before][:, :, None] + model.transitions + (emissions + backward)[after][:, None, :]
            expected = np.exp(joint - total[before][:, None, None]).sum(0)
            slope = np.concatenate([(features.T @ (np.exp(both - total[:, None]) - truth)).ravel(), (expected - seen).ravel()])
            slope = slope / max(len(labels), 1) + l2 * point
            mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
            point = point - rate * (mean / (1 - 0.9**k)) / (np.sqrt(spread / (1 - 0.99**k)) + 1e-8)
        return cls(point[:split].reshape(-1, n_labels), point[split:].reshape(n_labels, n_labels))
