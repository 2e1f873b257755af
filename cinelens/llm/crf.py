"""A linear-chain conditional random field in numpy, trained and decoded in padded batches."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


def pad(sequences: list[np.ndarray], fill: int) -> tuple[np.ndarray, np.ndarray]:
    """Stack integer arrays of different lengths; returns the stack and the lengths."""
    lengths = np.array([len(s) for s in sequences])
    out = np.full((len(sequences), lengths.max(initial=1), *sequences[0].shape[1:]), fill)
    for row, s in zip(out, sequences):
        row[: len(s)] = s
    return out, lengths


@dataclass
class ChainCRF:
    """Weights of (feature, label) and of (label, next label).

    A token is a row of feature numbers; number 0 stands for no feature.
    """

    emit: np.ndarray
    move: np.ndarray

    def decode(self, sequences: list[np.ndarray]) -> list[np.ndarray]:
        """The best label sequence of each token sequence, by Viterbi."""
        x, lengths = pad(sequences, 0)
        scores = self.emit[x].sum(2)
        best, back = scores[:, 0], []
        for t in range(1, x.shape[1]):
            through = best[:, :, None] + self.move
            back.append(through.argmax(1))
            live = (t < lengths)[:, None]
            best = np.where(live, through.max(1) + scores[:, t], best)
        labels = np.zeros(x.shape[:2], int)
        state, rows = best.argmax(1), np.arange(len(x))
        for t in range(x.shape[1] - 1, -1, -1):
            labels[:, t] = state
            if t:
                state = np.where(t < lengths, back[t - 1][rows, state], state)
        return [row[:n] for row, n in zip(labels, lengths)]


def train(sequences: list[np.ndarray], labels: list[np.ndarray], n_features: int, n_labels: int,
          steps: int = 250, rate: float = 0.1, penalty: float = 0.02) -> ChainCRF:
    """Maximise the penalised likelihood of the labels, by Adam over forward-backward gradients."""
    x, lengths = pad(sequences, 0)
    y, _ = pad(labels, 0)
    n, size = x.shape[:2]
    here = np.arange(size) < lengths[:, None]
    both = here[:, 1:]
    seen_emit, seen_move = np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels))
    np.add.at(seen_emit, (x[here], y[here][:, None]), 1)
    np.add.at(seen_move, (y[:, :-1][both], y[:, 1:][both]), 1)
    params = np.zeros((n_features + n_labels, n_labels))
    m, v = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        emit, move = params[:n_features], params[n_features:]
        scores = emit[x].sum(2)
        forward, backward = np.zeros((n, size, n_labels)), np.zeros((n, size, n_labels))
        forward[:, 0] = scores[:, 0]
        for t in range(1, size):
            forward[:, t] = _logsumexp(forward[:, t - 1][:, :, None] + move, 1) + scores[:, t]
        for t in range(size - 2, -1, -1):
            onward = _logsumexp(move + (scores[:, t + 1] + backward[:, t + 1])[:, None], 2)
            backward[:, t] = np.where(both[:, t][:, None], onward, 0)
        total = _logsumexp(forward[np.arange(n), lengths - 1], 1)
        single = np.exp(forward + backward - total[:, None, None])
        pair = np.exp(forward[:, :-1, :, None] + move + (scores + backward)[:, 1:, None] - total[:, None, None, None])
        gradient = np.zeros_like(params)
        np.add.at(gradient[:n_features], x[here], single[here][:, None])
        gradient[n_features:] = pair[both].sum(0)
        gradient -= np.concatenate([seen_emit, seen_move])
        gradient = gradient / n + penalty * params / 10
        gradient[0] = 0
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient**2
        params = params - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return ChainCRF(params[:n_features], params[n_features:])
