"""A bidirectional LSTM in numpy that labels every block of a sequence in the light of all others."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class _Steps:
    """Where the sequences' entries stand, step by step, when they lie end to end; longer sequences come first."""

    def __init__(self, lengths: np.ndarray):
        begin = np.cumsum(lengths) - lengths
        order = np.argsort(-lengths, kind="stable")
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
        self.forward = [begin[order[:n]] + step for step, n in enumerate(active)]
        self.backward = [(begin + lengths)[order[:n]] - 1 - step for step, n in enumerate(active)]


def _read(inputs: np.ndarray, recurrent: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hidden states, cell states and gates of one direction; ``inputs`` are already weighed."""
    size = recurrent.shape[0]
    hidden, cells, gates = (np.zeros((len(inputs), n), np.float32) for n in (size, size, 4 * size))
    h = c = np.zeros((len(steps[0]) if steps else 0, size), np.float32)
    for at in steps:
        n = len(at)
        z = inputs[at] + h[:n] @ recurrent
        z[:, : 3 * size] = _sigmoid(z[:, : 3 * size])
        z[:, 3 * size :] = np.tanh(z[:, 3 * size :])
        keep, write, show, new = np.split(z, 4, 1)
        c = keep * c[:n] + write * new
        h = show * np.tanh(c)
        hidden[at], cells[at], gates[at] = h, c, z
    return hidden, cells, gates


def _learn(error: np.ndarray, hidden: np.ndarray, cells: np.ndarray, gates: np.ndarray, recurrent: np.ndarray, steps: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the weighed inputs and of the recurrent weights, from those of the hidden states."""
    size = recurrent.shape[0]
    inputs, weights = np.zeros_like(gates), np.zeros_like(recurrent)
    later_h = later_c = np.zeros((0, size), np.float32)
    for step in range(len(steps) - 1, -1, -1):
        at, before = steps[step], steps[step - 1][: len(steps[step])] if step else None
        dh, dc = error[at], np.zeros((len(at), size), np.float32)
        dh[: len(later_h)] += later_h
        dc[: len(later_c)] += later_c
        keep, write, show, new = np.split(gates[at], 4, 1)
        shown = np.tanh(cells[at])
        dc += dh * show * (1 - shown**2)
        old = cells[before] if step else np.zeros_like(dc)
        dz = np.concatenate((dc * old * keep * (1 - keep), dc * new * write * (1 - write), dh * shown * show * (1 - show), dc * write * (1 - new**2)), 1)
        inputs[at] = dz
        if step:
            weights += hidden[before].T @ dz
        later_h, later_c = dz @ recurrent.T, dc * keep
    return inputs, weights


@dataclass
class BlockLabeller:
    """Weights: for each direction the inputs', the recurrent and the constant ones; then those of the answer."""

    weights: list[np.ndarray]

    def probabilities(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Each entry's probability, for sequences that lie end to end in ``features``."""
        return _sigmoid(self._run(features, _Steps(lengths))[0])

    def _run(self, features: np.ndarray, steps: _Steps) -> tuple[np.ndarray, list]:
        read = []
        for k, order in ((0, steps.forward), (3, steps.backward)):
            read.append(_read(features @ self.weights[k] + self.weights[k + 2], self.weights[k + 1], order))
        seen = np.concatenate((read[0][0], read[1][0], features), 1)
        return seen @ self.weights[6] + self.weights[7], read


def fit_labeller(features: np.ndarray, truth: np.ndarray, lengths: np.ndarray, hidden: int = 16, rounds: int = 60, seed: int = 1) -> BlockLabeller:
    """Fit to sequences with known labels (0 or 1) by Adam on all of them at a time."""
    random = np.random.Generator(np.random.PCG64(seed))
    width = features.shape[1]
    shapes = [(width, 4 * hidden), (hidden, 4 * hidden), (4 * hidden,)] * 2 + [(2 * hidden + width,), (1,)]
    weights = [(random.normal(0, 0.3 / np.sqrt(shape[0]) if len(shape) > 1 else 0.01, shape)).astype(np.float32) for shape in shapes]
    model, steps = BlockLabeller(weights), _Steps(lengths)
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for number in range(1, rounds + 1 if len(features) else 0):
        score, read = model._run(features, steps)
        error = ((_sigmoid(score) - truth) / len(truth)).astype(np.float32)
        gradients: list[np.ndarray] = []
        for k, order in ((0, steps.forward), (1, steps.backward)):
            shown = np.outer(error, weights[6][k * hidden : (k + 1) * hidden])
            inputs, recurrent = _learn(shown, *read[k], weights[3 * k + 1], order)
            gradients += [features.T @ inputs, recurrent, inputs.sum(0)]
        gradients += [np.concatenate((read[0][0], read[1][0], features), 1).T @ error, error.sum(keepdims=True)]
        for w, g, m, s in zip(weights, gradients, mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g**2 - s)
            w -= 0.03 * (m / (1 - 0.9**number)) / (np.sqrt(s / (1 - 0.99**number)) + 1e-8)
    return model
