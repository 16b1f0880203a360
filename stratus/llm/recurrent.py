"""A gated recurrent layer in numpy: reading sequences side by side, and backpropagation through time."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def read(inputs: np.ndarray, update: np.ndarray, candidate: np.ndarray, steps: np.ndarray,
         state: np.ndarray | None = None, kept: list | None = None) -> np.ndarray:
    """States after each step. steps has a row of symbols per step; state is where the sequences stood before.

    inputs has, per symbol, what it adds to the update gate, the reset gate and the candidate; update and
    candidate are the weights of the state before. kept gets what learning needs.
    """
    units = candidate.shape[0]
    state = np.zeros((steps.shape[1], units), np.float32) if state is None else state
    states = np.empty((*steps.shape, units), np.float32)
    for t, row in enumerate(steps):
        x = np.take(inputs, row, axis=0)
        gates = state @ update
        gates += x[:, :2 * units]
        keep, reset = _sigmoid(gates)[:, :units], gates[:, units:]
        new = (reset * state) @ candidate
        new += x[:, 2 * units:]
        np.tanh(new, out=new)
        if kept is not None:
            kept.append((state, keep, reset, new))
        state = np.add(new, keep * (state - new), out=states[t])
    return states


def learn(update: np.ndarray, candidate: np.ndarray, steps: np.ndarray, kept: list, slopes: np.ndarray,
          grads: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
    """Add to grads (as inputs, update, candidate) what the loss changes by; slopes is that by each step's state."""
    carried = np.zeros_like(slopes[0])
    added = np.empty((*steps.shape, 3 * candidate.shape[0]), np.float32)
    units = candidate.shape[0]
    for t in range(len(steps) - 1, -1, -1):
        state, keep, reset, new = kept[t]
        carried = carried + slopes[t]
        by_new = carried * (1 - keep) * (1 - new ** 2)
        by_mixed = by_new @ candidate.T
        gates = np.concatenate([carried * (state - new) * keep * (1 - keep), by_mixed * state * reset * (1 - reset)], axis=1)
        added[t, :, :2 * units], added[t, :, 2 * units:] = gates, by_new
        grads[1][...] += state.T @ gates
        grads[2][...] += (reset * state).T @ by_new
        carried = carried * keep + by_mixed * reset + gates @ update.T
    flat = steps.ravel()
    order = np.argsort(flat.astype(np.min_scalar_type(len(grads[0]))), kind="stable")
    starts = np.flatnonzero(np.r_[True, np.diff(flat[order]) != 0])
    grads[0][flat[order[starts]]] += np.add.reduceat(added.reshape(-1, 3 * units)[order], starts, axis=0)


class Adam:
    """Adaptive moment updates of several arrays in place, with a rate that falls to zero over the second half."""

    def __init__(self, parts: list[np.ndarray], rate: float, updates: int):
        self.parts, self.rate, self.updates, self.turn = parts, rate, updates, 0
        self.moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parts]

    def step(self, grads: list[np.ndarray]) -> None:
        self.turn += 1
        rate = self.rate * min(1, 2 * (1 - self.turn / (self.updates + 1)))
        for part, grad, (mean, spread) in zip(self.parts, grads, self.moments, strict=True):
            mean += 0.1 * (grad - mean)
            spread += 0.01 * (grad ** 2 - spread)
            part -= rate * (mean / (1 - 0.9 ** self.turn)) / (np.sqrt(spread / (1 - 0.99 ** self.turn)) + 1e-7)
