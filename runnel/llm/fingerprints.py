"""Polynomial fingerprints of any stretch of a sequence, modulo 2 to the 64."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_LETTERS = mix(np.arange(1, 257, dtype=np.uint64))


class Fingerprints:
    """Holds one sequence at a time; the tables of powers grow to the longest one seen."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def _reach(self, n: int) -> None:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            steps = np.full((2, size), [[_BASE], [_INVERSE]], np.uint64)
            steps[:, 0] = 1
            self.up, self.down = np.cumprod(steps, axis=1)

    def load(self, values: np.ndarray) -> None:
        """Takes 64-bit values, or bytes."""
        self._reach(len(values) + 1)
        terms = _LETTERS[values] if values.dtype == np.uint8 else values
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(terms * self.up[:len(values)], out=self.sums[1:])

    def of(self, start, end) -> np.ndarray:
        """Of the stretches from `start` to `end` (exclusive), given as arrays or slices of positions."""
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def without(self, start: np.ndarray, end: np.ndarray, gone: np.ndarray) -> np.ndarray:
        """Of the stretches from `start` to `end` as if the value at `gone` were not there."""
        rest = (self.sums[end] - self.sums[gone + 1]) * np.uint64(_INVERSE)
        return mix((self.sums[gone] - self.sums[start] + rest) * self.down[start])
