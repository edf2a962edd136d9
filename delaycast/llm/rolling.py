"""Rolling hashes of many overlapping runs at once, modulo 2**64.

Prefix sums of values weighted by powers of an odd base give the hash of any run
with one subtraction and one multiplication by the inverse power.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_FACTORS = (0, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9)


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            factors = np.full((2, size), [[_BASE], [pow(_BASE, -1, 1 << 64)]], np.uint64)
            factors[:, 0] = 1
            self.up, self.down = np.multiply.accumulate(factors, axis=1)
        return self.up[:n], self.down[:n]


POWERS = _Powers()


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the values before each position, each weighted by its position's power of the base."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * POWERS.upto(len(values))[0], out=total[1:])
    return total


def mixed(hashes: np.ndarray, way: int) -> np.ndarray:
    """Hashes with their bits spread; each way gives other values."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(_FACTORS[way])
    return hashes ^ (hashes >> np.uint64(29))
