"""Sliding-window hashes and minima, computed by doubling in a few passes over an array."""

import numpy as np

from newsloom.operators.kernels import expand_ranges

# Odd multipliers with well-mixed bits, one for each of two independent hashes.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)

_LOW_HALF = np.uint64(2**32 - 1)


def sliding_window_starts(
    offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and range index of each window that fits within one range of ``offsets``."""
    return expand_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def rolling_hash(values: np.ndarray, width: int, base: int = BASES[0]) -> np.ndarray:
    """Compute the Rabin-Karp hash of each window, a polynomial in ``base`` modulo 2**64."""
    if width == 1 or len(values) < width:
        return values[: max(len(values) - width + 1, 0)]
    if width % 2:
        return (
            rolling_hash(values, width - 1, base)[:-1] * np.uint64(base)
            + values[width - 1 :]
        )
    half = width // 2
    half_hashes = rolling_hash(values, half, base)
    return half_hashes[:-half] * np.uint64(pow(base, half, 2**64)) + half_hashes[half:]


def window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of each window's minimum hash, comparing the upper 32 bits.

    Ties resolve to the first position. The choice depends only on the window's contents, so
    identical windows select the same relative position.
    """
    minima = hashes & ~_LOW_HALF | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return (minima & _LOW_HALF).view(np.int64)
