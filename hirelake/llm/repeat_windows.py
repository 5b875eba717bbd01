"""Content-keyed windows: where two texts can share a run of bytes, both get the same key there.

Each window of ``length`` bytes is keyed by its anchor, the least-hashed 16 bytes inside it, and by
the bytes around the anchor that all windows at about the same distance from it hold. Equal windows
have equal keys wherever they stand, and following windows mostly share one, so a text gives about
one row per hundred bytes.
"""

from __future__ import annotations

import numpy as np

ANCHOR_BYTES = 16
#: Windows of one key start within so many bytes.
BAND = 128
#: An odd base, its inverse modulo 2**64, and a value for each byte.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Hasher:
    """Hashes of any slice of a buffer in constant time, by prefix sums."""

    _up = _down = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        if len(data) >= len(Hasher._up):
            Hasher._up, Hasher._down = _powers(_BASE, len(data) + 1), _powers(_INVERSE, len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * Hasher._up[:len(data)], out=self.sums[1:])

    def slices(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * Hasher._down[start]

    def grams(self, size: int) -> np.ndarray:
        return (self.sums[size:] - self.sums[:-size]) * Hasher._down[:len(self.sums) - size]


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, by running minima of blocks from both sides."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n - width + 1], left[width - 1:n])


def keyed_windows(data: np.ndarray, ends: np.ndarray, length: int):
    """Runs of windows with one key in ``data``, texts joined and ending at ``ends``.

    Returns arrays: the run's first window and its last, its key, and the hash of all its bytes.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),) * 2
    hasher = Hasher(data)
    grams = (hasher.grams(ANCHOR_BYTES) & np.uint64(0xFFFFFFFF00000000)) | np.arange(
        len(data) - ANCHOR_BYTES + 1, dtype=np.uint64)
    anchors = (sliding_minimum(grams, length - ANCHOR_BYTES + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    band = (anchors - np.arange(len(anchors))) // BAND
    starts_run = np.ones(len(anchors), bool)
    starts_run[1:] = (anchors[1:] != anchors[:-1]) | (band[1:] != band[:-1])
    starts_run[ends[ends < len(anchors)]] = True
    # No window may reach over the end of its text.
    sizes = np.diff(ends, prepend=0)
    begins = ends - sizes
    short = np.minimum(sizes, length - 1)
    over = np.zeros(len(data) + 1, np.int32)
    np.add.at(over, ends - short, 1)
    np.add.at(over, ends, -1)
    inside = np.cumsum(over[:len(anchors)]) == 0
    cut = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts_run[cut] = True
    first = np.flatnonzero(starts_run)
    last = np.append(first[1:], len(anchors)) - 1
    good = inside[first]
    first, last = first[good], last[good]
    core = anchors[first] - band[first] * BAND
    key = hasher.slices(core, core + length - BAND + 1)
    whole = hasher.slices(first, last + length) + (last - first).astype(np.uint64)
    return first, last, key, whole
