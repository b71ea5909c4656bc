"""Hashes of word runs, as numpy arrays."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

_ODD = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) % 2**64 for i in range(64)], np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the output (a 64-bit finalizer)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def runs(codes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` neighbouring codes, by its start."""
    n = max(0, len(codes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out += mixed(codes[i : i + n]) * _ODD[i]
    return mixed(out)


def shingles(text: str | None, length: int = 5) -> np.ndarray:
    """The sorted set of hashed runs of lower-case words between white space.

    A text with fewer words counts as one run of all its words; without any
    word, the set is empty.
    """
    words = (text or "").lower().encode().split()
    codes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return np.unique(runs(codes, min(length, len(words)) or 1))
