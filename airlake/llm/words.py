"""Words and word-window hashes of whole texts, for use inside tasks."""

from __future__ import annotations

import numpy as np
import numpy.typing as npt
import pandas as pd

Hashes = npt.NDArray[np.uint64]
_FACTOR = 0x9E3779B97F4A7C15


def mix(x: Hashes) -> Hashes:
    """Spread 64-bit values evenly (an invertible finalizer), so their order is as good as random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(words: list[bytes], key: str = "0123456789123456") -> Hashes:
    """A keyed 64-bit hash of each word; another ``key`` gives independent hashes."""
    column = np.empty(len(words), dtype=object)
    column[:] = words
    return pd.util.hash_array(column, hash_key=key, categorize=False)


def window_hashes(words: Hashes, n: int) -> Hashes:
    """Hashes of all windows of ``n`` consecutive words, joined from windows of doubling length."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, done, power, size, factor = np.zeros(count, np.uint64), 0, words, 1, _FACTOR
    while True:
        if n & size:
            total = total * np.uint64(factor) + power[done : done + count]
            done += size
        if 2 * size > n:
            return mix(total)
        power = power[:-size] * np.uint64(factor) + power[size:]
        size, factor = 2 * size, factor * factor % 2**64


def shingles(text: str | None, n: int) -> Hashes:
    """The distinct ``n``-word shingles of a text, ascending; a shorter text is one shingle.

    Words are what ASCII white space parts, with A-Z in lower case.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(n, len(words))) + np.uint64(min(n, len(words))))
