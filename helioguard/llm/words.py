"""Word arrays of single texts, shared by the quality operators."""

from __future__ import annotations

import numpy as np

# Characters of scripts that put no spaces between words (Thai, Lao, Tibetan,
# Burmese, Khmer, kana, Han), as the inside of a character class.
UNSPACED = "\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"

_FIRST, _SECOND = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def in_repeated_windows(words: list[bytes], size: int = 3) -> np.ndarray:
    """For each word, whether it lies in a window of ``size`` words that
    occurs at least twice in the list; the first occurrence counts too."""
    n = len(words)
    covered = np.zeros(n, bool)
    if n <= size:
        return covered
    codes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    keys = codes[: n - size + 1].copy()
    for i in range(1, size):
        keys = (keys ^ (keys >> np.uint64(29))) * _FIRST + codes[i : n - size + 1 + i] * _SECOND
    order = np.argsort(keys)
    equal = keys[order][1:] == keys[order][:-1]
    starts = np.union1d(order[1:][equal], order[:-1][equal])
    for i in range(size):
        covered[starts + i] = True
    return covered
