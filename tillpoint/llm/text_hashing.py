"""Hashes of all words and of all runs of words of a text at once, with NumPy.

A text's bytes are summed with powers of an odd base, modulo 2 ** 64. Differences of these sums, shifted back by the
inverse power, hash any substring in constant time.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_BYTES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_BLANK = np.isin(np.arange(256), [32, *range(9, 14)])
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _powers_of(base: int, n: int) -> np.ndarray:
    have = _powers[base]
    while len(have) < n:
        have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
    _powers[base] = have
    return have[:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit hashes over all their bits."""
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(29))


class SubstringHasher:
    """Hashes of substrings of ``data`` (bytes), given as arrays of starts and ends."""

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTES[data] * _powers_of(_BASE, len(data)), out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        shift = _powers_of(_INVERSE, len(self._sums))[starts]
        return mixed((self._sums[ends] - self._sums[starts]) * shift + (ends - starts).astype(np.uint64))

    def runs(self, length: int) -> np.ndarray:
        """Hashes of all substrings of ``length`` bytes, in order, without looking places up."""
        n = len(self._sums) - length
        return mixed((self._sums[length:] - self._sums[:n]) * _powers_of(_INVERSE, n) + np.uint64(length))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word: words are runs without blanks, in which the letters A to Z count as a to z."""
    data = np.frombuffer((text or "").encode().lower(), np.uint8)  # bytes.lower changes ASCII letters only
    edges = np.flatnonzero(np.diff(_IS_BLANK[data].astype(np.int8), prepend=1, append=1))
    return SubstringHasher(data)(edges[::2], edges[1::2])


def shingles(text: str | None, n: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``n`` words; of all words together if there are fewer."""
    words = word_hashes(text)
    n = min(n, len(words))
    if not n:
        return words
    h = words[: len(words) - n + 1]
    for i in range(1, n):
        h = mixed(h * _MIX + words[i : len(words) - n + 1 + i])
    return np.unique(h)
