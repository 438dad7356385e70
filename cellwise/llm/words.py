"""Hashes of words and word sequences, computed on whole byte arrays.

A text is split into words on the bytes of its UTF-8 form, and each word gets
a 64-bit hash without creating a Python object for it.  Hashes of word
sequences come from running sums, so any length costs the same.  The values
depend on the content alone: every process and every run gives the same ones.
"""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xD1342543DE82EF95 | 1
_BLOCK = 1 << 20

WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
#: Everything in ASCII but digits and letters.
NOT_ALPHANUMERIC = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each 64-bit value over all its bits (a bijection)."""
    x = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, as far as needed."""

    def __init__(self, base: int):
        self._bases = (base, pow(base, -1, 1 << 64))
        self._tables = tuple(np.ones(1, np.uint64) for _ in self._bases)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self._tables[0]) < n:
            size = 1 << (n - 1).bit_length()
            self._tables = tuple(
                np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b, np.uint64)])) for b in self._bases)
        return self._tables[0][:n], self._tables[1][:n]


_byte_powers, _word_powers = _Powers(_BASE), _Powers(_STEP)


class WordHasher:
    """Word hashes of a text: words are runs of bytes outside ``separators``.

    With ``fold_case`` the letters A-Z count as a-z.
    """

    def __init__(self, separators: bytes, fold_case: bool = False):
        self._is_word = np.ones(257, np.uint8)
        self._is_word[list(separators)] = 0
        self._codes = mixed(np.arange(1, 257, dtype=np.uint64))
        if fold_case:
            self._codes[0x41:0x5B] = self._codes[0x61:0x7B]

    def __call__(self, text: bytes) -> np.ndarray:
        data = np.frombuffer(text, np.uint8)
        if len(data) <= _BLOCK:
            return self._hash(data)
        gaps = np.flatnonzero(self._is_word[data] == 0)
        parts, start = [], 0
        while start < len(data):
            k = np.searchsorted(gaps, start + _BLOCK)
            end = int(gaps[k]) + 1 if k < len(gaps) else len(data)
            parts.append(self._hash(data[start:end]))
            start = end
        return np.concatenate(parts)

    def _hash(self, data: np.ndarray) -> np.ndarray:
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = self._is_word[data]
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2], edges[1::2]
        powers, inverse = _byte_powers(len(data) + 1)
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._codes[data] * powers[:-1], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * inverse[starts])


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, by start; empty if there are fewer words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, inverse = _word_powers(len(words) + 1)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers[:-1], out=sums[1:])
    return mixed((sums[length:] - sums[:n]) * inverse[:n])


def sequence_hashes_at(words: np.ndarray, length: int, starts: np.ndarray) -> np.ndarray:
    """The values of :func:`sequence_hashes` at ``starts`` alone, without hashing the rest."""
    powers, _ = _word_powers(length)
    sums = np.zeros(len(starts), np.uint64)
    for k in range(length):
        sums += words[starts + k] * powers[k]
    return mixed(sums)


class HashSet:
    """A set of hashes that tells which values of a long array belong to it."""

    def __init__(self, values: np.ndarray):
        self.values = np.unique(values)
        self._low = np.zeros(1 << 20, np.bool_)
        self._low[(self.values & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def positions(self, hashes: np.ndarray) -> np.ndarray:
        """Indexes of ``hashes`` whose value is in the set, rising."""
        if not len(self.values):
            return np.zeros(0, np.int64)
        maybe = np.flatnonzero(self._low[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        found = np.minimum(np.searchsorted(self.values, hashes[maybe]), len(self.values) - 1)
        return maybe[self.values[found] == hashes[maybe]]
