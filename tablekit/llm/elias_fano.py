"""Ascending integers in little more room than their distances need.

The low bits of every number are packed side by side; the high bits are
written as a row of ones, with a zero for each step upwards. Numbers are read
and searched in this form, with the help of a small index: how many ones and
zeros come before every 64th place.
"""

from __future__ import annotations

import numpy as np

_CHUNK = 1 << 16


def encode(values: np.ndarray) -> bytes:
    """Encode ascending ``uint64`` numbers, repeats included, up to about a billion."""
    n = len(values)
    top = int(values[-1]) if n else 0
    width = min(max(top.bit_length() - max(n, 1).bit_length(), 0), 56)
    size = -(-(n + (top >> width) + 1) // 64) * 64
    upper = np.zeros(size, np.uint8)
    upper[(values >> np.uint64(width)).astype(np.int64) + np.arange(n)] = 1
    lower = [np.packbits(values[i:i + _CHUNK, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1) != 0,
                         bitorder="little") for i in range(0, n, _CHUNK)]
    head = np.array([n, width, size], np.int64)
    return b"".join([head.tobytes(), np.packbits(upper, bitorder="little").tobytes(), *lower, bytes(8)])


def _place_of_one(words: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Where each 64-bit word has its one number ``rank``, counted from 0."""
    place = np.zeros(len(words), np.int64)
    for half in (32, 16, 8, 4, 2, 1):
        ones = np.bitwise_count(words & np.uint64((1 << half) - 1)).astype(np.int64)
        above = rank >= ones
        rank = rank - ones * above
        words = words >> (half * above).astype(np.uint64)
        place += half * above
    return place


class Ascending:
    """Numbers written by ``encode``, read in place from ``data`` (bytes, or a mapped file)."""

    def __init__(self, data: np.ndarray):
        self.n, self.width, size = np.frombuffer(data, np.int64, 3).tolist()
        self._upper = np.frombuffer(data, np.uint64, size // 64, 24)
        self._ones = np.zeros(size // 64 + 1, np.uint32)
        np.cumsum(np.bitwise_count(self._upper), out=self._ones[1:])
        self._zeros = np.arange(0, size + 64, 64, np.uint32) - self._ones
        # an 8-byte window at every byte holds any packed number
        low = np.frombuffer(data, np.uint8, offset=24 + size // 8)
        self._lower = np.ndarray((max(len(low) - 7, 0),), np.uint64, low, strides=(1,))

    def _low(self, i: np.ndarray) -> np.ndarray:
        bit = i * self.width
        return self._lower[bit >> 3] >> (bit & 7).astype(np.uint64) & np.uint64((1 << self.width) - 1)

    def __getitem__(self, i: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self._ones, i.astype(np.uint32), "right") - 1
        high = word * 64 + _place_of_one(self._upper[word], i - self._ones[word]) - i
        return high.astype(np.uint64) << np.uint64(self.width) | self._low(i)

    def _numbers_up_to(self, high: np.ndarray) -> np.ndarray:
        """How many numbers have these high bits or lower ones (from -1 to the highest)."""
        zero = np.maximum(high, 0)
        word = np.searchsorted(self._zeros, zero.astype(np.uint32), "right") - 1
        count = word * 64 + _place_of_one(~self._upper[word], zero - self._zeros[word]) - zero
        return np.where(high < 0, 0, count)

    def successor(self, begin: np.ndarray, end: np.ndarray, target: np.ndarray) -> np.ndarray:
        """The first position from ``begin`` on, ``end`` at most, whose number is not below ``target``."""
        first, last = np.full(len(target), self.n), np.full(len(target), self.n)
        high, low = target >> np.uint64(self.width), target & np.uint64((1 << self.width) - 1)
        inside = np.flatnonzero(high < np.uint64(int(self._zeros[-1])))
        same = high[inside].astype(np.int64)
        first[inside], last[inside] = self._numbers_up_to(same - 1), self._numbers_up_to(same)
        open_ = np.flatnonzero(first < last)
        while len(open_):
            middle = (first[open_] + last[open_]) // 2
            below = self._low(middle) < low[open_]
            first[open_[below]] = middle[below] + 1
            last[open_[~below]] = middle[~below]
            open_ = open_[first[open_] < last[open_]]
        return np.clip(first, begin, end)
