"""Words of many texts at once, as numpy arrays.

By default a word is a run of bytes other than the six ASCII blanks (space, tab, newline,
vertical tab, form feed, carriage return). :class:`Words` finds the words of a whole slice of a text
column and gives each a 64-bit hash, all without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
"""Texts are handled in slices of about this many bytes, which bounds a task's memory."""

BLANKS = np.zeros(256, bool)
BLANKS[[9, 10, 11, 12, 13, 32]] = True
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
"""Separators that also part words at punctuation."""
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_held_powers: list[tuple[np.ndarray, np.ndarray]] = []


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``size`` powers of the base and of its inverse. A worker keeps the longest that it needed."""
    def run(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)
    if not _held_powers or len(_held_powers[0][0]) < size:
        _held_powers[:] = [(run(_BASE), run(_BASE_INVERSE))]
    return _held_powers[0]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(bytes, offsets)`` of consecutive runs of texts; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64, n + 1, 8 * column.offset)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1
        end = min(max(end, at + 1), n)
        yield data[offsets[at]:offsets[end]], offsets[at:end + 1] - offsets[at]
        at = end


class Words:
    """The words of a slice of texts, in text order.

    ``start`` and ``end`` are byte positions in ``data``; ``text`` is the index of the text
    that holds the word; ``first`` has the index of each text's first word (one more entry
    than texts).
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = BLANKS):
        self.data, self.offsets = data, offsets
        inside = ~separators[data]
        before = np.zeros(len(data), bool)
        before[1:] = inside[:-1]
        edges = offsets[:-1][offsets[:-1] < len(data)]
        before[edges] = False
        self.start = np.flatnonzero(inside & ~before)
        after = np.zeros(len(data), bool)
        after[:-1] = inside[1:]
        last = offsets[1:][offsets[1:] > 0] - 1
        after[last] = False
        self.end = np.flatnonzero(inside & ~after) + 1
        self.inside = inside
        self.first = np.searchsorted(self.start, offsets)
        self.text = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.start)

    @cached_property
    def _running(self) -> np.ndarray:
        size = 1 << max(16, int(len(self.data)).bit_length())
        out = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * _powers(size)[0][:len(self.data)], out=out[1:])
        return out

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes between each start and end, wherever they lie."""
        size = 1 << max(16, int(len(self.data)).bit_length())
        inverse = _powers(size)[1]
        value = (self._running[end] - self._running[start]) * inverse[start]
        return mix(value + (end - start).astype(np.uint64))

    @cached_property
    def hash(self) -> np.ndarray:
        return self.spans(self.start, self.end)

    @cached_property
    def chars(self) -> np.ndarray:
        """Code points in each word."""
        return self.count((self.data & 0xC0) != 0x80, self.start, self.end)

    @staticmethod
    def count(flags: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[end] - total[start]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum a value per word over each text."""
        total = np.zeros(len(self) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return total[self.first[1:]] - total[self.first[:-1]]

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Rolling hashes of ``n`` consecutive words, and the index of their first words.

        Only windows inside one text are returned.
        """
        size = len(self) - n + 1
        if size <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total = np.zeros(size, np.uint64)
        for k in range(n):
            total = total * np.uint64(_BASE) + self.hash[k:k + size]
        whole = np.flatnonzero(self.text[:size] == self.text[n - 1:])
        return mix(total[whole]), whole


def covered(size: int, starts: np.ndarray, n: int) -> np.ndarray:
    """Which of ``size`` words lie in a window of ``n`` words that begins at a start."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + n, size), -1)
    return np.cumsum(change[:size]) > 0
