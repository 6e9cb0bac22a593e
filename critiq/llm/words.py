"""Words, lines and word sequences of many texts at once, as 64-bit hashes.

Words are runs of characters other than the space and U+0009 to U+000D. All
positions are byte positions in the joined UTF-8 texts of one batch. Equal byte
strings get equal hashes; different ones collide with a chance of about 2**-60.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C1B
_INVERSE = pow(_BASE, -1, 1 << 64)
_MASK = (1 << 64) - 1
_CODES = np.random.default_rng(20240601).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_CODES = _CODES.copy()
_LOWER_CODES[65:91] = _CODES[97:123]
SEPARATOR = np.zeros(256, dtype=bool)
SEPARATOR[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(n, dtype=np.uint64)
    out[0], done = 1, 1
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


@functools.lru_cache(maxsize=1)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, size), _powers(_INVERSE, size)


class TextBatch:
    """The texts of a string array with the places of their words."""

    def __init__(self, column: pa.Array, lower: bool = False):
        kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
        self.size = len(column)
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, kind)[column.offset : column.offset + self.size + 1].astype(np.int64)
        raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
        self.data, self.text_at = raw, at - at[0]
        first = np.zeros(len(raw) + 1, dtype=bool)
        first[self.text_at] = True
        inside = ~SEPARATOR[raw]
        before = np.zeros(len(raw) + 1, dtype=bool)
        before[1:] = inside
        before &= ~first
        self.inside = inside
        self.word_start = np.flatnonzero(inside & ~before[:-1])
        ends = np.append(~inside, True) | first
        self.word_end = np.flatnonzero(inside & ends[1:]) + 1
        #: Index of each text's first word; one more entry for the end.
        self.word_at = np.searchsorted(self.word_start, self.text_at)
        self._lower = lower

    @functools.cached_property
    def _sums(self) -> np.ndarray:
        """Running sums of byte codes times powers; differences identify spans."""
        size = 1 << max(20, int(len(self.data) + 1).bit_length())
        self._power, self._back = _power_tables(size)
        codes = (_LOWER_CODES if self._lower else _CODES)[self.data]
        codes *= self._power[: len(codes)]
        out = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes, out=out[1:])
        return out

    def span_hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of byte spans; equal content gives equal hashes anywhere."""
        sums = self._sums
        value = (sums[end] - sums[start]) * self._back[start]
        return mix(value + (end - start).astype(np.uint64))

    @functools.cached_property
    def words(self) -> np.ndarray:
        return self.span_hashes(self.word_start, self.word_end)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of every run of ``n`` words inside a text.

        Returns the index of each run's first word and the hashes.
        """
        words = self.words
        count = max(0, len(words) - n + 1)
        value = np.zeros(count, dtype=np.uint64)
        for k in range(n):
            value += words[k : k + count] * np.uint64(pow(_INVERSE, k + 1, 1 << 64))
        last = np.repeat(self.word_at[1:], np.diff(self.word_at))[:count]
        first = np.flatnonzero(np.arange(count) + n <= last)
        return first, mix(value[first])

    def shingle_sets(self, n: int) -> list[np.ndarray]:
        """Each text's distinct ``n``-word runs, sorted.

        A text of fewer words gives one hash of its whole word sequence, a text
        without words an empty array.
        """
        first, value = self.windows(n)
        at = np.searchsorted(first, self.word_at)
        out = []
        for i in range(self.size):
            a, b = self.word_at[i], self.word_at[i + 1]
            if at[i + 1] > at[i]:
                run = np.sort(value[at[i] : at[i + 1]])
                run = run[np.append(True, run[1:] != run[:-1])]
            elif b > a:
                key = sum(int(w) * pow(_INVERSE, k + 1, 1 << 64) for k, w in enumerate(self.words[a:b]))
                run = mix(np.array([(key + (int(b - a) << 32)) & _MASK], dtype=np.uint64))
            else:
                run = value[:0]
            out.append(run)
        return out

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Number of set bytes in each text."""
        sums = np.zeros(len(mask) + 1, dtype=np.int64)
        np.cumsum(mask, out=sums[1:])
        return sums[self.text_at[1:]] - sums[self.text_at[:-1]]
