"""Hashed word shingles of whole texts, computed for a batch of texts at a time inside a task.

Words are runs of anything but blanks (space, tab to carriage return); A-Z count as a-z. A shingle is
``width`` words in a row; a text with fewer words has its whole word sequence as its only shingle, and a
text without words, or a null one, has none. Shingles are 64-bit hashes, so two different shingles count
as equal about once in 2**64 comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK = 1 << 21  # bytes hashed at once; one longer text makes a longer chunk

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20250301).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that their order says nothing about the text behind them."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the polynomial's base and of its inverse modulo 2**64, as many as the longest chunk needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            steps = np.full(max(n, CHUNK), _BASE, dtype=np.uint64)
            steps[0] = 1
            self.up = np.multiply.accumulate(steps)
            steps[1:] = _INVERSE
            self.down = np.multiply.accumulate(steps)
        return self.up[:n], self.down[:n]


_powers = _Powers()


def word_hashes(data: np.ndarray, starts_of_texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in ``data`` (UTF-8 bytes of texts in a row) and the position where it starts."""
    blank = _BLANK[data]
    begins = ~blank
    begins[1:] &= blank[:-1]
    borders = starts_of_texts[starts_of_texts < len(data)]
    begins[borders] = ~blank[borders]
    first = np.flatnonzero(begins)
    ends = ~blank
    ends[:-1] &= blank[1:]
    last_of_texts = borders[borders > 0] - 1
    ends[last_of_texts] = ~blank[last_of_texts]
    last = np.flatnonzero(ends)
    up, down = _powers.upto(len(data))
    sums = np.cumsum(_BYTE_VALUES[data] * up)
    before = np.where(first > 0, sums[first - 1], np.uint64(0)) if len(first) else sums[:0]
    return mix((sums[last] - before) * down[first] + (last - first).astype(np.uint64)), first


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in the order of ``texts``."""
    factors = mix(np.arange(1, width + 1, dtype=np.uint64)) | np.uint64(1)
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + CHUNK, side="right")) - 1)
        bounds = offsets[low : high + 1] - offsets[low]
        words, first = word_hashes(data[offsets[low] : offsets[high]], bounds[:-1])
        cuts = np.searchsorted(first, bounds)
        n = max(0, len(words) - width + 1)
        rolled = np.zeros(n, dtype=np.uint64)
        for k in range(width):
            rolled += words[k : k + n] * factors[k]
        rolled = mix(rolled)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a >= width:
                yield np.unique(rolled[a : b - width + 1])
            elif b > a:
                yield mix(np.sum(words[a:b] * factors[: b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]
        low = high
