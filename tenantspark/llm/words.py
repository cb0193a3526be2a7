"""Word hashes of whole Arrow text columns, computed on the raw UTF-8 bytes.

A word's hash is a position-independent polynomial over random values of its
bytes, read off a running sum, so a column is hashed with a few array passes
and no word becomes a Python object. Hashes depend on the bytes alone and are
the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at a time; bounds the memory of the running sums.
SLICE_BYTES = 1 << 20

_RANDOM = np.random.Generator(np.random.PCG64(20_240_117))
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = b" \t\n\v\f\r"


def fold_table(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Per byte: its random value with A-Z folded to a-z, and whether it is part of a word."""
    values = _BYTE_VALUES.copy()
    values[65:91] = values[97:123]
    inside = np.ones(256, dtype=bool)
    inside[list(separators)] = False
    values[~inside] = 0
    return values, inside


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that sums of them stay well spread."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """Hashes the words of byte strings, A-Z folded; words end at the given separator bytes."""

    def __init__(self, separators: bytes = BLANKS):
        self.values, self.inside = fold_table(separators)
        self.forward = self.backward = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.forward) <= n:
            self.forward, self.backward = _powers(_BASE, n + 1), _powers(_INVERSE, n + 1)

    def piece(self, data: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, start and end of each word in ``data``; words also end at the positions ``cuts``."""
        self._grow(len(data))
        inside = self.inside[data]
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.forward[: len(data)], out=sums[1:])
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[0], edge[-1] = True, True
        if cuts is not None:
            edge[cuts] = True
        starts = np.flatnonzero(inside & (edge[:-1] | np.concatenate(([True], ~inside[:-1]))))
        ends = np.flatnonzero(inside & (edge[1:] | np.concatenate((~inside[1:], [True])))) + 1
        return mix((sums[ends] - sums[starts]) * self.backward[starts]), starts, ends

    def long_text(self, data: np.ndarray) -> np.ndarray:
        """Word hashes of one text of any length, cut into slices between words."""
        found, at = [], 0
        while at < len(data):
            end = min(at + SLICE_BYTES, len(data))
            while end < len(data) and self.inside[data[end]] and self.inside[data[end - 1]]:
                rest = np.flatnonzero(~self.inside[data[end:end + SLICE_BYTES]])
                end = end + int(rest[0]) if len(rest) else min(end + SLICE_BYTES, len(data))
            found.append(self.piece(data[at:end])[0])
            at = end
        return np.concatenate(found) if found else np.zeros(0, dtype=np.uint64)

    def column(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yields (first row, bounds, hashes) for runs of rows; row ``first + i`` has
        ``hashes[bounds[i]:bounds[i + 1]]``. Null texts have no words."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if not len(texts):
            return
        offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        body = texts.buffers()[2]
        data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, dtype=np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
            stop = min(stop, len(texts))
            part = data[offsets[row]:offsets[stop]]
            if stop == row + 1:
                hashes = self.long_text(part)
                bounds = np.array([0, len(hashes)])
            else:
                cuts = offsets[row:stop + 1] - offsets[row]
                hashes, starts, _ = self.piece(part, cuts)
                bounds = np.searchsorted(starts, cuts)
            yield row, bounds, hashes
            row = stop


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """One hash per run of ``n`` words; all words as one run when there are fewer."""
    if not len(words):
        return words
    n = min(n, len(words))
    total = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        total = total * np.uint64(_BASE) + words[i:len(words) - n + 1 + i]
    return mix(total ^ np.uint64(n))
