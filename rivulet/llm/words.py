"""Vectorised hashing of the words of many texts at once.

The functions work on Arrow string arrays inside Spark tasks. Every word gets
a 64-bit fingerprint that depends only on its bytes, so equal words have equal
fingerprints in every task. Texts are cut into slices of a few megabytes to
keep memory bounded; a text is never split, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

SLICE_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1
_MIX = np.uint64(0xD6E8FEB86659FD93)
_WINDOW_BASE = 0xC2B2AE3D27D4EB4F | 1

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BYTES = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, extended on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = (_powers(b, size) for b in (self.base, self.inverse))
        return self.up[:n], self.down[:n]


def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_CHAR_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(_WINDOW_BASE)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(32))
    x = x * _MIX
    x = x ^ (x >> np.uint64(32))
    x = x * _MIX
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """Words of a slice of texts: fingerprints, byte spans, and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """Row of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offset of each text in them (null: empty)."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Fingerprint of ``values[start:end]`` for every span; values are 64-bit symbols."""
    up, down = _CHAR_POWERS.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def prefix_hashes(words: Words, sizes: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size: the words of at least so many bytes and the fingerprints of their beginnings."""
    up, down = _CHAR_POWERS.get(len(words.data) + 1)
    sums = np.zeros(len(words.data) + 1, dtype=np.uint64)
    np.cumsum(_LOWER[words.data] * up[: len(words.data)], out=sums[1:])
    for size in sizes:
        at = np.flatnonzero(words.ends - words.starts >= size)
        starts = words.starts[at]
        yield at, mix((sums[starts + size] - sums[starts]) * down[starts])


def split_words(texts: pa.Array, lower: bool = True, between: np.ndarray = _SPACE) -> Words:
    """Words between ASCII white space, with A-Z and a-z alike if ``lower``.

    ``between`` marks other bytes that part words, as a table of 256 truth values.
    """
    data, offsets = text_bytes(texts)
    solid = ~between[data]
    full = offsets[:-1] < offsets[1:]
    before, after = np.zeros(len(data), dtype=bool), np.zeros(len(data), dtype=bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    before[offsets[:-1][full]] = False
    after[offsets[1:][full] - 1] = False
    starts, ends = np.flatnonzero(solid & ~before), np.flatnonzero(solid & ~after) + 1
    hashes = span_hashes((_LOWER if lower else _BYTES)[data], starts, ends)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data, offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every run of ``size`` consecutive values, by the position of its first."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64)
    up, down = _WORD_POWERS.get(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[: len(hashes)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(hashes) - size + 1])


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows that hold about two megabytes of text each."""
    sizes = np.asarray(pa.compute.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
    part = (np.cumsum(sizes) - sizes) // SLICE_BYTES if len(sizes) else sizes
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(sizes)]
    for a, b in zip(edges, edges[1:]):
        if b > a:
            yield batch.slice(a, b - a)
