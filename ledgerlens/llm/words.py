"""Vectorised word access for whole Arrow columns of text.

Texts are never cut: a column is worked through in runs of complete rows, so that the arrays of one
step stay near ``RUN_BYTES`` however long a batch is. Only a single longer text exceeds that.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

RUN_BYTES = 1 << 18

#: Bytes between words: the space and the ASCII controls from tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes between words of lower-cased text when only letters, digits and non-ASCII characters count.
NOT_ALNUM = np.ones(256, bool)
NOT_ALNUM[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

#: Maps A-Z to a-z and leaves every other byte alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)


class Words(NamedTuple):
    """The words of a run of texts: ``data[starts[i]:ends[i]]`` is word i; text t has words
    ``first[t]`` to ``first[t + 1]``, and its bytes are ``data[offsets[t]:offsets[t + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def runs(batch: pa.RecordBatch, column: str, limit: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows, into runs of at most ``limit`` bytes of ``column`` or one row."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for row, size in enumerate(sizes.tolist()):
        if total + size > limit and row > start:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if start < len(sizes):
        yield batch.slice(start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts and each text's place in them; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, separators: np.ndarray = SPACE, translate: np.ndarray | None = None) -> Words:
    """Find the words of every text: longest runs of bytes that are not separators."""
    data, offsets = text_bytes(texts)
    if translate is not None:
        data = translate[data]
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    finishes[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


@functools.lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64."""
    powers = np.full(count, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span's bytes; equal spans have equal hashes in every process."""
    return range_hashes(_BYTE_CODES[data], starts, ends)


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of codes, from the differences of one running sum."""
    size = max(2 * RUN_BYTES, 1 << len(codes).bit_length())
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers(_BASE, size)[: len(codes)], out=total[1:])
    return mixed((total[ends] - total[starts]) * _powers(_INVERSE, size)[starts])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values evenly, so that any part of them serves as a hash."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash each window of ``length`` consecutive entries of a hash array."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    count = len(words) - length + 1
    out = words[:count].copy()
    for step in range(1, length):
        out *= np.uint64(_BASE)
        out += words[step : step + count]
    return mixed(out)


def within_text(first: np.ndarray, length: int) -> np.ndarray:
    """Whether the window of ``length`` words at each word stays in the word's own text. It has an
    entry per window of the whole run."""
    total = int(first[-1])
    inside = np.ones(max(total - length + 1, 0), bool)
    for end in first[1:-1].tolist():
        inside[max(end - length + 1, 0) : end] = False
    return inside


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``length`` words that begins at one of
    the distinct ``starts``."""
    change = np.zeros(total + 1, np.int64)
    change[starts] += 1
    change[starts + length] -= 1
    return np.cumsum(change[:-1]) > 0


def sums_per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum per-word (or per-byte) values over each text; a text without any has 0."""
    total = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]
