"""Vectorised hashing of words and windows over Arrow text buffers.

A text column is hashed in place: a polynomial prefix sum over its UTF-8 bytes
gives the hash of any byte range with two lookups, so all words (or all
fixed-width windows) of thousands of documents are hashed by a few numpy
operations.  Equal ranges always have equal hashes; where a false match would
change a result, callers compare the bytes or use hashes of 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.RandomState(7).randint(1, 1 << 62, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)

#: A-Z to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the base and of its inverse, modulo 2^64."""
    if len(_powers[0]) <= n:
        for i, base in enumerate((BASE, INVERSE)):
            steps = np.full(n + n // 4 + 1, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`range_hash` hashes any range of ``values``."""
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum(values * powers(len(values))[0][: len(values)], out=sums[1:])
    return sums


def range_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((sums[end] - sums[start]) * powers(len(sums))[1][start])


class Texts(NamedTuple):
    """Some rows of a text column: rows ``first`` on; ``data[offsets[i]:offsets[i + 1]]`` is text i."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, max_bytes: int = 1 << 19) -> Iterator[Texts]:
    """Split a string column into runs of rows of about ``max_bytes`` (always
    whole texts, so one long text may exceed it).  A null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    held = column.buffers()[2] if len(column) else None
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


class Words(NamedTuple):
    """Words of a block: byte ranges, hashes, and ``of_text[i]:of_text[i + 1]``, the words of text i."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    of_text: np.ndarray


def words(texts: Texts, separator: np.ndarray) -> Words:
    """Maximal runs of bytes that are not separators, hashed with A-Z in lower case.

    ``separator`` is a table of 256 booleans that holds for ASCII bytes only, so
    a character of several bytes is never cut.
    """
    data, offsets = texts.data, texts.offsets
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separator[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    sums = prefix_sums(BYTE_VALUES[LOWER[data]])
    return Words(start, end, range_hash(sums, start, end), np.searchsorted(start, offsets))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive entries of ``hashes``."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(hashes)
    at = np.arange(n)
    return range_hash(sums, at, at + width)
