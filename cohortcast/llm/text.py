"""Vectorised words, lines and their hashes over Arrow string columns.

Texts are handled as one UTF-8 byte buffer per block of rows, so no Python code runs per word.
A word or line is a span ``[start, end)`` of bytes; equal spans get equal 64-bit hashes in every
process, which lets hashes be counted, joined and compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_HASHED_GROUPS = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)

#: True for every byte outside ASCII white space (space, tab to carriage return).
NON_SPACE = np.ones(256, bool)
NON_SPACE[[0x20, *range(0x09, 0x0E)]] = False
#: True for ASCII letters and digits and for all bytes of other scripts: punctuation separates words.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
#: True for every byte but the line feed.
IN_LINE = np.ones(256, bool)
IN_LINE[0x0A] = False


def blocks(column: pa.Array, lower: bool = False, limit: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(bytes, row offsets) for consecutive rows of about ``limit`` bytes; a longer text is a block of its own.

    Null texts count as empty.  Every row belongs to exactly one block, in order.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if lower:
        column = pc.utf8_lower(column)
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    start = 0
    while start < len(column):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield data[offsets[start]:offsets[stop]], offsets[start:stop + 1] - offsets[start]
        start = stop


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, rows) of the maximal runs of bytes for which table ``inside`` is true, never across rows."""
    mask = inside[data]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before = np.concatenate(([False], mask[:-1])) if len(data) else mask
    before[edges] = False
    starts = np.flatnonzero(mask & ~before)
    after = np.concatenate((mask[1:], [False])) if len(data) else mask.copy()
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(mask & ~after) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose every output bit depends on every input bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of non-empty spans, worked through in pieces of bounded memory.

    A span's hash adds up its 8-byte groups, each mixed with its place.  The mixing isn't linear, so
    no regular pair of texts collides.
    """
    lengths = ends - starts
    groups = (lengths + 7) // 8
    out = np.empty(len(starts), np.uint64)
    total = np.concatenate(([0], np.cumsum(groups)))
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    words = np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(total, total[at] + _HASHED_GROUPS, "right")) - 1)
        first = total[at:to] - total[at]
        place = np.arange(total[to] - total[at]) - np.repeat(first, groups[at:to])
        value = words[np.repeat(starts[at:to], groups[at:to]) + 8 * place]
        last = first + groups[at:to] - 1
        value[last] &= np.uint64(2**64 - 1) >> (8 * (8 * groups[at:to] - lengths[at:to])).astype(np.uint64)
        out[at:to] = np.add.reduceat(mix(value + (place + 1).astype(np.uint64) * _BASE), first)
        at = to
    return mix(out + lengths.astype(np.uint64) * _BASE)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` consecutive hashes, by position of the first."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + hashes[k:k + n]
    return mix(out)


def per_row(rows: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Count (or sum of ``weights``) per row index, as 64-bit integers."""
    return np.bincount(rows, weights, n).astype(np.int64)
