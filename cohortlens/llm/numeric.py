"""Vectorised hashing of token sequences, shared by the text operators.

All hashes are 64-bit. A token is one UTF-8 byte or one word; a gram is a run
of consecutive tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
#: Low bits that hold a position when a hash and a position share one number.
POSITION = np.uint64((1 << 28) - 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all bits (a bijection on 64-bit numbers)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def rolling(values: np.ndarray, length: int) -> np.ndarray:
    """The hash of every gram of ``length`` tokens, by start."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    size, power, h = 1, BASE, values
    while size * 2 <= length:
        h = h[:-size] * np.uint64(power) + h[size:]
        size, power = size * 2, power * power & MASK
    rest = length - size
    return mix(mix(h[: len(h) - rest]) * np.uint64(BASE) + h[rest:]) if rest else mix(h)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by start."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column end to end, and the offsets of its rows; null is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(offsets: np.ndarray, limit: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows of about ``limit`` bytes; a longer row stands alone."""
    row = 0
    while row < len(offsets) - 1:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end
        row = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of each word, and the offsets of rows in words.

    A word is a run of bytes other than the space and 0x09 to 0x0D; it never
    crosses a row's end.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    begins = inside[1:-1] & ~inside[:-2]
    cuts = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    begins[cuts] = inside[1:-1][cuts]
    first = np.flatnonzero(begins)
    ends = inside[1:-1] & ~inside[2:]
    ends[cuts - 1] = inside[1:-1][cuts - 1]
    last = np.flatnonzero(ends) + 1
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[:-8] = data
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = np.zeros(len(first), np.uint64)
    live, at, left = np.arange(len(first)), first, last - first
    while len(live):
        unused = np.maximum(8 - left, 0).astype(np.uint64) * np.uint64(8)
        chunk = eight[at] << unused
        hashes[live] = mix(hashes[live] * np.uint64(BASE) + chunk + left.astype(np.uint64))
        more = left > 8
        live, at, left = live[more], at[more] + 8, left[more] - 8
    return hashes, first, last, np.searchsorted(first, offsets)
