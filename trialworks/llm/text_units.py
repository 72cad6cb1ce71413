"""Whole texts as arrays of UTF-16 code units, in blocks of bounded size, for numpy work in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_UNITS = 1 << 20
_MULTIPLIER = np.uint32(0x9E3779B1)


def code_units(text: Column) -> Column:
    """The text as UTF-16 bytes, two per character (four beyond the basic plane); null counts as empty."""
    return F.encode(F.coalesce(text, F.lit("")), "UTF-16LE")


def binary_parts(column: pa.Array, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All values of a binary column as one array of ``dtype``, and where each value starts in it."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    width = np.dtype(dtype).itemsize
    values = np.frombuffer(data, dtype, offsets[-1] // width) if data is not None and offsets[-1] else np.empty(0, dtype)
    return values, offsets // width


def unit_blocks(column: pa.Array, limit: int = BLOCK_UNITS) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, code units, starts with one entry more than rows) of runs of whole texts.

    A block holds at most ``limit`` units, or one text that is longer."""
    values, offsets = binary_parts(column, np.uint16)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        end = min(end, len(column))
        yield row, values[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def ngram_hashes(units: np.ndarray, starts: np.ndarray, order: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash (below 2**bits) of every run of ``order`` characters inside a text, and the index of its text."""
    lengths = np.diff(starts)
    n = len(units) - order + 1
    if n <= 0:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    mixed = units.astype(np.uint32) * _MULTIPLIER
    mixed ^= mixed >> np.uint32(15)
    h = mixed[:n].copy()
    for j in range(1, order):
        h *= np.uint32(0x01000193)
        h += mixed[j:n + j]
    h *= np.uint32(0x85EBCA6B)
    h >>= np.uint32(32 - bits)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    inside = owner[:n] == owner[order - 1:]
    return h[inside], owner[:n][inside]
