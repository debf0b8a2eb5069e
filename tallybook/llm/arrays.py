"""Text columns as NumPy arrays inside Arrow-batched tasks.

Helpers shared by the operators: adding computed columns to a DataFrame through
``mapInArrow`` in pieces of bounded size, viewing a text column as one byte array,
finding words in it and hashing them without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Texts are worked on in pieces of about this many UTF-8 bytes (a longer text is
# a piece of its own), which bounds a task's memory whatever Arrow's batch size.
PIECE_BYTES = 8 << 20

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_POWER_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


def pieces(batches: Iterable[pa.RecordBatch], column: str,
           max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts, or lists of 8-byte numbers, hold at
    most ``max_bytes`` together; a single longer one makes a run of its own."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        values = batch.column(column)
        size = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        total = np.cumsum(pc.fill_null(size, 0).to_numpy(zero_copy_only=False).astype(np.int64)
                          * (8 if pa.types.is_list(values.type) else 1))
        start = 0
        while start < batch.num_rows:
            done = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, done + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end


def with_columns(df: DataFrame, text_col: str, fields: list[T.StructField],
                 compute: Callable[[pa.RecordBatch], list[pa.Array]],
                 max_bytes: int = PIECE_BYTES // 2) -> DataFrame:
    """``df`` plus ``fields``, which ``compute`` returns as Arrow arrays for each
    piece of rows.  A column of ``df`` with the name of a new one is replaced."""
    new = {f.name for f in fields}
    kept = [f for f in df.schema.fields if f.name not in new]
    names = [f.name for f in kept] + [f.name for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_col, max_bytes):
            old = [piece.column(f.name) for f in kept]
            yield pa.RecordBatch.from_arrays(old + compute(piece), names=names)

    return df.mapInArrow(run, T.StructType(kept + fields))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and the n + 1 offsets of the
    texts in them.  Nulls count as empty texts."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "")
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, width, len(column) + 1,
                       column.offset * np.dtype(width).itemsize).astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``text_bytes``."""
    return pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1,
        [None, pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
         pa.py_buffer(np.ascontiguousarray(data))])


def gather_runs(flat: np.ndarray, count: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of the runs that lie in ``flat`` one after the other, ``count`` values each,
    those numbered ``which`` in that order, and their sizes."""
    start = np.cumsum(count) - count
    size = count[which]
    place = np.cumsum(size) - size
    return flat[np.repeat(start[which] - place, size) + np.arange(size.sum())], size


class Words(NamedTuple):
    """Words found in a byte array: first byte, byte after the last, and for each
    text the index of its first word (n + 1 entries)."""

    start: np.ndarray
    end: np.ndarray
    offsets: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> Words:
    """Maximal runs of bytes for which ``is_word`` is true, within single texts."""
    inside = is_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    start = np.flatnonzero(first)
    return Words(start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets))


def powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base, modulo 2**64."""
    global _powers
    if len(_powers) < n:
        grown = np.full(max(n, PIECE_BYTES // 4), _POWER_BASE, np.uint64)
        grown[0] = 1
        _powers = np.cumprod(grown, dtype=np.uint64)
    return _powers[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes, whatever its place in the text."""
    if len(words.start) == 0:
        return np.zeros(0, np.uint64)
    length = words.end - words.start
    if len(data) == length.sum():
        flat = data
    else:
        inside = np.zeros(len(data) + 1, np.int8)
        inside[words.start] += 1
        inside[words.end] -= 1
        flat = data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]
    begin = np.cumsum(length) - length
    place = np.arange(len(flat)) - np.repeat(begin, length)
    terms = _BYTE_VALUES[flat] * powers(int(length.max()))[place]
    return mix(np.add.reduceat(terms, begin) + length.astype(np.uint64))


def hash_runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes."""
    n = max(0, len(hashes) - size + 1)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * _POWER_BASE + hashes[k:k + n]
    return mix(total)


_INVERSE_BASE = np.uint64(pow(int(_POWER_BASE), -1, 2**64))


def hash_spans(hashes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the word hashes from each ``begin`` up to ``end``; spans may overlap."""
    if not len(begin):
        return np.zeros(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers(len(hashes)), dtype=np.uint64)])
    back = np.full(len(hashes) + 1, _INVERSE_BASE, np.uint64)
    back[0] = 1
    return mix((total[end] - total[begin]) * np.cumprod(back, dtype=np.uint64)[begin]
               + (end - begin).astype(np.uint64))
