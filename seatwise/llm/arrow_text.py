"""Word positions and word hashes of whole Arrow text columns, in numpy.

A text column reaches a Python task as one byte buffer with offsets.  Words
are found on that buffer at once, and a word's 64-bit hash is a polynomial in
its bytes, taken from prefix sums, so no Python object is made for a word.
Work arrays cover half a megabyte of text at a time however long a text is.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

BLOCK = 1 << 19
_system = ctypes.CDLL(None)
_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1B54A32D192ED03


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_cache: dict[int, np.ndarray] = {}


def _cached_powers(base: int, n: int) -> np.ndarray:
    if base not in _cache or len(_cache[base]) < n:
        powers = _powers(base, 1 << max(10, (n - 1).bit_length()))
        if n > 4 * BLOCK:
            return powers[:n]
        _cache[base] = powers
    return _cache[base][:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair; equal ranges get equal hashes."""
    inverse = pow(base, -1, 1 << 64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _cached_powers(base, max(1, len(values)))[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _cached_powers(inverse, len(values) + 1)[starts])


def byte_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and row offsets; null rows are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(offsets):
        offsets = np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """A-Z to a-z; every other byte stays."""
    return np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)


#: Bytes that belong to a word: everything but the ASCII white space 09-0D and 20.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: ASCII letters and digits, and every byte of a non-ASCII character.
ALNUM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class Words(NamedTuple):
    """Words of several texts; those of text ``i`` are ``first[i]:first[i + 1]``."""
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = NOT_SPACE) -> Words:
    """Maximal runs of ``members`` bytes inside each text, with their hashes."""
    inside = members[data]
    begin, finish = inside.copy(), inside.copy()
    begin[1:] &= ~inside[:-1]
    finish[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begin[edges] = inside[edges]
    finish[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        stop = max(at + 1, int(np.searchsorted(starts, starts[at] + BLOCK)))
        low, high = starts[at], ends[stop - 1]
        hashes[at:stop] = range_hashes(_BYTE_VALUES[data[low:high]], starts[at:stop] - low, ends[at:stop] - low, _BASE)
        at = stop
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every ``n`` consecutive word hashes; entry ``i`` starts at word ``i``."""
    count = len(hashes) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.empty(count, np.uint64)
    for at in range(0, count, BLOCK):
        stop = min(count, at + BLOCK)
        starts = np.arange(stop - at)
        out[at:stop] = range_hashes(hashes[at:stop + n - 1], starts, starts + n, _WORD_BASE)
    return out


def bound_batches(spark: SparkSession) -> None:
    """Let Spark hand texts to Python in batches of a few megabytes, however long its rows are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until ``rows`` has no column of that name in any case."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name += "_"
    return name


def schema_with(rows: DataFrame, more: str) -> StructType:
    """The schema of ``rows`` followed by the fields in ``more`` (name type, ...)."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(more).fields])


def release_memory() -> None:
    """Give the system back what ended work has left free; Spark keeps its Python processes for later tasks."""
    pa.default_memory_pool().release_unused()
    if hasattr(_system, "malloc_trim"):
        _system.malloc_trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one row.

    Memory is released after the last one.
    """
    for batch in batches:
        at, sizes = 0, np.cumsum(np.diff(byte_buffer(batch.column(column))[1]))
        while at < len(batch):
            before = sizes[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
    release_memory()
