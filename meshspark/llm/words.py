"""Fast word handling over Arrow string columns, shared by the text operators.

Texts are looked at as UTF-8 bytes.  A column is cut into blocks of about a
megabyte (always whole texts), so that the working arrays stay in cache and a
task's memory does not depend on how many texts a batch holds.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


@contextmanager
def small_batches(spark: SparkSession, size: int = 4 << 20):
    """Jobs started inside send texts to Python in batches of about ``size`` bytes."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key, None)
    spark.conf.set(key, str(size))
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)


def release_memory() -> None:
    """Give freed memory back to the system; a worker that has nothing to do lives on."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


#: Bytes of text handled at once.
BLOCK_BYTES = 1 << 20

#: Odd multiplier of the polynomial word hash, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes that separate words: blank, tab, line feed, vertical tab, form feed, return.
NOT_BLANK = np.ones(256, dtype=bool)
NOT_BLANK[[9, 10, 11, 12, 13, 32]] = False


def _power_table(base: int, size: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for every i below ``size``; grown as needed."""
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if len(table) <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from every position that has so many."""
    size = len(data)
    if size < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, size)[:size], out=total[1:])
    return mix((total[length:] - total[:-length]) * _power_table(_INVERSE, size + 1)[:size - length + 1])


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of a string column: first row, bytes, and offsets of each text.

    Null texts are empty.  A text longer than ``limit`` forms a block alone.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    every = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = int(np.searchsorted(ends, ends[row] + limit, side="right")) - 1
        last = min(max(last, row + 1), len(column))
        yield row, every[ends[row]:ends[last]], ends[row:last + 1] - ends[row]
        row = last


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``start`` to ``start + size`` of every pair, one range after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


@dataclass
class Words:
    """Words of a block: byte ranges, hashes, and per text the range of its words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray,
               cuts: np.ndarray | None = None) -> Words:
    """Maximal runs of word bytes; none crosses ``cuts`` or from one text into the next."""
    size = len(data)
    inside = np.zeros(size + 1, dtype=bool)
    inside[:size] = is_word[data]
    begins = inside[:size].copy()
    begins[1:] &= ~inside[:size - 1] if size else begins[1:]
    breaks = offsets if cuts is None else np.concatenate([offsets, cuts])
    edges = breaks[breaks < size]
    begins[edges] = inside[edges]
    start = np.flatnonzero(begins)
    stops = inside[:size] & ~inside[1:]
    last = breaks[breaks > 0] - 1
    stops[last] = inside[last]
    end = np.flatnonzero(stops) + 1
    total = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, size)[:size], out=total[1:])
    hashes = (total[end] - total[start]) * _power_table(_INVERSE, size + 1)[start]
    return Words(start, end, mix(hashes), np.searchsorted(start, offsets))


def shingle_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each text's word shingles, sorted, and their bounds.

    A text with fewer words than ``length`` has its whole sequence as its only
    shingle; a text without words has none.
    """
    counts = np.diff(words.bounds)
    n = len(words.hash)
    found = np.zeros(n, dtype=np.uint64)
    for k in range(length):
        ahead = max(n - k, 0)
        found[:ahead] = (found[:ahead] + words.hash[k:]) * np.uint64(_BASE) + np.uint64(k)
    found = mix(found)
    sets = []
    for low, count in zip(words.bounds[:-1].tolist(), counts.tolist()):
        if count >= length:
            one = found[low:low + count - length + 1]
            one.sort()
            sets.append(one)
        elif count:
            whole = np.uint64(count)
            with np.errstate(over="ignore"):
                for value in words.hash[low:low + count]:
                    whole = (whole + value) * np.uint64(_BASE)
            sets.append(mix(np.array([whole], dtype=np.uint64)))
        else:
            sets.append(found[:0])
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    every = np.concatenate(sets) if sets else found[:0]
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    first = np.ones(len(every), dtype=bool)
    first[1:] = every[1:] != every[:-1]
    first[bounds[:-1][sizes > 0]] = True
    kept = np.concatenate([[0], np.cumsum(first)])
    return every[first], kept[bounds]
