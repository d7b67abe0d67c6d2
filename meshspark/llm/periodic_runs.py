"""Word sequences that repeat back to back, such as looping output or pasted lists.

A run is a stretch of words in which words ``period`` apart are equal, at least
two periods and ``LEAST`` words long, that no neighbouring word extends.  The
period is the smallest that fits.

Most text holds no run, and recursive frequency splitting shows that quickly.  A
word of a run has an equal one within half the length of any segment around the
run.  Words without one split their segment; the parts are looked at again until
nothing splits any more.  The segments that are left are scanned lag by lag: all
lags up to ``SHORT`` directly, and a longer one only where a block of words comes
back after that lag.  So the work grows about as fast as the text, also for very
long texts that only repeat a few words.

Words are separated by white space and compared exactly.  Null texts, and texts
without words, have no words and no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshspark.llm.words import NOT_BLANK, Words, find_words, ranges, text_blocks, unused_name

#: Words that a run has at least, and the longest lag that is scanned directly.
LEAST, SHORT = 12, 15

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def split_segments(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the segments that can hold runs; none crosses ``bounds``."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    equal = np.flatnonzero(words[order[1:]] == words[order[:-1]])
    before, after = np.full(n, -n), np.full(n, 2 * n)
    before[order[equal + 1]] = order[equal]
    after[order[equal]] = order[equal + 1]
    low, high = bounds[:-1], bounds[1:]
    settled = [(low[:0], high[:0])]
    while len(low):
        long = high - low >= LEAST
        low, high = low[long], high[long]
        size = high - low
        place, edge = ranges(low, size), np.cumsum(size) - size
        half, own_low, own_high = (np.repeat(x, size) for x in (size // 2, low, high))
        joins = ((before[place] >= np.maximum(own_low, place - half))
                 | (after[place] <= np.minimum(own_high - 1, place + half)))
        whole = np.logical_and.reduceat(joins, edge) if len(edge) else joins
        settled.append((low[whole], high[whole]))
        joins &= ~np.repeat(whole, size)
        starts, ends = joins.copy(), joins.copy()
        starts[1:] &= ~joins[:-1]
        ends[:-1] &= ~joins[1:]
        starts[edge] = joins[edge]
        ends[edge[1:] - 1] = joins[edge[1:] - 1]
        low, high = place[starts], place[ends] + 1
    return tuple(np.concatenate(side) for side in zip(*settled))


def _names(letters: np.ndarray) -> list[np.ndarray]:
    """Numbers for all blocks of 1, 2, 4, ... letters; equal blocks have equal numbers."""
    found = [np.unique(letters, return_inverse=True)[1].astype(np.int32)]
    while 2 << len(found) - 1 <= len(letters):
        last, step = found[-1], 1 << len(found) - 1
        pair = last[:-step].astype(np.int64) * len(letters) + last[step:]
        found.append(np.unique(pair, return_inverse=True)[1].astype(np.int32))
    return found


def _extent(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, ahead: bool) -> np.ndarray:
    """How many letters are equal from two places on, ahead of them or just before them."""
    reach = np.zeros(len(left), np.int64)
    for level in range(len(names) - 1, -1, -1):
        step, known = 1 << level, names[level]
        a, b = (left + reach, right + reach) if ahead else (left - reach - step, right - reach - step)
        fits = np.flatnonzero((a >= 0) & (b < len(known)))
        reach[fits[known[a[fits]] == known[b[fits]]]] += step
    return reach


def _long_lags(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches with a period above ``SHORT``.

    A run with a period of 2 to 4 blocks holds a whole block, starting at a
    multiple of the block's length, that comes back one period later.
    """
    n, names, level = len(letters), _names(letters), (SHORT + 1).bit_length() - 2
    while 4 << level <= n:
        block, known = 1 << level, names[level].astype(np.int64)
        places = np.sort(known * 2 * n + np.arange(len(known)))
        at = np.arange(0, len(known), block)
        first = np.searchsorted(places, known[at] * 2 * n + at + 2 * block)
        count = np.searchsorted(places, known[at] * 2 * n + np.minimum(at + 4 * block, n)) - first
        left, right = np.repeat(at, count), places[ranges(first, count)] % (2 * n)
        start = left - _extent(names, left, right, False)
        yield start, right + _extent(names, left, right, True), right - left
        level += 1


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs, by start and then period."""
    low, high = split_segments(words, bounds)
    order = np.argsort(low)
    low, size = low[order], (high - low)[order]
    place = ranges(low, size)
    # Segments stand one after the other, each closed by a letter of its own.
    ids = np.unique(words[place], return_inverse=True)[1]
    ends = np.cumsum(size)
    letters = np.insert(ids, ends, -1 - np.arange(len(ends)))
    origin = np.insert(place, ends, -1)
    found = []
    for lag in range(1, min(SHORT, len(letters) // 2) + 1):
        equal = np.zeros(len(letters) - lag + 2, np.int8)
        equal[1:-1] = letters[lag:] == letters[:-lag]
        edges = np.flatnonzero(np.diff(equal))
        found.append((edges[::2], edges[1::2] + lag, np.full(len(edges) // 2, lag)))
    if len(size) and size.max() > 2 * SHORT:
        found += _long_lags(letters)
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = (np.concatenate(part) for part in zip(*found))
    long = end - start >= np.maximum(LEAST, 2 * period)
    start, end, period = start[long], end[long], period[long]
    # A run also fits multiples of its period; the smallest one counts.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, length, period = origin[start[new]], (end - start)[new], period[new]
    order = np.lexsort((period, start))
    return start[order], (start + length)[order], period[order]


def _joined(data: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single blanks."""
    start, size = words.start[kept], (words.end - words.start)[kept] + 1
    ends = np.cumsum(size)
    out = np.append(data, np.uint8(32))[ranges(start, size)]
    out[ends - 1] = 32
    before = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
    offsets = np.concatenate([[0], ends])[before]
    some = np.diff(offsets) > 0
    out = np.delete(out, offsets[1:][some] - 1)
    offsets = offsets - np.concatenate([[0], np.cumsum(some)])
    return pa.LargeStringArray.from_buffers(len(some), pa.py_buffer(offsets), pa.py_buffer(out)).cast(pa.string())


def collapse_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``repeats``: ``n_words``, ``runs`` and the text without repetitions.

    ``runs`` lists ``start, length, period`` in words, by start and then period.
    ``text`` keeps the first period of every run and all words outside of runs.
    An existing column of that name is kept; the new one then ends in ``_``.
    """
    @F.arrow_udf("struct<n_words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>,"
                 " text: string>")
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [pa.array([], pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("text", pa.string())]))]
            for _, data, offsets in text_blocks(texts):
                words = find_words(data, offsets, NOT_BLANK)
                start, end, period = find_runs(words.hash, words.bounds)
                change = np.zeros(len(words.hash) + 1, np.int64)
                np.add.at(change, start + period, 1)
                np.add.at(change, end, -1)
                own = np.searchsorted(start, words.bounds)
                first = np.repeat(words.bounds[:-1], np.diff(own))
                runs = pa.StructArray.from_arrays([pa.array(start - first), pa.array(end - start), pa.array(period)],
                                                  fields=list(_RUN))
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(pa.array(own, pa.int32()), runs),
                     _joined(data, words, np.cumsum(change)[:-1] == 0)], ["n_words", "runs", "text"]))
            yield pa.concat_arrays([p.cast(parts[0].type) for p in parts])

    return docs.withColumn(unused_name(docs, "repeats"), collapse(F.col(text_col)))
