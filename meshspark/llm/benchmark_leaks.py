"""Benchmark decontamination with one Aho-Corasick automaton.

Every run of ``window`` consecutive words of a benchmark item is a pattern; an
item with fewer words is one pattern.  Texts are normalised to lower-case words
with single blanks between them, and one pass of the automaton over that form
finds every pattern.  Hits are mapped back to the original text.

Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are
lower-cased.  Null and empty texts have no words and are never contaminated;
null and empty items have no patterns.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshspark.llm.words import unused_name

#: Bytes 0-127 other than letters and digits separate words; A-Z become a-z.
_NORMAL = bytes(i if i > 127 or chr(i).isalnum() else 32 for i in range(256)).lower()

_RANGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_RESULT = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("item_ids", pa.list_(pa.int64())),
                     ("words", _RANGES), ("spans", _RANGES)])
_RESULT_DDL = ("struct<n_words: bigint, n_hit: bigint, item_ids: array<bigint>,"
               " words: array<struct<start: int, end: int>>, spans: array<struct<start: int, end: int>>>")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()


@lru_cache(maxsize=4)
def _automaton(items: Broadcast, window: int):
    """Automaton over all patterns, built once per Python worker.

    Each pattern leads to its number of words and the items that hold it.
    """
    import ahocorasick

    owners = defaultdict(set)
    for item_id, text in items.value:
        words = words_of(text)
        for i in range(max(len(words) - window, 0) + 1 if words else 0):
            part = words[i:i + window]
            owners[b" " + b" ".join(part) + b" ", len(part)].update([] if item_id is None else [item_id])
    automaton = ahocorasick.Automaton()
    for (pattern, count), ids in owners.items():
        automaton.add_word(pattern.decode("latin-1"), (count, ids))
    automaton.make_automaton()
    return automaton


def _merged(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Union of ranges; touching ones become one."""
    out: list[tuple[int, int]] = []
    for low, high in sorted(runs):
        if out and low <= out[-1][1]:
            out[-1] = out[-1][0], max(high, out[-1][1])
        else:
            out.append((low, high))
    return out


def _scan(text: str | None, before: dict | None, automaton) -> dict:
    words = words_of(text)
    found = before or {"n_words": len(words), "n_hit": 0, "item_ids": [], "words": [], "spans": []}
    if not words or not len(automaton):
        return found
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    ids, runs, seen, at = set(), [], 0, 1
    for end, (count, owners) in automaton.iter(line):
        seen, at = seen + line.count(" ", at, end + 1), end + 1  # words that ended so far
        runs.append((seen - count, seen))
        ids |= owners
    if not runs:
        return found
    runs = _merged(runs + [(r["start"], r["end"]) for r in found["words"]])
    raw = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(_NORMAL))]
    spans, byte, point = [], 0, 0
    for low, high in runs:
        ends = []
        for to in (places[low][0], places[high - 1][1]):
            point, byte = point + len(raw[byte:to].decode("utf-8", "surrogatepass")), to
            ends.append(point)
        spans.append({"start": ends[0], "end": ends[1]})
    return {"n_words": len(words), "n_hit": sum(high - low for low, high in runs),
            "item_ids": sorted(ids.union(found["item_ids"])),
            "words": [{"start": low, "end": high} for low, high in runs], "spans": spans}


def _scanner(items: Broadcast, window: int):
    @F.arrow_udf(_RESULT_DDL)
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = _automaton(items, window)
        for texts, before in batches:
            yield pa.array([_scan(text.as_py(), was.as_py(), automaton)
                            for text, was in zip(texts, before)], _RESULT)
    return scan.asNondeterministic()  # keeps filters on the result from running it twice


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", into: str = "leaks",
               item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
               block_bytes: int = 32 << 20) -> DataFrame:
    """``docs`` with a struct column ``into`` that describes benchmark passages.

    Its fields: ``n_words``; ``n_hit``, words inside any occurrence;
    ``item_ids``, items with occurring patterns; ``words`` and ``spans``, the
    hit ranges in words and in characters of the original text.  Passages of an
    item without an id count like any other; only ``item_ids`` cannot name it.

    Items are sent to the executors in blocks of at most ``block_bytes`` of text
    (one, unless the benchmarks are very large); every block sees every text.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).dropna(subset=["text"])
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size * 2 // block_bytes) or 1
    docs = docs.withColumn(into, F.lit(None).cast(_RESULT_DDL))
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        sent = spark.sparkContext.broadcast([tuple(r) for r in rows])
        docs = docs.withColumn(into, _scanner(sent, window)(F.col(text_col), F.col(into)))
    return docs


def drop_leaks(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    into = unused_name(docs, "_leaks")
    found = find_leaks(docs, benchmark, into=into, window=window)
    return found.filter(F.col(into)["n_hit"] == 0).drop(into)
