"""Removal of repeated passages with suffix order and earlier matches.

A byte goes when it lies in a run of ``length`` bytes that also starts earlier in
the corpus: in a document with a smaller id, or further up in the same one.  The
first copy of every passage stays.  Runs never cross documents.

A suffix array of a whole corpus cannot be held anywhere, and most suffixes
repeat nothing.  So the work narrows down first:

1. Every run of ``length`` bytes holds an *anchor*, the 32 bytes with the
   smallest hash among it.  Equal runs have equal anchors, so only anchors that
   occur twice matter.
2. The surroundings of those anchors are brought together by anchor.  There the
   suffixes from the anchor on are put in order with the lengths of their common
   prefixes, and likewise the reversed texts before the anchor.  At every offset,
   neighbours in both orders that agree long enough hold the same run; all but
   the earliest are repeats.

Places with equal surroundings repeat the earliest of them from end to end.  Each
task finds such places before anything moves and sends on the earliest only, so a
passage that very many documents share reaches the task of its anchor as few rows.

Null and empty texts have nothing to remove.  Rows that share an id count as
copies of one text, not as repeats of each other.  Rows without an id come after
all others, each as a document of its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshspark.llm.id_filter import id_filter
from meshspark.llm.words import mix, run_hashes, text_blocks, unused_name
from meshspark.session import run_dir

ANCHOR = 32
#: Surroundings handled at once; a single anchor's are never split.
_AT_ONCE = 200_000
#: Surroundings among which a task looks for equal ones before it sends them on.
_COMBINED = 50_000
_LARGEST = np.uint64((1 << 64) - 1)


def _sliding(pick, values: np.ndarray, width: int) -> np.ndarray:
    """Smallest or largest value of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions in a block of texts that are the anchor of a run, and their hashes."""
    hashes, width = run_hashes(data, ANCHOR), length - ANCHOR + 1
    if len(hashes) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for end in offsets[1:-1]:  # no anchor reaches into the next text
        hashes[max(end - ANCHOR + 1, 0):end] = _LARGEST
    least = np.zeros(len(hashes) + width - 1, np.uint64)
    least[width - 1:len(hashes)] = _sliding(np.minimum, hashes, width)
    at = np.flatnonzero((_sliding(np.maximum, least, width) == hashes) & (hashes != _LARGEST))
    return at, hashes[at]


def spread_repeats(hashes: np.ndarray, at: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes by which a block's anchors meet those of other blocks, and their places in the texts.

    Equal anchors are known to repeat: their place ``p`` is written as ``-1 - p``.  Only
    the first of them needs to meet others.  The rest get hashes of their own, so that a
    very frequent anchor doesn't fill one task.
    """
    place = at - offsets[np.searchsorted(offsets, at, side="right") - 1]
    _, first, which, count = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    own = mix(hashes + np.arange(len(hashes), dtype=np.uint64))
    own[first] = hashes[first]
    return own, np.where(count[which] > 1, -1 - place, place)


def _ordered(texts: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of byte rows within groups, and the common prefix with the row before (-1: new group)."""
    wide = np.zeros((len(texts), -(-texts.shape[1] // 8) * 8), np.uint8)
    wide[:, :texts.shape[1]] = texts
    keys = wide.view(">u8").astype(np.uint64)
    order = np.lexsort([*keys.T[::-1], group])
    differ = np.ones((len(texts), texts.shape[1] + 1), bool)
    sorted_texts = texts[order]
    differ[1:, :-1] = sorted_texts[1:] != sorted_texts[:-1]
    common = differ.argmax(axis=1)
    first = np.ones(len(order), bool)
    first[1:] = group[order][1:] != group[order][:-1]
    common[first] = -1
    return order, common


def earlier_matches(group: np.ndarray, before: np.ndarray, after: np.ndarray, room_before: np.ndarray,
                    room_after: np.ndarray, age: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest offset at which each anchor's run has an earlier copy.

    ``before`` holds the bytes before each anchor, nearest first, and ``after``
    those behind it; a run with ``k`` bytes of ``before`` has ``width - k`` of
    ``after``.  ``age`` orders the anchors; equal ages are the same place.
    Without an earlier copy the least offset exceeds the largest.
    """
    count, width = before.shape
    low, high = np.full(count, width + 1), np.full(count, -1)
    right_order, right_common = _ordered(after, group)
    left_order, left_common = _ordered(before, group)
    right, left = np.empty(count, np.int64), np.empty(count, np.int64)
    for offset in range(width + 1):
        right[right_order] = np.cumsum(right_common < width - offset)
        left[left_order] = np.cumsum(left_common < offset)
        some = np.flatnonzero((room_before >= offset) & (room_after >= width - offset))
        both = right[some] * (count + 1) + left[some]
        # Rows come in order of age, so a stable sort puts the earliest first.
        order = np.argsort(both, kind="stable")
        same = both[order]
        starts = np.flatnonzero(np.concatenate([[True], same[1:] != same[:-1]])) if len(same) else same
        first = np.repeat(order[starts], np.diff(np.append(starts, len(same))))
        later = some[order[age[some[order]] != age[some[first]]]]
        low[later] = np.minimum(low[later], offset)
        high[later] = offset
    return low, high


def combined(anchor: np.ndarray, ids: np.ndarray, at: np.ndarray, before: list[bytes], after: list[bytes],
             width: int) -> tuple[list[int], list[tuple[int, int, int]]]:
    """Places to send on, and ranges ``(id, start, end)`` known to have an earlier copy.

    Of places with equal surroundings only the earliest is sent on.  The others have
    an earlier copy of all they can hold, if that is long enough for a run.
    """
    first: dict[tuple, int] = {}
    sent, done = [], []
    keys = list(zip(anchor.tolist(), before, after))
    places = list(zip(ids.tolist(), at.tolist()))
    for i in np.lexsort([at, ids]).tolist():
        j = first.setdefault(keys[i], i)
        if i == j:
            sent.append(i)
        elif places[i] != places[j] and len(before[i]) + len(after[i]) >= width:
            doc_id, place = places[i]
            start, end = place - len(before[i]), place + ANCHOR + len(after[i])
            if done and done[-1][0] == doc_id and start <= done[-1][2]:
                start, end = done[-1][1], max(end, done.pop()[2])
            done.append((doc_id, start, end))
    return sent, done


def find_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  length: int = 100) -> DataFrame:
    """``doc_id, spans``: byte ranges to remove, for documents that have any.

    Rows need an id here; :func:`remove_passages` numbers those without one.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "passages")
    width = length - ANCHOR
    docs = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text")).dropna()

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for row, data, offsets in text_blocks(batch.column(1)):
                at, hashes = anchors(data, offsets, length)
                hashes, place = spread_repeats(hashes, at, offsets)
                text = np.searchsorted(offsets, at, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[row + text]),
                     pa.array(place, pa.int32())], ["anchor", "doc_id", "at"])

    def sendable(parts: list[tuple]) -> pa.RecordBatch:
        anchor, ids, at = (np.concatenate([p[i] for p in parts]) for i in range(3))
        before, after = ([x for p in parts for x in p[i]] for i in (3, 4))
        sent, done = combined(anchor, ids, at, before, after, width)
        found, start, end = (np.array([d[i] for d in done], np.int64) for i in range(3))
        nothing = [None] * len(done)
        # Ranges are spread by document; a place has no end.
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate([anchor[sent], found])), pa.array(np.concatenate([ids[sent], found])),
             pa.array(np.concatenate([at[sent], start]), pa.int32()),
             pa.array([before[i] for i in sent] + nothing, pa.binary()),
             pa.array([after[i] for i in sent] + nothing, pa.binary()),
             pa.array([None] * len(sent) + end.tolist(), pa.int32())],
            ["anchor", "doc_id", "at", "before", "after", "end"])

    def surround(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, count = [], 0
        for batch in batches:
            for doc_id, text, places in zip(batch.column(0), batch.column(1), batch.column(2)):
                data = text.as_py().encode("utf-8", "surrogatepass")
                hashes = run_hashes(np.frombuffer(data, np.uint8), ANCHOR)
                at = places.values.to_numpy()
                at = at[at < len(hashes)]  # another row can have this id and a longer text
                own = at.tolist()
                parts.append((hashes[at].view(np.int64), np.full(len(at), doc_id.as_py()), at,
                              [data[max(p - width, 0):p] for p in own], [data[p + ANCHOR:p + length] for p in own]))
                count += len(at)
                if count >= _COMBINED:
                    yield sendable(parts)
                    parts, count = [], 0
        if parts:
            yield sendable(parts)

    def judge(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        group, ids, at = (table.column(i).to_numpy() for i in range(3))
        order = np.lexsort([at, ids])
        group, ids, at = group[order], ids[order], at[order].astype(np.int64)
        age = np.cumsum(np.concatenate([[True], (ids[1:] != ids[:-1]) | (at[1:] != at[:-1])]))
        sides, rooms = [], []
        for i, pad in ((3, lambda x: x[::-1].ljust(width, b"\0")), (4, lambda x: x.ljust(width, b"\0"))):
            texts = table.column(i).to_pylist()
            texts = [texts[k] for k in order]
            rooms.append(np.array([len(x) for x in texts]))
            sides.append(np.frombuffer(b"".join(map(pad, texts)), np.uint8).reshape(-1, width))
        low, high = earlier_matches(group, *sides, *rooms, age)
        some = low <= high
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[some]), pa.array(at[some] - high[some]), pa.array(at[some] - low[some] + length)],
            ["doc_id", "start", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor; each call of ``judge`` gets whole anchors."""
        ranges = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
        held, count = [], 0
        for batch in batches:
            known = pc.is_valid(batch.column(5))
            yield batch.filter(known).select(["doc_id", "at", "end"]).rename_columns(ranges.names).cast(ranges)
            batch = batch.filter(pc.invert(known))
            if not len(batch):
                continue
            anchor = batch.column(0).to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))
            if count + last >= _AT_ONCE and (last or held and held[-1].column(0)[-1].as_py() != anchor[0]):
                yield judge([*held, batch.slice(0, last)])
                held, count, batch = [], 0, batch.slice(last)
            held.append(batch)
            count += len(batch)
        if count:
            yield judge(held)

    marks = docs.mapInArrow(mark, "anchor bigint, doc_id bigint, at int")
    often = (marks.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("anchor"))).filter("n > 1 OR at < 0")
             .groupBy("doc_id").agg(F.collect_set(F.greatest("at", -1 - F.col("at"))).alias("places")))
    often.write.parquet(f"{folder}/places")
    often = spark.read.parquet(f"{folder}/places")
    texts = docs.filter(id_filter(often, "doc_id")(F.col("doc_id"))).join(often, "doc_id")
    found = (texts.mapInArrow(surround, "anchor bigint, doc_id bigint, at int, before binary, after binary, end int")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(compare, "doc_id bigint, start bigint, end bigint"))
    found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")) \
        .write.parquet(f"{folder}/spans")
    return spark.read.parquet(f"{folder}/spans")


def _cut(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """Text without the spans, and how many separate runs went."""
    kept, at, runs = [], 0, 0
    for span in spans:
        if span["start"] > at or not runs:
            kept.append(text[at:span["start"]])
            runs += 1
        at = max(at, span["end"])
    return b"".join([*kept, text[at:]]), runs


_CLEANED = "struct<text: string, n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept_sha256: string>"


def _cleaner():
    @F.arrow_udf(_CLEANED)
    def clean(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            rows = []
            for text, own in zip(texts, spans):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                kept, runs = _cut(data, own.as_py() or [])
                rows.append({"text": kept.decode("utf-8", "ignore"), "n_bytes": len(data), "n_spans": runs,
                             "n_removed": len(data) - len(kept),
                             "kept_sha256": hashlib.sha256(kept).hexdigest()})
            yield pa.array(rows, pa.struct([
                ("text", pa.string()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))
    return clean.asNondeterministic()


def _numbered(docs: DataFrame, into: str) -> DataFrame:
    """``docs`` with the id in ``into``; rows without one get the numbers after the largest id.

    Such rows are landed first, so that each keeps its number whenever it is read.
    """
    spark, number = docs.sparkSession, F.col("doc_id").cast("bigint")
    last, missing = docs.agg(F.max(number), F.count_if(number.isNull())).first()
    docs = docs.withColumn(into, number)
    if not missing:
        return docs
    folder = run_dir(spark, "rows-without-id")
    docs.filter(F.col(into).isNull()).withColumn(into, F.monotonically_increasing_id()).write.parquet(folder)
    landed = spark.read.schema(docs.schema).parquet(folder)
    # The upper bits of a number name the task that gave it, the lower 33 count its rows.
    task = F.shiftright(into, 33)
    first, shifts = -1 if last is None else last, []
    for r in landed.groupBy(task.alias("task")).count().orderBy("task").collect():
        shifts.append((r["task"], first + 1 - (r["task"] << 33)))
        first += r["count"]
    name = unused_name(docs, "_task")
    shift = unused_name(docs, "_shift")
    shifts = spark.createDataFrame(shifts, f"{name} BIGINT, {shift} BIGINT")
    landed = (landed.join(F.broadcast(shifts), task == F.col(name))
              .withColumn(into, F.col(into) + F.col(shift)).drop(name, shift))
    return docs.filter(F.col(into).isNotNull()).unionByName(landed)


def remove_passages(docs: DataFrame, length: int = 100, into: str = "cleaned") -> DataFrame:
    """``docs`` with a struct column ``into``.

    Its fields: ``text`` without repeated passages (a character cut in two is
    left out), ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``, the
    digest of the bytes that stay.
    """
    mark, cut, other, key = (unused_name(docs, name) for name in ("_marked", "_spans", "_id", "_key"))
    docs = _numbered(docs, key)
    spans = find_passages(docs, key, length=length)
    marked = id_filter(spans, "doc_id")
    docs = docs.withColumn(mark, marked(F.col(key)))
    # Only texts with a passage to remove move to meet their spans.
    none = F.lit(None).cast("array<struct<start: bigint, end: bigint>>")
    whole = docs.filter(~F.col(mark)).withColumn(cut, none)
    spans = spans.select(F.col("doc_id").alias(other), F.col("spans").alias(cut))
    touched = docs.filter(F.col(mark)).join(spans, F.col(key) == F.col(other), "left").drop(other)
    return (whole.unionByName(touched).withColumn(into, _cleaner()("text", cut)).drop(mark, cut, key))
