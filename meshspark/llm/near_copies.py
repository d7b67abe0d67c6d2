"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of half keys, each half key from ``rows`` MinHash values,
are combined pair by pair into the keys of ``halves ** 2`` hash tables.  The
MinHash work grows with the number of half keys only, about the square root of
what as many independent tables would need.  Texts that share a table key are
candidates, and every link is confirmed on the full shingle sets.

Candidates of one table key are never expanded into all pairs.

1. Texts with equal shingle sets are one node.
2. Each node is compared with the most central node it shares a key with.
   Near copies mostly descend from one text, so this joins most groups.
3. Where a key still holds several groups, only pairs of different groups that
   share one of their rarest shingles are compared; no other pair can reach the
   similarity.

With 10 half keys of 3 values, a link of similarity 0.85 goes unseen with
probability 0.00015, and closer ones far more rarely.

Texts are lower-cased (A-Z) and split at white space.  A text with fewer words
than a shingle has one shingle, its whole sequence.  Null texts and texts
without words are linked with nothing.  Rows without an id are returned, linked
with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshspark.llm.components import components
from meshspark.llm.id_filter import id_filter
from meshspark.llm.words import (LOWER, NOT_BLANK, find_words, mix, release_memory, shingle_hashes, small_batches,
                                 text_blocks)
from meshspark.session import run_dir


#: Bits of the bitmap that rules out pairs before their sets are compared.
_PARITY_BITS = 1024


def _sets(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Shingle hashes of blocks of texts, and each text's bounds."""
    for _, data, offsets in text_blocks(texts):
        yield shingle_hashes(find_words(LOWER[data], offsets, NOT_BLANK), length)


def half_keys(sets: np.ndarray, bounds: np.ndarray, halves: int, rows: int) -> np.ndarray:
    """``2 * halves`` half keys per text, each from ``rows`` MinHash values.

    The rows of texts without shingles mean nothing.
    """
    rng = np.random.default_rng(99)
    seeds = rng.integers(0, 1 << 63, (2 * halves, rows, 2), dtype=np.uint64) | np.uint64(1)
    out = np.zeros((len(bounds) - 1, 2 * halves), np.uint64)
    some = np.flatnonzero(np.diff(bounds))
    if len(some):
        for i, band in enumerate(seeds):
            key = np.full(len(some), i, np.uint64)
            for add, times in band:
                key = mix(key + np.minimum.reduceat((sets ^ add) * times, bounds[:-1][some]))
            out[some, i] = key
    return out


def _signatures(length: int, halves: int, rows: int):
    longs = pa.list_(pa.int64())

    @F.arrow_udf("struct<n: bigint, content: binary, left: array<bigint>, right: array<bigint>>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            n, content, keys = [], [], [np.zeros((0, 2 * halves), np.uint64)]
            for sets, bounds in _sets(texts, length):
                n += np.diff(bounds).tolist()
                content += [hashlib.blake2b(sets[a:b].tobytes(), digest_size=16).digest()
                            for a, b in zip(bounds[:-1], bounds[1:])]
                keys.append(half_keys(sets, bounds, halves, rows))
            every = np.concatenate(keys).view(np.int64)
            sides = [pa.ListArray.from_arrays(
                pa.array(np.arange(len(every) + 1) * halves, pa.int32()), pa.array(part.ravel())).cast(longs)
                for part in (every[:, :halves], every[:, halves:])]
            yield pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(content, pa.binary()), *sides],
                                             ["n", "content", "left", "right"])
        release_memory()
    return sign.asNondeterministic()


def parities(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A bitmap per set, in which every shingle flips one bit.

    Two sets differ in at least as many shingles as their bitmaps do in bits.
    """
    out = np.zeros((len(bounds) - 1, _PARITY_BITS // 64), np.int64)
    for low in range(0, len(out), 256):
        own = bounds[low:low + 257]
        owner = np.repeat(np.arange(len(own) - 1), np.diff(own))
        place = (sets[own[0]:own[-1]] % np.uint64(_PARITY_BITS)).astype(np.int64)
        flips = np.bincount(owner * _PARITY_BITS + place, minlength=(len(own) - 1) * _PARITY_BITS)
        bits = np.packbits((flips & 1).astype(np.uint8).reshape(-1, _PARITY_BITS), axis=1)
        out[low:low + 256] = bits.view(np.int64)
    return out


def _candidate_sets(docs: DataFrame, nodes: DataFrame, length: int) -> DataFrame:
    """``node, n, shingles, bits`` of the given nodes; other texts stay where they are."""
    longs = pa.list_(pa.int64())

    @F.arrow_udf("struct<shingles: array<bigint>, bits: array<bigint>>")
    def build(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = list(_sets(texts, length)) or [(np.zeros(0, np.uint64), np.zeros(1, np.int64))]
            ends = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(bounds) for _, bounds in parts]))])
            every = np.concatenate([sets for sets, _ in parts]).view(np.int64)
            bits = np.concatenate([parities(*part) for part in parts])
            at = np.arange(len(bits) + 1) * bits.shape[1]
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(every)).cast(longs),
                 pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(bits.ravel())).cast(longs)],
                ["shingles", "bits"])
        release_memory()

    marked = id_filter(nodes, "node")
    return (docs.filter(marked(F.col("node"))).select("node", build.asNondeterministic()("text").alias("s"))
            .join(nodes, "node", "left_semi").dropDuplicates(["node"])
            .select("node", F.size("s.shingles").alias("n"), "s.*"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` whose full sets reach the similarity."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    both = pairs.join(right, "b").join(left, "a").withColumn(
        "common", F.size(F.array_intersect("sa", "sb")))
    return both.filter(F.col("common") * 100 >= (F.size("sa") + F.size("sb") - F.col("common")) * percent) \
        .select("a", "b")


def _central(shared: DataFrame) -> DataFrame:
    """For each node, the most central node that it shares a key with."""
    weight = shared.groupBy("node").agg(F.sum("members").alias("weight"))
    rank = F.struct("weight", (-F.col("node")).alias("minus"))
    best = shared.join(weight, "node").groupBy("key").agg(F.max(rank).alias("best"))
    return (shared.select("key", "node").join(best, "key").groupBy("node").agg(F.max("best").alias("best"))
            .select(F.col("node").alias("a"), (-F.col("best.minus")).alias("b")).filter("a != b"))


def _open_pairs(shared: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups under one key that can still reach the similarity.

    Two sets of sizes x and y reach it if they share p (x + y) / (100 + p)
    shingles.  So they must share one of their few rarest shingles: as many as a
    set can do without, and one more.  Heavily edited copies have rare shingles
    only, and few others hold those.
    """
    def needed(x: Column, y: Column) -> Column:
        return F.ceil((x + y) * percent / (100 + percent))

    folder = run_dir(shared.sparkSession, "open-nodes")
    rooted = (shared.select("key", "node").join(groups.select(F.col("a").alias("node"), F.col("b").alias("root")),
                                                "node", "left")
              .withColumn("root", F.coalesce("root", "node")).join(sets.select("node", "n"), "node"))
    keys = (rooted.groupBy("key").agg(F.min("root").alias("x"), F.max("root").alias("y"), F.min("n").alias("least"))
            .filter("x != y").select("key", "least"))
    least = F.greatest("least", F.ceil(F.col("n") * percent / 100))
    (rooted.join(keys, "key").groupBy("node", "root", "n").agg(F.min(least).alias("least"))
     .withColumn("spare", F.col("n") - needed(F.col("n"), F.col("least")) + 1).drop("least").write.parquet(folder))
    nodes = shared.sparkSession.read.parquet(folder)

    held = sets.join(nodes.select("node"), "node", "left_semi").select("node", F.explode("shingles").alias("s"))
    common = held.groupBy("s").agg(F.count(F.lit(1)).alias("c")).filter("c > 1")
    rare = held.join(common, "s").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("c", "s"))).alias("rare"))
    left = F.greatest(F.col("spare") - (F.col("n") - F.size("rare")), F.lit(0)).cast("int")
    rows = (rare.join(nodes, "node").join(sets.select("node", "bits"), "node")
            .select("node", "root", "n", "bits", F.explode(F.slice("rare", 1, left)).alias("r"))
            .select("node", "root", "n", "bits", F.col("r.s").alias("s")))
    # Members of a shingle's largest group need no comparison with each other.
    largest = (rows.groupBy("s", "root").agg(F.count(F.lit(1)).alias("c")).groupBy("s")
               .agg(F.max(F.struct("c", "root")).alias("top"), F.count(F.lit(1)).alias("roots")).filter("roots > 1"))
    others = rows.join(largest, "s").filter("root != top.root").select(
        "s", *(F.col(c).alias(f"{c}_") for c in ("node", "root", "n", "bits")))
    differ = sum(F.bit_count(F.get("bits", F.lit(i)).bitwiseXOR(F.get("bits_", F.lit(i))))
                 for i in range(_PARITY_BITS // 64))
    close = differ * (100 + percent) <= (F.col("n") + F.col("n_")) * (100 - percent)
    return (rows.join(others, "s").filter((F.col("root") != F.col("root_")) & close)
            .select(F.greatest("node", "node_").alias("a"), F.least("node", "node_").alias("b")).distinct())


def find_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                     percent: int = 80, halves: int = 10, rows: int = 2) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id, kept``.

    Documents whose sets of ``words``-word shingles overlap by ``percent`` of
    their union are linked; ``component_id`` is the smallest id reachable.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "near-copies")

    def written(name: str, frame: DataFrame) -> DataFrame:
        with small_batches(spark):
            frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    docs = docs.select(F.col(id_col).cast("bigint").alias("node"), F.col(text_col).alias("text"))
    signed = written("signatures", docs.select("node", _signatures(words, halves, rows)("text").alias("s"))
                     .select("node", "s.*"))
    linked = signed.filter("n > 0 AND node IS NOT NULL")
    same = linked.groupBy("content").agg(F.min("node").alias("node"), F.first("left").alias("left"),
                                         F.first("right").alias("right"), F.count(F.lit(1)).alias("copies"))
    same = written("distinct", same)
    keys = same.select("node", F.explode(F.flatten(F.transform("left", lambda x: F.transform(
        "right", lambda y: x.bitwiseXOR(y))))).alias("key"))
    members = keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = written("shared", keys.join(members, "key"))
    sets = written("sets", _candidate_sets(docs, shared.select("node").distinct(), words))

    links = written("links", _confirmed(_central(shared), sets, percent))
    groups = components(links)
    pairs = written("pairs", _open_pairs(shared, groups, sets, percent))
    more = written("more", _confirmed(pairs, sets, percent))
    if not more.isEmpty():
        groups = components(groups.unionByName(more))

    copies = same.filter("copies > 1").select("content", F.col("node").alias("first"))
    return (signed.select("node", "n", "content").join(copies, "content", "left")
            .withColumn("first", F.when(F.col("n") > 0, F.coalesce("first", "node")).otherwise(F.col("node")))
            .join(groups.select(F.col("a").alias("first"), F.col("b").alias("root")), "first", "left")
            .select(F.col("node").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.coalesce("root", "first").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near copies, with all its columns."""
    found = find_near_copies(docs, words=words, percent=percent)
    return docs.join(found.filter(~F.col("kept")).select("doc_id"), "doc_id", "left_anti")
