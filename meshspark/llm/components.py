"""Connected components of a large graph, by large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshspark.session import run_dir


def _state(edges: DataFrame) -> tuple:
    """Number and checksum of the edges, to see whether a step changed any."""
    code = F.pmod(F.xxhash64("a", "b"), F.lit(1 << 31))
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(code)).first())


def components(edges: DataFrame) -> DataFrame:
    """``a, b`` for every node ``a`` that is not the smallest of its component ``b``.

    ``edges`` has integer columns ``a`` and ``b``.  Each step lets every node
    tell its neighbours about the smallest node it knows; a node's neighbours
    are never gathered, only joined with that one value.
    """
    spark = edges.sparkSession
    folder = run_dir(spark, "components")

    def written(step: int, frame: DataFrame) -> DataFrame:
        frame.write.parquet(f"{folder}/{step}")
        return spark.read.parquet(f"{folder}/{step}")

    edges = written(0, edges.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, step = _state(edges), 0
    while before[0]:
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(
            F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        edges = written(step, small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        now = _state(edges)
        if now == before:
            break
        before = now
    return edges
