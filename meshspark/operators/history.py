"""Values as they were at an earlier moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts over which rows without a key are spread.
_SPREAD = 1024


def with_value_at(rows: DataFrame, changes: DataFrame, key: str, value: str, time_col: str = "timestamp",
                  span: str = "HOUR") -> DataFrame:
    """``rows`` with the newest ``value`` of their key at their own time, and since when it held.

    ``changes`` holds ``key``, ``value`` and ``time_col``; changes to NULL are ignored.
    Of several values at one time the largest counts.  Rows without a key, or without
    an earlier change, get NULL.  The new columns are ``value`` and ``<value>_<time_col>``.

    Keys are cut into spans of time, so a key with very many rows is worked on in
    many tasks.  What a span starts with comes from one small row per earlier span.
    """
    change = F.struct(F.col(time_col).alias("at"), F.col(value).alias("value"))
    kept = changes.filter(F.col(value).isNotNull() & F.col(key).isNotNull()).select(key, time_col, change.alias("__change"))
    row = F.struct(*rows.columns)
    both = rows.select(key, time_col, row.alias("__row")).unionByName(kept, allowMissingColumns=True) \
        .withColumn("__span", F.date_trunc(span, time_col))

    earlier = Window.partitionBy(key).orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
    starts = (both.filter(F.col(key).isNotNull()).groupBy(key, "__span").agg(F.max("__change").alias("last"))
              .select(key, "__span", F.max("last").over(earlier).alias("__start")).filter("__start IS NOT NULL"))
    spread = F.when(F.col(key).isNull(), F.pmod(F.xxhash64("__row"), F.lit(_SPREAD)))
    so_far = Window.partitionBy(key, "__span", "__spread").orderBy(time_col).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (both.withColumn("__spread", spread).withColumn("__newest", F.max("__change").over(so_far))
            .filter("__row IS NOT NULL").join(starts, [key, "__span"], "left")
            .withColumn("__newest", F.coalesce("__newest", "__start"))
            .select("__row.*", F.col("__newest.value").alias(value), F.col("__newest.at").alias(f"{value}_{time_col}")))
