"""Data-quality profiling: row count, completeness, uniqueness, type checks
and z-score outliers.

The whole profile is one aggregate over one scan.  Every ratio divides by
all rows (NULLs and repeats included) with ``try_divide``, so an empty frame
gives NULL ratios instead of an error.  Metrics come back as a long frame
``(product_name, timestamp, metric, value)`` that can be appended to a log.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshspark.functions.columns import col_of

METRICS_SCHEMA = "product_name STRING, timestamp BIGINT, metric STRING, value DOUBLE"

# Types that get a negative-value metric and a z-score: int, bigint, double.
NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType)

# Relative standard deviation used when approximate uniqueness is opted into.
APPROX_RSD = 0.01


def is_numeric(data_type: T.DataType) -> bool:
    return isinstance(data_type, NUMERIC_TYPES)


def is_comparable(data_type: T.DataType) -> bool:
    """Whether Spark can compare values of this type (needed for distinct)."""
    if isinstance(data_type, (T.MapType, T.VariantType)):
        return False
    if isinstance(data_type, T.ArrayType):
        return is_comparable(data_type.elementType)
    if isinstance(data_type, T.StructType):
        return all(is_comparable(f.dataType) for f in data_type.fields)
    return True


FAMILIES = ("total_records", "completeness", "uniqueness", "empty_strings", "negative_values")


def metric_columns(df: DataFrame, approx_uniqueness: bool = False,
                   families: tuple[str, ...] = FAMILIES) -> list[tuple[str, Column]]:
    """(metric name, aggregate expression) pairs of the standard profile,
    limited to the given metric families."""
    unknown = set(families) - set(FAMILIES)
    if unknown:
        raise ValueError(f"unknown metric families {sorted(unknown)}")
    total = F.count(F.lit(1))
    pairs: list[tuple[str, Column]] = []
    if "total_records" in families:
        pairs.append(("total_records", total.cast("double")))
    if "completeness" in families:
        for field in df.schema.fields:
            c = col_of(field.name)
            pairs.append((f"{field.name}_completeness", F.try_divide(F.count(c), total)))
    for field in df.schema.fields:
        if "uniqueness" not in families or not is_comparable(field.dataType):
            continue
        # Distinct non-NULL values, plus one when a NULL is present: NULL
        # counts as one value.
        c = col_of(field.name)
        has_null = F.max(c.isNull().cast("int"))
        if approx_uniqueness:
            distinct = F.approx_count_distinct(c, APPROX_RSD) + has_null
        else:
            distinct = F.count_distinct(c) + has_null
        pairs.append((f"{field.name}_uniqueness", F.try_divide(distinct, total)))
    for field in df.schema.fields:
        c = col_of(field.name)
        if isinstance(field.dataType, T.StringType) and "empty_strings" in families:
            pairs.append((f"{field.name}_empty_strings",
                          F.try_divide(F.count_if(c == F.lit("")), total)))
        elif is_numeric(field.dataType) and "negative_values" in families:
            pairs.append((f"{field.name}_negative_values",
                          F.try_divide(F.count_if(c < F.lit(0)), total)))
    return pairs


def profile(df: DataFrame, approx_uniqueness: bool = False,
            families: tuple[str, ...] = FAMILIES) -> DataFrame:
    """Metrics of a frame as ``(metric, value)`` rows, from one aggregate.

    ``families`` limits the profile (and the work) to some metric families.
    """
    pairs = metric_columns(df, approx_uniqueness, families)
    if not pairs:
        return df.sparkSession.createDataFrame([], "metric STRING, value DOUBLE")
    packed = F.array(*[F.struct(F.lit(name).alias("metric"),
                                expr.cast("double").alias("value"))
                       for name, expr in pairs])
    return df.agg(packed.alias("m")).select(F.inline("m"))


# Bound of the pre-filter, in deviations: a little under 3 so that it keeps
# every row whose rounded score can exceed 3.
PREFILTER_DEVIATIONS = 2.99999


def _finite(c: Column) -> Column:
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def zscore_anomalies(df: DataFrame, columns: list[str] | None = None) -> DataFrame | None:
    """Rows where any numeric column lies more than three sample deviations
    from its mean, with a ``<col>_zscore`` column per numeric column.

    Mean and deviation are taken over non-NULL finite values by one global
    aggregate; its single row is the only thing brought to the driver.  The
    bounds then become literal predicates (``x > hi OR x < lo``) that reach
    the Parquet reader, so row groups whose min/max lie inside the bounds are
    skipped; the exact test on the rounded score follows.  No window and no
    join is needed.  A zero or NULL deviation, or a NULL or non-finite value,
    gives a NULL score.  Returns None when the frame has no numeric column.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    if not columns:
        return None
    stats = df.agg(*[
        F.struct(F.avg(_finite(col_of(c))).alias("mean"),
                 F.stddev_samp(_finite(col_of(c))).alias("sd")).alias(f"s{i}")
        for i, c in enumerate(columns)
    ]).first()

    scores, prefilter, flagged = {}, F.lit(False), F.lit(False)
    for i, c in enumerate(columns):
        mean, sd = stats[f"s{i}"]["mean"], stats[f"s{i}"]["sd"]
        name = f"{c}_zscore"
        if mean is None or sd is None or sd == 0:
            scores[name] = F.lit(None).cast("double")
            continue
        x = _finite(col_of(c))
        scores[name] = F.when(x.isNotNull(), F.round((x - F.lit(mean)) / F.lit(sd), 6))
        reach = PREFILTER_DEVIATIONS * sd
        prefilter = prefilter | (col_of(c) > F.lit(mean + reach)) | (col_of(c) < F.lit(mean - reach))
        flagged = flagged | (F.abs(col_of(name)) > F.lit(3.0))
    return df.filter(prefilter).withColumns(scores).filter(flagged)


@dataclass
class QualityReport:
    """A profile of one frame: lazy metrics, and outlier rows on request."""

    product_name: str
    timestamp: int
    metrics: DataFrame
    frame: DataFrame

    @cached_property
    def anomalies(self) -> DataFrame | None:
        """Outlier rows; the first use reads the frame for means and deviations."""
        return zscore_anomalies(self.frame)


def quality_report(df: DataFrame, product_name: str, report_time_ms: int | None = None,
                   approx_uniqueness: bool = False) -> QualityReport:
    """Profile a frame and stamp the metrics with the product and report time.

    ``report_time_ms`` defaults to now, in epoch milliseconds.
    """
    ts = int(time.time() * 1000) if report_time_ms is None else int(report_time_ms)
    metrics = profile(df, approx_uniqueness).select(
        F.lit(product_name).alias("product_name"),
        F.lit(ts).cast("bigint").alias("timestamp"),
        "metric", "value")
    return QualityReport(product_name, ts, metrics, df)
