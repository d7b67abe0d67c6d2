"""Alert rules, alert digests, quality history and the durable metrics log."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshspark.functions.columns import six_decimals
from meshspark.operators.quality import METRICS_SCHEMA

# Default alert rules: a metric whose name contains the key alerts when its
# value is strictly below the threshold.
DEFAULT_RULES = [("completeness", 0.95), ("uniqueness", 0.9), ("total_records", 1000.0)]

RULES_SCHEMA = "key STRING, threshold DOUBLE"

def default_rules(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(DEFAULT_RULES, RULES_SCHEMA)


def _metric_substrings(names: DataFrame) -> DataFrame:
    """Every substring of every metric name, the empty one included."""
    subs = F.expr(
        "CASE WHEN length(metric) > 0 THEN array_distinct(concat(array(''), "
        "flatten(transform(sequence(1, length(metric)), i -> transform(sequence(i, length(metric)), "
        "j -> substring(metric, i, j - i + 1)))))) ELSE array('') END")
    return names.select("metric", F.explode(subs).alias("sub"))


def rules_by_metric(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """``metric, rule_key, threshold``: the rules of every metric name that was logged.

    There are few distinct names, so they are matched by an equi-join on their substrings.
    """
    rules = rules.select(F.col("key").alias("rule_key"), "threshold")
    return _metric_substrings(metrics.select("metric").distinct()) \
        .join(rules, F.col("sub") == F.col("rule_key")).select("metric", "rule_key", "threshold").distinct()


def alerts(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Every (distinct metric row, rule) where the metric name contains the
    rule key and the value is strictly below the threshold.

    NULL and NaN values never alert (NaN sorts above every number in Spark).
    Rules are matched to the distinct metric names and then joined to the log on
    the name.  Only alerting rows are de-duplicated, so the shuffle carries
    alerts, not the whole log.
    """
    logged = metrics.select("product_name", "timestamp", "metric", "value")
    return logged.join(rules_by_metric(logged, rules), "metric").filter(F.col("value") < F.col("threshold")).select(
        "product_name", "timestamp", "metric", "value", "rule_key", "threshold").distinct()


def alert_line(metric: str = "metric", value: str = "value", threshold: str = "threshold"):
    """'Alert: <metric> = <v> is below threshold <t>' with six-decimal numbers."""
    return F.concat(F.lit("Alert: "), F.col(metric), F.lit(" = "), six_decimals(F.col(value)),
                    F.lit(" is below threshold "), six_decimals(F.col(threshold)))


def alert_digest(alert_rows: DataFrame) -> DataFrame:
    """One message per report: its alert lines in code-point order, joined by
    line feeds.  A report's lines are bounded by its number of metrics."""
    return alert_rows.groupBy("product_name", "timestamp").agg(
        F.count(F.lit(1)).alias("alert_count"),
        F.array_join(F.array_sort(F.collect_list(alert_line())), "\n").alias("message"))


def incidents(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """Unbroken runs of reports in which a metric stays below a rule's threshold.

    A report is bad when any value logged at its time is below the threshold; NULL
    and NaN values count as not logged.  ``recovered_at`` is the next good report's
    time, NULL while the incident is open.

    The log shrinks to one row per metric and time before it is put in order.  A
    series has a row per report of one product, so a task can hold it.
    """
    valued = metrics.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    lowest = valued.groupBy("product_name", "metric", "timestamp").agg(F.min("value").alias("value"))
    series = ["product_name", "metric", "rule_key", "threshold"]
    bad = F.col("value") < F.col("threshold")
    judged = lowest.join(rules_by_metric(valued, rules), "metric").withColumn("bad", bad)
    # A good report closes the run of bad ones before it, so both get the same number.
    before = Window.partitionBy(*series).orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    runs = judged.withColumn("run", F.coalesce(F.count_if(~F.col("bad")).over(before), F.lit(0)))
    at = F.when(F.col("bad"), F.col("timestamp"))
    return (runs.groupBy(*series, "run")
            .agg(F.min(at).alias("opened_at"), F.max(at).alias("last_bad_at"),
                 F.max(F.when(~F.col("bad"), F.col("timestamp"))).alias("recovered_at"),
                 F.count(at).alias("bad_reports"), F.min("value").alias("lowest_value"))
            .filter("bad_reports > 0").drop("run"))


def drifting(metrics: DataFrame, limit: float = 3.0) -> DataFrame:
    """Logged values more than ``limit`` standard deviations from their metric's history.

    The history of a value is all that was logged for its product and metric up to
    its time, itself included, so later reports change no earlier result.  Equal rows
    count once; values that are no finite numbers are ignored.

    As copies are removed first, a series has few rows per report of one product.
    Its running figures are computed in one pass over the sorted rows.
    """
    finite = metrics.filter(F.abs("value") < F.lit(float("inf"))).select(
        "product_name", "timestamp", "metric", "value").distinct()
    history = Window.partitionBy("product_name", "metric").orderBy("timestamp").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    spread = F.when(F.min("value").over(history) < F.max("value").over(history), F.stddev_samp("value").over(history))
    return (finite.withColumns({"history_size": F.count(F.lit(1)).over(history),
                                "history_mean": F.avg("value").over(history), "spread": spread})
            .withColumn("zscore", (F.col("value") - F.col("history_mean")) / F.nullif("spread", F.lit(0.0)))
            .filter(F.abs("zscore") > limit).drop("spread"))


def newest_rows(metrics: DataFrame) -> DataFrame:
    """The log rows of each product's newest report."""
    last = metrics.groupBy("product_name").agg(F.max("timestamp").alias("timestamp"))
    return metrics.join(last, ["product_name", "timestamp"], "left_semi")


def newest_reports(metrics: DataFrame) -> DataFrame:
    """``product_name, timestamp, metrics`` of each product's newest report.

    ``metrics`` lists names and values as text with six decimals, by name; of
    several values the smallest counts, and those that are no numbers are left out.
    """
    finite = F.when(F.abs("value") < F.lit(float("inf")), F.col("value"))
    each = newest_rows(metrics).groupBy("product_name", "timestamp", "metric").agg(F.min(finite).alias("value"))
    pair = F.when(F.col("value").isNotNull(),
                  F.struct(F.col("metric").alias("key"), six_decimals(F.col("value")).alias("value")))
    return each.groupBy("product_name", "timestamp").agg(F.array_sort(F.collect_list(pair)).alias("metrics"))


def combined_reports(batches: DataFrame) -> DataFrame:
    """``product_name, metric, value``: metrics of all batches of a product taken together.

    ``batches`` holds a report per ``product_name, stream, batch_id``.  Shares are
    turned back into numbers of rows and added up, so it doesn't matter how rows
    were dealt into batches.  Uniqueness can't be combined and is left out.
    """
    report = ["product_name", "stream", "batch_id"]
    totals = batches.filter((F.col("metric") == "total_records") & (F.col("value") > 0)).select(
        *report, F.col("value").alias("total"))
    shares = batches.filter(F.col("metric").rlike("_(completeness|empty_strings|negative_values)$"))
    rows = (shares.join(totals, report).groupBy("product_name", "metric")
            .agg((F.sum(F.round(F.col("value") * F.col("total"))) / F.sum("total")).alias("value")))
    return rows.unionByName(totals.groupBy("product_name").agg(F.sum("total").alias("value"))
                            .select("product_name", F.lit("total_records").alias("metric"), "value"))


def with_alert_counts(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """``metrics`` (``product_name, metric, value``) with the number of rules each one breaks."""
    broken = (metrics.join(rules_by_metric(metrics, rules), "metric").filter(F.col("value") < F.col("threshold"))
              .groupBy("product_name", "metric").agg(F.count(F.lit(1)).alias("alerts")))
    return metrics.join(broken, ["product_name", "metric"], "left").withColumn(
        "alerts", F.coalesce("alerts", F.lit(0)).cast("bigint"))


def quality_history(metrics: DataFrame) -> DataFrame:
    """One row per report with all its metrics as a map.

    Repeated log rows count once.  Copies are collapsed first, by an
    aggregate that de-duplicates on the map side, so even a report replayed
    into a third of the log never reaches one task whole; the per-report maps
    are then built from at most one row per metric.
    """
    one_per_metric = metrics.groupBy("product_name", "timestamp", "metric") \
        .agg(F.first("value").alias("value"))
    return one_per_metric.groupBy("product_name", "timestamp").agg(
        F.map_from_entries(F.collect_list(F.struct("metric", "value"))).alias("metrics"))


def history_of(spark: SparkSession, reports: list) -> DataFrame:
    """Quality history of in-hand reports (``QualityReport`` objects); none give no rows."""
    metrics = spark.createDataFrame([], METRICS_SCHEMA)
    for r in reports:
        metrics = metrics.unionByName(r.metrics)
    return quality_history(metrics)


def alert_message(report, rules: DataFrame) -> DataFrame:
    """The alert message of one report: one row, or none when nothing alerts."""
    return alert_digest(alerts(report.metrics, rules))


class MetricsLog:
    """A Parquet table of quality metrics that reads and streams share.

    Reports of reads are only ever appended.  A stream's reports carry the
    stream's name and batch id; a batch that runs again replaces its own report.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, metrics: DataFrame, stream: str | None = None, batch_id: int | None = None) -> None:
        rows = metrics.select("product_name", "timestamp", "metric", "value",
                              F.lit(stream or "reads").alias("stream"),
                              F.lit(-1 if batch_id is None else batch_id).cast("bigint").alias("batch_id"))
        (rows.write.mode("append" if stream is None else "overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("product_name", "stream", "batch_id").parquet(self.path))

    def _read(self, schema: str) -> DataFrame:
        try:
            df = self.spark.read.schema(schema).parquet(self.path)
            df.schema  # resolves the path now, so a missing log is caught here
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)
        return df

    def read(self) -> DataFrame:
        """The logged metrics; an empty frame while nothing has been logged."""
        return self._read(METRICS_SCHEMA).select("product_name", "timestamp", "metric", "value")

    def batches(self) -> DataFrame:
        """The metrics that streams logged, with their ``stream`` and ``batch_id``."""
        return self._read(f"{METRICS_SCHEMA}, stream STRING, batch_id BIGINT").filter("batch_id >= 0")
