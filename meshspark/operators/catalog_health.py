"""How well the catalog's products keep what they declare and what is asked of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshspark.operators.monitoring import alerts, newest_rows

#: Columns that publishing adds to a product, which its owner does not declare.
PUBLICATION_STAMPS = ["domain", "timestamp"]

_DELIVERED = "_completeness"


def _first_entries(catalog: DataFrame, column: str) -> DataFrame:
    """``name, entry_seq`` and one more column of each name's first entry."""
    return catalog.groupBy("name").agg(F.min(F.struct("entry_seq", column)).alias("first")).select("name", "first.*")


def schema_drift(catalog: DataFrame, metrics: DataFrame) -> DataFrame:
    """Columns that a product declares but does not deliver, or delivers without declaring.

    A schema is written as ``column:type, column:type``.  What is delivered shows in
    the product's newest quality report, which has a completeness metric for every
    column.  Products without a report are not judged.  Types are not compared.
    """
    parts = F.filter(F.split(F.coalesce("schema", F.lit("")), ", "), lambda part: part.contains(":"))
    declared = _first_entries(catalog, "schema").select(
        "name", "entry_seq", F.transform(parts, lambda part: F.substring_index(part, ":", 1)).alias("declared"))
    column = F.when(F.col("metric").endswith(_DELIVERED),
                    F.expr(f"left(metric, length(metric) - {len(_DELIVERED)})"))
    delivered = newest_rows(metrics).groupBy(
        F.col("product_name").alias("name"), F.col("timestamp").alias("report_timestamp")).agg(
        F.collect_set(column).alias("delivered"))

    def only(here: str, there: str, status: str):
        return F.transform(F.array_except(here, there), lambda c: F.struct(c.alias("column"), F.lit(status).alias("status")))

    stamps = F.array(*map(F.lit, PUBLICATION_STAMPS))
    undeclared = F.filter(only("delivered", "declared", "undeclared"), lambda c: ~F.array_contains(stamps, c["column"]))
    return declared.join(delivered, "name").select(
        "name", "entry_seq", F.inline(F.concat(only("declared", "delivered", "missing"), undeclared)),
        "report_timestamp").select("name", "entry_seq", "column", "status", "report_timestamp")


def domain_scorecard(catalog: DataFrame, metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """For every domain and alert rule, how many products fail the rule now.

    Only newest reports count.  ``products`` and ``reported`` are the domain's
    products and those with a report; ``alerts`` can exceed ``failing``, as several
    metrics of a product can break one rule.
    """
    products = _first_entries(catalog, "domain").select(F.col("name").alias("product_name"), "domain")
    newest = newest_rows(metrics)
    reported = newest.select("product_name").distinct().withColumn("reported", F.lit(1))
    domains = products.join(reported, "product_name", "left").groupBy("domain").agg(
        F.count(F.lit(1)).alias("products"), F.count("reported").alias("reported"))
    broken = (alerts(newest, rules).groupBy("product_name", "rule_key").agg(F.count(F.lit(1)).alias("alerts"))
              .join(products, "product_name").groupBy("domain", "rule_key")
              .agg(F.count(F.lit(1)).alias("failing"), F.sum("alerts").alias("alerts")))
    # The scorecard has a line for every pair, so its size is that of this join.
    lines = domains.crossJoin(rules.select(F.col("key").alias("rule_key"), "threshold"))
    return lines.join(broken, ["domain", "rule_key"], "left").select(
        "domain", "rule_key", "threshold", "products", "reported",
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("failing", "alerts")))
