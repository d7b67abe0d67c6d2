"""Publishing domain products, their roll-ups and the cross-domain join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_of_column(as_of: dt.datetime | str | None) -> Column:
    """A constant timestamp column for a publication time.

    ``None`` means the query's start time (``current_timestamp`` is fixed for
    the whole query).  Strings are read as ISO local times in UTC; naive
    datetimes are taken as UTC.
    """
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (as_of - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def publish(df: DataFrame, domain: str, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Stamp rows with their domain and one publication time.

    Existing ``domain`` or ``timestamp`` columns are replaced, not duplicated.
    """
    return df.withColumns({"domain": F.lit(domain), "timestamp": as_of_column(as_of)})


def daily_sales(sales: DataFrame) -> DataFrame:
    """Total amount per calendar date; NULL dates form one group.

    Partial sums run before the shuffle, so hot dates cost one row per task.
    """
    return sales.groupBy("date").agg(F.sum("amount").alias("daily_sales"))


def customer_tiers(customers: DataFrame) -> DataFrame:
    """Number of customer rows per exact tier text."""
    return customers.groupBy("tier").agg(F.count(F.lit(1)).alias("customers_count"))


def products_by_category(products: DataFrame) -> DataFrame:
    """Number of product rows per exact category text."""
    return products.groupBy("category").agg(F.count(F.lit(1)).alias("products_count"))


def join_with_suffix(left: DataFrame, right: DataFrame, key: str,
                     how: str = "inner", suffix: str = "_right") -> DataFrame:
    """Equi-join on ``key`` (emitted once, first); clashing right columns get a suffix.

    The physical join is left to Catalyst and adaptive execution: a broadcast
    when the statistics show a small side, otherwise a sort-merge join whose
    skewed partitions AQE splits.
    """
    renamed = {c: c + suffix for c in right.columns if c != key and c in left.columns}
    joined = left.join(right.withColumnsRenamed(renamed), on=key, how=how)
    right_plain = [c for c in right.columns if c != key and c not in renamed]
    ordered = ([key] + [c for c in left.columns if c != key] + right_plain
               + [renamed[c] for c in right.columns if c in renamed])
    return joined.select(*ordered)


def sales_with_customer(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join of published sales and customers on ``customer_id``."""
    return join_with_suffix(sales, customers, "customer_id")


def agreed_value(df: DataFrame, key: str, column: str) -> DataFrame:
    """One row per key: the only value that its rows have, NULL if they differ or have none."""
    low, high = F.min(column), F.max(column)
    return df.groupBy(key).agg(F.when(low == high, low).alias(column))


def sales_by_tier_and_category(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Total sales per customer tier and product category; every sales row counts once.

    Sales are added up per customer and category before they meet the customers,
    so a customer with many sales is a few rows in that join.
    """
    per_customer = (sales.join(agreed_value(products, "product_id", "category"), "product_id", "left")
                    .groupBy("customer_id", "category")
                    .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("rows")))
    return (per_customer.join(agreed_value(customers, "customer_id", "tier"), "customer_id", "left")
            .groupBy("tier", "category").agg(F.sum("amount").alias("total_sales"), F.sum("rows").alias("sales_count")))


def unmatched_sales(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Sales rows whose customer or product is ``missing`` (NULL) or ``unknown`` in its domain.

    Each side is reduced to its distinct ids first, so repeated ids never repeat a sale.
    """
    columns = sales.columns
    for name, side in (("customer", customers), ("product", products)):
        key = f"{name}_id"
        ids = side.select(key).distinct().withColumn("found", F.lit(True))
        sales = (sales.join(ids, key, "left")
                 .withColumn(f"{name}_status", F.when(F.col(key).isNull(), "missing")
                             .when(F.col("found"), "known").otherwise("unknown")).drop("found"))
    return sales.filter("customer_status != 'known' OR product_status != 'known'").select(
        *columns, "customer_status", "product_status")


def with_newest_records(products: DataFrame, records: DataFrame) -> DataFrame:
    """The product list brought up to date from fetched records.

    ``records`` has ``fetched_at``, ``request_id`` and ``position`` beside the
    product's columns; the newest record of an id replaces all its listed rows.
    Records without an id are left out.
    """
    values = [c for c in products.columns if c != "product_id"]
    newest = (records.filter(F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.max_by(F.struct(*values), F.struct("fetched_at", "request_id", "position")).alias("r"))
              .select("product_id", "r.*"))
    return products.join(newest, "product_id", "left_anti").select(*products.columns).unionByName(newest)
