"""Publishing, roll-ups and the cross-domain join on small frames."""

from __future__ import annotations

import datetime as dt

from meshspark.operators import products as P


def test_publish_replaces_existing_stamps(spark):
    df = spark.createDataFrame([("x", "old", 1)], "a STRING, domain STRING, timestamp INT")
    out = P.publish(df, "sales", "2024-02-01 00:00:00")
    assert out.columns == ["a", "domain", "timestamp"]
    row = out.collect()[0]
    assert row["domain"] == "sales" and row["timestamp"] == dt.datetime(2024, 2, 1)


def test_publish_time_is_one_value(spark):
    out = P.publish(spark.range(1000).repartition(8), "sales")
    assert out.select("timestamp").distinct().count() == 1


def test_daily_sales_null_group_and_all_null_sum(spark):
    rows = [(dt.date(2024, 1, 1), 1.5), (dt.date(2024, 1, 1), -0.5), (None, 2.0), (None, None),
            (dt.date(2024, 1, 2), None)]
    out = {r["date"]: r["daily_sales"] for r in
           P.daily_sales(spark.createDataFrame(rows, "date DATE, amount DOUBLE")).collect()}
    assert out == {dt.date(2024, 1, 1): 1.0, None: 2.0, dt.date(2024, 1, 2): None}


def test_tiers_compare_text_exactly(spark):
    rows = [("a", "premium"), ("b", "Premium "), ("c", None), ("c", None)]
    out = {r["tier"]: r["customers_count"] for r in
           P.customer_tiers(spark.createDataFrame(rows, "customer_id STRING, tier STRING")).collect()}
    assert out == {"premium": 1, "Premium ": 1, None: 2}


def test_join_orders_columns_and_suffixes_clashes(spark):
    sales = P.publish(spark.createDataFrame([("c1", 1.0), ("c1", 2.0), (None, 3.0), ("c2", 4.0)],
                                            "customer_id STRING, amount DOUBLE"), "sales", "2024-02-01")
    customers = P.publish(spark.createDataFrame([("c1", "n1"), ("c1", "n1b"), (None, "nn")],
                                                "customer_id STRING, name STRING"), "customer", "2024-02-01")
    out = P.sales_with_customer(sales, customers)
    assert out.columns == ["customer_id", "amount", "domain", "timestamp", "name",
                           "domain_right", "timestamp_right"]
    rows = out.collect()
    assert len(rows) == 4 and {r["domain_right"] for r in rows} == {"customer"}
