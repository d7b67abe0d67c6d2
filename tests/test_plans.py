"""Physical plans: the shapes that keep the jobs scalable."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from meshspark.operators import access as A
from meshspark.operators import catalog as C
from meshspark.operators import products as P
from meshspark.operators import quality as Q
from meshspark.plans import jobs


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def skew_conf(spark):
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_hot_customer_is_split_by_adaptive_skew_join(spark, skew_conf):
    # A third of the sales rows carry one customer id.
    sales = spark.range(60000).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("C"), (F.col("id") % 5000).cast("string"))).alias("customer_id"),
        F.lit(None).cast("date").alias("date"), F.lit("P").alias("product_id"),
        F.col("id").cast("double").alias("amount"))
    customers = spark.range(5000).select(
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("customer_id"),
        F.lit("n").alias("name"), F.lit("e").alias("email"), F.lit("t").alias("tier")) \
        .unionByName(spark.createDataFrame([("HOT", "h", "e", "t")], "customer_id STRING, name STRING, email STRING, tier STRING"))
    joined = P.sales_with_customer(P.publish(sales, "sales", "2024-02-01"),
                                   P.publish(customers, "customer", "2024-02-01"))
    assert len(joined.collect()) == 60000
    final = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in final and "skew=true" in final


def test_rollup_aggregates_partially_before_the_shuffle(spark, sf0001):
    plan = executed(jobs.daily_sales(spark, sf0001))
    assert "partial_sum" in plan
    assert plan.index("partial_sum") > plan.index("Exchange")  # partial aggregate sits below it


def test_zscore_bounds_reach_the_parquet_reader(spark, sf0001):
    plan = executed(jobs.quality_zscore_anomalies(spark, sf0001))
    assert re.search(r"PushedFilters: \[[^\]]*Or\(GreaterThan\(amount,", plan)
    for shape in ("Window", "CartesianProduct", "BroadcastNestedLoopJoin", "SortMergeJoin"):
        assert shape not in plan


def test_entitlements_are_equi_joins(spark, sf0001):
    plan = executed(jobs.access_domain_policy(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_many_term_search_needs_no_join_or_shuffle(spark, sf0001):
    plan = executed(jobs.catalog_search_terms(spark, sf0001))
    assert "Join" not in plan and "Exchange" not in plan


def test_batch_jobs_run_no_python(spark, sf0001):
    names = [n for n in ("daily_sales", "customer_tiers", "sales_with_customer", "quality_report",
                         "quality_history", "quality_alerts", "quality_alert_digest",
                         "access_domain_policy", "catalog_resolve_names", "stream_payload_decode",
                         "stream_corrupt_payloads", "quality_zscore_anomalies",
                         "api_ingest", "api_failed_requests")]
    for name in names:
        plan = executed(getattr(jobs, name)(spark, sf0001))
        assert "Python" not in plan and "MapInPandas" not in plan, name


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = executed(jobs.customer_tiers(spark, sf0001))
    assert "ReadSchema: struct<tier:string>" in plan
    plan = executed(jobs.catalog_lookup(spark, sf0001))
    assert "EqualTo(name,sales)" in plan


def test_search_and_register_stay_lazy(spark):
    catalog = spark.createDataFrame([], C.CATALOG_SCHEMA)
    out = C.register(catalog, C.PLATFORM_ENTRIES)
    assert [r["entry_seq"] for r in out.orderBy("entry_seq").collect()] == [1, 2, 3, 4, 5, 6]
    users = spark.createDataFrame([], "id STRING, roles ARRAY<STRING>, teams ARRAY<STRING>")
    assert A.DomainPolicy().grants(users, catalog).count() == 0
    assert Q.zscore_anomalies(spark.createDataFrame([], "x DOUBLE")).count() == 0
