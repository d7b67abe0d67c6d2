"""Quality profile, alerts and z-scores on small frames built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from meshspark.operators import monitoring as M
from meshspark.operators import quality as Q

PROFILE_ROWS = [(1, "a", 10.0), (2, "", -5.0), (3, None, None), (4, "a", 0.0), (5, " ", None)]
PROFILE_SCHEMA = "id BIGINT, s STRING, x DOUBLE"


def metrics_of(df):
    return {r["metric"]: r["value"] for r in Q.profile(df).collect()}


def test_profile_small_frame(spark):
    m = metrics_of(spark.createDataFrame(PROFILE_ROWS, PROFILE_SCHEMA))
    assert m == {
        "total_records": 5.0,
        "id_completeness": 1.0, "s_completeness": 0.8, "x_completeness": 0.6,
        "id_uniqueness": 1.0, "s_uniqueness": 0.8, "x_uniqueness": 0.8,
        "s_empty_strings": 0.2, "id_negative_values": 0.0, "x_negative_values": 0.2,
    }


def test_alerts_on_small_frame(spark):
    report = Q.quality_report(spark.createDataFrame(PROFILE_ROWS, PROFILE_SCHEMA), "t", 1)
    found = {r["metric"] for r in M.alerts(report.metrics, M.default_rules(spark)).collect()}
    assert found == {"total_records", "s_completeness", "s_uniqueness",
                     "x_completeness", "x_uniqueness"}


def test_empty_frame_gives_null_ratios_and_one_alert(spark):
    df = spark.createDataFrame([], PROFILE_SCHEMA)
    m = metrics_of(df)
    assert m["total_records"] == 0.0
    assert all(v is None for k, v in m.items() if k != "total_records")
    report = Q.quality_report(df, "t", 1)
    found = [r["metric"] for r in M.alerts(report.metrics, M.default_rules(spark)).collect()]
    assert found == ["total_records"]


def test_threshold_is_strict_and_one_metric_can_fire_two_rules(spark):
    rows = [("p", 1, "a_completeness", 0.95), ("p", 1, "uniqueness_score_completeness", 0.5),
            ("p", 1, "b_uniqueness", float("nan")), ("p", 1, "c_uniqueness", None)]
    metrics = spark.createDataFrame(rows, Q.METRICS_SCHEMA)
    found = sorted((r["metric"], r["rule_key"])
                   for r in M.alerts(metrics, M.default_rules(spark)).collect())
    assert found == [("uniqueness_score_completeness", "completeness"),
                     ("uniqueness_score_completeness", "uniqueness")]


def test_metrics_alone_start_no_outlier_job(spark, monkeypatch):
    def fail(*_):
        raise AssertionError("outliers were not asked for")

    monkeypatch.setattr(Q, "zscore_anomalies", fail)
    report = Q.quality_report(spark.range(3).selectExpr("CAST(id AS DOUBLE) AS x"), "p", 1)
    assert report.metrics.count() > 0


def test_large_numbers_in_messages(spark):
    from meshspark.functions.columns import six_decimals

    row = spark.createDataFrame([(1e13, 1e20, 0.1234565)], "a DOUBLE, b DOUBLE, c DOUBLE") \
        .select(*(six_decimals(F.col(c)) for c in ("a", "b", "c"))).first()
    assert tuple(row)[:2] == ("10000000000000.000000", "100000000000000000000.000000")


def test_odd_types_profile_without_error(spark):
    df = spark.sql("SELECT 'v' AS `a.b`, CAST(-1.5 AS FLOAT) AS f, CAST(-2 AS DECIMAL(9,2)) AS d, "
                   "map('k', 1) AS m")
    m = metrics_of(df)
    assert "m_uniqueness" not in m and "m_completeness" in m
    assert not any(k.endswith("_negative_values") for k in m)
    assert m["a.b_uniqueness"] == 1.0


def test_approximate_uniqueness_is_close(spark):
    df = spark.range(0, 20000).select((F.col("id") % 7000).alias("k"))
    exact = metrics_of(df)["k_uniqueness"]
    approx = {r["metric"]: r["value"] for r in Q.profile(df, approx_uniqueness=True).collect()}
    assert abs(approx["k_uniqueness"] - exact) / exact < 0.05


def zscores(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    return [r["x_zscore"] for r in Q.zscore_anomalies(df).collect()]


def test_zscore_one_outlier(spark):
    assert zscores(spark, [10.0] * 10 + [1000.0]) == [3.015113]


def test_zscore_ten_rows_cannot_exceed_three(spark):
    assert zscores(spark, [10.0] * 9 + [1000.0]) == []


def test_zscore_ignores_null_and_nan(spark):
    assert zscores(spark, [10.0] * 10 + [1000.0, None, float("nan")]) == [3.015113]


@pytest.mark.parametrize("values", [[5.0] * 20, [5.0]])
def test_zscore_constant_or_single_row(spark, values):
    assert zscores(spark, values) == []


def test_zscore_none_without_numeric_columns(spark):
    assert Q.zscore_anomalies(spark.createDataFrame([("a",)], "s STRING")) is None


def test_profile_is_one_scan_without_python(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame(PROFILE_ROWS, PROFILE_SCHEMA).write.parquet(path)
    plan = Q.profile(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
    assert "Python" not in plan


def test_history_keeps_nan_and_counts_repeats_once(spark):
    rows = [("p", 1, "a", 1.0), ("p", 1, "a", 1.0), ("p", 1, "b", float("nan")), ("q", 2, "a", None)]
    hist = {(r["product_name"], r["timestamp"]): r["metrics"]
            for r in M.quality_history(spark.createDataFrame(rows, Q.METRICS_SCHEMA)).collect()}
    assert set(hist) == {("p", 1), ("q", 2)}
    assert hist[("p", 1)]["a"] == 1.0 and math.isnan(hist[("p", 1)]["b"])
    assert hist[("q", 2)] == {"a": None}


def test_digest_formats_six_decimals_in_code_point_order(spark):
    rows = [("p", 1, "b_completeness", 0.9123456), ("p", 1, "B_uniqueness", 0.5),
            ("p", 1, "total_records", 3.0)]
    alerts = M.alerts(spark.createDataFrame(rows, Q.METRICS_SCHEMA), M.default_rules(spark))
    digest = M.alert_digest(alerts).collect()
    assert len(digest) == 1 and digest[0]["alert_count"] == 3
    assert digest[0]["message"] == (
        "Alert: B_uniqueness = 0.500000 is below threshold 0.900000\n"
        "Alert: b_completeness = 0.912346 is below threshold 0.950000\n"
        "Alert: total_records = 3.000000 is below threshold 1000.000000")


def test_single_family_profile_plans_only_its_aggregates(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame(PROFILE_ROWS, PROFILE_SCHEMA).write.parquet(path)
    df = spark.read.parquet(path)
    completeness = Q.profile(df, families=("completeness",))
    plan = completeness._jdf.queryExecution().executedPlan().toString()
    assert "Expand" not in plan
    assert {r["metric"] for r in completeness.collect()} == {
        "id_completeness", "s_completeness", "x_completeness"}
    assert Q.profile(df, families=()).count() == 0
    with pytest.raises(ValueError):
        Q.profile(df, families=("nope",))
