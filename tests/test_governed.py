"""Governed reads: resolution, access before reading, metric logging."""

from __future__ import annotations

from meshspark.operators.access import User
from meshspark.operators.monitoring import MetricsLog
from meshspark.plans.platform import MeshPlatform, default_products
from meshspark.sources.tables import read_table

ANALYTICS = User("u1", ["analytics"], ["analytics-team"])
SALES = User("u2", ["sales"], ["sales-team"])
ANALYST = User("u3", ["analyst"], ["data-team"])


def platform(spark, root, tmp_path):
    log = MetricsLog(spark, str(tmp_path / "log"))
    return MeshPlatform(spark, read_table(spark, root, "data_products"),
                        default_products(spark, root, "2024-02-01 00:00:00"), log), log


def test_granted_read_logs_one_report(spark, sf001, tmp_path):
    p, log = platform(spark, sf001, tmp_path)
    df = p.governed_read("sales", ANALYTICS, report_time_ms=42)
    assert df.count() == read_table(spark, sf001, "purchases").count()
    logged = log.read().collect()
    assert len(logged) == 17 and {r["timestamp"] for r in logged} == {42}
    assert {r["product_name"] for r in logged} == {"sales"}


def test_denied_read_touches_nothing(spark, sf001, tmp_path):
    p, log = platform(spark, sf001, tmp_path)
    for user in (SALES, ANALYST):
        df = p.governed_read("customer", user)
        assert df.count() == 0
        assert df.columns == ["customer_id", "name", "email", "tier", "domain", "timestamp"]
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert "customer_profiles" not in plan
    assert log.read().count() == 0


def test_rollup_is_authorized_by_its_parent(spark, sf001, tmp_path):
    p, log = platform(spark, sf001, tmp_path)
    assert p.governed_read("daily_sales", ANALYTICS) is not None
    assert p.governed_read("daily_sales", SALES).count() > 0
    assert p.governed_read("customer_tiers", SALES).count() == 0
    assert p.governed_read("no_such_product", ANALYTICS) is None
    assert {r["product_name"] for r in log.read().collect()} == {"daily_sales"}


def test_join_needs_both_grants(spark, sf001, tmp_path):
    p, _ = platform(spark, sf001, tmp_path)
    assert p.governed_join(SALES).count() == 0
    assert p.governed_join(ANALYTICS).count() > 0


def test_shared_dir_comes_from_the_session(spark):
    from meshspark.session import run_dir, shared_dir

    base = shared_dir(spark)
    assert base
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a != b and a.startswith(base.rstrip("/"))


def test_rollup_is_computed_once_for_profile_and_read(spark, sf001, tmp_path):
    p, _ = platform(spark, sf001, tmp_path)
    df = p.governed_read("daily_sales", ANALYTICS)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "purchases" not in plan and "FileScan" not in plan
    want = {(r["date"], round(r["daily_sales"], 6)) for r in
            p.products["daily_sales"].build().collect()}
    assert {(r["date"], round(r["daily_sales"], 6)) for r in df.collect()} == want


def test_denied_read_has_no_alerts(spark, sf001, tmp_path):
    from meshspark.operators.monitoring import default_rules

    p, log = platform(spark, sf001, tmp_path)
    df, found = p.governed_read_with_alerts("customer", SALES, default_rules(spark), 7)
    assert df.count() == 0 and found.count() == 0 and log.read().count() == 0
    df, found = p.governed_read_with_alerts("customer", ANALYTICS, default_rules(spark), 8)
    assert found.count() > 0 and {r["timestamp"] for r in found.collect()} == {8}


def test_approximate_platform_profiles_stay_close(spark, sf001, tmp_path):
    exact_p, exact_log = platform(spark, sf001, tmp_path / "e")
    exact_p.governed_read("sales", ANALYTICS, report_time_ms=1)
    approx_log = MetricsLog(spark, str(tmp_path / "a" / "log"))
    approx_p = MeshPlatform(spark, read_table(spark, sf001, "data_products"),
                            default_products(spark, sf001, "2024-02-01 00:00:00"), approx_log,
                            approx_uniqueness=True)
    approx_p.governed_read("sales", ANALYTICS, report_time_ms=1)
    exact = {r["metric"]: r["value"] for r in exact_log.read().collect()}
    approx = {r["metric"]: r["value"] for r in approx_log.read().collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        if k.endswith("_uniqueness"):
            assert abs(approx[k] - v) <= 0.05 * v, k
        else:
            assert approx[k] == v, k
