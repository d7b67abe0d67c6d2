"""Quality reports of the jobs against metrics computed independently in DuckDB."""

from __future__ import annotations

import os

import pytest

from meshspark.plans import jobs
from tests.compare import duckdb_for
from tests.conftest import data_dir

SQL_DIR = os.path.join(os.path.dirname(jobs.__file__), "sql")


def expected_metrics(con, source_sql: str) -> dict[str, float]:
    """Standard metrics of a query's result, by brute force in DuckDB."""
    cols = con.execute(f"DESCRIBE {source_sql}").fetchall()
    n = con.execute(f"SELECT count(*) FROM ({source_sql})").fetchall()[0][0]
    out = {"total_records": float(n)}
    for name, kind, *_ in cols:
        q = f'"{name}"'
        nn, distinct, nulls = con.execute(
            f"SELECT count({q}), count(DISTINCT {q}), count(*) - count({q}) FROM ({source_sql})").fetchall()[0]
        out[f"{name}_completeness"] = nn / n if n else None
        out[f"{name}_uniqueness"] = (distinct + (1 if nulls else 0)) / n if n else None
        if kind == "VARCHAR":
            e = con.execute(f"SELECT count_if({q} = '') FROM ({source_sql})").fetchall()[0][0]
            out[f"{name}_empty_strings"] = e / n if n else None
        if kind in ("INTEGER", "BIGINT", "DOUBLE"):
            e = con.execute(f"SELECT count_if({q} < 0) FROM ({source_sql})").fetchall()[0][0]
            out[f"{name}_negative_values"] = e / n if n else None
    return out


def sql_file(name):
    with open(os.path.join(SQL_DIR, name + ".sql")) as fh:
        return "\n".join(line for line in fh.read().splitlines() if not line.startswith("--"))


CASES = {
    "quality_report": ("sales", lambda: sql_file("publish_sales"), 17),
    "quality_report_customer": ("customer", lambda: sql_file("publish_customer"), 18),
    "quality_metrics_log": ("customer", lambda: sql_file("publish_customer"), 18),
    "quality_report_product": ("product", lambda: sql_file("publish_product"), 18),
    "quality_report_purchases_raw": ("purchases", lambda: "SELECT * FROM purchases", 16),
    "quality_report_catalog": ("data_products", lambda: "SELECT * FROM data_products", 27),
    "quality_report_topic": ("sales_stream", lambda: (
        "SELECT decode(value) AS value, timestamp, 'sales' AS topic FROM topic_records "
        "WHERE topic = 'sales'"), 9),
}


def test_catalog_report_has_27_metrics(spark, sf001):
    got = {r["metric"] for r in jobs.quality_report_catalog(spark, sf001).collect()}
    assert len(got) == 27
    assert "access_policies_uniqueness" in got and "quality_metrics_uniqueness" in got
    assert "entry_seq_negative_values" in got and "created_at_empty_strings" not in got


def test_product_alerts_match_logged_metrics(spark, sf001):
    rows = jobs.product_quality_alerts(spark, sf001).collect()
    assert rows and all(r["value"] < r["threshold"] for r in rows)
    assert all(r["rule_key"] in r["metric"] for r in rows)
    names = {r["metric"] for r in rows if r["product_name"] == "sales"}
    assert {"domain_uniqueness", "timestamp_uniqueness"} <= names


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approximate_uniqueness_within_five_percent(spark, scale):
    folder = data_dir(scale)
    want = expected_metrics(duckdb_for(folder), "SELECT * FROM purchases")
    got = {r["metric"]: r["value"] for r in jobs.quality_uniqueness_approx(spark, folder).collect()}
    assert set(got) == {k for k in want if k.endswith("_uniqueness")}
    for k, v in got.items():
        assert abs(v - want[k]) <= 0.05 * want[k], k


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_duckdb(spark, scale):
    folder = data_dir(scale)
    con = duckdb_for(folder)
    rows = con.execute(
        "SELECT product_name, timestamp, list(DISTINCT struct_pack(m := metric, v := value)) "
        "FROM metric_log GROUP BY ALL").fetchall()
    want = {}
    for name, ts, pairs in rows:
        entries = {}
        for p in pairs:
            entries.setdefault(p["m"], []).append(p["v"])
        want[(name, ts)] = entries
    got = {(r["product_name"], r["timestamp"]): r["metrics"]
           for r in jobs.quality_history(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, metrics in got.items():
        assert metrics.keys() == want[key].keys()
        for m, v in metrics.items():
            options = want[key][m]
            assert any((v is None and o is None) or (v is not None and o is not None and
                       (v == o or (v != v and o != o))) for o in options), (key, m)
