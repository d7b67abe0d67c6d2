"""Versioned tables: one winner per version, and readers that never see half an update."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from meshspark.operators import catalog as C


def ids(frame):
    return sorted(r["id"] for r in frame.collect())


def test_registrations_at_once_get_different_numbers(spark, tmp_path):
    path = f"file://{tmp_path}/catalog"
    C.CatalogTable(spark, path).start([C.Entry("first", "sales")])
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(lambda i: C.CatalogTable(spark, path).register([C.Entry(f"n{i}", "sales")] * 2), range(4)))
    rows = C.CatalogTable(spark, path).read().collect()
    assert sorted(r["entry_seq"] for r in rows) == list(range(1, 10))
    assert sorted(r["name"] for r in rows) == ["first"] + [f"n{i}" for i in range(4) for _ in range(2)]


def test_a_quality_refresh_changes_nothing_else(spark, tmp_path):
    catalog = C.CatalogTable(spark, str(tmp_path / "catalog")).start([C.Entry("a", "sales"), C.Entry("b", "sales", "owner")])
    before = {r["name"]: r.asDict() for r in catalog.read().collect()}
    nan, inf = float("nan"), float("inf")
    log = [("a", 1, "old", 1.0), ("a", 2, "x", 0.5), ("a", 2, "x", 0.25), ("a", 2, "y", nan), ("a", 2, "z", None),
           ("a", 2, "w", inf), ("a", 2, "Big", 1e15), ("A", 9, "x", 1.0)]
    catalog.refresh_quality(spark.createDataFrame(log, "product_name STRING, timestamp BIGINT, metric STRING, value DOUBLE"))
    after = {r["name"]: r.asDict() for r in catalog.read().collect()}
    assert after["b"] == before["b"]
    assert [tuple(m) for m in after["a"]["quality_metrics"]] == [("Big", "1000000000000000.000000"), ("x", "0.250000")]
    same = {k for k in before["a"] if before["a"][k] == after["a"][k]}
    assert set(before["a"]) - same == {"quality_metrics", "updated_at"}
