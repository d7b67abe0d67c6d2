"""Values at a moment, metric drift, schema drift, scorecards, access reviews and stream products on small rows."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics

import pytest

from meshspark.operators import access as A
from meshspark.operators import catalog_health as H
from meshspark.operators import monitoring as M
from meshspark.operators.history import with_value_at

LOG = "product_name STRING, timestamp BIGINT, metric STRING, value DOUBLE"


def at(minute):
    return dt.datetime(2024, 5, 1) + dt.timedelta(minutes=minute)


def test_values_at_a_moment_match_a_plain_search(spark):
    rng = random.Random(4)
    names = ["hot"] * 5 + ["cold", "Cold", "never", None]
    rows = [(i, rng.choice(names), at(rng.randrange(600))) for i in range(500)]
    changes = [(rng.choice(names[:-2] + [None]), rng.choice(["a", "b", "é", None]), at(rng.randrange(30, 600)))
               for _ in range(150)]
    found = with_value_at(spark.createDataFrame(rows, "id INT, k STRING, timestamp TIMESTAMP"),
                          spark.createDataFrame(changes, "k STRING, v STRING, timestamp TIMESTAMP"), "k", "v")
    want = set()
    for i, key, time in rows:
        held = [(t, v) for k, v, t in changes if k == key is not None and v is not None and t <= time]
        want.add((i, key, time, *(max(held)[::-1] if held else (None, None))))
    got = list(map(tuple, found.collect()))
    assert found.columns == ["id", "k", "timestamp", "v", "v_timestamp"]
    assert len(got) == len(rows) and set(got) == want


def test_no_changes_give_no_values(spark):
    rows = spark.createDataFrame([("x", at(1)), (None, at(1))], "k STRING, timestamp TIMESTAMP")
    none = spark.createDataFrame([], "k STRING, v STRING, timestamp TIMESTAMP")
    assert {r["v"] for r in with_value_at(rows, none, "k", "v").collect()} == {None}
    assert with_value_at(rows.limit(0), none, "k", "v").count() == 0


def test_drift_is_judged_by_earlier_values_only(spark):
    rng = random.Random(6)
    log = [("p", t, m, rng.choice([1.0, 1.1, 0.9])) for t in range(40) for m in "ab"]
    log += [("p", 20, "a", 9.0), ("p", 20, "a", -9.0), ("p", 39, "b", -3.0), ("p", 30, "a", None),
            ("p", 31, "a", float("nan")), ("p", 32, "a", float("inf")), ("few", 1, "a", 1.0), ("few", 2, "a", 99.0)]
    log += [("same", t, "a", 0.1) for t in range(30)]

    def plain(rows):
        kept = {r for r in rows if r[3] is not None and abs(r[3]) < float("inf")}
        found = {}
        for product, time, metric, value in kept:
            history = [r[3] for r in kept if (r[0], r[2]) == (product, metric) and r[1] <= time]
            if len(set(history)) > 1:
                score = (value - statistics.mean(history)) / statistics.stdev(history)
                if abs(score) > 3:
                    found[product, time, metric, value] = (len(history), statistics.mean(history), score)
        return found

    def drift(rows):
        frame = M.drifting(spark.createDataFrame(rows, LOG))
        return {tuple(r)[:4]: tuple(r)[4:] for r in frame.collect()}

    got, want = drift(log + log[:60]), plain(log)
    assert got.keys() == want.keys() and ("p", 20, "a", -9.0) in got and ("p", 39, "b", -3.0) in got
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    early = [r for r in log if r[1] <= 25]
    assert drift(early).keys() == {k for k in got if k[1] <= 25}


CATALOG = "entry_seq BIGINT, name STRING, domain STRING, schema STRING, access_policies ARRAY<STRING>"


def test_schema_drift_compares_first_entries_with_newest_reports(spark):
    catalog = spark.createDataFrame([
        (1, "p", "d", "id:bigint, Amount:map<a:b>, gone:int, gone:int, no type", None), (2, "p", "d", "other:int", None),
        (3, "quiet", "d", "id:int", None), (4, "bare", "d", None, None), (5, "good", "d", "id:int", None)], CATALOG)
    log = [("p", 1, "old_completeness", 1.0), ("p", 2, "id_completeness", 0.0), ("p", 2, "amount_completeness", None),
           ("p", 2, "amount_completeness", None), ("p", 2, "domain_completeness", 1.0), ("p", 2, "x_uniqueness", 1.0),
           ("bare", 3, "total_records", 1.0), ("bare", 3, "a_completeness_completeness", 1.0),
           ("good", 1, "id_completeness", 1.0), ("unlisted", 1, "id_completeness", 1.0)]
    found = H.schema_drift(catalog, spark.createDataFrame(log, LOG)).collect()
    assert sorted(map(tuple, found)) == [
        ("bare", 4, "a_completeness", "undeclared", 3), ("p", 1, "Amount", "missing", 2),
        ("p", 1, "amount", "undeclared", 2), ("p", 1, "gone", "missing", 2)]


def test_scorecard_has_a_line_for_every_domain_and_rule(spark):
    catalog = spark.createDataFrame([(1, "p", "d", None, None), (2, "p", "other", None, None), (3, "q", "d", None, None),
                                     (4, "r", "e", None, None)], CATALOG)
    log = [("p", 1, "b_completeness", 0.1), ("p", 2, "a_completeness", 0.1), ("p", 2, "a_completeness", 0.1),
           ("p", 2, "b_completeness", 0.2), ("q", 1, "a_completeness", 1.0), ("unlisted", 1, "a_completeness", 0.0)]
    rules = spark.createDataFrame([("completeness", 0.5), ("total", 5.0)], M.RULES_SCHEMA)
    found = H.domain_scorecard(catalog, spark.createDataFrame(log, LOG), rules).collect()
    assert sorted(map(tuple, found)) == [("d", "completeness", 0.5, 2, 2, 1, 2), ("d", "total", 5.0, 2, 2, 0, 0),
                                         ("e", "completeness", 0.5, 1, 0, 0, 0), ("e", "total", 5.0, 1, 0, 0, 0)]


@pytest.mark.parametrize("holders", [50_000, 2])
def test_access_review_counts_each_user_once(spark, monkeypatch, holders):
    monkeypatch.setattr(A, "HOLDERS", holders)
    users = spark.createDataFrame([
        ("a", ["r", "r", "s"], ["d"]), ("a", ["r"], ["d"]), ("b", ["s", None], None), ("c", None, ["d", "D"]), ("e", ["r"], [])],
        "id STRING, roles ARRAY<STRING>, teams ARRAY<STRING>")
    catalog = spark.createDataFrame([
        (1, "x", "d", None, ["r", "s"]), (2, "x", "d", None, ["s", "r", None]), (3, "y", "d", None, None),
        (4, "z", "nobody", None, [None]), (5, "w", None, None, ["s"])], CATALOG)
    found = A.access_review(users, catalog).collect()
    assert sorted(map(tuple, found)) == [(1, "x", "d", 2, 3, 4), (2, "x", "d", 2, 3, 4), (3, "y", "d", 2, 0, 2),
                                         (4, "z", "nobody", 0, 0, 0), (5, "w", None, 0, 2, 2)]
