"""Incidents, cross-domain reports, list synchronization and hourly sales on small rows."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest

from meshspark.operators import monitoring as M
from meshspark.operators import products as P
from meshspark.operators.access import User
from meshspark.plans.platform import MeshPlatform, ProductSpec
from meshspark.operators.catalog import Entry, new_entries

LOG = "product_name STRING, timestamp BIGINT, metric STRING, value DOUBLE"


def plain_incidents(log, rules):
    found = []
    for key, threshold in rules:
        for name, metric in sorted({(r[0], r[2]) for r in log if key in r[2]}):
            times = {}
            for product, at, m, value in log:
                if (product, m) == (name, metric) and value is not None and value == value:
                    times.setdefault(at, []).append(value)
            run = []
            for at in sorted(times):
                if min(times[at]) < threshold:
                    run.append(at)
                elif run:
                    found.append((name, metric, key, run, at, times))
                    run = []
            if run:
                found.append((name, metric, key, run, None, times))
    return {(name, metric, key, dict(rules)[key], run[0], run[-1], good, len(run), min(min(times[t]) for t in run))
            for name, metric, key, run, good, times in found}


def test_incidents_match_a_plain_version(spark):
    rng = random.Random(3)
    rules = [("completeness", 0.5), ("a_", 0.3), ("nothing", 1.0)]
    log = [(rng.choice("pq"), rng.randrange(40), rng.choice(["a_completeness", "b_completeness", "total"]),
            rng.choice([None, float("nan"), 0.5, rng.random()])) for _ in range(400)]
    found = M.incidents(spark.createDataFrame(log + log[:50], LOG), spark.createDataFrame(rules, M.RULES_SCHEMA))
    columns = ["product_name", "metric", "rule_key", "threshold", "opened_at", "last_bad_at", "recovered_at",
               "bad_reports", "lowest_value"]
    rows = [tuple(r[c] for c in columns) for r in found.collect()]
    assert found.columns == columns and len(rows) == len(set(rows))
    assert set(rows) == plain_incidents(log, rules)


def test_no_log_no_incidents(spark):
    assert M.incidents(spark.createDataFrame([], LOG), M.default_rules(spark)).count() == 0


def test_batch_boundaries_do_not_change_the_summary(spark):
    rng = random.Random(8)
    rows = [rng.choice([None, "", "x"]) for _ in range(60)]

    def summary(cuts):
        log = []
        for i, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
            part = rows[a:b]
            share = lambda n: n / len(part) if part else None
            log += [("t", 1, metric, value, "s", i) for metric, value in (
                ("total_records", float(len(part))), ("v_completeness", share(sum(r is not None for r in part))),
                ("v_empty_strings", share(part.count(""))), ("v_uniqueness", share(len(set(part)))))]
        frame = spark.createDataFrame(log, f"{LOG}, stream STRING, batch_id BIGINT")
        return {(r["metric"], r["value"]) for r in M.combined_reports(frame).collect()}

    whole = {("total_records", 60.0), ("v_completeness", sum(r is not None for r in rows) / 60),
             ("v_empty_strings", rows.count("") / 60)}
    assert summary([]) == summary([7, 7, 30]) == summary(list(range(1, 60))) == whole


PRODUCTS = "product_id STRING, name STRING, category STRING, price DOUBLE"


def test_the_newest_record_replaces_listed_rows(spark):
    listed = spark.createDataFrame([("1", "old", "a", 1.0), ("1", "older", "a", 2.0), ("2", "kept", None, None),
                                    ("2", "kept", None, None), ("3 ", "other", "b", 1.0)], PRODUCTS)
    records = spark.createDataFrame(
        [(5, 1, 0, "1", "early", "x", 9.0), (6, 1, 0, "1", "tie", "x", 9.0), (6, 2, 0, "1", "first", "x", 9.0),
         (6, 2, 1, "1", None, "y", None), (9, 9, 9, None, "no id", "x", 1.0), (1, 1, 1, "3", "new", "z", 3.0)],
        f"fetched_at INT, request_id BIGINT, position INT, {PRODUCTS}")
    once = P.with_newest_records(listed, records)
    want = [("1", None, "y", None), ("2", "kept", None, None), ("2", "kept", None, None), ("3", "new", "z", 3.0),
            ("3 ", "other", "b", 1.0)]
    assert sorted(map(tuple, once.collect())) == want
    assert sorted(map(tuple, P.with_newest_records(once, records).collect())) == want


def test_every_sale_counts_once_and_keeps_its_status(spark):
    sales = spark.createDataFrame([("c", "p", 1.0), ("c", "p", 1.0), ("two", "p", None), ("C", "", 2.0), (None, None, 4.0)],
                                  "customer_id STRING, product_id STRING, amount DOUBLE")
    customers = spark.createDataFrame([("c", "gold"), ("c", None), ("c", "gold"), ("two", "gold"), ("two", "x"), (None, "x")],
                                      "customer_id STRING, tier STRING")
    products = spark.createDataFrame([("p", "toys"), ("", "misc"), ("", "misc"), (None, "x")], "product_id STRING, category STRING")
    found = P.sales_by_tier_and_category(sales, customers, products).collect()
    assert {tuple(r) for r in found} == {("gold", "toys", 2.0, 2), (None, "toys", None, 1), (None, "misc", 2.0, 1),
                                         (None, None, 4.0, 1)}
    lost = sorted(map(tuple, P.unmatched_sales(sales, customers, products).collect()), key=str)
    assert lost == [("C", "", 2.0, "unknown", "known"), (None, None, 4.0, "missing", "missing")]


def test_a_refused_query_needs_no_source(spark):
    def gone():
        raise AssertionError("the source must not be read")

    none = spark.range(0).selectExpr("id AS entry_seq")
    catalog = new_entries(none, [Entry("open", "a"), Entry("closed", "b")])
    specs = {name: ProductSpec(gone, schema="k BIGINT, v STRING") for name in ("open", "closed")}
    platform = MeshPlatform(spark, catalog, specs, M.MetricsLog(spark, "unused"))
    user = User("u", [], ["a"])
    joined = platform.governed_join(user, "open", "closed", "k")
    assert joined.columns == ["k", "v", "v_right"] and joined.count() == 0
    with pytest.raises(AssertionError):
        platform.governed_query(user, ["open"], lambda df: df)
