"""Catalog search, lookup, registration and access decisions."""

from __future__ import annotations

import datetime as dt

import pytest

from meshspark.operators import access as A
from meshspark.operators import catalog as C

T0 = dt.datetime(2024, 1, 1)


def three_entries(spark):
    # Made-up catalog entries (owners are placeholders) for the test.
    rows = [(1, "sales", "sales", "sales-team@x", "Sales data", None, T0, T0, [], ["sales", "analytics"]),
            (2, "customer", "customer", "customer-team@x", "Customer data", None, T0, T0, [],
             ["customer", "analytics"]),
            (3, "product", "product", "product-team@x", "Product data", None, T0, T0, [],
             ["product", "analytics"])]
    return spark.createDataFrame(rows, C.CATALOG_SCHEMA)


USERS = [
    (A.User("a", ["analytics"], ["analytics-team"]), {1, 2, 3}),
    (A.User("b", ["sales"], ["sales-team"]), {1}),
    (A.User("c", ["analyst"], ["data-team"]), set()),
    (A.User("d", [], ["customer"]), {2}),
    (A.User("e", [], ["sales-team"]), set()),
    (A.User("f", None, None), set()),
]


def test_access_table(spark):
    catalog = three_entries(spark)
    for user, granted in USERS:
        got = {r["entry_seq"] for r in A.accessible_entries(catalog, user).collect()}
        assert got == granted, user
        for seq in (1, 2, 3):
            entry = catalog.filter(f"entry_seq = {seq}")
            assert A.can_access(entry, user) == (seq in granted)


def test_grants_match_single_user_decisions(spark):
    catalog = three_entries(spark)
    rows = [(u.id, u.roles, u.teams) for u, _ in USERS] + [("a", ["guest"], [None, " sales"])]
    users = spark.createDataFrame(rows, "id STRING, roles ARRAY<STRING>, teams ARRAY<STRING>")
    got = {(r["user_id"], r["entry_seq"]) for r in A.DomainPolicy().grants(users, catalog).collect()}
    want = {(u.id, s) for u, granted in USERS for s in granted}
    assert got == want


def test_any_policy_empty_and_monotone(spark):
    catalog = three_entries(spark)
    users = spark.createDataFrame([("b", ["sales"], ["customer"])],
                                  "id STRING, roles ARRAY<STRING>, teams ARRAY<STRING>")
    assert A.AnyPolicy([]).grants(users, catalog).count() == 0
    one = {tuple(r) for r in A.AnyPolicy([A.DomainPolicy()]).grants(users, catalog).collect()}
    two = {tuple(r) for r in A.AnyPolicy([A.DomainPolicy(), A.DomainPolicy()])
           .grants(users, catalog).collect()}
    assert one == two and len(one) == 2


def test_search_cases(spark):
    catalog = three_entries(spark)
    assert C.search(catalog, "sales").count() == 1
    assert C.search(catalog, "Sales").count() == 1  # the description says "Sales data"
    assert C.search(catalog, "team").count() == 0
    assert C.search(catalog, "%").count() == 0
    assert C.search(catalog, "").count() == 3
    terms = C.search_terms(catalog, ["sales", "team", "", "sales"]).collect()
    assert sorted((r["term"], r["entry_seq"]) for r in terms) == [
        ("", 1), ("", 2), ("", 3), ("sales", 1)]


def test_register_appends_and_lookup_keeps_first(spark, tmp_path):
    table = C.CatalogTable(spark, str(tmp_path / "catalog")).initialize(three_entries(spark))
    table.register([C.Entry("sales", "sales", description="again")])
    catalog = table.read()
    assert C.search(catalog, "sales").count() == 2
    first = C.lookup(catalog, "sales").collect()
    assert [r["entry_seq"] for r in first] == [1]
    resolved = {r["name"]: (r["entry_seq"], r["registrations"])
                for r in C.resolve_names(catalog).collect()}
    assert resolved["sales"] == (1, 2)
    new = catalog.filter("entry_seq = 4").collect()[0]
    assert new["access_policies"] == ["sales", "analytics"]


def test_lazy_register_numbers_after_max(spark):
    out = C.register(three_entries(spark), C.PLATFORM_ENTRIES)
    got = [(r["entry_seq"], r["name"], r["domain"]) for r in out.orderBy("entry_seq").collect()][3:]
    assert got == [(4, "sales", "sales"), (5, "customer", "customer"), (6, "product", "product"),
                   (7, "daily_sales", "sales"), (8, "customer_tiers", "customer"),
                   (9, "products_by_category", "product")]


def test_denied_read_plans_no_scan(spark, tmp_path):
    path = str(tmp_path / "rows")
    spark.range(10).write.parquet(path)
    denied = A.filter_data(spark.read.parquet(path), False)
    plan = denied._jdf.queryExecution().optimizedPlan().toString()
    assert "Relation" not in plan or "LocalRelation" in plan
    assert "parquet" not in plan.lower()
    assert denied.count() == 0 and denied.columns == ["id"]


def test_roles_with_many_holders_give_the_same_entitlements(spark, monkeypatch):
    users = spark.createDataFrame([(f"u{i}", ["all"] + ["few"] * (i % 9 == 0), ["sales"] * (i % 2)) for i in range(90)],
                                  "id STRING, roles ARRAY<STRING>, teams ARRAY<STRING>")
    catalog = spark.createDataFrame([(1, "a", "sales", ["few"]), (2, "b", "x", ["all", "few"]), (3, "c", "x", None)],
                                    "entry_seq BIGINT, name STRING, domain STRING, access_policies ARRAY<STRING>")
    whole = sorted(map(tuple, A.DomainPolicy().grants(users, catalog).collect()))
    monkeypatch.setattr(A, "HOLDERS", 7)
    assert sorted(map(tuple, A.DomainPolicy().grants(users, catalog).collect())) == whole
    assert len(whole) == 90 + 50


@pytest.mark.parametrize("pairs", [20_000_000, 2])
def test_added_grants_come_once_and_are_never_shuffled(spark, monkeypatch, pairs):
    monkeypatch.setattr(A, "PAIRS", pairs)
    users = spark.createDataFrame([
        ("a", ["r"], ["d-team", "d-team", None]), ("a", None, ["e-team"]), ("b", [None], ["d-team", "d"]), ("c", ["r"], None),
        ("d", [], ["e-team", "d-team"])], "id STRING, roles ARRAY<STRING>, teams ARRAY<STRING>")
    catalog = spark.createDataFrame([(1, "x", "d", ["r", "s"]), (2, "x", "d", None), (3, "y", "e", [None]), (4, "z", None, ["r"])],
                                    "entry_seq BIGINT, name STRING, domain STRING, access_policies ARRAY<STRING>")
    found = A.added_grants(A.TeamPolicy(), A.DomainPolicy(), users, catalog)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Join")]
    assert sorted(map(tuple, found.collect())) == [("a", 2, "x", "d"), ("a", 3, "y", "e"), ("d", 1, "x", "d"),
                                                   ("d", 2, "x", "d"), ("d", 3, "y", "e")]
    both = A.AnyPolicy([A.TeamPolicy(), A.DomainPolicy()]).grants(users, catalog)
    assert sorted((r["user_id"], r["entry_seq"]) for r in both.collect()) == [
        ("a", 1), ("a", 2), ("a", 3), ("a", 4), ("b", 1), ("b", 2), ("c", 1), ("c", 4), ("d", 1), ("d", 2), ("d", 3)]
