"""Property tests on small generated frames."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meshspark.operators import access as A
from meshspark.operators import quality as Q

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(-5, 5)),
              st.one_of(st.none(), st.sampled_from(["", " ", "a", "A", "é"])),
              st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=False, width=32))),
    max_size=25)


def metrics(df):
    return {r["metric"]: r["value"] for r in Q.profile(df).collect()}


@SETTINGS
@given(rows=rows_strategy)
def test_ratios_in_unit_interval_and_partitioning_free(spark, rows):
    df = spark.createDataFrame(rows, "i BIGINT, s STRING, x DOUBLE")
    one = metrics(df.repartition(1))
    many = metrics(df.repartition(5))
    assert one.keys() == many.keys()
    for k, v in one.items():
        w = many[k]
        assert (v is None and w is None) or math.isclose(v, w)
        if k != "total_records" and v is not None:
            assert 0.0 <= v <= 1.0
    assert one["total_records"] == len(rows)


names = st.sampled_from(["sales", "Sales", " sales", "customer", "analytics", "guest"])
lists = st.one_of(st.none(), st.lists(st.one_of(st.none(), names), max_size=3))


@SETTINGS
@given(users=st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), lists, lists), max_size=6),
       entries=st.lists(st.tuples(names, lists), max_size=5))
def test_adding_a_policy_never_removes_a_grant(spark, users, entries):
    udf = spark.createDataFrame(users, "id STRING, roles ARRAY<STRING>, teams ARRAY<STRING>")
    cdf = spark.createDataFrame([(i, f"e{i}", d, p) for i, (d, p) in enumerate(entries)],
                                "entry_seq BIGINT, name STRING, domain STRING, access_policies ARRAY<STRING>")
    one = {tuple(r) for r in A.AnyPolicy([A.DomainPolicy()]).grants(udf, cdf).collect()}
    two = {tuple(r) for r in A.AnyPolicy([A.DomainPolicy(), TeamOnly()]).grants(udf, cdf).collect()}
    assert one <= two
    # the entitlement table agrees with the per-user decision
    for uid, roles, teams in users:
        for seq, (domain, pols) in enumerate(entries):
            team_hit = any(t is not None and t == domain for t in (teams or []))
            role_hit = any(r is not None and r in [p for p in (pols or []) if p is not None]
                           for r in (roles or []))
            if team_hit or role_hit:
                assert (uid, seq, f"e{seq}", domain) in one


class TeamOnly(A.Policy):
    """Grants entries whose name equals one of the user's teams."""

    def decide(self, user, entry):
        from pyspark.sql import functions as F
        return F.exists(user["teams"], lambda t: t == F.col("name"))

    def grants(self, users, catalog):
        from pyspark.sql import functions as F
        teams = users.select(F.col("id").alias("user_id"), F.explode("teams").alias("name"))
        return teams.join(catalog.select("entry_seq", "name", "domain"), "name") \
            .select("user_id", "entry_seq", "name", "domain")


def python_decode(payload, fields):
    """Plain-Python statement of the payload rules, for comparison."""
    import json

    if payload is None or payload == "":
        return tuple([None] * len(fields)) + (None,)
    try:
        obj = json.loads(payload)
    except ValueError:
        obj = None
    ok = isinstance(obj, dict)
    if ok:
        for name, kind in fields:
            v = obj.get(name)
            if v is None:
                continue
            if kind == "bigint":
                ok &= isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63
            elif kind == "double":
                ok &= isinstance(v, (int, float)) and not isinstance(v, bool)
            else:
                ok &= isinstance(v, str)
    if not ok:
        return tuple([None] * len(fields)) + (payload,)
    values = []
    for name, kind in fields:
        v = obj.get(name)
        values.append(float(v) if (kind == "double" and v is not None) else v)
    return tuple(values) + (None,)


text = st.text(st.characters(blacklist_categories=("Cs",)), max_size=6)
json_value = st.one_of(st.none(), st.booleans(), st.integers(-2**70, 2**70),
                       st.floats(allow_nan=False, allow_infinity=False), text,
                       st.lists(st.integers(), max_size=2))


metric_names = st.sampled_from(["total_records", "a_completeness", "uniqueness_score_completeness",
                                "b_uniqueness", "x_empty_strings", "Completeness", "c.d_uniqueness"])
metric_rows = st.lists(st.tuples(st.sampled_from(["p", "q"]), st.integers(1, 3), metric_names,
                                 st.one_of(st.none(), st.just(float("nan")), st.floats(-2, 2000))),
                       max_size=30)
rule_rows = st.lists(st.tuples(st.sampled_from(["completeness", "uniqueness", "total_records",
                                                "", "score", "Unique"]),
                               st.floats(-1, 1500, allow_nan=False)),
                     max_size=5, unique_by=lambda r: r[0])


@SETTINGS
@given(rows=metric_rows, rules=rule_rows)
def test_alerts_match_brute_force(spark, rows, rules):
    from meshspark.operators import monitoring as M

    metrics = spark.createDataFrame(rows, Q.METRICS_SCHEMA)
    rule_df = spark.createDataFrame(rules, M.RULES_SCHEMA)
    want = {(p, t, m, v, k, th) for p, t, m, v in set(rows) for k, th in rules
            if v is not None and not math.isnan(v) and k in m and v < th}
    assert {tuple(r) for r in M.alerts(metrics, rule_df).collect()} == want


records = st.lists(st.one_of(
    st.fixed_dictionaries({}, optional={"product_id": st.one_of(text, st.integers()),
                                        "name": text, "category": st.one_of(st.none(), text),
                                        "price": st.one_of(st.none(), st.floats(-10, 10), text)}),
    st.integers(), text), max_size=4)


@SETTINGS
@given(entries=st.lists(st.tuples(st.sampled_from(["sales", "Sales", "x", " x"]),
                                  st.sampled_from(["d1", "d2"])), max_size=12))
def test_name_resolution_takes_the_first_registration(spark, entries):
    from meshspark.operators import catalog as C

    rows = [(i * 3 + 1, n, d, None, None, None, None, None, [], [d]) for i, (n, d) in enumerate(entries)]
    cat = spark.createDataFrame(rows, C.CATALOG_SCHEMA)
    got = {r["name"]: (r["entry_seq"], r["domain"], r["registrations"])
           for r in C.resolve_names(cat).collect()}
    want = {}
    for seq, n, d, *_ in rows:
        first = want.get(n)
        want[n] = (first[0], first[1], first[2] + 1) if first else (seq, d, 1)
    assert got == want
    for n, (seq, _, _) in want.items():
        assert [r["entry_seq"] for r in C.lookup(cat, n).collect()] == [seq]


side = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 1800)), max_size=15)
