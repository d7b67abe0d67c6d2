"""Access policies and entitlements.

A policy decides whether a user may read a catalog entry.  It has two forms:

* ``decide(user, entry)``: a Boolean ``Column`` over user columns and entry
  columns, for checking one user against catalog rows with a filter;
* ``grants(users, catalog)``: the whole entitlement table
  ``(user_id, entry_seq, name, domain)``, built from equi-joins so that it
  partitions by key at any size.

Policies only grant: a NULL decision denies, and an empty list grants nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ENTITLEMENT_SCHEMA = "user_id STRING, entry_seq BIGINT, name STRING, domain STRING"


@dataclass(frozen=True)
class User:
    """One user: an id, roles and teams (lists may be None)."""

    id: str
    roles: list[str] | None = field(default_factory=list)
    teams: list[str] | None = field(default_factory=list)

    def columns(self) -> dict[str, Column]:
        def arr(values):
            if values is None:
                return F.lit(None).cast("array<string>")
            return F.array(*[F.lit(v) for v in values]).cast("array<string>")
        return {"id": F.lit(self.id), "roles": arr(self.roles), "teams": arr(self.teams)}


def entry_columns() -> dict[str, Column]:
    return {"domain": F.col("domain"), "access_policies": F.col("access_policies")}


#: Users of one role or team that meet its catalog entries in one task.
HOLDERS = 50_000
#: Pairs of users and catalog entries that one role or team gives in one task.
PAIRS = 20_000_000


def _matches(users: DataFrame, catalog: DataFrame, held: Column, wanted: Column) -> DataFrame:
    """Users (as ``user_id``) and catalog entries whose arrays have an element in common.

    A pair comes once for each such element.
    """
    holders = users.select(F.col("id").alias("user_id"), F.explode(F.array_distinct(held)).alias("k"))
    entries = catalog.select("entry_seq", "name", "domain", F.explode(F.array_distinct(wanted)).alias("k"))
    return _meet(holders, entries, ["k"])


def _meet(holders: DataFrame, entries: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join of users and catalog entries on ``keys``.

    A key that more than ``HOLDERS`` users hold, or that gives more than ``PAIRS``
    pairs, is cut into parts, and only the catalog entries of such keys are
    copied, once for each part.  One small job looks for such keys first.
    """
    held, wanted = (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n)) for df, n in ((holders, "held"), (entries, "wanted")))
    large = held.join(wanted, keys).select(*keys, F.ceil(F.greatest(
        F.col("held") / HOLDERS, F.col("held") * F.col("wanted") / PAIRS)).cast("int").alias("parts")).filter("parts > 1")
    if not large.isEmpty():
        parts = F.coalesce("parts", F.lit(1))
        holders = holders.join(large, keys, "left").withColumn(
            "part", F.pmod(F.xxhash64("user_id"), parts).cast("int")).drop("parts")
        entries = entries.join(large, keys, "left").withColumn(
            "part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts")
        keys = [*keys, "part"]
    return holders.join(entries, keys)


def _granted(users: DataFrame, catalog: DataFrame, new: Policy, current: Policy | None = None) -> DataFrame:
    """Entitlements under ``new`` that ``current`` does not give, each once.

    Rows of one user, and of one catalog entry, are put together first, and keep
    their arrays through the join.  So each pair shows by itself whether it is the
    first of its kind and whether the current policy grants it: only users and
    entries are shuffled, never the pairs, of which there can be far more.
    """
    user = {c: F.col(c) for c in ("id", "roles", "teams")}
    pairs = new.shared(user, entry_columns())
    both = pairs + (current.shared(user, entry_columns()) if current else [])
    if not pairs:
        return users.sparkSession.createDataFrame([], ENTITLEMENT_SCHEMA)

    def together(df: DataFrame, by: list[str], name: str) -> DataFrame:
        return df.groupBy(*by).agg(*(F.array_compact(F.array_distinct(F.flatten(F.collect_list(f"{name}{i}")))).alias(f"{name}{i}")
                                     for i in range(len(both))))

    def keyed(df: DataFrame, name: str) -> DataFrame:
        """One row for each element that can grant, with the number of its pair of arrays."""
        elements = [F.transform(f"{name}{i}", lambda x: F.struct(F.lit(i).alias("pair"), x.alias("k"))) for i in range(len(pairs))]
        return df.select("*", F.inline(F.concat(*elements)))

    people = users.select(F.col("id").alias("user_id"), *(held.alias(f"held{i}") for i, (held, _) in enumerate(both)))
    # With a number given, Spark keeps these parts apart: a few MB of users can give very many pairs.
    people = people.repartition(int(users.sparkSession.conf.get("spark.sql.shuffle.partitions")), "user_id")
    entries = catalog.select("entry_seq", "name", "domain", *(wanted.alias(f"wanted{i}") for i, (_, wanted) in enumerate(both)))
    found = _meet(keyed(together(people, ["user_id"], "held"), "held"),
                  keyed(together(entries, ["entry_seq", "name", "domain"], "wanted"), "wanted"), ["pair", "k"])
    overlap = [F.arrays_overlap(f"held{i}", f"wanted{i}") for i in range(len(both))]
    first = F.lit(False)
    for i in reversed(range(len(pairs))):
        least = F.array_min(F.array_intersect(f"held{i}", f"wanted{i}"))
        first = F.when(F.col("pair") == i, F.col("k") == least).otherwise(~overlap[i] & first)
    for granted in overlap[len(pairs):]:
        first = first & ~granted
    return found.filter(first).select("user_id", "entry_seq", "name", "domain")


class Policy:
    """Base class of access policies.

    A policy is one definition, :meth:`shared`: pairs of arrays, one of the user
    and one of the catalog entry.  It grants when the arrays of some pair have an
    element in common.  Comparisons are exact; NULL lists and elements never
    match.  Both the decision for one entry and the entitlement table follow
    from it.
    """

    def shared(self, user: dict[str, Column], entry: dict[str, Column]) -> list[tuple[Column, Column]]:
        raise NotImplementedError

    def decide(self, user: dict[str, Column], entry: dict[str, Column]) -> Column:
        decision = F.lit(False)
        for held, wanted in self.shared(user, entry):
            decision = decision | F.coalesce(F.arrays_overlap(held, wanted), F.lit(False))
        return decision

    def grants(self, users: DataFrame, catalog: DataFrame) -> DataFrame:
        """Entitlements, as one equi-join on the elements of the arrays."""
        return _granted(users, catalog, self)


class DomainPolicy(Policy):
    """Grant when some team equals the entry's domain, or some role equals
    some element of its access policies."""

    def shared(self, user: dict[str, Column], entry: dict[str, Column]) -> list[tuple[Column, Column]]:
        return [(user["teams"], F.array(entry["domain"])), (user["roles"], entry["access_policies"])]


class TeamPolicy(Policy):
    """Grant when some team is named after the entry's domain, as in 'sales-team'."""

    def shared(self, user: dict[str, Column], entry: dict[str, Column]) -> list[tuple[Column, Column]]:
        return [(user["teams"], F.array(F.concat(entry["domain"], F.lit("-team"))))]


class AnyPolicy(Policy):
    """Grant when any policy of a list grants; an empty list grants nothing."""

    def __init__(self, policies: list[Policy]):
        self.policies = list(policies)

    def shared(self, user: dict[str, Column], entry: dict[str, Column]) -> list[tuple[Column, Column]]:
        return [pair for p in self.policies for pair in p.shared(user, entry)]

    def decide(self, user: dict[str, Column], entry: dict[str, Column]) -> Column:
        decision = F.lit(False)
        for p in self.policies:
            decision = decision | F.coalesce(p.decide(user, entry), F.lit(False))
        return decision

    def grants(self, users: DataFrame, catalog: DataFrame) -> DataFrame:
        try:
            return _granted(users, catalog, self)
        except NotImplementedError:  # some policy has a way of its own to grant
            pass
        frames = [p.grants(users, catalog).select("user_id", "entry_seq", "name", "domain")
                  for p in self.policies]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.distinct()


def added_grants(new: Policy, current: Policy, users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Entitlements that a new policy would add to those of the current one."""
    try:
        return _granted(users, catalog, new, current)
    except NotImplementedError:  # some policy has a way of its own to grant
        return new.grants(users, catalog).join(current.grants(users, catalog), ["user_id", "entry_seq"], "left_anti") \
            .select("user_id", "entry_seq", "name", "domain")


def access_review(users: DataFrame, catalog: DataFrame) -> DataFrame:
    """How many users the domain policy lets in to each entry: by team, by role and in all.

    Entries of one domain with the same access policies have the same readers, so
    users are counted once for all of them.  Entries that nobody can read stay.
    """
    policies = F.array_sort(F.array_distinct(F.array_compact(F.coalesce("access_policies", F.array()))))
    entries = catalog.select("entry_seq", "name", "domain", F.struct("domain", policies.alias("access_policies")).alias("rule"))
    rules = entries.groupBy("rule").agg(F.min("entry_seq").alias("entry_seq"), F.min("name").alias("name"))
    wanted = rules.select("entry_seq", "name", "rule.*")
    user = {c: F.col(c) for c in ("id", "roles", "teams")}
    by_team, by_role = (_matches(users, wanted, *pair).select("entry_seq", "user_id", F.lit(team).alias("team"))
                        for pair, team in zip(DomainPolicy().shared(user, entry_columns()), (True, False)))
    readers = by_team.unionByName(by_role).groupBy("entry_seq", "user_id").agg(
        F.bool_or("team").alias("by_team"), F.bool_or(~F.col("team")).alias("by_role"))
    counts = readers.filter("user_id IS NOT NULL").groupBy("entry_seq").agg(
        F.count_if("by_team").alias("by_team"), F.count_if("by_role").alias("by_role"), F.count(F.lit(1)).alias("readers"))
    found = rules.join(counts, "entry_seq").drop("entry_seq", "name")
    return entries.join(found, "rule", "left").select(
        "entry_seq", "name", "domain", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("by_team", "by_role", "readers")))


def accessible_entries(catalog: DataFrame, user: User, policy: Policy | None = None) -> DataFrame:
    """The catalog entries one user may read: a filter over the catalog."""
    policy = policy or DomainPolicy()
    return catalog.filter(policy.decide(user.columns(), entry_columns())) \
        .select("entry_seq", "name", "domain")


def can_access(entry: DataFrame, user: User, policy: Policy | None = None) -> bool:
    """Decide access for one resolved entry (a frame of at most one row).

    Only the decision (one Boolean) reaches the driver; no entry means no.
    """
    policy = policy or DomainPolicy()
    row = entry.select(policy.decide(user.columns(), entry_columns()).alias("ok")).first()
    return bool(row is not None and row["ok"])


def filter_data(df: DataFrame, granted: bool) -> DataFrame:
    """All rows when granted, otherwise no rows with the same columns.

    ``limit(0)`` lets Catalyst replace the whole plan with an empty relation,
    so a denied read never scans the source.
    """
    return df if granted else df.limit(0)
