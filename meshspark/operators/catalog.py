"""The data-product catalog: search, lookup, resolution and registration.

The catalog is an ordinary table of entries ``(entry_seq, name, domain,
owner, description, schema, created_at, updated_at, quality_metrics,
access_policies)``.  Registering a name twice keeps both rows; ``entry_seq``
records registration order, and lookups take the first registration.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshspark.operators.monitoring import newest_reports
from meshspark.sources.tables import CUSTOMER_SCHEMA, PRODUCT_SCHEMA, SALES_SCHEMA
from meshspark.sources.versions import VersionedTable

CATALOG_SCHEMA = (
    "entry_seq BIGINT, name STRING, domain STRING, owner STRING, description STRING, "
    "schema STRING, created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, "
    "quality_metrics ARRAY<STRUCT<key: STRING, value: STRING>>, access_policies ARRAY<STRING>")


def _matches(text: Column) -> Column:
    """Literal, case-sensitive substring test on name, description or domain.

    A NULL field does not match; the empty text matches every entry.
    """
    hit = (F.col("name").contains(text) | F.col("description").contains(text)
           | F.col("domain").contains(text))
    return F.coalesce(hit, F.lit(False))


def search(catalog: DataFrame, query: str) -> DataFrame:
    """Entries whose name, description or domain contains ``query``."""
    return catalog.filter(_matches(F.lit(query))) \
        .select("entry_seq", "name", "domain", "description")


def search_terms(catalog: DataFrame, terms: list[str]) -> DataFrame:
    """Every (term, matching entry) pair for many search texts at once.

    The terms travel with the plan as one literal array; each entry keeps the
    terms it matches and is exploded, so there is no join and no shuffle.
    """
    unique_terms = list(dict.fromkeys(terms))
    if not unique_terms:
        return catalog.sparkSession.createDataFrame([], "term STRING, entry_seq BIGINT, name STRING")
    arr = F.array(*[F.lit(t) for t in unique_terms])
    hits = F.filter(arr, lambda t: _matches(t))
    return catalog.select("entry_seq", "name", F.explode(hits).alias("term")) \
        .select("term", "entry_seq", "name")


def lookup(catalog: DataFrame, name: str) -> DataFrame:
    """The first registered entry with exactly this name; no rows if unknown."""
    return catalog.filter(F.col("name") == F.lit(name)).orderBy("entry_seq").limit(1)


def resolve_names(catalog: DataFrame) -> DataFrame:
    """Every distinct name with its first entry and its number of registrations."""
    first = F.min_by(F.struct("entry_seq", "domain", "access_policies"), F.col("entry_seq"))
    return catalog.groupBy("name").agg(first.alias("f"), F.count(F.lit(1)).alias("registrations")) \
        .select("name", "f.entry_seq", "f.domain", "f.access_policies", "registrations")


def by_domain(catalog: DataFrame, domain: str) -> DataFrame:
    """All entries of one domain, compared exactly."""
    return catalog.filter(F.col("domain") == F.lit(domain))


@dataclass
class Entry:
    """A catalog entry to register; policies default to [domain, 'analytics']."""

    name: str
    domain: str
    owner: str | None = None
    description: str | None = None
    schema: str | None = None
    access_policies: list[str] | None = field(default=None)

    def policies(self) -> list[str]:
        if self.access_policies is None:
            return [self.domain, "analytics"]
        return list(self.access_policies)


def _entry_rows(spark: SparkSession, top: Column, entries: list[Entry]) -> DataFrame:
    rows = [(i + 1, e.name, e.domain, e.owner, e.description, e.schema, e.policies())
            for i, e in enumerate(entries)]
    local = spark.createDataFrame(
        rows, "ordinal BIGINT, name STRING, domain STRING, owner STRING, description STRING, "
              "schema STRING, access_policies ARRAY<STRING>")
    now = F.localtimestamp()
    return local.select(
        (top + F.col("ordinal")).alias("entry_seq"), "name", "domain", "owner", "description",
        "schema", now.alias("created_at"), now.alias("updated_at"),
        F.array().cast("array<struct<key:string,value:string>>").alias("quality_metrics"),
        "access_policies")


def new_entries(catalog: DataFrame, entries: list[Entry]) -> DataFrame:
    """Rows for ``entries`` numbered after the largest existing ``entry_seq``.

    The maximum is a scalar subquery, so the frame stays lazy.
    """
    top = catalog.agg(F.coalesce(F.max("entry_seq"), F.lit(0)).cast("bigint")).scalar()
    return _entry_rows(catalog.sparkSession, top, entries)


def register(catalog: DataFrame, entries: list[Entry]) -> DataFrame:
    """The catalog with ``entries`` appended (UNION ALL; names may repeat)."""
    return catalog.unionByName(new_entries(catalog, entries), allowMissingColumns=True)


def with_newest_quality(catalog: DataFrame, metrics: DataFrame) -> DataFrame:
    """The catalog with ``quality_metrics`` of each name's newest report, if it has one.

    Entries without a report keep what they have.  ``updated_at`` is the time of
    the change.
    """
    newest = newest_reports(metrics).select(F.col("product_name").alias("name"), F.col("metrics").alias("newest"))
    changed = F.col("newest").isNotNull()
    return (catalog.join(newest, "name", "left")
            .withColumn("quality_metrics", F.coalesce("newest", "quality_metrics"))
            .withColumn("updated_at", F.when(changed, F.localtimestamp()).otherwise(F.col("updated_at")))
            .select(*catalog.columns))


class CatalogTable:
    """A catalog kept as a versioned table: readers see all of an update or nothing."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = VersionedTable(spark, path)

    def initialize(self, entries: DataFrame) -> "CatalogTable":
        """Create the table from existing entries; refuses to replace a table."""
        self.table.create(entries)
        return self

    def register(self, entries: list[Entry]) -> None:
        """Append entries numbered after the current largest ``entry_seq``.

        Of two registrations at once, the later one counts on from the other.
        """
        def numbered(current: DataFrame) -> DataFrame:
            top = current.agg(F.max("entry_seq")).first()[0] or 0
            return _entry_rows(self.spark, F.lit(top).cast("bigint"), entries)

        self.table.update(numbered, append=True)

    def register_once(self, entry: Entry) -> DataFrame:
        """Append an entry unless the same one is there already; returns it (one row).

        A job that starts again keeps the entry of its first start.
        """
        def same(current: DataFrame) -> DataFrame:
            wanted = {"name": entry.name, "domain": entry.domain, "owner": entry.owner,
                      "description": entry.description, "schema": entry.schema}
            for column, value in wanted.items():
                current = current.filter(F.col(column).eqNullSafe(F.lit(value)))
            return current.filter(F.col("access_policies") == F.array(*map(F.lit, entry.policies())))

        def missing(current: DataFrame) -> DataFrame:
            top = current.agg(F.max("entry_seq")).first()[0] or 0
            return _entry_rows(self.spark, F.lit(top).cast("bigint"), [entry] if same(current).isEmpty() else [])

        if same(self.read()).isEmpty():
            self.table.update(missing, append=True)
        return same(self.read()).orderBy("entry_seq").limit(1)

    def refresh_quality(self, metrics: DataFrame) -> None:
        """Show each product's newest quality metrics in its entries."""
        self.table.update(lambda current: with_newest_quality(current, metrics))

    def start(self, entries: list[Entry]) -> "CatalogTable":
        """Create an empty catalog with its first entries."""
        none = self.spark.range(0).select(F.lit(0).cast("bigint").alias("entry_seq"))
        return self.initialize(new_entries(none, entries))

    def read(self) -> DataFrame:
        return self.table.read()


def _platform_entry(name: str, domain: str, description: str, columns: str) -> Entry:
    """An entry owned by the domain's team; ``columns`` is the product's declared schema."""
    parts = (c.split(" ") for c in columns.split(", "))
    return Entry(name, domain, f"{domain}-team@company.com", description,
                 ", ".join(f"{name}:{kind.lower()}" for name, kind in parts))


# Declared columns of the platform's six products, without publication stamps.
PRODUCT_COLUMNS = {
    "sales": SALES_SCHEMA,
    "customer": CUSTOMER_SCHEMA,
    "product": PRODUCT_SCHEMA,
    "daily_sales": "date DATE, daily_sales DOUBLE",
    "customer_tiers": "tier STRING, customers_count BIGINT",
    "products_by_category": "category STRING, products_count BIGINT",
}

# Three domain products and their roll-ups, each roll-up under its parent's domain.
PLATFORM_ENTRIES = [_platform_entry(name, domain, description, PRODUCT_COLUMNS[name]) for name, domain, description in (
    ("sales", "sales", "Sales transactions"),
    ("customer", "customer", "Customer profiles"),
    ("product", "product", "Product list"),
    ("daily_sales", "sales", "Total sales per day"),
    ("customer_tiers", "customer", "Customers per tier"),
    ("products_by_category", "product", "Products per category"),
)]
