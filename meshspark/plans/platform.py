"""The platform facade: named data products behind catalog resolution,
access control, quality profiling and metric logging."""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshspark.operators import products as P
from meshspark.operators.access import DomainPolicy, Policy, User, can_access, filter_data
from meshspark.operators.catalog import PLATFORM_ENTRIES, PRODUCT_COLUMNS, CatalogTable, lookup
from meshspark.operators.monitoring import MetricsLog, alerts
from meshspark.operators.quality import quality_report
from meshspark.session import shared_dir
from meshspark.sources import tables


@dataclass
class ProductSpec:
    """How to build a product lazily, and which entry authorizes it.

    A roll-up is authorized against its parent's catalog entry.  ``materialize``
    marks products whose result is small next to their input (roll-ups): a
    governed read checkpoints them once, so profiling and serving share one
    pass over the source.  ``schema`` declares the served columns, so a refused
    read needs no source.
    """

    build: Callable[[], DataFrame]
    parent: str | None = None
    materialize: bool = False
    schema: str | None = None


def default_products(spark: SparkSession, root: str,
                     as_of: dt.datetime | str | None = None) -> dict[str, ProductSpec]:
    """The three domain products and their three roll-ups over a data root."""
    products = {
        "sales": ProductSpec(lambda: P.publish(tables.sales_source(spark, root), "sales", as_of)),
        "customer": ProductSpec(
            lambda: P.publish(tables.customer_source(spark, root), "customer", as_of)),
        "product": ProductSpec(
            lambda: P.publish(tables.product_source(spark, root), "product", as_of)),
        "daily_sales": ProductSpec(lambda: P.daily_sales(tables.sales_source(spark, root)),
                                   "sales", materialize=True),
        "customer_tiers": ProductSpec(
            lambda: P.customer_tiers(tables.customer_source(spark, root)), "customer",
            materialize=True),
        "products_by_category": ProductSpec(
            lambda: P.products_by_category(tables.product_source(spark, root)), "product",
            materialize=True),
    }
    for name, spec in products.items():
        stamps = "" if spec.parent else ", domain STRING, timestamp TIMESTAMP"
        spec.schema = PRODUCT_COLUMNS[name] + stamps
    return products


class MeshPlatform:
    """Serve products by name to users.

    Access is decided from the catalog before a product's plan is built, so
    a denied read never touches the product's source and logs nothing.
    ``approx_uniqueness`` profiles served products with HyperLogLog++ instead
    of exact distinct counts, for very large products.
    Access checks are cooperative: anyone holding the session can still read
    the source tables directly.
    """

    def __init__(self, spark: SparkSession, catalog: DataFrame,
                 products: dict[str, ProductSpec], metrics_log: MetricsLog,
                 policy: Policy | None = None, approx_uniqueness: bool = False):
        self.spark = spark
        self.approx_uniqueness = approx_uniqueness
        self.catalog = catalog
        self.products = products
        self.metrics_log = metrics_log
        self.policy = policy or DomainPolicy()

    @classmethod
    def start(cls, spark: SparkSession, root: str, folder: str,
              as_of: dt.datetime | str | None = None) -> "MeshPlatform":
        """A new platform over a data root, with a catalog and metrics log below ``folder``.

        Its six products are registered before anyone asks for them.
        """
        catalog = CatalogTable(spark, f"{folder}/catalog").start(PLATFORM_ENTRIES)
        return cls(spark, catalog.read(), default_products(spark, root, as_of),
                   MetricsLog(spark, f"{folder}/metrics"))

    def resolve(self, name: str) -> DataFrame:
        """The product's first catalog entry (at most one row)."""
        return lookup(self.catalog, name)

    def authorize(self, name: str, user: User) -> bool:
        spec = self.products.get(name)
        entry_name = spec.parent if spec is not None and spec.parent else name
        return can_access(self.resolve(entry_name), user, self.policy)

    def _denied(self, name: str) -> DataFrame:
        spec = self.products[name]
        if spec.schema:
            return self.spark.createDataFrame([], spec.schema)
        # Only the plan's schema is needed; limit(0) folds to an empty relation.
        return filter_data(spec.build(), False)

    def governed_read(self, name: str, user: User,
                      report_time_ms: int | None = None) -> DataFrame | None:
        """The product's rows if the user is granted it, else an empty frame.

        A granted read profiles the product and appends the report to the
        metrics log.  Returns None for a name without a builder.
        """
        if name not in self.products:
            return None
        if not self.authorize(name, user):
            return self._denied(name)
        spec = self.products[name]
        df = spec.build()
        if spec.materialize:
            shared_dir(self.spark)  # reliable checkpoints go to the shared folder
            df = df.checkpoint(eager=True)
        report = quality_report(df, name, report_time_ms, self.approx_uniqueness)
        self.metrics_log.append(report.metrics)
        return df

    def governed_read_with_alerts(self, name: str, user: User, rules: DataFrame,
                                  report_time_ms: int | None = None
                                  ) -> tuple[DataFrame | None, DataFrame]:
        """A governed read plus the alerts of the report it logged.

        The alerts are read back from the metrics log (the report's rows only),
        so the product is profiled once.  A denied or unknown read logs no
        report and has no alerts.
        """
        ts = int(time.time() * 1000) if report_time_ms is None else int(report_time_ms)
        df = self.governed_read(name, user, ts)
        logged = self.metrics_log.read().filter(
            (F.col("product_name") == F.lit(name)) & (F.col("timestamp") == F.lit(ts)))
        return df, alerts(logged, rules)

    def governed_query(self, user: User, names: list[str], query: Callable[..., DataFrame]) -> DataFrame:
        """``query`` over several products, or its columns without rows.

        The user must be granted every product.  That is decided first: a refused
        query is planned over empty frames and needs no source.
        """
        granted = all([self.authorize(name, user) for name in names])
        return query(*(self.products[name].build() if granted else self._denied(name) for name in names))

    def governed_join(self, user: User, left: str = "sales", right: str = "customer",
                      key: str = "customer_id") -> DataFrame:
        """Cross-domain join served only to users granted both products."""
        return self.governed_query(user, [left, right], lambda a, b: P.join_with_suffix(a, b, key))
