"""Named batch jobs over a folder of tables.

Each job takes ``(spark, root)``, where ``root`` is a folder holding the
platform's Parquet tables (``purchases``, ``customer_profiles``, ``products``,
``data_products``, ``users``, ``metric_log``, ``alert_rules``,
``api_responses``, ``topic_records``), and returns a DataFrame.  Jobs that
must write (metrics logs, catalog tables, landed responses) write under a
fresh folder in the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshspark.operators import access as A
from meshspark.operators import catalog as C
from meshspark.operators import catalog_health as H
from meshspark.operators import monitoring as M
from meshspark.operators import products as P
from meshspark.operators import quality as Q
from meshspark.operators.history import with_value_at
from meshspark.plans.platform import MeshPlatform, default_products
from meshspark.session import run_dir
from meshspark.sources import api
from meshspark.sources import tables
from meshspark.sources.tables import read_table
from meshspark.streaming import decode as D

# Publication time used for repeatable results.
AS_OF = "2024-02-01 00:00:00"

# Demo users of the platform.
ANALYTICS_USER = A.User("u-demo-1", ["analytics"], ["analytics-team"])
SALES_USER = A.User("u-demo-2", ["sales"], ["sales-team"])
CUSTOMER_TEAM_USER = A.User("u-demo-4", [], ["customer"])

# Search texts of the many-terms catalog search.
SEARCH_TERMS = ["sales", "Sales", "team", "%", "orders_1", ""]


# ---- domain products -------------------------------------------------------

def domain_table_scan_sales(spark: SparkSession, root: str) -> DataFrame:
    """Raw purchases conformed to the sales schema (ISO dates only)."""
    return tables.sales_source(spark, root)


def domain_table_scan_customer(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer profiles conformed to the customer schema."""
    return tables.customer_source(spark, root)


def domain_table_scan_product(spark: SparkSession, root: str) -> DataFrame:
    """Raw product list conformed to the product schema."""
    return tables.product_source(spark, root)


def publish_sales(spark: SparkSession, root: str) -> DataFrame:
    """The sales product stamped with its domain and the publication time."""
    return P.publish(tables.sales_source(spark, root), "sales", AS_OF)


def publish_customer(spark: SparkSession, root: str) -> DataFrame:
    """The customer product stamped with its domain and the publication time."""
    return P.publish(tables.customer_source(spark, root), "customer", AS_OF)


def publish_product(spark: SparkSession, root: str) -> DataFrame:
    """The product list stamped with its domain and the publication time."""
    return P.publish(tables.product_source(spark, root), "product", AS_OF)


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Total sales amount per conformed date."""
    return P.daily_sales(tables.sales_source(spark, root))


def customer_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Customer rows per exact tier text."""
    return P.customer_tiers(tables.customer_source(spark, root))


def products_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Product rows per exact category text."""
    return P.products_by_category(tables.product_source(spark, root))


def sales_with_customer(spark: SparkSession, root: str) -> DataFrame:
    """Published sales joined to published customers on customer_id."""
    return P.sales_with_customer(publish_sales(spark, root), publish_customer(spark, root))


def sales_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Sales whose customer or product is missing or unknown, which joins would lose."""
    return P.unmatched_sales(tables.sales_source(spark, root), tables.customer_source(spark, root),
                             tables.product_source(spark, root))


# ---- catalog ---------------------------------------------------------------

def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "data_products")


def catalog_search(spark: SparkSession, root: str) -> DataFrame:
    """Catalog entries whose name, description or domain contains 'sales'."""
    return C.search(_catalog(spark, root), "sales")


def catalog_search_terms(spark: SparkSession, root: str) -> DataFrame:
    """Every (search text, matching entry) pair for several search texts."""
    return C.search_terms(_catalog(spark, root), SEARCH_TERMS)


def catalog_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The first registered catalog entry named 'sales'."""
    return C.lookup(_catalog(spark, root), "sales").select(
        "entry_seq", "name", "domain", "owner", "description", "access_policies")


def catalog_resolve_names(spark: SparkSession, root: str) -> DataFrame:
    """Every catalog name resolved to its first entry, with its registrations."""
    return C.resolve_names(_catalog(spark, root))


def catalog_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """All catalog entries of the 'finance' domain."""
    return C.by_domain(_catalog(spark, root), "finance").select(
        "entry_seq", "name", "domain", "owner")


def catalog_register(spark: SparkSession, root: str) -> DataFrame:
    """Start-up registration of the six platform products into a catalog table
    initialized from the existing entries."""
    table = C.CatalogTable(spark, run_dir(spark, "catalog")).initialize(_catalog(spark, root))
    table.register(C.PLATFORM_ENTRIES)
    return table.read().select("entry_seq", "name", "domain", "access_policies")


def catalog_quality_refresh(spark: SparkSession, root: str) -> DataFrame:
    """A catalog table after each product's newest quality metrics were put in."""
    log = read_table(spark, root, "metric_log")
    table = C.CatalogTable(spark, run_dir(spark, "catalog")).initialize(_catalog(spark, root))
    table.refresh_quality(log)
    reported = log.groupBy(F.col("product_name").alias("name")).agg(F.max("timestamp").alias("report_timestamp"))
    return table.read().join(reported, "name", "left").select(
        "entry_seq", "name", "domain", "quality_metrics", "report_timestamp")


def catalog_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Columns that products declare but don't deliver, or deliver undeclared."""
    return H.schema_drift(_catalog(spark, root), read_table(spark, root, "metric_log"))


def domain_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """How many products of each domain fail each alert rule in their newest report."""
    return H.domain_scorecard(_catalog(spark, root), read_table(spark, root, "metric_log"),
                              read_table(spark, root, "alert_rules"))


# ---- access ----------------------------------------------------------------

def access_domain_policy(spark: SparkSession, root: str) -> DataFrame:
    """Entitlements (user, entry) granted by the domain policy."""
    return A.DomainPolicy().grants(read_table(spark, root, "users"), _catalog(spark, root))


def access_any_policy(spark: SparkSession, root: str) -> DataFrame:
    """Entitlements granted by any policy of a list (here the domain policy)."""
    policy = A.AnyPolicy([A.DomainPolicy()])
    return policy.grants(read_table(spark, root, "users"), _catalog(spark, root))


def access_policy_preview(spark: SparkSession, root: str) -> DataFrame:
    """What opening each domain to its own team would add to the domain policy."""
    return A.added_grants(A.TeamPolicy(), A.DomainPolicy(), read_table(spark, root, "users"), _catalog(spark, root))


def access_review(spark: SparkSession, root: str) -> DataFrame:
    """How many users can read each catalog entry, by team and by role."""
    return A.access_review(read_table(spark, root, "users"), _catalog(spark, root))


def accessible_products(spark: SparkSession, root: str) -> DataFrame:
    """The entries a sales-role user may read."""
    return A.accessible_entries(_catalog(spark, root), SALES_USER)


def access_filter_data(spark: SparkSession, root: str) -> DataFrame:
    """The customer product for a user granted it by team."""
    entry = C.lookup(_catalog(spark, root), "customer")
    granted = A.can_access(entry, CUSTOMER_TEAM_USER)
    return A.filter_data(publish_customer(spark, root), granted)


# ---- quality metrics -------------------------------------------------------

def _metric_family(df: DataFrame, family: str, approx: bool = False) -> DataFrame:
    """One metric family of a frame; only its aggregates are computed."""
    return Q.profile(df, approx_uniqueness=approx, families=(family,))


def quality_total_records(spark: SparkSession, root: str) -> DataFrame:
    """Row count of the customer profiles, as a metric."""
    return _metric_family(read_table(spark, root, "customer_profiles"), "total_records")


def quality_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of non-NULL values per customer-profile column."""
    df = read_table(spark, root, "customer_profiles")
    return _metric_family(df, "completeness")


def quality_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values (NULL as one) per row, per customer-profile column."""
    df = read_table(spark, root, "customer_profiles")
    return _metric_family(df, "uniqueness")


def quality_empty_strings(spark: SparkSession, root: str) -> DataFrame:
    """Share of empty strings per customer-profile string column."""
    df = read_table(spark, root, "customer_profiles")
    return _metric_family(df, "empty_strings")


def quality_negative_values(spark: SparkSession, root: str) -> DataFrame:
    """Share of negative values per numeric purchases column."""
    df = read_table(spark, root, "purchases")
    return _metric_family(df, "negative_values")


def quality_uniqueness_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate uniqueness per purchases column (HyperLogLog++)."""
    df = read_table(spark, root, "purchases")
    return _metric_family(df, "uniqueness", approx=True)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Full quality profile of the published sales product."""
    return Q.quality_report(publish_sales(spark, root), "sales").metrics


def quality_report_customer(spark: SparkSession, root: str) -> DataFrame:
    """Full quality profile of the published customer product."""
    return Q.quality_report(publish_customer(spark, root), "customer").metrics


def quality_report_product(spark: SparkSession, root: str) -> DataFrame:
    """Full quality profile of the published product list."""
    return Q.quality_report(publish_product(spark, root), "product").metrics


def quality_report_purchases_raw(spark: SparkSession, root: str) -> DataFrame:
    """Full quality profile of the raw purchases table."""
    return Q.quality_report(read_table(spark, root, "purchases"), "purchases").metrics


def quality_report_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Full quality profile of the catalog table itself."""
    return Q.quality_report(_catalog(spark, root), "data_products").metrics


def quality_report_topic(spark: SparkSession, root: str) -> DataFrame:
    """Full quality profile of the raw sales-topic records."""
    records = read_table(spark, root, "topic_records").filter(F.col("topic") == "sales")
    raw = records.select(F.col("value").cast("string").alias("value"), "timestamp",
                         F.lit("sales").alias("topic"))
    return Q.quality_report(raw, "sales_stream").metrics


def quality_zscore_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Sales rows whose amount is more than three deviations from the mean."""
    return Q.zscore_anomalies(tables.sales_source(spark, root))


def quality_zscore_products(spark: SparkSession, root: str) -> DataFrame:
    """Products whose price is more than three deviations from the mean."""
    return Q.zscore_anomalies(tables.product_source(spark, root))


# ---- monitoring ------------------------------------------------------------

def quality_history(spark: SparkSession, root: str) -> DataFrame:
    """One metrics map per logged report."""
    return M.quality_history(read_table(spark, root, "metric_log"))


def quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Logged metrics below a matching alert rule."""
    return M.alerts(read_table(spark, root, "metric_log"), read_table(spark, root, "alert_rules"))


def quality_incidents(spark: SparkSession, root: str) -> DataFrame:
    """When metrics fell below an alert threshold, how low they went and when they recovered."""
    return M.incidents(read_table(spark, root, "metric_log"), read_table(spark, root, "alert_rules"))


def quality_drift(spark: SparkSession, root: str) -> DataFrame:
    """Logged metrics that lie far from their own history."""
    return M.drifting(read_table(spark, root, "metric_log"))


def quality_alert_digest(spark: SparkSession, root: str) -> DataFrame:
    """One alert message per report with alerts."""
    found = M.alerts(read_table(spark, root, "metric_log"), read_table(spark, root, "alert_rules"))
    return M.alert_digest(found)


def quality_metrics_log(spark: SparkSession, root: str) -> DataFrame:
    """The customer product's report appended to a fresh metrics log, read back."""
    log = M.MetricsLog(spark, run_dir(spark, "metrics_log"))
    log.append(Q.quality_report(publish_customer(spark, root), "customer").metrics)
    return log.read()


def product_quality_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Profile the three published products into the metrics log, then
    check the logged report against the alert rules."""
    log = M.MetricsLog(spark, run_dir(spark, "metrics_log"))
    reports = [Q.quality_report(publish_sales(spark, root), "sales").metrics,
               Q.quality_report(publish_customer(spark, root), "customer").metrics,
               Q.quality_report(publish_product(spark, root), "product").metrics]
    union = reports[0].unionByName(reports[1]).unionByName(reports[2])
    log.append(union)
    found = M.alerts(log.read(), read_table(spark, root, "alert_rules"))
    return found.select("product_name", "metric", "value", "rule_key", "threshold")


# ---- governed reads --------------------------------------------------------

def _platform(spark: SparkSession, root: str) -> MeshPlatform:
    return MeshPlatform(spark, _catalog(spark, root), default_products(spark, root, AS_OF),
                        M.MetricsLog(spark, run_dir(spark, "metrics_log")))


def governed_read(spark: SparkSession, root: str) -> DataFrame:
    """The sales product read through the platform by an analytics user."""
    return _platform(spark, root).governed_read("sales", ANALYTICS_USER)


def governed_read_denied(spark: SparkSession, root: str) -> DataFrame:
    """The customer product refused to a sales user: no rows, nothing logged."""
    return _platform(spark, root).governed_read("customer", SALES_USER)


def governed_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily sales served through the platform to an analytics user."""
    return _platform(spark, root).governed_read("daily_sales", ANALYTICS_USER)


def governed_product_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alerts of the quality report logged by a governed read of the sales
    product by an analytics user."""
    _, found = _platform(spark, root).governed_read_with_alerts(
        "sales", ANALYTICS_USER, read_table(spark, root, "alert_rules"))
    return found.select("product_name", "metric", "value", "rule_key", "threshold")


def governed_sales_with_customer(spark: SparkSession, root: str) -> DataFrame:
    """The cross-domain join served to a user granted both products."""
    return _platform(spark, root).governed_join(ANALYTICS_USER)


def sales_by_tier_and_category(spark: SparkSession, root: str) -> DataFrame:
    """Total sales by customer tier and product category, for a user granted all three products."""
    return _platform(spark, root).governed_query(ANALYTICS_USER, ["sales", "customer", "product"],
                                                 P.sales_by_tier_and_category)


def platform_first_start(spark: SparkSession, root: str) -> DataFrame:
    """What two users get from a platform that starts with an empty catalog.

    One row per user and registered product: whether the user may read it, and
    how many rows a governed read serves.
    """
    platform = MeshPlatform.start(spark, root, run_dir(spark, "first-start"), AS_OF)
    served = []
    for user in (A.User("user1", ["analytics"], ["analytics-team"]), A.User("user2", ["sales"], ["sales-team"])):
        for entry in C.PLATFORM_ENTRIES:
            rows = platform.governed_read(entry.name, user).count()
            served.append((user.id, entry.name, platform.authorize(entry.name, user), rows))
    reads = spark.createDataFrame(served, "user_id STRING, name STRING, granted BOOLEAN, rows_served BIGINT")
    return platform.catalog.join(reads, "name").select(
        "user_id", "entry_seq", "name", "domain", "owner", "schema", "granted", "rows_served")


# ---- API ingest ------------------------------------------------------------

def _replayed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Landed API responses re-processed through the replay transport."""
    requests = read_table(spark, root, "api_responses")
    return api.ingest(requests, api.ReplayTransport(), run_dir(spark, "api_raw"))


def api_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Product rows from the landed API responses, replayed through the transport."""
    return _replayed(spark, root)[0]


def api_failed_requests(spark: SparkSession, root: str) -> DataFrame:
    """API responses that give no product rows, with the reason."""
    return _replayed(spark, root)[1]


def product_list_sync(spark: SparkSession, root: str) -> DataFrame:
    """The product list with the newest record that the API gave for each product."""
    responses = api.fetch(read_table(spark, root, "api_responses"), api.ReplayTransport(), run_dir(spark, "api_raw"))
    records = api.product_records(responses, ("request_id", "fetched_at"))
    return P.with_newest_records(tables.product_source(spark, root), records)


# ---- topic payloads (batch) ------------------------------------------------

def stream_payload_decode(spark: SparkSession, root: str) -> DataFrame:
    """Sales-topic payloads decoded into typed columns."""
    records = read_table(spark, root, "topic_records").filter(F.col("topic") == "sales")
    return D.decode_sales(records)


def customer_payload_decode(spark: SparkSession, root: str) -> DataFrame:
    """Customers-topic payloads decoded into typed columns."""
    records = read_table(spark, root, "topic_records").filter(F.col("topic") == "customers")
    return D.decode_customers(records)


def stream_corrupt_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Topic records whose payload cannot be decoded, with their origin."""
    return D.corrupt_records(read_table(spark, root, "topic_records"))


def sales_tier_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Streamed sales with the tier that their customer had at that moment."""
    records = read_table(spark, root, "topic_records").dropDuplicates(["topic", "partition", "offset"])

    def valid(topic: str) -> DataFrame:
        return D.valid_rows(D.decode_keeping_payload(records.filter(F.col("topic") == topic), D.TOPIC_FIELDS[topic],
                                                     keep=("partition", "offset")))

    return with_value_at(valid("sales"), valid("customers"), "customer_id", "tier")
