"""meshspark: governed data products on Spark.

Domain tables are published as named data products, described in a catalog
table, guarded by role and team policies, profiled for quality, and checked
against alert rules.  Topics are landed, profiled, joined and aggregated with
Structured Streaming.  Every piece is an ordinary DataFrame transformation;
catalog entries, users, metrics and alerts are tables.
"""

__version__ = "0.1.0"
