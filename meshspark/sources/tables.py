"""Domain table scans: read raw rows and conform them to a declared schema.

Each domain product declares its columns and types.  A scan selects exactly
those columns from any source table, casting where the source type differs,
so column pruning and filters reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshspark.functions.columns import iso_date
from meshspark.session import table_path

# Declared schemas of the three domain products, as DDL.
SALES_SCHEMA = "date DATE, product_id STRING, amount DOUBLE, customer_id STRING"
CUSTOMER_SCHEMA = "customer_id STRING, name STRING, email STRING, tier STRING"
PRODUCT_SCHEMA = "product_id STRING, name STRING, category STRING, price DOUBLE"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under a data root."""
    return spark.read.parquet(table_path(root, name))


def conform(raw: DataFrame, schema: str,
            converters: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """Select exactly the declared columns, in order, with their declared types.

    A converter turns a raw column into its declared value (for example text
    into a date); other columns are cast.  One output row per input row.
    """
    converters = converters or {}
    fields = T.StructType.fromDDL(schema).fields
    cols = []
    for f in fields:
        raw_col = F.col(f.name)
        value = converters[f.name](raw_col) if f.name in converters else raw_col
        cols.append(value.cast(f.dataType).alias(f.name))
    return raw.select(*cols)


def conform_sales(raw: DataFrame) -> DataFrame:
    """Raw purchases to the sales product schema.

    ``date`` is parsed from YYYY-MM-DD text (trimmed); other forms give NULL.
    Identifiers and amounts pass through unchanged; one row per input row.
    """
    return conform(raw, SALES_SCHEMA, {"date": iso_date})


def conform_customer(raw: DataFrame) -> DataFrame:
    """Raw customer profiles to the customer product schema, text unchanged."""
    return conform(raw, CUSTOMER_SCHEMA)


def conform_product(raw: DataFrame) -> DataFrame:
    """Raw product list to the product product schema, values unchanged."""
    return conform(raw, PRODUCT_SCHEMA)


def sales_source(spark: SparkSession, root: str) -> DataFrame:
    return conform_sales(read_table(spark, root, "purchases"))


def customer_source(spark: SparkSession, root: str) -> DataFrame:
    return conform_customer(read_table(spark, root, "customer_profiles"))


def product_source(spark: SparkSession, root: str) -> DataFrame:
    return conform_product(read_table(spark, root, "products"))
