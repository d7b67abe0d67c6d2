"""Parquet under an object-store bucket.

The bucket root is the base path, so partition columns named in the folder
path (``topic=customers``) are kept as columns, and reading one partition
folder scans only that folder.  Any Hadoop file system URI works
(``s3a://bucket``, ``gs://bucket``, ``abfss://...``, a local folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def bucket_path(bucket: str, path: str) -> str:
    return bucket.rstrip("/") + "/" + path.lstrip("/")


def read_bucket_parquet(spark: SparkSession, bucket: str, path: str,
                        schema: str | None = None) -> DataFrame:
    """Read Parquet at ``bucket/path`` keeping partition columns of the path."""
    reader = spark.read.option("basePath", bucket)
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(bucket_path(bucket, path))
