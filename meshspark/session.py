"""Session helpers: configuration for a platform session and shared folders.

Jobs that write tables (metrics logs, landed topics, snapshots, checkpoints)
place them under the shared folder the cluster names in
``spark.checkpoint.dir``.  Each run takes a fresh sub-folder so that runs
never overwrite one another.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "meshspark",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the platform relies on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    In local mode, where every task runs on this machine, an unset folder is
    replaced by a new temporary one (and set on the session).  On a cluster a
    missing setting is an error: a machine-local folder would not be visible
    to other executors.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="meshspark-"))
        path = spark.sparkContext.getCheckpointDir()
    return path


def run_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/meshspark/{purpose}/{uuid.uuid4().hex}"


def shared_uri(spark: SparkSession, path: str) -> str:
    """``path`` with its file system named, for tasks that write files themselves."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(folder).toString()


def open_store(uri: str):
    """File system and path of a shared folder, for use within tasks."""
    from pyarrow import fs

    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", re.sub("^s3[an]:", "s3:", uri)))


def table_path(root: str, name: str) -> str:
    """Path of a named Parquet table under a data root."""
    return os.path.join(root, f"{name}.parquet")
