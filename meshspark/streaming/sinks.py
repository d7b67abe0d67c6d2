"""Streaming sinks: Parquet append, per-batch idempotent writes, checked
ingest with per-batch quality metrics, and versioned snapshots.

Every sink needs its own checkpoint, kept outside the data folder, and an
output folder serves exactly one checkpoint: batch ids restart with a new
checkpoint, so sharing a folder would let a new stream overwrite old batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from meshspark.functions.columns import table_name_for
from meshspark.operators.monitoring import MetricsLog
from meshspark.operators.quality import quality_report

DEFAULT_TRIGGER = "1 minute"
BINDING_FILE = "_checkpoint_binding"


def _write_text(spark: SparkSession, path: str, text: str, mode: str = "errorifexists") -> None:
    """Store one line of text in a small folder (names starting with '_' are
    skipped by Parquet readers of the parent folder)."""
    spark.createDataFrame([(text,)], "value STRING").coalesce(1).write.mode(mode).text(path)


def _read_text(spark: SparkSession, path: str) -> str | None:
    """The line stored by :func:`_write_text`, or None when there is none."""
    try:
        rows = spark.read.text(path).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return rows[0]["value"] if rows else None


def _inside(child: str, parent: str) -> bool:
    c, p = child.rstrip("/") + "/", parent.rstrip("/") + "/"
    return c.startswith(p)


def bind_output(spark: SparkSession, output: str, checkpoint: str) -> None:
    """Tie an output folder to one checkpoint, refusing a different one.

    The binding is a small file whose name starts with '_', so Parquet
    readers skip it.
    """
    if _inside(checkpoint, output):
        raise ValueError("the checkpoint must live outside the output folder")
    wanted = checkpoint.rstrip("/")
    path = output.rstrip("/") + "/" + BINDING_FILE
    bound = _read_text(spark, path)
    if bound is None:
        _write_text(spark, path, wanted)
    elif bound.rstrip("/") != wanted:
        raise ValueError(f"{output} is already written by checkpoint {bound}")


def with_trigger(writer: DataStreamWriter, trigger: str | None = DEFAULT_TRIGGER,
                 available_now: bool = False) -> DataStreamWriter:
    """Processing-time trigger (one minute by default) or run-to-end."""
    if available_now:
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def parquet_sink(stream: DataFrame, output: str, checkpoint: str, *,
                 trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                 partition_by: list[str] | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder with exactly-once file commits."""
    bind_output(stream.sparkSession, output, checkpoint)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", output).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return with_trigger(writer, trigger, available_now).start()


def write_batch(batch: DataFrame, batch_id: int, output: str,
                partition_cols: tuple[str, ...] = ()) -> None:
    """Write one micro-batch under ``batch_id``; a replay replaces its own
    partition (dynamic partition overwrite) and adds no rows."""
    (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols, "batch_id").parquet(output))


def batch_sink(stream: DataFrame, output: str, checkpoint: str, *,
               trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False) -> StreamingQuery:
    """Land each micro-batch as Parquet partitioned by batch id."""
    spark = stream.sparkSession
    bind_output(spark, output, checkpoint)

    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, batch_id, output)

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger, available_now).start()


def checked_ingest(stream: DataFrame, output: str, metrics_output: str, checkpoint: str,
                   product_name: str, *, trigger: str | None = DEFAULT_TRIGGER,
                   available_now: bool = False,
                   clock: Callable[[], int] | None = None,
                   approx_uniqueness: bool = False) -> StreamingQuery:
    """Profile every micro-batch, log its metrics with the batch id, then land it.

    The batch is persisted so that profiling and landing read the source once.
    Metrics go to the metrics log at ``metrics_output``, which other streams and
    governed reads may share, rows to ``output`` partitioned by batch id; a
    replay replaces both.
    Poor quality never blocks landing.  ``approx_uniqueness`` profiles large
    batches with HyperLogLog++ instead of exact distinct counts.
    """
    spark = stream.sparkSession
    bind_output(spark, output, checkpoint)
    log = MetricsLog(spark, metrics_output)
    name = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            report = quality_report(batch, product_name, clock() if clock else None,
                                    approx_uniqueness)
            log.append(report.metrics, name, batch_id)
            write_batch(batch, batch_id, output)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger, available_now).start()


def split_sink(decoded: DataFrame, output: str, quarantine: str, checkpoint: str,
               corrupt_col: str = "corrupt_payload", *, trigger: str | None = DEFAULT_TRIGGER,
               available_now: bool = False) -> StreamingQuery:
    """Land decodable rows in ``output`` and undecodable ones in ``quarantine``.

    A row is undecodable when its payload was NULL, empty or invalid: every
    decoded field is NULL.  Quarantined rows keep their payload text.  Both
    folders are written per batch id, so a replay adds nothing.
    """
    spark = decoded.sparkSession
    bind_output(spark, output, checkpoint)
    bind_output(spark, quarantine, checkpoint)
    fields = [c for c in decoded.columns if c not in (corrupt_col, "timestamp", "payload")]
    good = F.col(corrupt_col).isNull() & F.col("payload").isNotNull() & (F.col("payload") != "")

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.filter(good).select(*fields, "timestamp"), batch_id, output)
            write_batch(batch.filter(~good).select("payload", "timestamp"), batch_id, quarantine)
        finally:
            batch.unpersist()

    writer = decoded.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger, available_now).start()


COMPLETE_FILE = "_complete"


def snapshot_sink(aggregated: DataFrame, topic: str, output: str, checkpoint: str, *,
                  trigger: str | None = DEFAULT_TRIGGER, available_now: bool = False,
                  view_session: SparkSession | None = None, serve: bool = True,
                  keep_versions: int | None = None) -> StreamingQuery:
    """Store the complete result of a running aggregate as versioned Parquet
    snapshots (one per trigger).  Nothing is held in driver memory.

    A view named after the topic shows the newest complete snapshot, from the
    start of the query on if one is stored.  A topic has one such view: turn
    ``serve`` off for its other aggregates.  A version counts once its number is
    added to ``_complete``, which only grows, so readers always find one.  With
    ``keep_versions`` the sink deletes older versions that it wrote itself
    during this run.
    """
    spark = view_session or aggregated.sparkSession
    bind_output(spark, output, checkpoint)
    view = table_name_for(topic)
    written: list[int] = []
    base = output.rstrip("/")
    if serve and _newest_version(spark, base) is not None:
        latest_snapshot(spark, base).createOrReplaceTempView(view)

    def store(batch: DataFrame, batch_id: int) -> None:
        path = f"{base}/version={batch_id}"
        batch.write.mode("overwrite").parquet(path)
        _write_text(spark, f"{base}/{COMPLETE_FILE}", str(batch_id), "append")
        if serve:
            spark.read.parquet(path).createOrReplaceTempView(view)
        if batch_id not in written:
            written.append(batch_id)
        while keep_versions is not None and len(written) > keep_versions:
            _delete_own_folder(spark, f"{base}/version={written.pop(0)}")

    writer = (aggregated.writeStream.outputMode("complete").foreachBatch(store)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, trigger, available_now).start()


def _newest_version(spark: SparkSession, base: str) -> int | None:
    """The newest complete version below a snapshot folder."""
    try:
        versions = spark.read.text(f"{base}/{COMPLETE_FILE}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return versions.agg(F.max(F.col("value").cast("bigint"))).first()[0]


def latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The newest complete snapshot of a snapshot sink."""
    base = output.rstrip("/")
    latest = _newest_version(spark, base)
    if latest is None:
        raise FileNotFoundError(f"no snapshot under {output}")
    return spark.read.parquet(f"{base}/version={latest}")


def _delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this sink wrote earlier in the same run (needs the
    classic session's Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a run-to-end query and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(str(err))
