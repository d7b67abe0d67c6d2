"""Continuous pipelines over topics, ready to start.

Each starter subscribes to topics (Kafka with ``servers``, or a topic-dump
folder with ``path``), builds the stream with the library's operators and
starts it with a one-minute processing-time trigger unless told otherwise.
They return the running ``StreamingQuery``; nothing blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meshspark.operators.catalog import CatalogTable, Entry
from meshspark.operators.monitoring import MetricsLog
from meshspark.plans.platform import MeshPlatform, ProductSpec
from meshspark.sources import topics
from meshspark.streaming import decode as D
from meshspark.streaming import sinks as S
from meshspark.streaming.stateful import (DEFAULT_WATERMARK, drop_replays, interval_join, keyed_aggregate,
                                          windowed_aggregate)


def start_topic_landing(spark: SparkSession, topic: str, output: str, checkpoint: str,
                        trigger: str = S.DEFAULT_TRIGGER, available_now: bool = False,
                        **source) -> StreamingQuery:
    """Land a topic as Parquet: text value, record time and ``domain`` = topic."""
    stream = topics.topic_source_domain(spark, topic, **source)
    return S.parquet_sink(stream, output, checkpoint, trigger=trigger, available_now=available_now)


def start_checked_ingest(spark: SparkSession, topic: str, product_name: str, output: str,
                         metrics_output: str, checkpoint: str, trigger: str = S.DEFAULT_TRIGGER,
                         available_now: bool = False, **source) -> StreamingQuery:
    """Profile every micro-batch of a topic, log its metrics, land its rows."""
    source.setdefault("starting_offsets", "latest")
    stream = topics.with_topic(topics.read_records(spark, topic, **source), topic)
    return S.checked_ingest(stream, output, metrics_output, checkpoint, product_name,
                            trigger=trigger, available_now=available_now)


def land_stream_product(spark: SparkSession, topic: str, name: str, folder: str, catalog: CatalogTable,
                        log: MetricsLog, trigger: str = S.DEFAULT_TRIGGER, available_now: bool = False,
                        **source) -> MeshPlatform:
    """Turn a topic into a governed data product; returns the platform that serves it.

    Records land below ``folder`` as typed rows, those without a valid payload in a
    quarantine.  The product is registered in the domain named after the topic, once
    however often the job starts, and this entry decides who may read it.  With
    ``available_now`` the call waits until the topic's records have landed.

    A topic can deliver a record again at any time.  Landed rows keep their partition
    and offset, and copies are removed when the product is read, so the stream needs
    no memory of all records it has seen.
    """
    fields = D.TOPIC_FIELDS[topic]
    place = ("partition", "offset")
    decoded = D.decode_keeping_payload(topics.read_records(spark, topic, **source), fields, keep=place)
    landing = S.split_sink(decoded, f"{folder}/rows", f"{folder}/quarantine", f"{folder}/checkpoint",
                           trigger=trigger, available_now=available_now)
    if available_now:
        S.run_to_end(landing)
    columns = ", ".join(f"{column} {kind}" for column, kind in fields)
    entry = catalog.register_once(Entry(name, topic, f"{topic}-team@company.com", f"Records of the topic {topic}",
                                        ", ".join(f"{column}:{kind}" for column, kind in fields)))
    landed = f"{columns}, timestamp TIMESTAMP, partition INT, offset BIGINT"

    def build() -> DataFrame:
        rows = spark.read.schema(landed).parquet(f"{folder}/rows").dropDuplicates(place)
        return rows.select(*(column for column, _ in fields), "timestamp", F.lit(topic).alias("domain"))

    spec = ProductSpec(build, schema=f"{columns}, timestamp TIMESTAMP, domain STRING")
    return MeshPlatform(spark, entry, {name: spec}, log)


def start_keyed_aggregate(spark: SparkSession, topic: str, key: str, aggregates: dict[str, str],
                          output: str, checkpoint: str, trigger: str = S.DEFAULT_TRIGGER,
                          available_now: bool = False,
                          fields: list[tuple[str, str]] | None = None, **source) -> StreamingQuery:
    """Running aggregates of a topic's decoded payloads, stored as snapshots
    behind a view named ``<topic>_aggregations``.  ``fields`` gives the
    payload schema of topics other than the built-in ones."""
    source.setdefault("starting_offsets", "latest")
    fields = fields or D.TOPIC_FIELDS[topic]
    decoded = D.decode(topics.read_records(spark, topic, **source), fields)
    agg = keyed_aggregate(decoded, key, aggregates)
    return S.snapshot_sink(agg, topic, output, checkpoint, trigger=trigger,
                           available_now=available_now, view_session=spark)


def hourly_sales(records: DataFrame, delay: str = DEFAULT_WATERMARK) -> DataFrame:
    """Hourly totals per product of a stream of sales records, each record counted once.

    ``delay`` is how late a record may come: its hour is published that long after it
    ends, and never again.  Records without a valid payload are left out.
    """
    decoded = D.valid_rows(D.decode_keeping_payload(drop_replays(records, delay), D.SALES_FIELDS))
    return windowed_aggregate(decoded, "product_id", {"total_sales": "sum(amount)", "events": "count(*)"})


def start_hourly_sales(spark: SparkSession, output: str, checkpoint: str, delay: str = DEFAULT_WATERMARK,
                       trigger: str = S.DEFAULT_TRIGGER, available_now: bool = False, **source) -> StreamingQuery:
    """Publish each hour of the sales topic as Parquet once it is over."""
    return S.parquet_sink(hourly_sales(topics.read_records(spark, "sales", **source), delay), output, checkpoint,
                          trigger=trigger, available_now=available_now)


def join_topics(spark: SparkSession, left_topic: str, right_topic: str, key: str,
                topic_fields: dict[str, list[tuple[str, str]]] | None = None,
                **source) -> DataFrame:
    """Decoded left topic left-outer-joined to the decoded right topic on
    ``key`` within five minutes either way (one-minute watermarks).
    ``topic_fields`` gives payload schemas beyond the built-in topics."""
    source.setdefault("starting_offsets", "latest")
    schemas = {**D.TOPIC_FIELDS, **(topic_fields or {})}

    def decoded(topic):
        records = topics.read_records(spark, topic, **source)
        return D.decode(records, schemas[topic]).drop("corrupt_payload")

    return interval_join(decoded(left_topic), decoded(right_topic), key)
