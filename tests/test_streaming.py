"""Streaming operators on small file streams built here, one file per batch."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from meshspark.operators import monitoring as M
from meshspark.streaming import sinks as S

ROW = "id STRING, k STRING, t TIMESTAMP"


def at(hh, mm, ss=0):
    return dt.datetime(2024, 6, 1, hh, mm, ss, tzinfo=dt.timezone.utc)


def write_batches(spark, folder, batches, schema):
    """One Parquet file per batch, with increasing modification times."""
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        tmp = f"{folder}_tmp{i}"
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        target = f"{folder}/b{i}.parquet"
        os.rename(f"{tmp}/{part}", target)
        os.utime(target, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))


def file_stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(folder)


LEFT = [
    [("L1", "c1", at(10, 0)), ("L2", "c2", at(10, 0)), ("L3", "c3", at(10, 0)), ("L4", None, at(10, 0))],
    [("sL", "sl", at(11, 0))],
    [("L5", "c5", at(10, 1)), ("sL", "sl", at(12, 0))],
    [("L6", "c6", at(10, 1)), ("sL", "sl", at(13, 0))],
]
RIGHT = [
    [("R1", "c1", at(9, 55)), ("R2", "c1", at(10, 5)), ("R3", "c2", at(10, 5, 1)), ("R4", None, at(10, 0))],
    [("sR", "sr", at(11, 0))],
    [("sR", "sr", at(12, 0))],
    [("sR", "sr", at(13, 0))],
]


def brute_force_join(left, right, before, after):
    out = []
    for lid, lk, lt in left:
        hits = [(lid, rid) for rid, rk, rt in right
                if lk is not None and lk == rk and rt - before <= lt <= rt + after]
        out.extend(hits or [(lid, None)])
    return sorted(out, key=lambda p: (p[0], p[1] or ""))


DECODE_CASES = [
    ('{"a":1}', 1, None),
    ("{}", None, None),
    ("{oops", None, "{oops"),
    ('{"a":"x"}', None, '{"a":"x"}'),
    ('{"a":1.5}', None, '{"a":1.5}'),
    ('{"a":null,"b":[1]}', None, None),
    ("[1]", None, "[1]"),
    ("", None, None),
    (None, None, None),
]


def test_replayed_batch_adds_no_rows(spark, tmp_path):
    out = str(tmp_path / "out")
    batch = spark.createDataFrame([("x",), ("y",)], "v STRING")
    S.write_batch(batch, 0, out)
    S.write_batch(batch, 1, out)
    S.write_batch(batch, 0, out)
    assert spark.read.parquet(out).count() == 4


def test_parquet_sink_restart_resumes(spark, tmp_path):
    src = str(tmp_path / "src")
    write_batches(spark, src, [[("a", "k", at(1, 0))], [("b", "k", at(1, 1))]], ROW)
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    S.run_to_end(S.parquet_sink(file_stream(spark, src, ROW), out, cp, available_now=True))
    later = str(tmp_path / "later")
    write_batches(spark, later, [[("c", "k", at(1, 2))]], ROW)
    os.rename(f"{later}/b0.parquet", f"{src}/b9.parquet")
    S.run_to_end(S.parquet_sink(file_stream(spark, src, ROW), out, cp, available_now=True))
    assert sorted(r["id"] for r in spark.read.parquet(out).collect()) == ["a", "b", "c"]


def test_output_folder_serves_one_checkpoint(spark, tmp_path):
    src = str(tmp_path / "src")
    write_batches(spark, src, [[("a", "k", at(1, 0))]], ROW)
    out = str(tmp_path / "out")
    S.run_to_end(S.batch_sink(file_stream(spark, src, ROW), out, str(tmp_path / "cp1"),
                              available_now=True))
    with pytest.raises(ValueError):
        S.batch_sink(file_stream(spark, src, ROW), out, str(tmp_path / "cp2"), available_now=True)
    with pytest.raises(ValueError):
        S.parquet_sink(file_stream(spark, src, ROW), out, out + "/checkpoint", available_now=True)


def test_streams_and_reads_share_one_metrics_log(spark, tmp_path):
    log = M.MetricsLog(spark, str(tmp_path / "log"))
    log.append(spark.createDataFrame([("p", 1, "total_records", 5.0)], M.METRICS_SCHEMA))
    for name in ("x", "y"):
        src = str(tmp_path / name)
        write_batches(spark, src, [[(name, "k", at(1, 0))]], ROW)
        S.run_to_end(S.checked_ingest(file_stream(spark, src, ROW), str(tmp_path / f"{name}-out"), log.path,
                                      str(tmp_path / f"{name}-cp"), "p", available_now=True, clock=lambda: 7))
    again = spark.createDataFrame([("p", 9, "total_records", 2.0)], M.METRICS_SCHEMA)
    log.append(again, "z", 0)
    log.append(again, "z", 0)  # a batch that runs again
    totals = log.read().filter("metric = 'total_records'").collect()
    assert sorted((r["timestamp"], r["value"]) for r in totals) == [(1, 5.0), (7, 1.0), (7, 1.0), (9, 2.0)]


def test_checked_ingest_restart_adds_only_new_batches(spark, tmp_path):
    src = str(tmp_path / "src")
    write_batches(spark, src, [[("a", "k", at(1, 0)), ("b", None, at(1, 1))]], ROW)
    out, metrics, cp = str(tmp_path / "out"), str(tmp_path / "metrics"), str(tmp_path / "cp")
    S.run_to_end(S.checked_ingest(file_stream(spark, src, ROW), out, metrics, cp, "t",
                                  available_now=True, clock=lambda: 5))
    later = str(tmp_path / "later")
    write_batches(spark, later, [[("c", "k", at(1, 2))]], ROW)
    os.rename(f"{later}/b0.parquet", f"{src}/b9.parquet")
    S.run_to_end(S.checked_ingest(file_stream(spark, src, ROW), out, metrics, cp, "t",
                                  available_now=True, clock=lambda: 6))
    assert sorted(r["id"] for r in spark.read.parquet(out).collect()) == ["a", "b", "c"]
    logged = spark.read.parquet(metrics).filter("metric = 'total_records'").collect()
    assert sorted((r["batch_id"], r["value"]) for r in logged) == [(0, 2.0), (1, 1.0)]
    k_completeness = spark.read.parquet(metrics).filter("metric = 'k_completeness' AND batch_id = 0")
    assert [r["value"] for r in k_completeness.collect()] == [0.5]


class RecordingReader:
    """Stands in for DataStreamReader and records how it is configured."""

    def __init__(self):
        self.calls = []

    def format(self, name):
        self.calls.append(("format", name))
        return self

    def option(self, key, value):
        self.calls.append(("option", key, value))
        return self

    def load(self):
        self.calls.append(("load",))
        return "stream"


class RecordingSession:
    def __init__(self):
        self.readStream = RecordingReader()
