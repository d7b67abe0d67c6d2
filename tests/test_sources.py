"""Readers: domain conforming, JDBC ranges, bucket partitions, API parsing."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meshspark.sources import api, object_store, tables


def test_sales_dates_conform_strictly(spark):
    texts = ["2024-01-05", " 2024-01-06 ", "2024/01/07", "07.01.2024", "n/a", "", None,
             "2023-02-30", "2024-1-5"]
    raw = spark.createDataFrame([(i, t, "P1", 1.0, "C1") for i, t in enumerate(texts)],
                                "sale_id BIGINT, date STRING, product_id STRING, amount DOUBLE, "
                                "customer_id STRING")
    got = [r["date"] for r in tables.conform_sales(raw).orderBy(F.monotonically_increasing_id()).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 6)] + [None] * 7


def test_bucket_read_keeps_partition_and_scans_one_folder(spark, tmp_path):
    bucket = str(tmp_path / "bucket")
    spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "x INT, topic STRING") \
        .write.partitionBy("topic").parquet(bucket)
    df = object_store.read_bucket_parquet(spark, bucket, "topic=a")
    assert df.columns == ["x", "topic"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, "a"), (3, "a")]
    assert all("topic=a" in f for f in df.inputFiles())


class CannedTransport(api.Transport):
    """Answers from a fixed table of made-up responses, keyed by endpoint."""

    def __init__(self, answers):
        self.answers = answers

    def fetch(self, requests: pd.DataFrame) -> pd.DataFrame:
        pairs = [self.answers[e] for e in requests["endpoint"]]
        return pd.DataFrame({"status": [p[0] for p in pairs], "body": [p[1] for p in pairs]})


def test_api_ingest_through_a_transport(spark, tmp_path):
    answers = {
        "u1": (200, '{"page": 1, "records": [{"product_id": "P1", "name": "n", "category": "c", '
                    '"price": 2.5}, {"product_id": 7, "price": "3.1"}, 5, {"category": null}]}'),
        "u2": (200, '{"page": 2, "records": []}'),
        "u3": (500, "<html>error</html>"),
        "u4": (200, None),
        "u5": (200, '{"page": 3, "records": [{"product_id": "P'),
        "u6": (200, '[{"records": []}]'),
    }
    requests = spark.createDataFrame([(i, e) for i, e in enumerate(sorted(answers))],
                                     "request_id BIGINT, endpoint STRING")
    rows, failed = api.ingest(requests, CannedTransport(answers), str(tmp_path / "raw"), partitions=3)
    got = sorted((tuple(r)[2:] for r in rows.collect()), key=str)
    assert got == sorted([("P1", "n", "c", 2.5), (None, None, None, None), (None, None, None, None)],
                         key=str)
    reasons = {r["endpoint"]: r["reason"] for r in failed.collect()}
    assert reasons == {"u3": "status", "u4": "empty", "u5": "unparseable", "u6": "unparseable"}


def test_http_transport_reports_failures_as_rows():
    requests = pd.DataFrame({"endpoint": ["nosuch://catalog/products"],
                             "params": [[{"key": "page", "value": "1"}]]})
    out = api.HttpTransport(timeout=1).fetch(requests)
    assert list(out["status"]) == [599] and "unknown url type" in out["body"][0]


def test_six_decimal_rendering_matches_exact_arithmetic(spark):
    import decimal
    import random

    from meshspark.functions.columns import six_decimals

    rng = random.Random(3)
    values = [0.0, -0.0, 0.9123456, 0.9123455, 1000.0, -0.5, -0.0000004, 1e-7, 123456789.1234567,
              -98765.4321] + [rng.uniform(-1e6, 1e6) for _ in range(200)] + [rng.random() for _ in range(200)]

    def expected(x):
        n = int(decimal.Decimal(x * 1000000.0 + 0.5).to_integral_value(rounding=decimal.ROUND_FLOOR))
        sign = "-" if n < 0 else ""
        return f"{sign}{abs(n) // 1000000}.{abs(n) % 1000000:06d}"

    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [r[0] for r in df.select(six_decimals(F.col("x"))).collect()]
    assert got == [expected(v) for v in values]


def test_replay_and_python_paths_agree(spark, tmp_path, sf0001):
    class PandasReplay(api.ReplayTransport):
        """Replays through the executor-side pandas path."""

        def fetch_frame(self, requests, keep):
            return None

    requests = tables.read_table(spark, sf0001, "api_responses")
    fast = api.fetch(requests, api.ReplayTransport(), str(tmp_path / "fast"))
    slow = api.fetch(requests, PandasReplay(), str(tmp_path / "slow"), partitions=3)
    assert fast.columns == slow.columns
    assert sorted(map(repr, map(tuple, fast.collect()))) == sorted(map(repr, map(tuple, slow.collect())))


class LoggedTransport(api.Transport):
    """Notes every request in a folder, and fails when it sees ``stop``."""

    def __init__(self, folder, stop=None):
        self.folder, self.stop = folder, stop

    def fetch(self, requests):
        for i in requests["request_id"]:
            if i == self.stop:
                raise ConnectionError("made up for the test")
            with open(f"{self.folder}/{i}", "a") as out:
                out.write("x")
        return pd.DataFrame({"status": [200] * len(requests), "body": ['{"records": []}'] * len(requests)})


def test_a_fetch_that_failed_goes_on_where_it_stopped(spark, tmp_path):
    (tmp_path / "log").mkdir()
    log, out = str(tmp_path / "log"), str(tmp_path / "answers")
    requests = spark.range(1000).selectExpr("id AS request_id", "'https://example.invalid' AS endpoint")
    with pytest.raises(Exception, match="made up"):
        api.fetch(requests, LoggedTransport(log, stop=950), out, partitions=1)
    assert api.fetch(requests, LoggedTransport(log), out, partitions=1).count() == 1000
    asked = {int(f.name): len(f.read_text()) for f in (tmp_path / "log").iterdir()}
    assert len(asked) == 1000
    assert all(asked[i] == 1 for i in range(900))  # only the chunk that failed is asked again
    assert api.fetch(requests, LoggedTransport(log), out).count() == 1000
    assert asked == {int(f.name): len(f.read_text()) for f in (tmp_path / "log").iterdir()}
    assert api.fetch(requests.limit(0), LoggedTransport(log), str(tmp_path / "none")).count() == 0


def test_http_transport_retries_rate_limits(monkeypatch):
    import io
    import urllib.error
    import urllib.request

    answers = iter([429, 503, 200])

    class Response(io.BytesIO):
        status = 200

        def __enter__(self):
            return self

        def __exit__(self, *exc):
            return False

    def fake_urlopen(req, timeout):  # made-up server answers for the test
        code = next(answers)
        if code != 200:
            raise urllib.error.HTTPError(req.full_url, code, "busy", {}, io.BytesIO(b"busy"))
        return Response(b'{"records": []}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    out = api.HttpTransport(retries=2, backoff=0.0).fetch(
        pd.DataFrame({"endpoint": ["https://example.invalid/p"], "params": [None]}))
    assert list(out["status"]) == [200] and out["body"][0] == '{"records": []}'


def test_conform_selects_declared_columns_in_order_with_types(spark):
    raw = spark.createDataFrame([(7, "p", 3, "x", "c")],
                                "extra BIGINT, product_id STRING, amount INT, date STRING, customer_id STRING")
    out = tables.conform(raw, tables.SALES_SCHEMA, {"date": lambda c: F.lit(None).cast("date")})
    assert [f.simpleString() for f in out.schema.fields] == [
        "date:date", "product_id:string", "amount:double", "customer_id:string"]
    assert tuple(out.collect()[0]) == (None, "p", 3.0, "c")
