"""API ingest: fetch product pages in parallel and turn them into rows.

Requests are a DataFrame ``(request_id, endpoint, params, ...)``.  Fetching
runs on the executors through a replaceable transport, and every answer is
stored as soon as its chunk is complete.  Parsing the responses is pure Spark: bodies are
parsed once into VARIANT values, each record's fields are type-checked and
extracted, and records are exploded into rows.  Responses that yield no rows
go to a quarantine frame with the reason.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshspark.functions.json import allow_repeated_names, field_kind, kind_ok, parsed
from meshspark.session import open_store, shared_uri

RESPONSE_FIELDS = "status INT, body STRING"

# Fields of one product record and their types.
RECORD_FIELDS = [("product_id", "string"), ("name", "string"),
                 ("category", "string"), ("price", "double")]


class Transport:
    """Fetches a batch of requests; returns status codes and bodies.

    ``fetch`` receives a pandas frame of request rows and returns a frame
    with ``status`` and ``body`` aligned to it.  Subclasses must be picklable.
    """

    def fetch(self, requests: pd.DataFrame) -> pd.DataFrame:
        raise NotImplementedError

    def fetch_frame(self, requests: DataFrame, keep: list[str]) -> DataFrame | None:
        """A DataFrame-level fetch, for transports that need no Python; None
        means "use :meth:`fetch` on executors"."""
        return None


class HttpTransport(Transport):
    """GET ``endpoint?params`` with the standard library, several requests
    at a time within each batch.  Rate limits and server errors are retried
    ``retries`` times with exponential backoff; remaining errors become rows
    (network failures as status 599 with the error text), so a failed
    request is quarantined rather than lost."""

    RETRY_STATUSES = (429, 500, 502, 503, 504)

    def __init__(self, timeout: float = 30.0, headers: dict[str, str] | None = None,
                 concurrency: int = 8, retries: int = 0, backoff: float = 1.0):
        self.timeout = timeout
        self.headers = dict(headers or {})
        self.concurrency = max(1, concurrency)
        self.retries = max(0, retries)
        self.backoff = backoff

    def _get(self, endpoint: str, params) -> tuple[int, str]:
        """One request, retried on rate limits and server errors with
        exponential backoff; the last answer is kept."""
        import time

        for attempt in range(self.retries + 1):
            status, body = self._get_once(endpoint, params)
            if status not in self.RETRY_STATUSES or attempt == self.retries:
                return status, body
            time.sleep(self.backoff * (2 ** attempt))
        return status, body

    def _get_once(self, endpoint: str, params) -> tuple[int, str]:
        import urllib.error
        import urllib.parse
        import urllib.request

        pairs = [(p["key"], p["value"]) for p in (params if params is not None else [])]
        url = endpoint + ("?" + urllib.parse.urlencode(pairs) if pairs else "")
        req = urllib.request.Request(url, headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except Exception as err:  # network failure: keep the request, mark it
            return 599, str(err)

    def fetch(self, requests: pd.DataFrame) -> pd.DataFrame:
        from concurrent.futures import ThreadPoolExecutor

        params = requests["params"] if "params" in requests else [None] * len(requests)
        with ThreadPoolExecutor(self.concurrency) as pool:
            answers = list(pool.map(self._get, requests["endpoint"], params))
        return pd.DataFrame({"status": [a[0] for a in answers], "body": [a[1] for a in answers]})


class ReplayTransport(Transport):
    """Answers each request with the response recorded beside it.

    For re-processing landed raw responses: the request rows already carry
    ``status`` and ``body`` columns, and replaying them goes through the same
    code path as a live fetch.
    """

    def fetch(self, requests: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"status": requests["status"], "body": requests["body"]})

    def fetch_frame(self, requests: DataFrame, keep: list[str]) -> DataFrame:
        # Replaying needs no Python at all: the answers are columns already.
        return requests.select(*keep, F.col("status").cast("int").alias("status"),
                               F.col("body").cast("string").alias("body"))


def _ship_by_value(transport: Transport) -> None:
    """Pickle this package (and the transport's module) by value, so that
    executors need not have it installed."""
    import sys

    from pyspark import cloudpickle

    for name in {__name__.split(".")[0], type(transport).__module__.split(".")[0]}:
        module = sys.modules.get(name)
        if module is not None and name not in ("builtins", "__main__"):
            cloudpickle.register_pickle_by_value(module)


#: Requests whose answers are stored together, as soon as they are there.
CHUNK = 100


def fetch(requests: DataFrame, transport: Transport, output: str, partitions: int | None = None) -> DataFrame:
    """Fetch every request on the executors and store the answers below ``output``.

    Returns the request columns with ``status`` and ``body`` (replacing recorded
    ones).  Answers are stored every ``CHUNK`` requests.  A task that runs again
    keeps what its first attempt stored, and another call with the same folder only
    fetches requests whose ``request_id`` has no answer yet.
    """
    spark = requests.sparkSession
    keep = [c for c in requests.columns if c not in ("status", "body")]
    direct = transport.fetch_frame(requests, keep)
    if direct is not None:
        direct.write.mode("errorifexists").parquet(output)
        return spark.read.parquet(output)
    schema = T.StructType(requests.select(*keep).schema.fields + T.StructType.fromDDL(RESPONSE_FIELDS).fields)

    def answered() -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(output)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        return spark.createDataFrame([], schema)

    # A small table of requests is one partition; its calls must not wait in one task.
    # Partitions are the same in every attempt, so a chunk's name tells what it holds.
    requests = requests.join(answered().select("request_id"), "request_id", "left_anti").repartition(
        partitions or spark.sparkContext.defaultParallelism, "request_id").sortWithinPartitions("request_id")
    _ship_by_value(transport)
    folder, run = shared_uri(spark, output), uuid.uuid4().hex

    def store_answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        number = 0
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                rows = pa.Table.from_batches([batch.slice(start, CHUNK)])
                name = f"{path}/{run}-{TaskContext.get().partitionId()}-{number}.parquet"
                number += 1
                if store.get_file_info(name).type == fs.FileType.NotFound:
                    answers = transport.fetch(rows.to_pandas())
                    rows = rows.select(keep)
                    for column, kind in (("status", pa.int32()), ("body", pa.string())):
                        rows = rows.append_column(column, pa.array(answers[column], kind, from_pandas=True))
                    draft = f"{path}/_{uuid.uuid4().hex}"  # readers skip names with '_'
                    pq.write_table(rows, draft, filesystem=store)
                    store.move(draft, name)
                yield pa.RecordBatch.from_pydict({"answers": [rows.num_rows]})

    requests.mapInArrow(store_answers, "answers BIGINT").agg(F.sum("answers")).collect()
    return answered()


def requests_frame(spark, calls: list[tuple[str, dict[str, str]]]) -> DataFrame:
    """A requests frame ``(request_id, endpoint, params)`` for a few calls
    made from the driver, numbered in order."""
    rows = [(i + 1, endpoint, [{"key": k, "value": v} for k, v in params.items()])
            for i, (endpoint, params) in enumerate(calls)]
    return spark.createDataFrame(
        rows, "request_id BIGINT, endpoint STRING, params ARRAY<STRUCT<key: STRING, value: STRING>>")


def _records(body: Column) -> Column:
    """The 'records' array of a JSON object body, or NULL."""
    v = parsed(body)
    is_obj = F.schema_of_variant(v).startswith("OBJECT")
    return F.when(is_obj, F.try_variant_get(v, "$.records", "array<variant>"))


def product_records(responses: DataFrame, keep: tuple[str, ...] = ("request_id", "endpoint")) -> DataFrame:
    """One row per JSON-object record of every status-200 response, with its ``position``.

    ``keep`` names the response's columns that every record carries.

    String fields keep their JSON text; a field that is missing, null or of
    another JSON type gives NULL (a price written as a string gives NULL).
    """
    allow_repeated_names(responses.sparkSession)
    ok = responses.filter(F.col("status") == 200) \
        .select(*keep, _records(F.col("body")).alias("records"))
    rec = ok.select(*keep, F.posexplode("records").alias("position", "r")) \
        .filter(F.schema_of_variant(F.col("r")).startswith("OBJECT"))
    # Each field's JSON kind is computed once, in a projection of its own.
    kinds = rec.withColumns({f"__kind_{name}": field_kind(F.col("r"), f"$.{name}")
                             for name, _ in RECORD_FIELDS})
    return kinds.select(*keep, "position", *[
        F.when(F.col(f"__kind_{name}").isNotNull() & (F.col(f"__kind_{name}") != "VOID")
               & kind_ok(F.col(f"__kind_{name}"), t),
               F.try_variant_get(F.col("r"), f"$.{name}", t)).alias(name)
        for name, t in RECORD_FIELDS])


def product_rows(responses: DataFrame) -> DataFrame:
    """Product rows of all responses, as :func:`product_records` finds them."""
    return product_records(responses).drop("position")


def failed_requests(responses: DataFrame) -> DataFrame:
    """Responses that yield no product rows, with the reason.

    ``status`` when the status is not 200; ``empty`` when the body is NULL or
    empty; ``unparseable`` when it is not one JSON object holding a
    'records' array.  An empty records list is not a failure.
    """
    allow_repeated_names(responses.sparkSession)
    body = F.col("body")
    reason = (F.when(F.col("status") != 200, F.lit("status"))
              .when(body.isNull() | (body == ""), F.lit("empty"))
              .when(_records(body).isNull(), F.lit("unparseable")))
    row = F.struct("request_id", "endpoint", "status", reason.alias("reason"))
    return responses.select(F.inline(F.when(reason.isNotNull(), F.array(row))))


def ingest(requests: DataFrame, transport: Transport, raw_output: str,
           partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Land the raw responses of all requests, then parse them.

    Returns (product rows, quarantined responses), both read from the landed
    responses.  After a failure, call it again with the same folder: only
    requests without a stored answer are fetched (see :func:`fetch`).
    """
    responses = fetch(requests, transport, raw_output, partitions)
    return product_rows(responses), failed_requests(responses)
