"""Exact de-duplication with keyed streaming state that never expires.

Every text is reduced to a SHA-256 digest once.  The digests are landed and fed
to a streaming aggregate whose state lives on disk (RocksDB) and keeps, per
digest, how often it was seen, the smallest document id and the file that holds
it.  A later delivery continues from the same state folder, so only new texts
are read.  Texts whose digest was seen before are then compared with each other
byte for byte.

Texts are equal when they are the same after every run of blanks, tabs and line
breaks is replaced by one blank.  A null text counts as empty.  Of equal texts
the one with the smallest id stays; rows without an id only stay when no equal
text has one.  Repeated rows (same id and text) count as copies of each other
in ``group_size``; :func:`drop_copies` leaves one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshspark.llm.words import unused_name
from meshspark.session import run_dir

#: State on disk.  Without fallocate a partition of the state takes the room it
#: needs, not 4 MB at least.  All partitions of an executor share one bounded cache,
#: and each is closed after its batch, so that later jobs get the memory back.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "128",
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
}


def filter_settings(keys: int) -> dict[str, str]:
    """Have Spark plan its Bloom filter for a join with so many keys.

    By default Spark plans it only for very large scans joined with small ones.  The filter
    takes ten bits a key and never more than 8 MB; from there on it lets more rows through,
    which the join then drops.
    """
    name = "spark.sql.optimizer.runtime.bloomFilter"
    return {f"{name}.applicationSideScanSizeThreshold": "0", f"{name}.creationSideThreshold": str(2**63 - 1),
            f"{name}.expectedNumItems": str(keys), f"{name}.maxNumItems": str(keys),
            f"{name}.numBits": str(min(10 * keys, 2**26))}


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def normalized(text: Column) -> Column:
    """Text with each run of white space replaced by one blank; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    """Digest of a text that is not null.

    Spark takes ``unhex`` for nullable, and would compute the digest once more to
    test it for null before a join.
    """
    return F.coalesce(F.unhex(F.sha2(text, 256)), F.lit("").cast("binary"))


def _advance(spark: SparkSession, landed: str, state: str, schema) -> DataFrame:
    """Run the digests landed since the last call through the keyed state.

    Returns the digests seen more than once: ``digest, first, copies``.  A digest comes
    again whenever its state changed; ``first`` only falls and ``copies`` only grows.
    """
    seen = (spark.readStream.schema(schema).parquet(f"{landed}/*")
            .groupBy("digest")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "file")).alias("first"),
                 F.count(F.lit(1)).alias("copies")))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state}/groups/batch={batch_id}")

    with settings(spark, STATE_SETTINGS):
        query = (seen.writeStream.outputMode("update").foreachBatch(save)
                 .option("checkpointLocation", f"{state}/checkpoint")
                 .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.parquet(f"{state}/groups").filter("copies > 1")


def clashes(texts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Digests that different texts share.

    Only repeated digests can.  The join with them lets Spark drop all other texts as they
    are read (see :func:`filter_settings`), so that only texts with copies are shuffled.
    """
    return (texts.groupBy("digest").agg(F.countDistinct("text").alias("n_texts"))
            .join(repeated, "digest", "left_semi").filter("n_texts > 1").select("digest"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                state: str | None = None, digest=sha256) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, digest``.

    ``state`` is a folder that outlives the call; give the same one with each
    delivery to judge new documents against all earlier ones.  (The rows of
    ``docs`` are judged; byte comparison covers copies within ``docs``.)
    """
    spark = docs.sparkSession
    state = state or run_dir(spark, "exact-copies")
    delivery = run_dir(spark, "digests").rsplit("/", 1)[1]
    text = normalized(F.col(text_col))
    marks = docs.select(F.col(id_col).alias("doc_id"), digest(text).alias("digest"),
                        F.input_file_name().alias("file"))
    marks.write.parquet(f"{state}/digests/{delivery}")
    marks = spark.read.parquet(f"{state}/digests/{delivery}")
    repeated = _advance(spark, f"{state}/digests", state, marks.schema)
    groups = repeated.groupBy("digest").agg(F.min("first").alias("first"), F.max("copies").alias("copies"))

    judged = marks.drop("file").join(groups, "digest", "left").select(
        "doc_id", "digest", F.coalesce("first.doc_id", "doc_id").alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"))
    judged = judged.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))

    # Compare full texts on every hit.  Different texts with one digest are
    # grouped by the text itself.
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text")).withColumn(
        "digest", digest(F.col("text")))
    n_repeated = repeated.count()
    if n_repeated == 0:
        return judged
    shared = run_dir(spark, "digest-clashes")
    with settings(spark, filter_settings(n_repeated)):
        clashes(texts, repeated).write.parquet(shared)
    shared = spark.read.parquet(shared)
    if shared.isEmpty():
        return judged
    hits = run_dir(spark, "digest-hits")
    (texts.join(groups.join(shared, "digest").select("digest", F.col("first.doc_id").alias("keep_id")),
                "digest").write.parquet(hits))
    hits = spark.read.parquet(hits)
    stored = (hits.filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
              .groupBy("digest").agg(F.min("text").alias("kept_text")))
    unlike = hits.join(stored, "digest").filter("text != kept_text").select("digest", "doc_id", "text")
    if unlike.isEmpty():
        return judged
    return _regroup(judged, unlike)


def _regroup(judged: DataFrame, unlike: DataFrame) -> DataFrame:
    """Take texts that only share a digest out of their group, by full text."""
    own = unlike.groupBy("digest", "text").agg(F.min("doc_id").alias("own_keep"),
                                               F.count(F.lit(1)).alias("own_size"))
    moved = unlike.join(own, ["digest", "text"]).select("doc_id", "digest", "own_keep", "own_size")
    left = unlike.groupBy("digest").agg(F.count(F.lit(1)).alias("gone"))
    return (judged.join(moved, ["doc_id", "digest"], "left").join(left, "digest", "left")
            .select("doc_id", "digest", F.coalesce("own_keep", "keep_id").alias("keep_id"),
                    F.coalesce("own_size", F.col("group_size") - F.coalesce("gone", F.lit(0)))
                    .alias("group_size"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id"))))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without later copies, with all their columns."""
    found = find_copies(docs, id_col, text_col)
    mark = unused_name(docs, "_digest")
    marked = docs.withColumn(mark, sha256(normalized(F.col(text_col))))

    def same(rows: DataFrame) -> Column:
        return (marked[mark] == rows["digest"]) & marked[id_col].eqNullSafe(rows["doc_id"])

    dropped = found.filter(~F.col("kept")).select("doc_id", "digest")
    repeated = (found.filter("kept AND group_size > 1").groupBy("doc_id", "digest").count()
                .filter("count > 1").drop("count"))
    if repeated.isEmpty():
        return marked.join(dropped, same(dropped), "left_anti").drop(mark)
    other = dropped.unionByName(repeated)
    return (marked.join(other, same(other), "left_anti").unionByName(
        marked.join(repeated, same(repeated), "left_semi").dropDuplicates([id_col, mark]))
        .drop(mark))
