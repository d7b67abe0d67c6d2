"""Corpus jobs: each takes ``(spark, root)`` and judges one whole table.

``root`` is the folder that holds the tables ``documents``, ``pages``,
``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshspark.llm import (benchmark_leaks, exact_copies, language, language_model, near_copies, packing,
                           quality, repeated_passages, secrets, url_rules, web_archive)
from meshspark.session import run_dir, table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document: ``doc_id, score, content_score, page_score, kept``."""
    docs = _table(spark, root, "documents")
    model = quality.fit(docs, _table(spark, root, "labels"))
    return (quality.score_quality(docs, model).select("doc_id", "quality.*")
            .withColumn("kept", F.col("score") >= 0.5))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    found = exact_copies.find_copies(_table(spark, root, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to a web archive and list its records as read back."""
    index = web_archive.write_archive(_table(spark, root, "pages"), run_dir(spark, "web-archive"))
    return web_archive.read_records(index, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts of the base kinds, a digest of their spans, and all spans."""
    found = secrets.scan_secrets(_table(spark, root, "documents"))
    number = {k[0]: i for i, k in enumerate(secrets.KINDS)}
    base = F.filter("spans", lambda s: s["kind"] < len(secrets.BASE_KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, secrets.span_text), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == number[kind])).cast("bigint")

    return found.select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in secrets.BASE_KINDS),
        F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("bigint").alias("n_live"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be used: ``page_id, host, path, rule, verdict``."""
    found = url_rules.judge_urls(_table(spark, root, "pages").select("page_id", "url"))
    return found.select("page_id", "judged.host", "judged.path", "judged.rule", "judged.verdict")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document goes in the training sequences."""
    return packing.pack(_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document.

    A quarter of the documents, by a checksum of the id, is held out of training.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.filter(~held_out))
    return language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("language.lang").alias("lang_pred"), "language.score")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = benchmark_leaks.find_leaks(_table(spark, root, "documents").select("doc_id", "text"),
                                       _table(spark, root, "benchmark"))
    ids = F.array_join(F.array_sort(F.transform("leaks.item_ids", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "leaks.n_words", "leaks.n_hit",
                        F.size("leaks.item_ids").cast("bigint").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.col("leaks.n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies, linked at 85 percent of 3-word shingles."""
    return near_copies.find_near_copies(_table(spark, root, "documents"), words=3, percent=85, rows=3)


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    found = repeated_passages.remove_passages(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "cleaned.n_bytes", "cleaned.n_removed", "cleaned.n_spans",
                        "cleaned.kept_sha256")


def text_fluency(spark: SparkSession, root: str) -> DataFrame:
    """How likely a language model finds every document.

    A seventh of the documents, by a checksum of the id, is held out of training.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = language_model.fit(docs.filter(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "fluency.n_tokens", "fluency.n_known",
        F.lit(model.trained).cast("bigint").alias("train_tokens"), "fluency.base_score", "fluency.score")
