"""Document quality by co-training two views.

One classifier sees only the content of a text (character classes, word lengths,
repetition), the other only what is known about the page (source, declared
language, length and line layout).  In each round, each classifier labels the
unlabelled documents that it is surest of for the other one.  Both are then
calibrated on labelled documents that neither was trained on, and a last small
model weighs the two calibrated scores against each other.

Training reads a bounded sample of labelled documents (``labelled_docs``) and
looks for sure ones among all others; only their views reach the driver, never
their texts.  Every document is scored, from its whole
text.  Null and empty texts are scored like any other.
If the labels do not hold both classes, every document gets the share of good
labels, or 0.5 without labels.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshspark.llm.words import LOWER, NOT_BLANK, find_words, text_blocks
from meshspark.session import run_dir

_SOURCES, _LANGS = 32, 16
#: Every ASCII punctuation mark counts by itself, other bytes by class.
_CLASS = np.array([0 if i > 127 else 1 if 65 <= i <= 90 else 2 if 97 <= i <= 122 else 3 if 48 <= i <= 57
                   else 4 if i == 10 else 5 if i <= 32 else 6 + i % 32 for i in range(256)])
_CLASSES = 38


def content_view(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row per text: shares of characters, word length and repetition."""
    count = len(offsets) - 1
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(count), sizes)
    shares = np.bincount(row * _CLASSES + _CLASS[data], minlength=count * _CLASSES).reshape(count, -1)
    words = find_words(LOWER[data], offsets, NOT_BLANK)
    number = np.diff(words.bounds)
    owner = np.repeat(np.arange(count), number)
    distinct = np.zeros(count)
    for i, (low, high) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        distinct[i] = len(np.unique(words.hash[low:high]))
    length = np.bincount(owner, words.end - words.start, count)
    some = np.maximum(number, 1)
    return np.column_stack([np.sqrt(shares / np.maximum(sizes, 1)[:, None]), length / some / 10,
                            distinct / some, np.log1p(number) / 10])


def page_view(data: np.ndarray, offsets: np.ndarray, source: list, lang: list) -> np.ndarray:
    """One row per text: hashed source and language, length and line layout."""
    count = len(offsets) - 1
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    lines = np.diff(breaks[offsets]) + 1
    size = np.diff(offsets)
    out = np.zeros((count, _SOURCES + _LANGS + 3))
    for at, slots, values in ((0, _SOURCES, source), (_SOURCES, _LANGS, lang)):
        for i, value in enumerate(values):
            out[i, at + zlib.crc32(str(value).encode("utf-8", "surrogatepass")) % slots] = 1
    out[:, -3:] = np.column_stack([np.log1p(size) / 10, np.log1p(lines) / 5, np.log1p(size / lines) / 5])
    return out


@dataclass
class Logistic:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), (x - self.mean) / self.scale]) @ self.weights


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 15) -> Logistic:
    """Newton's method with an L2 penalty on all weights but the first."""
    model = Logistic(x.mean(0), x.std(0) + 1e-3, np.zeros(x.shape[1] + 1))
    z = np.column_stack([np.ones(len(x)), (x - model.mean) / model.scale])
    ridge = np.full(z.shape[1], penalty)
    ridge[0] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ model.weights, -30, 30)))
        slope = z.T @ (y - p) - ridge * model.weights
        bend = (z * (p * (1 - p))[:, None]).T @ z + np.diag(ridge)
        model.weights = model.weights + np.linalg.solve(bend, slope)
    return model


@dataclass
class CoTrained:
    """Two views, their calibration, and the model that joins them."""

    views: list[Logistic]
    calibrations: list[Logistic]
    joint: Logistic | None
    constant: float

    def scores(self, views: list[np.ndarray]) -> np.ndarray:
        """Columns: content score, page score, joint score."""
        if self.joint is None:
            return np.full((len(views[0]), 3), self.constant)
        logits = np.column_stack([c.logit(np.clip(m.logit(x), -20, 20)[:, None]) for m, c, x in zip(
            self.views, self.calibrations, views)])
        every = np.column_stack([logits, self.joint.logit(logits)])
        return 1 / (1 + np.exp(-np.clip(every, -30, 30)))


def _both_views(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, source, lang in batches:
        yield pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32()),
                                      pa.array(x.ravel(), pa.float32()))
             for x in _views(texts, source.to_pylist(), lang.to_pylist())], ["view0", "view1"])


def _viewed(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and both views of every document: ``view0, view1``."""
    views = F.arrow_udf(_both_views, "struct<view0: array<float>, view1: array<float>>").asNondeterministic()
    return docs.select(*keep, views(
        F.col("text"), F.col("source").cast("string"), F.col("lang").cast("string")).alias("views")).select(
            *keep, "views.*")


class Pool:
    """Both views of every unlabelled document, landed once; each document is picked at most once."""

    def __init__(self, docs: DataFrame):
        self.docs, self.picked = docs, []

    @cached_property
    def views(self) -> DataFrame:
        folder = run_dir(self.docs.sparkSession, "quality-views")
        _viewed(self.docs.withColumn("row", F.monotonically_increasing_id()), "doc_id", "row").write.parquet(folder)
        return self.docs.sparkSession.read.parquet(folder)

    def pick(self, teacher: int, model: Logistic, pupil: int, value: float, count: int,
             certain: float) -> list[list[float]]:
        """The pupil's view of the documents that the teacher is surest have ``value``."""
        @F.arrow_udf("double")
        def sure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for views in batches:
                x = views.flatten().to_numpy(zero_copy_only=False).reshape(len(views), len(model.mean))
                p = 1 / (1 + np.exp(-np.clip(model.logit(x), -30, 30)))
                yield pa.array(p if value else 1 - p)

        best = (self.views.filter(~F.col("row").isin(self.picked))
                .select("doc_id", "row", F.col(f"view{pupil}").alias("view"),
                        sure.asNondeterministic()(F.col(f"view{teacher}")).alias("sure"))
                .filter(F.col("sure") >= certain).orderBy(F.desc("sure"), "doc_id", "row").limit(count).collect())
        self.picked += [r["row"] for r in best]
        return [r["view"] for r in best]


def co_train(labelled: list[np.ndarray], y: np.ndarray, pool: Pool, rounds: int = 5,
             per_round: int = 100, certain: float = 0.95) -> CoTrained:
    """``labelled`` holds the content view and the page view."""
    if len(y) < 10 or min(y.sum(), (1 - y).sum()) < 4:
        return CoTrained([], [], None, float(y.mean()) if len(y) else 0.5)
    apart = np.zeros(len(y), bool)
    for value in (0, 1):
        apart[np.flatnonzero(y == value)[::4]] = True
    taught = [([x[~apart]], [y[~apart]]) for x in labelled]
    for turn in range(rounds + 1):
        models = [fit_logistic(np.concatenate(x), np.concatenate(t)) for x, t in taught]
        if turn == rounds:
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            for value in (1.0, 0.0):
                ratio = y.mean() if value else 1 - y.mean()
                best = pool.pick(teacher, models[teacher], pupil, value, max(1, round(per_round * ratio)), certain)
                taught[pupil][0].append(np.array(best, float).reshape(len(best), labelled[pupil].shape[1]))
                taught[pupil][1].append(np.full(len(best), value))
    logits = [np.clip(m.logit(x[apart]), -20, 20)[:, None] for m, x in zip(models, labelled)]
    calibrations = [fit_logistic(x, y[apart]) for x in logits]
    joint = fit_logistic(np.column_stack([c.logit(x) for c, x in zip(calibrations, logits)]), y[apart])
    return CoTrained(models, calibrations, joint, 0.5)


def _views(texts: pa.Array, source: list, lang: list) -> list[np.ndarray]:
    parts = [(content_view(data, offsets), page_view(data, offsets, source[row:row + len(offsets) - 1],
                                                     lang[row:row + len(offsets) - 1]))
             for row, data, offsets in text_blocks(texts)]
    return [np.concatenate(x) for x in zip(*parts)] if parts else [np.zeros((0, 1))] * 2


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
        labelled_docs: int = 4000) -> CoTrained:
    """Train on about ``labelled_docs`` labelled documents, chosen by a hash of the id, and all others.

    A document with several labels counts as good only if all say so.
    """
    known = labels.select("doc_id", F.col(label_col).alias("y")).dropna().groupBy("doc_id").agg(F.min("y").alias("y"))
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    columns = ["doc_id", "text", "source", "lang"]
    some = known.filter(spread < labelled_docs / max(known.count(), 1)).limit(2 * labelled_docs)
    rows = _viewed(docs.select(columns).join(F.broadcast(some), "doc_id"), "doc_id", "y").collect()
    rows = sorted(rows, key=lambda r: (r["doc_id"], r["view0"]))
    labelled = [np.array([r[view] for r in rows], float) for view in ("view0", "view1")]
    pool = Pool(docs.select(columns).join(F.broadcast(some), "doc_id", "left_anti"))
    return co_train(labelled, np.array([float(r["y"]) for r in rows]), pool)


def score_quality(docs: DataFrame, model: CoTrained, into: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``into``: ``score, content_score, page_score``."""
    sent = docs.sparkSession.sparkContext.broadcast(model)  # a few hundred numbers

    @F.arrow_udf("struct<score: double, content_score: double, page_score: double>")
    def score(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, source, lang in batches:
            found = sent.value.scores(_views(texts, source.to_pylist(), lang.to_pylist()))
            yield pa.StructArray.from_arrays([pa.array(found[:, i]) for i in (2, 0, 1)],
                                             ["score", "content_score", "page_score"])

    return docs.withColumn(into, score.asNondeterministic()(
        F.col("text"), F.col("source").cast("string"), F.col("lang").cast("string")))
