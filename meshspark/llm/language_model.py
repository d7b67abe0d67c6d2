"""Perplexity of texts under an interpolated modified Kneser-Ney n-gram model.

Spark counts the n-grams of all texts.  Each task adds up the n-grams of its own
texts before they are shuffled by hash, so a frequent word costs a few rows per task,
and its n-grams are spread over all shards.  Counts of the next lower order (the
number of different words before an n-gram) and totals per context follow from
the counted n-grams in the same job.

The model is a set of files in the shared folder: sorted hashes, then their counts.
Workers map the files into memory, so many workers of a machine share one copy and
only the parts in use are loaded.  Stores that can't be mapped are sent to the
executors as Spark files first.  Files left behind by lost tasks are never read,
as the index names those that count.

Texts are lower-cased (A-Z) and split at white space; each ends with one end token.
Null texts are empty.  Words that no text taught get the share of unseen words.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshspark.llm.words import (LOWER, NOT_BLANK, find_words, mix, release_memory, small_batches, text_blocks,
                                 unused_name)
from meshspark.session import open_store, run_dir, shared_uri

#: Stand for the start and the end of a text among the word hashes.
START, END = np.uint64(0x5374617274), np.uint64(0x456E64)
#: Different n-grams that a task holds before it passes them on.
HELD = 3 << 18

#: Counts from here on have a table of their own, so that all others take one byte.
MANY = 255

#: Rows between the counting steps: n-grams as columns of word hashes, and counts.
#: A finished shard has a file instead, and figures that the smoothing needs.
_ROW = "kind string, shard int, words binary, counts binary, file string, entries bigint, figures array<double>"
_FIELDS = [f.split()[0] for f in _ROW.split(", ")]


def gram_hashes(grams: np.ndarray) -> np.ndarray:
    """One hash per n-gram; ``grams`` has a row for each position in the n-gram."""
    out = np.full(grams.shape[1], len(grams), np.uint64)
    for words in grams:
        out = mix((out ^ words) * np.uint64(0x9E3779B97F4A7C15))
    return out


def add_up(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes in order, with their n-grams and the sums of their counts."""
    hashes = gram_hashes(grams)
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)])
    sums = np.add.reduceat(counts[:, order], first, axis=1) if len(first) else counts
    return hashes[first], grams[:, order[first]], sums


def tokens_of(data: np.ndarray, offsets: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of texts with their starts and ends, places of the tokens, and tokens per text."""
    words = find_words(LOWER[data], offsets, NOT_BLANK)
    sizes = np.diff(words.bounds)
    tokens = np.full(len(words.hash) + order * len(sizes), START, np.uint64)
    scored = np.ones(len(tokens), bool)
    ends = np.cumsum(sizes + order) - 1
    for back in range(order - 1):
        scored[ends - sizes - 1 - back] = False
    inside = scored.copy()
    inside[ends] = False
    tokens[inside], tokens[ends] = words.hash, END
    return tokens, np.flatnonzero(scored), sizes + 1


def _windows(tokens: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    return np.stack([tokens[at - back] for back in range(size - 1, -1, -1)])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = pa.string(), pa.int32(), pa.binary(), pa.binary(), pa.string(), pa.int64(), pa.list_(pa.float64())
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=_FIELDS)


def _dealt(kind: str, shards: int, hashes: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> list[tuple]:
    """Rows of added-up n-grams for each shard, a range of hashes."""
    cuts = np.searchsorted(hashes, _edges(shards))
    rows = []
    for shard, (low, high) in enumerate(zip(cuts, np.append(cuts[1:], len(hashes)))):
        if low < high:
            order = low + np.lexsort(grams[:, low:high][::-1])  # equal words side by side pack well
            rows.append((kind, shard, grams[:, order].tobytes(), counts[:, order].tobytes(), None, high - low, None))
    return rows


def _edges(shards: int) -> np.ndarray:
    """The smallest hash of each shard."""
    return np.array([(i << 64) // shards for i in range(shards)], np.uint64)


def _counter(order: int, shards: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def added() -> tuple:
            every = [np.concatenate(part, axis=1) for part in zip(*held)]
            held.clear()
            return add_up(*every)

        for batch in batches:
            for _, data, offsets in text_blocks(batch.column(0)):
                tokens, at, _ = tokens_of(data, offsets, order)
                held.append((_windows(tokens, at, order), np.ones((1 + (order == 1), len(at)), np.int64)))
                size += len(at)
                if size >= 2 * HELD:
                    every = added()
                    size = len(every[0])
                    if size < HELD:
                        held.append(every[1:])
                    else:
                        yield _batch(_dealt(f"grams{order}", shards, *every))
                        size = 0
                    del every
        if held:
            yield _batch(_dealt(f"grams{order}", shards, *added()))
        release_memory()
    return count


def _layout(kind: str) -> tuple[int, type]:
    """Number and type of a table's counts.  Those of words are exact; others only enter ratios."""
    if kind == "grams1":
        return 2, np.float64
    return (4, np.float32) if kind.startswith("after") else (1, np.float32 if kind.startswith("often") else np.uint8)


def _stored(folder: str, kind: str, shard: int, hashes: np.ndarray, counts: np.ndarray, figures: list) -> tuple:
    """Write one shard of a table; its row for the index."""
    uri = f"{folder}/{kind}-{shard}-{uuid.uuid4().hex}"
    store, path = open_store(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(path, compression=None) as out:
        out.write(hashes.tobytes())
        out.write(counts.astype(_layout(kind)[1]).tobytes())
    return kind, shard, None, None, uri, len(hashes), figures


def _merger(order: int, shards: int, folder: str):
    def merge(table: pa.Table) -> pa.Table:
        kind, shard = table["kind"][0].as_py(), table["shard"][0].as_py()
        if table["file"][0].as_py() is not None:
            return table
        parts = [(np.frombuffer(w.as_buffer(), np.uint64).reshape(-1, n), np.frombuffer(c.as_buffer(), np.int64).reshape(-1, n))
                 for w, c, n in zip(table["words"], table["counts"], table["entries"].to_pylist())]
        hashes, grams, counts = add_up(*(np.concatenate(part, axis=1) for part in zip(*parts)))
        own = counts[0]
        figures = [float(own.sum()), *(float((own == i).sum()) for i in range(1, 5))]
        size = int(kind[-1])
        several = kind.startswith("grams") and size > 1
        rows = [_stored(folder, kind, shard, hashes, np.minimum(own, MANY)[None] if several else counts, figures)]
        if several:
            often = own >= MANY
            if often.any():
                rows.append(_stored(folder, f"often{size}", shard, hashes[often], own[None, often], figures))
            seen = own if size == order else counts[1]
            per_context = np.stack([own, own == 1, own == 2, own > 2]).astype(np.int64)
            rows += _dealt(f"after{size - 1}", shards, *add_up(grams[:-1], per_context))
            rows += _dealt(f"grams{size - 1}", shards, *add_up(grams[1:], np.stack([np.ones_like(own), seen])))
        del parts, hashes, grams, counts, own
        release_memory()
        return pa.Table.from_batches([_batch(rows)])
    return merge


class _Shards:
    """Counts of n-grams by hash, from mapped files."""

    def __init__(self, files: list[tuple[int, str, int]], shards: int, columns: int, kind: type):
        self.edges, self.columns = _edges(shards), columns
        self.files = {}
        for shard, uri, size in files:
            store, path = open_store(uri)
            if type(store).__name__ != "LocalFileSystem":
                path = SparkFiles.get(uri.rsplit("/", 1)[1])
            self.files[shard] = (np.memmap(path, np.uint64, "r", shape=(size,)),
                                 np.memmap(path, kind, "r", 8 * size, (columns, size)))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Columns of counts; 0 for unknown n-grams."""
        out = np.zeros((self.columns, len(hashes)))
        order = np.argsort(hashes)
        asked = hashes[order]
        cuts = np.append(np.searchsorted(asked, self.edges), len(asked))
        for shard, (keys, counts) in self.files.items():
            low, high = cuts[shard], cuts[shard + 1]
            at = np.minimum(np.searchsorted(keys, asked[low:high]), len(keys) - 1)
            hit = np.flatnonzero(keys[at] == asked[low:high])
            out[:, order[low + hit]] = counts[:, at[hit]]
        return out


@dataclass
class Model:
    """Where the counts of a model lie, and the discounts of each order."""

    order: int
    shards: int
    files: dict[str, list[tuple[int, str, int]]]
    figures: dict[str, np.ndarray]

    @property
    def vocabulary(self) -> int:
        """Number of different tokens."""
        return sum(size for _, _, size in self.files.get("grams1", []))

    @property
    def trained(self) -> int:
        """Number of tokens that the model learned from."""
        return int(self.figures.get(f"grams{self.order}", [0])[0])

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in ("order", "shards", "files", "figures")}

    @cached_property
    def _tables(self) -> dict[str, _Shards]:
        return {kind: _Shards(files, self.shards, *_layout(kind)) for kind, files in self.files.items()}

    def _counts(self, size: int, hashes: np.ndarray) -> np.ndarray:
        counts = self._tables[f"grams{size}"].find(hashes)
        often = np.flatnonzero(counts[0] == MANY) if size > 1 else ()
        if len(often):
            counts[:, often] = self._tables[f"often{size}"].find(hashes[often])
        return counts

    def discounts(self, size: int) -> np.ndarray:
        """What counts of 0, 1, 2, and 3 or more lose, for n-grams of one size."""
        n = self.figures[f"grams{size}"][1:]
        if not n.all():  # too few n-grams for the estimate
            return np.array([0, 0.5, 1, 1.5])
        y = n[0] / (n[0] + 2 * n[1])
        return np.array([0, *(np.clip(i + 1 - (i + 2) * y * n[i + 1] / n[i], 0, i + 1) for i in range(3))])

    def probabilities(self, tokens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of the tokens at some places, and how often each was seen in training."""
        found = np.full(len(at), 1 / (self.vocabulary + 1))
        if not self.trained:
            return found, np.zeros(len(at))
        seen = None
        for size in range(1, self.order + 1):
            lost = self.discounts(size)
            grams = _windows(tokens, at, size)
            counts = self._counts(size, gram_hashes(grams))
            if size == 1:
                total, one, two = self.figures["grams1"][:3]
                after = np.array([total, one, two, self.vocabulary - one - two])[:, None]
                seen = counts[1]
            else:
                after = self._tables[f"after{size - 1}"].find(gram_hashes(grams[:-1]))
            total = np.maximum(after[0], 1)
            direct = counts[0] - lost[np.minimum(counts[0], 3).astype(np.int64)]
            found = np.where(after[0] > 0, (direct + lost[1:] @ after[1:] * found) / total, found)
        return found, seen


def fit(docs: DataFrame, text_col: str = "text", order: int = 2, shard_bytes: int = 16 << 20) -> Model:
    """Learn from all texts.  ``shard_bytes`` of text make one shard of the model."""
    spark = docs.sparkSession
    folder = shared_uri(spark, run_dir(spark, "language-model"))
    texts = docs.select(F.col(text_col).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    shards = 1 + size // shard_bytes
    rows = texts.mapInArrow(_counter(order, shards), _ROW)
    for _ in range(order):
        rows = rows.groupBy("kind", "shard").applyInArrow(_merger(order, shards, folder), _ROW)
    with small_batches(spark):
        rows.select("kind", "shard", "file", "entries", "figures").write.parquet(f"{folder}/index")
    files, figures = {}, {}
    for r in spark.read.parquet(f"{folder}/index").collect():
        files.setdefault(r["kind"], []).append((r["shard"], r["file"], r["entries"]))
        figures[r["kind"]] = figures.get(r["kind"], 0) + np.array(r["figures"])
        if type(open_store(r["file"])[0]).__name__ != "LocalFileSystem":
            spark.sparkContext.addFile(r["file"])
    return Model(order, shards, files, figures)


def score_texts(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``fluency``.

    ``score`` is the text's log10 probability, ``perplexity`` that per token.
    ``n_tokens`` counts words and the end, ``n_known`` those seen in training.
    ``base_score`` is the log10 probability under single words with add-one
    smoothing.  An existing column of that name is kept; the new one then ends in ``_``.
    """
    names = ["n_tokens", "n_known", "base_score", "score", "perplexity"]

    @F.arrow_udf("struct<n_tokens: bigint, n_known: bigint, base_score: double, score: double, perplexity: double>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [np.zeros((4, 0))]
            for _, data, offsets in text_blocks(texts):
                tokens, at, sizes = tokens_of(data, offsets, model.order)
                found, seen = model.probabilities(tokens, at)
                base = np.log10((seen + 1) / (model.trained + model.vocabulary + 1))
                each = np.stack([np.ones(len(at)), seen > 0, base, np.log10(found)])
                parts.append(np.add.reduceat(each, np.cumsum(sizes) - sizes, axis=1))
            n, known, base, total = np.concatenate(parts, axis=1)
            columns = n.astype(np.int64), known.astype(np.int64), base, total, 10 ** (-total / np.maximum(n, 1))
            yield pa.StructArray.from_arrays([pa.array(c) for c in columns], names)
        release_memory()

    return docs.withColumn(unused_name(docs, "fluency"), score(F.col(text_col)))
