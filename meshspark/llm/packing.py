"""Best-fit packing of documents into training sequences of several lengths.

Pieces are placed longest first, each into the open sequence that it fills best.
If none has room, a new one is opened, of the permitted length that costs least
per token, given what the rest of the shard could still add.  At the end every
sequence shrinks to the shortest permitted length that holds its contents.

Documents longer than the longest sequence are cut; nothing is dropped.
Documents without tokens belong to no sequence.  Shards of about
``shard_docs`` documents are packed in parallel; only lengths travel.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshspark.session import run_dir

#: Permitted sequence lengths in tokens.
CAPACITIES = (512, 1024, 2048, 4096)

PLACED = ("doc_id bigint, piece int, start bigint, tokens bigint, shard int, sequence bigint,"
          " position bigint, capacity int, used int")


#: A word or a punctuation mark: a fair stand-in for a token.
TOKEN = r"(?:[\p{L}\p{N}]+|[^\s\p{L}\p{N}])"


def count_tokens(text: Column) -> Column:
    """Number of tokens; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN)), F.lit(0)).cast("bigint")


def best_fit(sizes: Sequence[int], capacities: Sequence[int] = CAPACITIES,
             overhead: float = 64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack pieces of at most the largest capacity.

    Returns each piece's sequence and position, and each sequence's final
    capacity.  A sequence costs its length plus ``overhead``.
    """
    capacities = sorted(capacities)
    sizes = np.asarray(sizes, dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    falling = sizes[order]
    left = np.concatenate([np.cumsum(falling[::-1])[::-1], [0]])  # tokens from each place on
    at_most = len(sizes) - np.searchsorted(falling[::-1], np.arange(capacities[-1] + 1), side="right")
    bins, position, used = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), []
    room = {}  # free tokens -> sequences with so much room
    free = 0  # the same as bits
    opened: list[int] = []
    for i, piece in enumerate(order.tolist()):
        size = int(falling[i])
        fits = free >> size
        if fits:
            gap = size + (fits & -fits).bit_length() - 1
            at = room[gap].pop()
            if not room[gap]:
                free ^= 1 << gap
        else:
            def cost(capacity: int) -> tuple[float, int]:
                fill = min(capacity - size, int(left[max(i + 1, at_most[capacity - size])]))
                return (capacity + overhead) / (size + fill), capacity

            gap = min((c for c in capacities if c >= size), key=cost)
            at = len(opened)
            opened.append(gap)
            used.append(0)
        bins[piece], position[piece] = at, used[at]
        used[at] += size
        if gap > size:
            room.setdefault(gap - size, []).append(at)
            free |= 1 << (gap - size)
    fitted = np.searchsorted(capacities, used)
    return bins, position, np.asarray(capacities)[fitted] if used else np.zeros(0, np.int64)


def pack(docs: DataFrame, tokens: Column | None = None, id_col: str = "doc_id", text_col: str = "text",
         capacities: Sequence[int] = CAPACITIES, shard_docs: int = 50_000) -> DataFrame:
    """Where each piece of each document goes.

    A row per piece: its tokens ``start`` to ``start + tokens`` of the document
    stand at ``position`` of the sequence ``(shard, sequence)``, which is
    ``capacity`` long and holds ``used`` tokens.
    """
    sizes = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                        (count_tokens(F.col(text_col)) if tokens is None else tokens).alias("tokens"))
    shards = max(1, -(-docs.count() // shard_docs))
    longest = max(capacities)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        every = pd.concat([pd.DataFrame({"doc_id": [], "tokens": [], "shard": []}), *batches])
        if every.empty:
            return
        for shard, own in every.groupby("shard"):
            count = own["tokens"].to_numpy(np.int64)
            pieces = np.maximum(-(-count // longest), 1)
            row = np.repeat(np.arange(len(own)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            size = np.minimum(count[row] - piece * longest, longest)
            some = size > 0
            bins, position, capacity = best_fit(size[some], capacities)
            out = pd.DataFrame({"doc_id": own["doc_id"].astype("Int64").array[row], "piece": piece,
                                "start": piece * longest, "tokens": size, "shard": int(shard)})
            used = np.bincount(bins, size[some], len(capacity)).astype(np.int64)
            for name, values in (("sequence", bins), ("position", position), ("capacity", capacity[bins]),
                                 ("used", used[bins])):
                out[name] = pd.array([pd.NA] * len(out), dtype="Int64")
                out.loc[some, name] = values
            yield out

    # The shard follows from the row alone, so a task that runs again packs the same rows.
    shard = F.pmod(F.xxhash64("doc_id", "tokens", F.monotonically_increasing_id()), F.lit(shards)).cast("int")
    return (sizes.withColumn("shard", shard).repartition(shards, "shard")
            .sortWithinPartitions("shard", "doc_id", "tokens").mapInPandas(place, PLACED))


def packed_texts(docs: DataFrame, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Every piece of :func:`pack` with its text, cut between tokens.

    The pieces of a document, one after the other, are its text to the letter.
    Rows that lack an id or share one are documents of their own.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    if rows.groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL").isEmpty():
        rows = rows.withColumn("row", F.col("doc_id"))
    else:  # number the rows, and keep the numbers: another reading could deal them anew
        folder = run_dir(docs.sparkSession, "packing")
        rows.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
        rows = docs.sparkSession.read.parquet(f"{folder}/rows")
    placed = pack(rows, id_col="row", capacities=capacities).withColumnRenamed("doc_id", "row")
    # One pass cuts a text into all its pieces.  The possessive quantifier keeps the matcher's stack flat.
    pieces = F.regexp_extract_all("text", F.lit(rf"(?:\s*{TOKEN}){{1,{max(capacities)}}}+(?:\s+\z)?"), F.lit(0))
    cut = rows.select("doc_id", "row", F.posexplode(
        F.when(F.col("text").rlike(TOKEN), pieces).otherwise(F.array("text"))).alias("piece", "text"))
    return placed.join(cut, ["row", "piece"]).select("doc_id", *placed.columns[1:], "text")
