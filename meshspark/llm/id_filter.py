"""A fixed-size filter of ids, to pick rows before a join moves them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter, and bits that Spark's bitmap functions put in one row.
FILTER_BITS, ROW_BITS = 1 << 26, 1 << 15


def _place(ids: Column) -> Column:
    # Spark hashes equal numbers of different types differently.
    return F.pmod(F.xxhash64(ids.cast("bigint")), F.lit(FILTER_BITS))


def id_filter(ids: DataFrame, id_col: str) -> Callable[[Column], Column]:
    """A test that is true for every id in ``ids``, of any integer type, and false for most others.

    The filter takes 8 MB however many ids there are, so it can always be
    broadcast.  An exact join must follow; the filter only keeps rows with long
    texts from being shuffled for nothing.
    """
    rows = (ids.select(_place(F.col(id_col)).alias("p")).groupBy(F.floor(F.col("p") / ROW_BITS).alias("row"))
            .agg(F.bitmap_construct_agg(F.col("p") % ROW_BITS).alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
    for r in rows:
        bits[r["row"]] = np.frombuffer(bytes(r["bits"]), np.uint8)
    sent = ids.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.arrow_udf("boolean")
    def marked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for places in batches:
            at = places.to_numpy(zero_copy_only=False)
            yield pa.array((sent.value[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1)

    return lambda column: marked(_place(column))
