"""Embedding vectors as whole numbers, and the best rows per query."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 256  # into which a query's rows are dealt before the last ranking


def integer_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``terms``: every component of ``embedding`` times ``scale``, rounded down.

    Vectors that are null or hold a null, NaN or infinite component are left out; an empty vector
    stays. Components must fit 64 bits after scaling. Other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return table.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(scale * x.cast("double"))).alias("terms"))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector, filled up with zeros to ``width``."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def best_ranked(rows: DataFrame, key: str, item: str, most: int) -> DataFrame:
    """The ``most`` rows with the highest ``score`` for each ``key``, ties to the smaller ``item``, with their ``rank``.

    A key's rows are ranked in parts first, so that no task gets them all.
    """
    order = F.desc("score"), F.col(item)
    part = F.pmod(F.xxhash64(item), F.lit(PARTS))
    for window in (Window.partitionBy(key, part), Window.partitionBy(key)):
        rows = rows.withColumn("rank", F.row_number().over(window.orderBy(*order))).where(F.col("rank") <= most)
    return rows
