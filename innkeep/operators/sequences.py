"""Ordered per-key event sequences: next event, transitions, ordered text histories.

Events of one key (a ticket) are ordered by a list of columns, ascending with NULLs first
and text by code point - Spark's natural ordering. Identical rows are interchangeable, so
the order is total up to copies and results do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innkeep.sources.store import written


def ordered_join(order: Sequence[str], entry: Column, sep: str) -> Column:
    """Aggregate joining ``entry`` values of a group with ``sep`` in ``order``; NULL entries skipped.

    Entries are collected with their sort keys and sorted by ``array_sort`` (struct order is
    field by field, NULLs first), so the text is the same however the rows were shuffled.
    """
    item = F.struct(*[F.col(c).alias(f"k{i}") for i, c in enumerate(order)], entry.alias("entry"))
    collected = F.array_sort(F.collect_list(F.when(entry.isNotNull(), item)))
    return F.array_join(F.transform(collected, lambda s: s["entry"]), sep)


def even_slices(df: DataFrame, key: Sequence[str], order: Sequence[str], slices: int | None = None) -> DataFrame:
    """Add ``_slice``: consecutive parts of about equally many rows, in order of key and ``order``.

    Spark's range partitioning samples the rows, so a key with many rows is cut by row count,
    however close together its events lie. The result is stored: every later step sees
    the same slices.
    """
    columns = [F.col(c).asc_nulls_first() for c in (*key, *order)]
    ranged = df.repartitionByRange(slices, *columns) if slices else df.repartitionByRange(*columns)
    return written(ranged.withColumn("_slice", F.spark_partition_id()), "slices")


def with_next(df: DataFrame, key: Sequence[str], order: Sequence[str], time_col: str,
              cols: Sequence[str], slices: int | None = None) -> DataFrame:
    """Add ``next_<c>`` for each ``c`` in ``cols``: its value on the next row of the same key.

    Only rows with a non-NULL ``time_col`` (the first ordering column) take part; the others
    get NULLs. All keys are handled alike: rows are cut into even slices and a window runs per
    key and slice. The last row of a key in a slice takes its successor from the first row of
    the next slice, if that has the same key; there is one such first row per slice.
    """
    rows = even_slices(df, key, order, slices)
    window = Window.partitionBy(*key, "_slice").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    inner = rows.select("*", *[F.lead(c, 1).over(window).alias(f"_in_{c}") for c in cols],
                        F.lead(F.lit(1), 1).over(window).isNull().alias("_tail"))
    first = F.struct(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(key)],
                     *[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                     *[F.col(c).alias(f"_v{i}") for i, c in enumerate(cols)])
    heads = rows.groupBy("_slice").agg(F.min(first).alias("_head"))
    follow = heads.select("_slice", F.lead("_head", 1).over(Window.orderBy("_slice")).alias("_follow"))
    same_key = F.lit(True)
    for i, c in enumerate(key):
        same_key = same_key & F.col(c).eqNullSafe(F.col(f"_follow._k{i}"))

    def successor(i: int, c: str) -> Column:
        after = F.when(F.col("_tail"), F.when(same_key, F.col(f"_follow._v{i}"))).otherwise(F.col(f"_in_{c}"))
        return F.when(F.col(time_col).isNotNull(), after).alias(f"next_{c}")

    return inner.join(follow, "_slice", "left").select(*df.columns, *[successor(i, c) for i, c in enumerate(cols)])
