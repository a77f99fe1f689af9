"""Missing-value census.

All per-column counts of a table come from one scan and one aggregate; the long form is an
``unpivot`` of that single row, never one query per column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts_wide(df: DataFrame) -> DataFrame:
    """One row; each column holds the number of rows where that column is NULL (0 on empty input)."""
    return df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])


def null_census(df: DataFrame) -> DataFrame:
    """``(col_name, null_count)``, one row per column of ``df``, in column order."""
    wide = null_counts_wide(df)
    cols = [f"`{c}`" for c in df.columns]
    return wide.unpivot([], cols, "col_name", "null_count")


def tables_census(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, col_name, rows, null_count)`` over several tables, one scan per table."""
    parts = []
    for name, df in tables.items():
        wide = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns],
        )
        long = wide.unpivot(["__rows"], [f"`{c}`" for c in df.columns], "col_name", "null_count")
        parts.append(long.select(F.lit(name).alias("table_name"), "col_name",
                                 F.col("__rows").alias("rows"), "null_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
