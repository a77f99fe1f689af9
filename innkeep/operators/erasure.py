"""Erasing keys, such as people who asked to be forgotten, from stored tables and their files.

Only partitions that hold a requested key are written anew; Spark's overwrite then removes their old
files. The new rows are complete in the shared folder before anything is replaced, without the erased
values. A job that stops in between is run again: requests already carried out find nothing to do.
"""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from innkeep.sources.store import replace_table, written


@dataclass(frozen=True)
class Holding:
    """A stored table that holds the key. Its rows go, or stay with the columns ``blank`` as NULL, if there are any.

    ``partition`` is the column it is partitioned by, whole numbers or dates and never NULL.
    """

    path: str
    blank: tuple[str, ...] = ()
    partition: str | None = None


def erase(requests: DataFrame, key: str, holding: Holding) -> None:
    """Remove every value of ``key`` in ``requests`` from one stored table; an absent table is left absent."""
    try:
        table = requests.sparkSession.read.parquet(holding.path)
    except AnalysisException:
        return
    asked = requests.select(key).na.drop().distinct()
    found = table.join(asked, key, "left_semi")
    if holding.partition:
        touched = {r[0] for r in found.select(holding.partition).distinct().collect()}
        table = table.where(F.col(holding.partition).isin(list(touched)))
    else:
        touched = found.take(1)
    if not touched:
        return
    if holding.blank:
        kept = F.col("asked for").isNull()
        rows = (table.join(asked.withColumn("asked for", F.lit(True)), key, "left")
                .select(*[F.when(kept, F.col(c)).alias(c) if c in holding.blank else F.col(c) for c in table.columns]))
    else:
        rows = table.join(asked, key, "left_anti").select(table.columns)
    rows = written(rows, "without_erased")
    if not holding.partition:
        replace_table(rows, holding.path)
        return
    replace_table(rows, holding.path, [holding.partition], dynamic=True)
    left = {r[0] for r in rows.select(holding.partition).distinct().collect()}
    for value in touched - left:  # an overwrite leaves partitions alone for which it has no rows
        nothing = rows.where("false").drop(holding.partition)
        replace_table(nothing, posixpath.join(holding.path, f"{holding.partition}={value}"))
