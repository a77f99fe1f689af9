"""As-of join: each row with the version that was valid at its time.

Rows and versions are merged into one order by key and time, and the last version is carried forward.
No pair of a row and a version is ever formed, so a key with a million rows and a thousand versions costs
no more than its rows. The order is cut into even slices, wherever a key begins or ends.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from innkeep.operators.sequences import even_slices


def as_of_join(rows: DataFrame, versions: DataFrame, key: str, time: str, since: str, columns: Sequence[str], slices: int | None = None) -> DataFrame:
    """``rows`` with ``columns`` of the latest version whose ``since`` isn't after the row's ``time``.

    Both tables have ``key``. A row without key, time or such a version gets NULLs. A version without key or
    ``since`` matches nothing. Of versions equal in both, the one that sorts last counts.
    """
    version = F.struct(F.col(since), *[F.col(c) for c in columns if c != since])
    marks = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_time"), F.lit(0).alias("_kind"), version.alias("_version"))
    both = rows.select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.lit(1).alias("_kind"), F.struct(*rows.columns).alias("_row"))
    dealt = even_slices(both.unionByName(marks, allowMissingColumns=True), ["_key"], ["_time", "_kind", "_version"], slices)
    order = [F.col(c).asc_nulls_first() for c in ("_time", "_kind", "_version")]
    before = Window.partitionBy("_key", "_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    carried = dealt.withColumn("_own", F.last("_version", ignorenulls=True).over(before))
    # A slice's first key goes on from the last version before the slice, if that is the same key's.
    last = F.max(F.when(F.col("_version").isNotNull(), F.struct("_key", "_time", "_version")))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = dealt.groupBy("_slice").agg(last.alias("_last")).select("_slice", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    found = F.coalesce("_own", F.when(F.col("_before._key") == F.col("_key"), F.col("_before._version")))
    valid = F.when(F.col("_time").isNotNull(), found)
    return (carried.where("_kind = 1").join(handed, "_slice", "left")
            .select("_row.*", valid.alias("_valid")).select(*rows.columns, *[F.col("_valid")[c].alias(c) for c in columns]))
