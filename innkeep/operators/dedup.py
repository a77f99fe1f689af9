"""Latest version per key.

``latest_per_key`` is an aggregation, not a window: ``max(struct(order..., rest...))`` is
combined map-side before the shuffle, so a key with millions of versions (a hot key) is
reduced inside each input task and only one row per key and task crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_LATEST = "__latest"


def last_in_order(order: Sequence[str], rest: Sequence[str], when: Column | None = None) -> Column:
    """Aggregate giving, as a struct, the row that sorts last by ``order`` (NULLs first).

    Struct comparison is field by field with NULL lowest, which is exactly ascending order
    with NULLs first; the remaining fields only break ties between identical-order rows.
    """
    s = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return F.max(s if when is None else F.when(when, s))


def first_in_order(order: Sequence[str], rest: Sequence[str], when: Column | None = None) -> Column:
    s = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    return F.min(s if when is None else F.when(when, s))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str) -> DataFrame:
    """One row per key: the row with the greatest ``order`` value(s); columns keep their order."""
    order = [order] if isinstance(order, str) else list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    agg = df.groupBy(*keys).agg(last_in_order(order, rest).alias(_LATEST))
    return agg.select(*[F.col(k) for k in keys], *[F.col(f"{_LATEST}.{c}").alias(c) for c in order + rest]) \
        .select(*df.columns)
