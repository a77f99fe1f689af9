"""Join helpers.

No side is forced to broadcast: Catalyst and adaptive execution do so when its measured size is
under ``spark.sql.autoBroadcastJoinThreshold``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

def suffixed(df: DataFrame, keys: Sequence[str], clash: set[str], suffix: str) -> DataFrame:
    """Rename the non-key columns listed in ``clash`` by appending ``suffix``."""
    return df.withColumnsRenamed({c: c + suffix for c in df.columns if c in clash and c not in keys})


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]], suffixes=("_x", "_y"),
              null_safe: bool = False) -> DataFrame:
    """Chained inner equi-joins of a fact table with dimensions, each on one shared key.

    A non-key name found on both sides of a join gets ``suffixes[0]`` on the left and
    ``suffixes[1]`` on the right, as a merge of a fact with two dimensions names them
    (``name_x`` from the first dimension, ``name_y`` from the second). NULL keys never match
    unless ``null_safe`` (then NULL matches NULL). Columns come out fact first, then each
    dimension without its key.
    """
    out, order = fact, list(fact.columns)
    for dim, key in dims:
        clash = (set(order) & set(dim.columns)) - {key}
        out = suffixed(out, [key], clash, suffixes[0])
        order = [c + suffixes[0] if c in clash else c for c in order]
        right = suffixed(dim, [key], clash, suffixes[1])
        if null_safe:
            right = right.withColumnRenamed(key, "__key")
            out = out.join(right, out[key].eqNullSafe(right["__key"]), "inner").drop("__key")
        else:
            out = out.join(right, key, "inner")
        order += [c for c in right.columns if c not in (key, "__key")]
    return out.select(*order)
