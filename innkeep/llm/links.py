"""Groups of linked documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.texts import stored


def smallest_linked(pairs: DataFrame) -> DataFrame:
    """For links ``(a, b)``: every linked ``node`` with ``root``, the smallest node it can reach.

    Each round takes the smallest root among the neighbours and then the root's own root, so long
    chains shorten by at least half and a few rounds suffice. Links stay in Spark throughout.
    """
    both = stored(pairs.select("a", "b").union(pairs.select("b", "a")).where("a <> b").distinct(), "links")
    roots = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root"))
    while True:
        heard = (both.join(roots.withColumnRenamed("node", "b"), "b")
                 .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("heard")))
        near = roots.join(heard, "node").select("node", F.col("root").alias("old"), F.least("root", "heard").alias("via"))
        above = near.select(F.col("node").alias("via"), F.col("via").alias("above"))
        moved = stored(near.join(above, "via").select("node", "old", F.least("via", "above").alias("root")), "roots")
        roots = moved.select("node", "root")
        if moved.where("root <> old").isEmpty():
            return roots
