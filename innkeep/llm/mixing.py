"""Mix sources to target weights by fitting document lengths to a word budget.

Documents of one source and exact length are interchangeable, so only their counts matter for the
fit: each length is taken in proportion, and a bounded knapsack over the lengths left fills the last
words. Which documents of a length are taken is a seeded choice that repeats on every run.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from innkeep.llm.texts import WORD, read, stored

WEIGHTS = (5, 2, 1)
SLICES = 1024  # parts by hash that a length's documents are ranked in


def source_targets(totals: DataFrame, weights: tuple[int, ...], budget: float, repeat: float) -> DataFrame:
    """Share ``budget`` times all words among sources by weight, none above ``repeat`` times its own.

    A source that would exceed its limit gets exactly that, and the excess goes to the others by
    weight. With sources in the order in which they reach their limits, the share per unit of weight
    is highest just where the limits stop to bind. ``totals`` has one row per source.
    """
    ordered = Window.orderBy("reach", "source_number")
    before, everything = ordered.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_number") - 1) % len(weights) + 1).cast("int"))
    left = F.col("all_words") * budget - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.col("all_weights") - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (totals.withColumn("source_number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
            .withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(repeat))
            .withColumn("reach", F.col("limit") / F.col("weight"))
            .withColumn("all_words", F.sum("source_size").over(everything))
            .withColumn("all_weights", F.sum("weight").over(everything))
            .withColumn("share", left / weight_left)
            .withColumn("target", F.least("limit", F.col("weight") * F.max("share").over(everything)))
            .select("source", "source_number", "source_size", "target"))


def fill(sizes: np.ndarray, room: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each size, at most ``room``, for a sum as close below ``budget`` as can be."""
    total = int((sizes * room).sum())
    if budget >= total:
        return room.copy()
    taken = room * budget // max(total, 1)
    rest, reserve = budget - int((taken * sizes).sum()), 4 * int(sizes.max())
    for k in np.argsort(-sizes, kind="stable"):
        if taken[k] < room[k] and rest - sizes[k] >= reserve:
            taken[k] += 1
            rest -= int(sizes[k])
    reachable, mask, steps = 1, (1 << (rest + 1)) - 1, []
    for k in np.argsort(sizes, kind="stable"):
        left, part = int(min(room[k] - taken[k], rest // max(sizes[k], 1))), 1
        while left > 0 and sizes[k] and not reachable >> rest & 1:
            part = min(part, left)
            steps.append((k, part, reachable))
            reachable |= reachable << part * int(sizes[k]) & mask
            left, part = left - part, part * 2
    at = reachable.bit_length() - 1
    for k, part, earlier in reversed(steps):
        if not earlier >> at & 1:
            taken[k] += part
            at -= part * int(sizes[k])
    return taken


def _copies_by_size(group: pd.DataFrame) -> pd.DataFrame:
    """How many copies of a source's documents of each size meet its target."""
    sizes, count = group["size"].to_numpy(np.int64), group["documents"].to_numpy(np.int64)
    total, target = int((sizes * count).sum()), round(group["target"].iloc[0])
    rounds = min(target // total, 1_000_000) if total else 0
    copies = rounds * count + fill(sizes, count, target - rounds * total)
    # What whole documents can't fill once may fit as further copies.
    rest = target - int((sizes * copies).sum())
    group["copies"] = copies + fill(sizes, np.maximum(group["most"].to_numpy(np.int64) * count - copies, 0), rest)
    return group[["source_number", "size", "documents", "copies"]]


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = 1.5, repeat: float = 2.0, seed: int = 11) -> DataFrame:
    """How often a training mix takes each document.

    Takes ``doc_id``, ``text`` and ``source``. Sources in code-point order, a missing one last, weigh
    ``weights`` in turn. Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target``
    and ``copies``. No document is taken more than ``repeat`` times, rounded up. Missing and empty
    texts have size 0. One task fits one source; it holds a row for each distinct length.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("doc_id", "source", size.alias("size")), "sizes")
    by_size = sizes.groupBy("source", "size").agg(F.count("*").alias("documents"))
    totals = by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = stored(source_targets(totals, weights, budget, repeat), "targets")

    def of_source(table: DataFrame) -> DataFrame:
        there = targets.withColumnRenamed("source", "named")
        return table.join(there, F.col("source").eqNullSafe(F.col("named"))).drop("named")

    fitted = (of_source(by_size).select("source_number", "size", "documents", "target", F.lit(math.ceil(repeat)).alias("most"))
              .groupBy("source_number")
              .applyInPandas(_copies_by_size, "source_number int, size long, documents long, copies long"))

    order = F.xxhash64(F.lit(seed), "doc_id")
    sliced = of_source(sizes).withColumn("order", order).withColumn("slice", F.pmod("order", F.lit(SLICES)))
    group = ["source_number", "size"]
    earlier = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sliced.groupBy(*group, "slice").agg(F.count("*").alias("n"))
               .withColumn("offset", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n").join(fitted, group))
    place = F.col("offset") + F.row_number().over(Window.partitionBy(*group, "slice").orderBy("order", "doc_id")) - 1
    copies = F.floor(F.col("copies") / F.col("documents")) + (place < F.col("copies") % F.col("documents")).cast("long")
    return sliced.join(offsets, [*group, "slice"]).select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the training mix takes of every document."""
    return (mix_sources(read(spark, data_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source"))
