"""Near-duplicate documents by bottom-k sketches.

One hash function orders all word shingles; a document's sketch is its k smallest values. Documents
that keep the same value stand in that value's inverted list. Lists give candidate pairs, and full
shingle sets decide.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.links import smallest_linked
from innkeep.llm.texts import as_bytes, map_chunks, read, shingle_sets, stored

BLOCK = 4_000_000  # shingles of one side that a task holds when it compares documents around a hub
SLACK = 0.2  # the share of 64 values that two sketches keep lies within 0.2 of the truth in all but 1 of 30,000 pairs


def _sketches(docs: DataFrame, width: int, size: int) -> DataFrame:
    def sketch(rows: pa.RecordBatch) -> dict:
        sets = shingle_sets(as_bytes(rows["text"]), width)
        return {"doc_id": rows["doc_id"], "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "sketch": [s[:size] for s in sets]}

    return map_chunks(docs, "text", sketch, "doc_id long, n_shingles long, digest binary, sketch array<long>")


def _full_sets(docs: DataFrame, width: int) -> DataFrame:
    def shingles(rows: pa.RecordBatch) -> dict:
        return {"doc_id": rows["doc_id"], "shingles": shingle_sets(as_bytes(rows["text"]), width)}

    return map_chunks(docs, "text", shingles, "doc_id long, shingles array<long>")


def _alike(a: str, b: str, percent: int) -> Column:
    both = F.size(F.array_intersect(a, b))
    return 100 * both >= percent * (F.size(a) + F.size(b) - both)


def _links_across(percent: int):
    """Links from a hub's outsiders to members of other groups, by one inverted index of full sets."""
    def links(table: pa.Table) -> pa.Table:
        shingles = table["shingles"].combine_chunks()
        bounds, values = shingles.offsets.to_numpy(), shingles.values.to_numpy()
        ids, roots, outside = (table[c].to_numpy() for c in ("doc_id", "root", "outside"))
        sizes = np.diff(bounds)
        order = np.argsort(values, kind="stable")
        indexed, holder = values[order], np.repeat(np.arange(len(ids)), sizes)[order]
        found = [np.zeros((2, 0), np.int64)]
        for k in np.flatnonzero(outside):
            own = values[bounds[k] : bounds[k + 1]]
            low, high = np.searchsorted(indexed, own), np.searchsorted(indexed, own, "right")
            run = high - low
            at = np.arange(run.sum()) + np.repeat(low - np.cumsum(run) + run, run)
            both = np.bincount(holder[at], minlength=len(ids))
            linked = (100 * both >= percent * (sizes[k] + sizes - both)) & (roots != roots[k]) & ~outside
            found.append(np.stack([np.full(linked.sum(), ids[k]), ids[linked]]))
        a, b = np.concatenate(found, axis=1)
        return pa.table({"a": a, "b": b})

    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, sketch_size: int = 64) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``similarity`` or more.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``kept`` (this document stands for its group).
    Texts without words, and missing ones, have no shingles and stay alone. An empty table gives an
    empty result.

    Equal sets are merged first, so thousands of copies count as one. A sketch value that no other
    document keeps can't link anything; alike documents share one of their rarest few values, so
    only those lists are searched, which leaves out common passages. In each list all members are
    compared with its best connected one, the hub. Then documents still outside a hub's largest
    group are compared with all others of similar size around that hub, in blocks, through an index that
    yields only links. Hubs with the same documents around them count once.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(_sketches(docs, shingle_words, sketch_size), "sketches")
    distinct = stored(sketches.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("sketch").alias("sketch")), "distinct")
    members = (sketches.select("doc_id", "n_shingles", "digest")
               .join(distinct.select("digest", F.col("doc_id").alias("class_id")), "digest", "left")
               .select("doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")))

    kept = distinct.select("doc_id", "n_shingles", F.size("sketch").alias("size"), F.explode("sketch").alias("value"))
    shared = kept.groupBy("value").agg(F.count("*").alias("holders")).where("holders > 1")
    alone = F.col("size") - F.size("held")
    rarest = F.col("size") - F.ceil(F.col("size") * (similarity - SLACK)) + 1 - alone
    held = (kept.join(shared, "value").groupBy("doc_id", "n_shingles", "size")
            .agg(F.sort_array(F.collect_list(F.struct("holders", "value"))).alias("held"), F.sum("holders").alias("reach"))
            .where(rarest > 0)
            .select("doc_id", "n_shingles", "reach", F.slice("held", F.lit(1), rarest.cast("int"))["value"].alias("keys")))
    held = stored(held, "keys")
    lists = held.select("doc_id", "reach", F.explode("keys").alias("value"))
    sets = stored(_full_sets(docs.join(held.select("doc_id"), "doc_id", "left_semi"), shingle_words), "sets")

    hubs = lists.groupBy("value").agg(F.max(F.struct("reach", "doc_id"))["doc_id"].alias("hub"))
    sizes = held.select("doc_id", "n_shingles")
    around = stored(lists.join(hubs, "value").where("doc_id <> hub").select("doc_id", "hub").distinct().join(sizes, "doc_id"), "around")
    percent = round(100 * similarity)
    a, b = (sets.select(F.col("doc_id").alias(k), F.col("shingles").alias(f"{k}_set")) for k in ("a", "b"))
    near = (around.join(sizes.toDF("hub", "hub_shingles"), "hub")
            .where(100 * F.least("n_shingles", "hub_shingles") >= percent * F.greatest("n_shingles", "hub_shingles"))
            .select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    links = stored(near.join(a, "a").join(b, "b").where(_alike("a_set", "b_set", percent)).select("a", "b"), "hub-links")
    roots = smallest_linked(links).withColumnRenamed("node", "doc_id")

    # Alike sets differ in size by one step at most, so each document joins its own step and the next.
    step = F.floor(F.log("n_shingles") / math.log(100.1 / percent))
    placed = (around.join(roots, "doc_id", "left")
              .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("root"), F.explode(F.array(step, step + 1)).alias("step"), "hub"))
    alike = (placed.groupBy("hub", "step").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high"),
                                               *(F.sum(F.xxhash64("doc_id", F.lit(k)).cast("decimal(20,0)")).alias(f"sum{k}") for k in (1, 2)))
             .where("low < high").groupBy("n", "sum1", "sum2").agg(F.min(F.struct("hub", "step")).alias("at")).select("at.*"))
    placed = placed.join(alike, ["hub", "step"]).withColumn("hub", F.struct("hub", "step"))
    placed = stored(placed.select("doc_id", "n_shingles", "root", "hub"), "placed")
    mixed = (placed.groupBy("hub", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
             .groupBy("hub").agg(F.max(F.struct("n", "root"))["root"].alias("largest"),
                                 F.ceil(F.sum("shingles") / BLOCK).cast("int").alias("blocks")))
    placed = (placed.join(mixed, "hub").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    sides = (placed.withColumns({"outside": F.lit(False), "row": F.col("other"), "column": F.col("own")})
             .union(placed.where("root <> largest")
                    .withColumns({"outside": F.lit(True), "row": F.col("own"), "column": F.col("other")})))
    across = (sides.select("doc_id", "root", "hub", "outside", "row", "column").join(sets.select("doc_id", "shingles"), "doc_id")
              .groupBy("hub", "row", "column").applyInArrow(_links_across(percent), "a long, b long"))
    roots = smallest_linked(links.union(across))

    return (members.join(roots.withColumnRenamed("node", "class_id"), "class_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "class_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by shingles of four words."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle_words=4)
