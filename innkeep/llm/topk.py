"""Exact search for the vectors with the highest inner products, by MaxScore.

A vector's components are its terms, and a term's list holds that component of all vectors in a
shard. The list's extremes bound what the term can add to a score. A query walks its terms from the
highest bound down: the essential ones are added up for all vectors, until the rest together could not
lift a vector to the best scores known. The rest is looked up only for vectors that can still get there.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.texts import read, stored
from innkeep.llm.vectors import best_ranked, integer_vectors, matrix

SHARD = 16_384  # vectors that a task searches
BLOCK = 65_536  # queries that it answers
OPENING = 16  # terms after which a first threshold is taken
STEP = 8  # terms looked up between two looks at the threshold
FOUND = "query_id long, vec_id long, score long"


def _add(score: np.ndarray, weights: np.ndarray, lists: np.ndarray) -> None:
    for weight, values in zip(weights, lists):
        score += weight * values


def max_score(lists: np.ndarray, low: np.ndarray, high: np.ndarray, query: np.ndarray, own: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all vectors that can be among the ``most`` best, ties included.

    ``lists`` has a row for each term, with extremes ``low`` and ``high``; places in ``own`` take no part.
    """
    bound = np.maximum(query * low, query * high)
    order = np.argsort(-bound, kind="stable")
    rest = np.append(np.cumsum(bound[order][::-1])[::-1], 0)  # what the terms from here on can add
    score = np.zeros(lists.shape[1], np.int64)
    opening = order[:OPENING]
    _add(score, query[opening], lists[opening])
    others = np.ones(len(score), bool)
    others[own] = False
    least = -(1 << 62)
    if others.sum() >= most:
        ranked = np.where(others, score, least)
        first = np.argpartition(ranked, -most)[-most:]
        least = (query @ lists[:, first]).min()
    essential = max(len(opening), int(np.argmax(rest < least)) if (rest < least).any() else len(order))
    _add(score, query[order[len(opening) : essential]], lists[order[len(opening) : essential]])
    place = np.flatnonzero(others & (score >= least - rest[essential]))
    score = score[place]
    for at in range(essential, len(order), STEP):
        terms = order[at : at + STEP]
        score = score + query[terms] @ lists[np.ix_(terms, place)]
        fit = score >= least - rest[at + len(terms)]
        place, score = place[fit], score[fit]
    return place, score


def _search(most: int):
    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        out = []
        if len(shard) and len(queries):
            width = max(np.diff(c.combine_chunks().offsets.to_numpy()).max() for c in (shard["terms"], queries["wanted"]))
            ids = shard["vec_id"].to_numpy()
            lists = np.ascontiguousarray(matrix(shard["terms"], width).T)
            low, high = lists.min(axis=1), lists.max(axis=1)
            for query_id, query in zip(queries["query_id"].to_pylist(), matrix(queries["wanted"], width)):
                place, score = max_score(lists, low, high, query, np.flatnonzero(ids == query_id), most)
                best = np.lexsort((ids[place], -score))[:most]
                out.append((np.full(len(best), query_id), ids[place[best]], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    return search


def best_matches(vectors: DataFrame, queries: DataFrame, most: int = 5) -> DataFrame:
    """For each query the ``most`` vectors with the highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and whole numbers in ``terms``; a component that one vector lacks
    counts as zero. Ties go to the smaller ``vec_id``. A query doesn't find rows with its own id. Scores
    must fit 64 bits. Either table may be empty; then so is the result.

    Vectors are dealt into shards and queries into blocks of bounded size. Every task answers one
    block from one shard, and the shards' best rows are merged.
    """
    shards, blocks = (max(1, math.ceil(t.count() / size)) for t, size in ((vectors, SHARD), (queries, BLOCK)))

    queries = queries.select(F.col("vec_id").alias("query_id"), F.col("terms").alias("wanted"))

    def dealt(table: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64(table.columns[0]), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).groupBy("shard", "block"))

    found = dealt(vectors.select("vec_id", "terms"), "shard", shards, "block", blocks).cogroup(dealt(queries, "block", blocks, "shard", shards)).applyInArrow(_search(most), FOUND)
    return best_ranked(found, "query_id", "vec_id", most).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = stored(integer_vectors(read(spark, data_dir, "embeddings")), "vectors")
    return best_matches(vectors, vectors.where("vec_id % 50 = 0"))
