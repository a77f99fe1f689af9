"""Ranked search for texts by shared words, with hashed sketches of maxima.

How much a word counts in a document is known once documents and words are counted. Each document
folds these impacts into a short row: a word's hash gives its place, and each place keeps the
greatest. A query adds up its words' places, which bounds its score from above, for many documents and
queries in one matrix product. Documents are then scored exactly, from the highest bound down, until
no bound reaches the scores already found.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.texts import LETTERS, as_bytes, map_chunks, read, split_words, stored
from innkeep.llm.vectors import best_ranked

PLACES = 1024  # of a sketch
ROWS = 2048  # documents whose bounds are computed at once,
QUERIES = 2048  # for so many queries
AT_ONCE = 32  # documents scored between two looks at the threshold
FOUND = "query int, doc_id long, score long"


class Query(NamedTuple):
    terms: np.ndarray
    weights: np.ndarray  # summed over a term's repeats


def _held_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Words of every text: their number, and which terms of the vocabulary occur how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(rows: pa.RecordBatch) -> dict:
        vocabulary = shared.value
        words = split_words(as_bytes(rows["text"]), LETTERS)
        place = np.searchsorted(vocabulary, words.codes)
        known = np.flatnonzero(vocabulary[np.minimum(place, len(vocabulary) - 1)] == words.codes) if len(vocabulary) else np.zeros(0, int)
        owner = np.repeat(np.arange(rows.num_rows), np.diff(words.first))
        pairs, times = np.unique(owner[known] * len(vocabulary) + place[known], return_counts=True)
        bounds = pa.array(np.searchsorted(pairs, np.arange(rows.num_rows + 1) * len(vocabulary)).astype(np.int32))
        terms, times = (pa.ListArray.from_arrays(bounds, pa.array(x.astype(np.int32))) for x in (pairs % max(len(vocabulary), 1), times))
        return {"doc_id": rows["doc_id"], "size": np.diff(words.first), "terms": terms, "times": times}

    return map_chunks(docs.select("doc_id", "text"), "text", count, "doc_id long, size long, terms array<int>, times array<int>")


def _holders(held: DataFrame, terms: int) -> np.ndarray:
    """Number of documents that hold each term."""
    def count(batches):
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=terms)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": seen, "n": total[seen]})

    found = held.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(terms, np.int64)
    out[found["term"].to_numpy()] = found["n"].to_numpy()
    return out


class Best:
    """The best documents found so far for one query."""

    def __init__(self, most: int):
        self.most, self.least = most, 1
        self.ids = self.scores = np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids[scores > 0]), np.append(self.scores, scores[scores > 0])
        order = np.lexsort((ids, -scores))[: self.most]
        self.ids, self.scores = ids[order], scores[order]
        if len(order) == self.most:
            self.least = int(self.scores[-1])


def _rank_rows(best: list[Best], queries: list[Query], folded: list[np.ndarray], ids: np.ndarray, row: np.ndarray, term: np.ndarray, impact: np.ndarray, terms: int) -> None:
    """Take up to ROWS documents into ``best``; ``row``, ``term`` and ``impact`` list the terms they hold, in order."""
    sketch = np.zeros((len(ids), PLACES))
    np.maximum.at(sketch, (row, term % PLACES), impact)
    key = row * terms + term
    for start, weights in zip(range(0, len(queries), QUERIES), folded):
        bounds = sketch @ weights
        top = bounds.max(axis=0, initial=0)
        for k in np.flatnonzero(top):
            query, found, bound = queries[start + k], best[start + k], bounds[:, k]
            if top[k] < found.least:
                continue
            order = np.flatnonzero(bound >= found.least)
            order = order[np.argsort(-bound[order], kind="stable")]
            for at in range(0, len(order), AT_ONCE):
                some = order[at : at + AT_ONCE]
                if bound[some[0]] < found.least:
                    break
                wanted = some[:, None] * terms + query.terms
                place = np.minimum(np.searchsorted(key, wanted), len(key) - 1)
                found.add(ids[some], np.where(key[place] == wanted, impact[place], 0) @ query.weights)


def search_texts(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents for each query: ``item_id``, ``rank``, ``doc_id`` and ``score`` (above 0).

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``; other columns are ignored.
    Words are runs of ASCII letters and digits and all other characters beyond ASCII, without regard to the
    case of A-Z. Rare words weigh more, repeats in a document add less and less, and long documents need
    more of them. Equal scores rank by ``doc_id``. Missing and empty texts find nothing and aren't found.
    Rows that share an id are ranked as separate ones.

    The queries are read whole by Spark's driver and sent to every task; all documents are searched.
    """
    asked = queries.select("item_id", "text").orderBy("item_id", "text").toArrow()
    words = split_words(as_bytes(asked["text"].combine_chunks()), LETTERS)
    vocabulary = np.unique(words.codes)
    held = stored(_held_terms(docs, vocabulary), "terms")
    many, length = (int(x or 0) for x in held.where("size > 0").agg(F.count("*"), F.sum("size")).first())
    weight = np.array([math.floor(1000 * math.log((2 * many + 2) / (2 * n + 1))) for n in _holders(held, len(vocabulary)).tolist()], np.int64)
    asking = []
    for first, last in zip(words.first, words.first[1:]):
        terms, times = np.unique(np.searchsorted(vocabulary, words.codes[first:last]), return_counts=True)
        asking.append(Query(terms, weight[terms] * times))
    shared = docs.sparkSession.sparkContext.broadcast(asking)

    def rank(batches):
        queries, terms = shared.value, len(vocabulary)
        best = [Best(most) for _ in queries]
        folded = []
        for start in range(0, len(queries), QUERIES):
            some = queries[start : start + QUERIES]
            folded.append(np.zeros((PLACES, len(some))))
            for k, query in enumerate(some):
                np.add.at(folded[-1][:, k], query.terms % PLACES, query.weights)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                row = np.repeat(np.arange(rows.num_rows), np.diff(rows["terms"].offsets.to_numpy()))
                if len(row):
                    short = np.array([12 * (75 + 25 * n * many // length) for n in rows["size"].to_pylist()])  # grows with the text's length
                    times = rows["times"].flatten().to_numpy().astype(np.int64)
                    impact = 1_000_000_000 * times // (1000 * times + short[row])
                    _rank_rows(best, queries, folded, rows["doc_id"].to_numpy(), row, rows["terms"].flatten().to_numpy().astype(np.int64), impact, terms)
        yield pa.RecordBatch.from_pydict({"query": np.repeat(np.arange(len(best), dtype=np.int32), [len(b.ids) for b in best]),
                                          "doc_id": np.concatenate([np.zeros(0, np.int64), *(b.ids for b in best)]),
                                          "score": np.concatenate([np.zeros(0, np.int64), *(b.scores for b in best)])})

    ranked = best_ranked(held.mapInArrow(rank, FOUND), "query", "doc_id", most)
    numbers = docs.sparkSession.createDataFrame(list(enumerate(asked["item_id"].to_pylist())), "query int, item_id long")
    return ranked.join(F.broadcast(numbers), "query").select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty documents that share most with each benchmark item."""
    return search_texts(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
