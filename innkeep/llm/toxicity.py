"""Toxic texts, scored by a factorization machine over hashed terms.

Terms are words and their first four and five letters, hashed into buckets. Besides a weight, each
term has a short vector; the product of two terms' vectors is the weight of their meeting in one
text, so a pair can count although neither term does alone.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.texts import LETTERS, as_bytes, map_chunks, mix, read, span_codes, split_words, stored

BUCKET_BITS = 20
TRAINING_ROWS = 20_000  # labelled texts that a model is fitted on, at most
TERMS = 1024  # terms that tell the labels apart best, of those
SIGNIFICANT = 15  # whose chi-square statistic is above this
PAIR_TERMS = 512  # most frequent terms, which are also judged by their pairs:
PAIR_GAIN = 40  # two that meet must tell more than twice what either does alone, by so much
FACTORS = 4


class Machine(NamedTuple):
    place: np.ndarray  # bucket to term number, -1 for terms left out
    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def _terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every term."""
    words = split_words(texts, LETTERS)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.first))
    codes, owners = [words.codes], [owner]
    for size in (4, 5):
        longer = words.end - words.start > size
        start = words.start[longer]
        codes.append(mix(span_codes(words.prefix, start, start + size) + np.uint64(size)))
        owners.append(owner[longer])
    return np.concatenate(owners), (np.concatenate(codes) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _scores(machine: Machine, row: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
    total = np.full(rows, machine.bias) + np.bincount(row, machine.weights[term], rows)
    for v in machine.vectors.T:
        total += (np.bincount(row, v[term], rows) ** 2 - np.bincount(row, v[term] ** 2, rows)) / 2
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _evidence(held, held_toxic, texts: int, toxic: int):
    """Chi-square statistic of terms, or pairs, that so many texts and toxic texts hold; for columns and arrays."""
    split = held_toxic / toxic - (held - held_toxic) / (texts - toxic)
    share = held / texts
    return toxic * (texts - toxic) / texts * split**2 / (share * (1 - share) + 1 / texts)


def _telling_pairs(labelled: DataFrame, texts: int, toxic: int) -> list[int]:
    """Terms that say little alone but much together with another one."""
    usual = (labelled.select(F.explode("terms").alias("term")).groupBy("term").count()
             .orderBy(F.desc("count"), "term").limit(PAIR_TERMS).select("term").collect())
    usual = np.sort([r.term for r in usual])
    meet = np.zeros((2, len(usual), len(usual)), np.float32)
    rows = labelled.select("label", F.array_intersect("terms", F.lit(usual.tolist())).alias("terms")).toArrow()
    for batch in rows.to_batches(max_chunksize=2000):
        held = np.zeros((batch.num_rows, len(usual)), np.float32)
        sizes = np.diff(batch["terms"].offsets.to_numpy())
        held[np.repeat(np.arange(batch.num_rows), sizes), np.searchsorted(usual, batch["terms"].flatten().to_numpy())] = 1
        toxic_ones = held[batch["label"].to_numpy() == 1]
        meet += held.T @ held, toxic_ones.T @ toxic_ones
    told = _evidence(*meet.astype(float), texts, toxic)
    alone = np.diag(told)
    first, second = np.nonzero(np.triu(told > 2 * np.maximum(alone, alone[:, None]) + PAIR_GAIN, 1))
    best = np.argsort(-told[first, second], kind="stable")[: TERMS // 4]
    return usual[np.union1d(first[best], second[best])].tolist()


def _fit(place: np.ndarray, row: np.ndarray, term: np.ndarray, labels: np.ndarray, steps: int = 300) -> Machine:
    """Logistic loss with a small penalty on all parameters, by Adam steps over all rows."""
    n, size = len(labels), int(place.max()) + 1
    start = np.random.default_rng(7).normal(0, 0.01, (size, FACTORS))
    prior = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    theta = np.concatenate([[np.log(prior / (1 - prior))], np.zeros(size), start.ravel()])
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        machine = Machine(place, theta[0], theta[1 : size + 1], theta[size + 1 :].reshape(size, FACTORS))
        error = (_scores(machine, row, term, n) - labels) / n
        each = error[row]
        slope = np.bincount(term, each, size)
        pairs = [np.bincount(term, each * np.bincount(row, v[term], n)[row], size) - v * slope for v in machine.vectors.T]
        gradient = np.concatenate([[error.sum()], slope, np.stack(pairs, axis=1).ravel()]) + 1e-5 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta - 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return Machine(place, theta[0], theta[1 : size + 1], theta[size + 1 :].reshape(size, FACTORS))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Machine:
    """Fit a machine on the texts whose ``doc_id`` has a label of 0 or 1.

    At most TRAINING_ROWS labelled texts are used, chosen by a hash of their id. Terms are chosen by what
    they tell alone, or together with another one; the fit itself sees only the chosen terms of those texts.
    Without labels every text scores one half.
    """
    sample = (labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS))

    def terms(rows: pa.RecordBatch) -> dict:
        owner, bucket = _terms(as_bytes(rows["text"]))
        pairs = np.unique(owner << BUCKET_BITS | bucket)
        cuts = np.searchsorted(pairs >> BUCKET_BITS, np.arange(1, rows.num_rows))
        return {"doc_id": rows["doc_id"], "label": rows["label"], "terms": np.split(pairs & ((1 << BUCKET_BITS) - 1), cuts)}

    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    labelled = stored(map_chunks(labelled, "text", terms, "doc_id long, label int, terms array<int>"), "terms")
    texts, toxic = labelled.agg(F.count("*"), F.sum("label")).first()
    place = np.full(1 << BUCKET_BITS, -1, np.int16)
    if not texts or toxic in (0, texts):
        return Machine(place, 0.0 if not texts else (3.0 if toxic else -3.0), np.zeros(1), np.zeros((1, FACTORS)))
    best = (labelled.select("label", F.explode("terms").alias("term")).groupBy("term")
            .agg(_evidence(F.count("*"), F.sum("label"), texts, toxic).alias("evidence")).where(F.col("evidence") > SIGNIFICANT)
            .orderBy(F.desc("evidence"), "term").limit(TERMS).select("term"))
    chosen = np.array(sorted({r.term for r in best.collect()}.union(_telling_pairs(labelled, texts, toxic))), np.int64)
    if not len(chosen):
        return Machine(place, float(np.log(toxic / (texts - toxic))), np.zeros(1), np.zeros((1, FACTORS)))
    place[chosen] = np.arange(len(chosen))
    rows = (labelled.select("label", F.array_intersect("terms", F.lit(chosen.tolist())).alias("terms"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").toArrow())
    held = rows["terms"].combine_chunks()
    row = np.repeat(np.arange(len(rows)), np.diff(held.offsets.to_numpy()))
    return _fit(place, row, place[held.values.to_numpy()].astype(np.int64), rows["label"].to_numpy().astype(float))


def score(docs: DataFrame, machine: Machine, cut: float = 0.7) -> DataFrame:
    """Probability that each text is toxic, and ``predicted``: 1 from ``cut`` on.

    Returns ``doc_id``, ``score`` and ``predicted``. Missing and empty texts have no terms and get the
    machine's bias.
    """
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def scores(rows: pa.RecordBatch) -> dict:
        machine = shared.value
        owner, bucket = _terms(as_bytes(rows["text"]))
        term = machine.place[bucket].astype(np.int64)
        size = len(machine.weights)
        pairs = np.unique((owner * size + term)[term >= 0])
        found = _scores(machine, pairs // size, pairs % size, rows.num_rows)
        return {"doc_id": rows["doc_id"], "score": found, "predicted": (found >= cut).astype(np.int32)}

    return map_chunks(docs.select("doc_id", "text"), "text", scores, "doc_id long, score double, predicted int")


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to measure the model."""
    docs, labels = read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    machine = train(docs, labels.where(~_held_out()))
    return score(docs, machine).select("doc_id", _held_out().alias("held_out"), "score", "predicted")
