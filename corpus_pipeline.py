"""Prepare a training corpus from raw documents: filter, deduplicate, decontaminate and mix.

Every stage takes the documents that the one before kept and returns the same columns; the last adds
``copies``, how often the mix takes a document. ``doc_id`` is unique.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm import leaks, minhash, mixing, suffixes, toxicity
from innkeep.llm.texts import read, stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    machine = toxicity.train(docs, read(spark, sf_dir, "labels"))
    return _without(docs, toxicity.score(docs, machine).where("predicted = 1"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, minhash.near_duplicates(docs).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return suffixes.without_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return _without(docs, leaks.find_leaks(docs, read(spark, sf_dir, "benchmark")))


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    taken = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    return docs.join(taken, "doc_id").select(*docs.columns, "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of the training corpus, after all stages."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
