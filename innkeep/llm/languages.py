"""Language of web pages from several kinds of evidence, joined by Bayes' rule.

The text's likelihood comes from runs of three bytes, counted in documents of known language. The
language that the markup declares, the address's suffix, and the host add to it: how each goes with a
language is counted over all pages, and a host with few pages leans on its domain, a domain on all.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.texts import as_bytes, chunks, map_chunks, mix, read, stored
from innkeep.llm.urls import url_parts

GRAM_BITS = 16
TRUST = 0.1  # weight of one run of three bytes; neighbours overlap and repeat each other
LEAN = 5.0  # pages that a host's or domain's prior counts for
MARKUP = re.compile(rb"<!--.*?-->|<(script|style)\b.*?</\1[^>]*>|<[^>]*>", re.S | re.I)
DECLARED = r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})\b"


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every run of three bytes, white space and case evened out."""
    texts = [b" " + b" ".join(t.lower().split()) + b" " for t in texts]
    data = np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64)
    runs = data[:-2] << np.uint64(16) | data[1:-1] << np.uint64(8) | data[2:]
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[:-2]
    return owner, (mix(runs + np.uint64(1)) >> np.uint64(64 - GRAM_BITS)).astype(np.int64)


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in ``lang``, and the log-probability of every bucket in each."""
    def run(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows in chunks(batch, "text"):
                owner, gram = _grams(as_bytes(rows["text"]))
                names, number = np.unique(np.array(rows["lang"].to_pylist(), dtype=str), return_inverse=True)
                both = np.bincount(number[owner] << GRAM_BITS | gram, minlength=len(names) << GRAM_BITS).reshape(len(names), -1)
                for name, row in zip(names.tolist(), both):
                    counts[name] = counts.get(name, 0) + row
        for name, row in counts.items():
            seen = np.flatnonzero(row)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(seen), "gram": seen, "n": row[seen]})

    counted = (docs.where("lang is not null and text is not null").select("lang", "text")
               .mapInArrow(run, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(counted["lang"].unique())
    table = np.ones((len(names), 1 << GRAM_BITS))
    table[np.searchsorted(names, counted["lang"]) if names else [], counted["gram"].astype(int)] += counted["n"]
    return names, np.log(table / table.sum(axis=1, keepdims=True))


def _number(values: list[Column]) -> Column:
    """Place of the largest value, from 1; the first of equal ones."""
    return F.array_position(F.array(*values), F.greatest(*values)).cast("int")


def identify(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Language of every page and its probability.

    ``pages`` has ``page_id``, ``url`` and ``html``; ``docs`` has ``text`` and ``lang``. Pages without
    text go by their other evidence. If no document has a language, the result is null.
    """
    names, table = learn_languages(docs)
    if not names:
        return pages.select("page_id", F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    shared = pages.sparkSession.sparkContext.broadcast(table)
    many = range(len(names))

    def likelihoods(rows: pa.RecordBatch) -> dict:
        owner, gram = _grams([MARKUP.sub(b" ", t) for t in as_bytes(rows["html"])])
        each = np.stack([np.bincount(owner, row[gram], rows.num_rows) for row in shared.value], axis=1) * TRUST
        return {**{c: rows[c] for c in ("page_id", "host", "declared")}, "text": list(each)}

    host = url_parts(F.col("url"))[0]
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), DECLARED, 1))
    read_pages = map_chunks(pages.select("page_id", "html", host.alias("host"), declared.alias("declared")), "html", likelihoods,
                            "page_id long, host string, declared string, text array<double>")
    read_pages = read_pages.withColumn("guess", _number([F.col("text")[k] for k in many]))
    read_pages = stored(read_pages.withColumn("domain", F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0))
                        .withColumn("suffix", F.regexp_extract("host", r"[^.]*$", 0)), "likelihoods")

    def counts(key: str, *above: str) -> DataFrame:
        columns = [F.sum((F.col("guess") == k + 1).cast("double")).alias(f"{key}_{k}") for k in many]
        return read_pages.groupBy(key, *above).agg(*columns)

    total = counts("suffix").agg(*(F.sum(f"suffix_{k}").alias(f"all_{k}") for k in many)).first()
    overall = [(total[k] or 0) + 1 for k in many]
    joined = read_pages
    for key in ("host", "domain", "suffix", "declared"):
        joined = joined.join(counts(key), key)

    def prior(key: str, k: int, above: Column) -> Column:
        return (F.col(f"{key}_{k}") + LEAN * above) / (sum(F.col(f"{key}_{j}") for j in many) + LEAN)

    scores = []
    for k in many:
        share = F.lit(overall[k] / sum(overall))
        by_host = prior("host", k, prior("domain", k, share))
        going_with = [(F.col(f"{key}_{k}") + 1) / (overall[k] + len(names)) for key in ("suffix", "declared")]
        scores.append(F.col("text")[k] + F.log(by_host) + sum(F.log(g) for g in going_with))
    best = F.greatest(*scores)
    return joined.select("page_id", F.element_at(F.array(*map(F.lit, names)), _number(scores)).alias("language"),
                         (1 / sum(F.exp(s - best) for s in scores)).alias("probability"), "host", "declared")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page."""
    return identify(read(spark, data_dir, "pages"), read(spark, data_dir, "documents"))
