"""URL filter: allow and block rules, and for other URLs two character models.

URLs that the rules decide teach a model of accepted and one of rejected URLs: variable-order Markov
chains over 32 kinds of character, each order smoothed by the next lower. The difference of their
log-likelihoods per character, against a bound calibrated on URLs kept out of the counts, decides.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.texts import as_bytes, map_chunks, read, stored

RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
ORDER = 4  # characters of the longest run counted: 32**4 counters a model, whatever the input

# Letters are 1-26, digits 27, then / . - and all other bytes; 0 stands before the first character.
KINDS = np.full(256, 31, np.int64)
KINDS[97:123] = KINDS[65:91] = np.arange(1, 27)
KINDS[48:58] = 27
KINDS[[47, 46, 45]] = 28, 29, 30


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path; both empty where there is no ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, URL, k), F.lit("")) for k in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def longest_rule(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; a rule holds for its host and all subdomains."""
    name = verdict = F.lit(None).cast("string")
    for decision, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(start)
        name, verdict = F.when(fits, domain + start).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every character its URL and the code of the run of ORDER kinds that ends there."""
    lead = bytes(ORDER - 1)
    data = np.frombuffer(b"".join(lead + t for t in texts) + lead, np.uint8)
    kinds = np.where(data == 0, 0, KINDS[data])
    code = np.zeros(len(data) - ORDER + 1, np.int64)
    for k in range(ORDER):
        code = code * 32 + kinds[k : k + len(code)]
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    return owner, code[np.arange(len(owner)) + owner * (ORDER - 1)]


def _log_likelihood(counts: np.ndarray, smoothing: float = 2.0) -> np.ndarray:
    """Log-probability of the last character of every run, given those before it."""
    levels = [counts.reshape((32,) * ORDER)]
    while levels[-1].ndim > 1:
        levels.append(levels[-1].sum(axis=0))
    chance = np.full(32, 1 / 32)
    for level in reversed(levels):
        chance = (level + smoothing * chance) / (level.sum(axis=-1, keepdims=True) + smoothing)
    return np.log(chance).ravel()


def score_urls(urls: DataFrame) -> DataFrame:
    """Verdict for every URL by the two models, learnt from rows whose ``decided`` is allow or block.

    Takes ``page_id``, ``url`` and ``decided``; returns them with ``score`` and ``guess``. Missing and
    empty URLs score 0. If the rules decide no URL of one kind, nothing can be learnt and all is allowed.
    """
    def count(rows: pa.RecordBatch) -> dict:
        owner, code = _runs(as_bytes(rows["url"]))
        allowed = np.array([x == "allow" for x in rows["decided"].to_pylist()])
        runs, n = np.unique(code * 2 + allowed[owner], return_counts=True)
        return {"run": runs, "n": n}

    held_out = F.crc32(F.coalesce("url", F.lit(""))) % 4 == 0
    known = urls.where(F.col("decided").isNotNull())
    counted = (map_chunks(known.where(~held_out), "url", count, "run long, n long")
               .groupBy("run").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(2 * 32**ORDER)
    counts[counted["run"].to_numpy()] = counted["n"].to_numpy()
    ratio = (_log_likelihood(counts[1::2]) - _log_likelihood(counts[::2])).astype(np.float32)
    shared = urls.sparkSession.sparkContext.broadcast(ratio)

    def scores(rows: pa.RecordBatch) -> dict:
        texts = as_bytes(rows["url"])
        owner, code = _runs(texts)
        total = np.bincount(owner, shared.value[code], len(texts))
        return {"page_id": rows["page_id"], "url": rows["url"], "decided": rows["decided"],
                "score": total / np.maximum([len(t) for t in texts], 1)}

    scored = stored(map_chunks(urls, "url", scores, "page_id long, url string, decided string, score double"), "url-scores")
    tried = (scored.where(held_out & F.col("decided").isNotNull())
             .groupBy(F.round("score", 2).alias("score")).agg(F.sum((F.col("decided") == "allow").cast("long")).alias("allow"),
                                                            F.sum((F.col("decided") == "block").cast("long")).alias("block")))
    marks = tried.orderBy("score").toPandas()
    bound = float("-inf")
    if len(marks) and marks["allow"].sum() and marks["block"].sum():
        right = marks["block"].cumsum() / marks["block"].sum() - marks["allow"].cumsum() / marks["allow"].sum()
        bound = marks["score"][right.idxmax()] + 0.005
    return scored.withColumn("guess", F.when(F.col("score") >= bound, "allow").otherwise("block"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the address of every page."""
    host, path = url_parts(F.col("url"))
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    judged = score_urls(pages.withColumn("decided", longest_rule(host, path, RULES)[1]))
    judged = judged.withColumn("host", host).withColumn("path", path)
    rule, verdict = longest_rule(F.col("host"), F.col("path"), RULES)
    return judged.select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, "guess").alias("verdict"), "score")
