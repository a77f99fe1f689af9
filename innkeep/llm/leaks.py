"""Benchmark items inside training documents, also reworded, by latent semantic retrieval.

Documents are cut into passages, weighted by TF-IDF over the benchmark's own words. A randomised
singular value decomposition of all passages, summed up in Spark, gives a small space in which
passages of documents and items are compared by cosine. Candidates are then read word by word: the
longest common subsequence with the whole item decides, and for a reworded item its most telling words
must be there too.
"""

from __future__ import annotations

import re
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.texts import LETTERS, Words, as_bytes, chunks, map_chunks, read, split_words

STEP = 16  # words between passage starts; a passage has two steps
BUCKET_BITS = 22
DIMENSIONS = 48
PIECES_AT_ONCE = 500  # passages of benchmark items compared in one pass over the documents
TELLING = 5  # rarest words of an item
EVERYDAY = 1e-4  # share of all words from which a word says nothing about its passage,
LEAST_SHARED = 0.25  # of an item passage's weight that a candidate passage has word for word
LEAST_TERMS = 8  # unless it is among so many rarest words of an item's passage
FOUND = "doc_id long, item_id long, overlap double"


# UTF-8 of characters beyond ASCII that split words: marks, and in the group scripts that don't put spaces between words.
SPLITTING = re.compile(rb"\xC2[\xA0-\xBF]|\xE2[\x80-\xAF][\x80-\xBF]|\xE3\x80[\x80-\xBF]"
                       rb"|((?:\xE0[\xB8-\xBB]|\xE3[\x81-\xBF]|[\xE4-\xE9][\x80-\xBF]|\xEF[\xBC\xBD])[\x80-\xBF])")


def _words(texts: pa.Array) -> Words:
    """Words of lower-case texts; a character of an unspaced script is a word of its own."""
    return split_words([t if t.isascii() else SPLITTING.sub(rb" \1 ", t) for t in as_bytes(texts)], LETTERS)


class Space(NamedTuple):
    place: np.ndarray  # word bucket to term number, -1 for words left out
    vectors: np.ndarray  # weighted terms in the latent space


def _buckets(codes: np.ndarray) -> np.ndarray:
    return codes >> np.uint64(64 - BUCKET_BITS)


def _numbered(buckets: np.ndarray) -> np.ndarray:
    place = np.full(1 << BUCKET_BITS, -1, np.int32)
    place[buckets] = np.arange(len(buckets))
    return place


def _steps(words: Words, place: np.ndarray) -> tuple[np.ndarray, ...]:
    """Terms among the words, where each step with terms begins in them, its first word and its text."""
    term = place[_buckets(words.codes)]
    at = np.flatnonzero(term >= 0)
    owner = np.searchsorted(words.first, at, "right") - 1
    first = at - (at - words.first[owner]) % STEP
    start = np.flatnonzero(np.diff(first, prepend=-1))
    return term[at], start, first[start], owner[start]


def _summed(docs: DataFrame, place: np.ndarray, width: int, add) -> np.ndarray:
    """Sum of ``add(words, place)`` over all documents: one row per term.

    Each task adds up its own documents; Spark adds the tasks' rows by term.
    """
    size = int(place.max()) + 1
    shared = docs.sparkSession.sparkContext.broadcast(place)
    names = [f"v{k}" for k in range(width)]

    def run(batches):
        total = np.zeros((size, width))
        for batch in batches:
            for rows in chunks(batch, "text"):
                total += add(_words(rows["text"]), shared.value)
        yield pa.RecordBatch.from_pydict({"term": np.arange(size), **dict(zip(names, total.T))})

    parts = docs.select("text").mapInArrow(run, "term long, " + ", ".join(f"{n} double" for n in names))
    table = parts.groupBy("term").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    out = np.zeros((size, width))
    out[table["term"].to_numpy()] = np.stack([table[n].to_numpy() for n in names], axis=1)
    return out


def _count(words: Words, place: np.ndarray) -> np.ndarray:
    """Occurrences of every term, and all words in a second column of the first row."""
    term = place[_buckets(words.codes)]
    size = int(place.max()) + 1
    counts = np.zeros((size, 2))
    counts[:, 0] = np.bincount(term[term >= 0], minlength=size)
    counts[0, 1] = len(term)
    return counts


def piece_starts(size: int) -> list[int]:
    """Where an item of ``size`` words is cut into passages as long as those of documents; the last ends with it."""
    return [*range(0, size - 2 * STEP, STEP), max(size - 2 * STEP, 0)]


def latent_space(docs: DataFrame, items: list[np.ndarray], pieces: list[np.ndarray]) -> tuple[Space, dict[int, float]]:
    """Latent space of all passages over the telling words of the items' pieces, and the weight of every item word.

    ``items`` and ``pieces`` are word hashes. The decomposition takes one pass: the passages' product with its own
    transpose, times random vectors, holds both the main directions and their strength.
    """
    buckets = np.unique(_buckets(np.concatenate(items))).astype(np.int64)
    counts = _summed(docs, _numbered(buckets), 2, _count)
    weights = np.log((counts[0, 1] + 1) / (counts[:, 0] + 1))
    weight_of = dict(zip(buckets.tolist(), weights.tolist()))
    rare = set(buckets[counts[:, 0] < EVERYDAY * counts[0, 1]].tolist())
    chosen = set()
    for piece in pieces:
        own = set(_buckets(piece).tolist())
        chosen.update(own & rare, sorted(own, key=lambda b: (-weight_of[b], b))[:LEAST_TERMS])
    buckets = np.array(sorted(chosen), np.int64)
    place, size = _numbered(buckets), len(buckets)
    weight = np.array([weight_of[b] for b in buckets.tolist()])
    width = min(DIMENSIONS, size)
    probe = np.random.default_rng(3).normal(size=(size, width))
    weighted = probe * weight[:, None]

    def gram(words: Words, place: np.ndarray) -> np.ndarray:
        term, start, _, _ = _steps(words, place)
        if not len(term):
            return np.zeros((size, width))
        rows = np.add.reduceat(weighted[term], start, axis=0) / np.add.reduceat(weight[term] ** 2, start)[:, None]
        step = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(term))))
        return np.stack([np.bincount(term, column[step], size) for column in rows.T], axis=1)

    image = _summed(docs, place, width, gram) * weight[:, None]
    core = probe.T @ image
    values, basis = np.linalg.eigh((core + core.T) / 2)
    good = values > values.max(initial=0) * 1e-9
    if not good.any():  # no document has any of the words
        return Space(place, np.zeros((size, 1), np.float32)), weight_of
    left, scale, _ = np.linalg.svd(image @ (basis[:, good] / np.sqrt(values[good])), full_matrices=False)
    # Dividing by the singular value keeps the few strongest directions from drowning the rest.
    return Space(place, (left / np.maximum(scale, 1e-9) * weight[:, None]).astype(np.float32)), weight_of


def common_words(a: list[int], b: list[int]) -> int:
    """Length of the longest common subsequence, one bit for each word of ``a``."""
    where: dict[int, int] = {}
    for k, word in enumerate(a):
        where[word] = where.get(word, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        if hit := row & where.get(word, 0):
            row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / (np.linalg.norm(rows, axis=1, keepdims=True) + 1e-9)


def find_leaks(docs: DataFrame, benchmark: DataFrame, cosine: float = 0.45, copied: float = 0.75, reworded: float = 0.5) -> DataFrame:
    """Benchmark items found in documents: ``doc_id``, ``item_id``, ``overlap``.

    ``overlap`` is the share of the item's words that the document has in the same order, close
    together. From ``copied`` on it is a leak; from ``reworded`` on only with four fifths of the
    item's telling words (of its ``answer``, if the benchmark has that column and it isn't empty).
    Case and punctuation don't count. Items without words, and missing texts, match nothing. The
    benchmark is the query set: it is read whole, cut into passages as long as those of the documents, and
    compared in blocks, each a pass over all documents.
    """
    docs = docs.select("doc_id", F.lower("text").alias("text"))
    items = benchmark.select("item_id", F.lower("text").alias("text"), *([F.lower("answer").alias("answer")] if "answer" in benchmark.columns else [])).orderBy("item_id").toArrow()
    words = _words(items["text"].combine_chunks())
    sizes = np.diff(words.first).tolist()
    pieces = [(k, start) for k, size in enumerate(sizes) if size for start in piece_starts(size)]
    blocks = [_find_block(docs, items, words, pieces[first : first + PIECES_AT_ONCE], cosine, copied, reworded)
              for first in range(0, len(pieces), PIECES_AT_ONCE)]
    found = reduce(DataFrame.union, blocks) if blocks else docs.sparkSession.createDataFrame([], FOUND)
    return found.groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))


def _find_block(docs: DataFrame, items: pa.Table, words: Words, pieces: list[tuple[int, int]], cosine: float, copied: float, reworded: float) -> DataFrame:
    """Items of which a document has one of ``pieces``, given by item number and first word."""
    keep = sorted({k for k, _ in pieces})
    ids = items["item_id"].to_numpy()[keep]
    texts = [words.codes[words.first[k] : words.first[k + 1]] for k in keep]
    whole = np.searchsorted(keep, [k for k, _ in pieces])
    parts = [texts[n][start : start + 2 * STEP] for n, (_, start) in zip(whole.tolist(), pieces)]
    space, weight_of = latent_space(docs, texts, parts)
    latent = _unit(np.stack([space.vectors[(p := space.place[_buckets(t)])[p >= 0]].sum(axis=0) for t in parts]))
    share = np.zeros((len(space.vectors), len(parts)), np.float32)  # of a piece's weight that each term has
    for k, part in enumerate(parts):
        own = np.unique(_buckets(part)).astype(np.int64)
        own = own[space.place[own] >= 0]
        weights = np.array([weight_of[b] for b in own.tolist()])
        share[space.place[own], k] = weights / max(weights.sum(), 1e-9)
    telling = [set(sorted(set(t.tolist()), key=lambda w: (-weight_of[w >> 64 - BUCKET_BITS], w))[:TELLING]) for t in texts]
    if "answer" in items.column_names:
        answers = _words(items["answer"].combine_chunks())
        for n, k in enumerate(keep):
            telling[n] = set(answers.codes[answers.first[k] : answers.first[k + 1]].tolist()) or telling[n]
    shared = docs.sparkSession.sparkContext.broadcast((space, ids, [t.tolist() for t in texts], whole, latent, share, telling))

    def search(rows: pa.RecordBatch) -> dict:
        space, ids, texts, whole, latent, share, telling = shared.value
        words = _words(rows["text"])
        term, start, first, owner = _steps(words, space.place)
        if not len(term):
            return {"doc_id": [], "item_id": [], "overlap": []}
        vectors = np.add.reduceat(space.vectors[term], start, axis=0)
        follows = np.flatnonzero((owner[1:] == owner[:-1]) & (first[1:] == first[:-1] + STEP))
        passages = vectors.copy()
        passages[follows] += vectors[follows + 1]
        step, piece = np.nonzero(_unit(passages) @ latent.T >= cosine)
        end = np.append(start[1:], len(term))
        end[follows] = end[follows + 1]
        size = (end - start)[step]
        pair = np.repeat(np.arange(len(step)), size)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(size) - size - start[step], size)
        likely = np.bincount(pair, share[term[at], piece[pair]], len(step)) >= LEAST_SHARED
        step, item = np.unique([step[likely], whole[piece[likely]]], axis=1)
        best: dict[tuple[int, int], float] = {}
        for s, k in zip(step.tolist(), item.tolist()):
            text, size, pair = texts[k], len(texts[k]), (int(owner[s]), k)
            if best.get(pair, 0) == 1:
                continue
            low = max(first[s] - size, words.first[owner[s]])
            near = words.codes[low : min(first[s] + 2 * STEP + size, words.first[owner[s] + 1])].tolist()
            overlap = common_words(text, near) / size
            if overlap >= copied or overlap >= reworded and len(telling[k].intersection(near)) >= 0.8 * len(telling[k]):
                best[pair] = max(best.get(pair, 0), overlap)
        doc_ids = rows["doc_id"].to_pylist()
        return {"doc_id": [doc_ids[row] for row, _ in best], "item_id": [ids[k] for _, k in best], "overlap": list(best.values())}

    return map_chunks(docs, "text", search, FOUND)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
