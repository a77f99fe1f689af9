"""Repeated passages, found by prefix doubling over sampled text positions.

A position's rank names the string that starts there. Rounds rank longer and longer strings: Spark
sorts pairs of ranks, positions whose string is unique drop out, and the rest go on until 400 bytes
are compared.

Ranking every byte would shuffle many times the corpus, so positions stand for runs of windows. The
anchor of a 400-byte window is its 100-byte string of least hash: equal windows have equal anchors,
wherever they stand, and neighbouring windows share one. A run of windows is ranked by the pair of
its core, the string that all its windows hold, and its surroundings, the string they cover. Runs
with a unique core drop out, runs with repeated surroundings are settled, and the rest, at the edges
of matches, are cut into shorter runs with longer cores, down to single windows.

Positions are bytes, or words where passages are to be found whatever white space stands between.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.texts import as_bytes, map_chunks, mix, powers, read, span_codes, split_words, stored
from innkeep.session import fresh_dir

RAW_CODES = mix(np.arange(5001, 5257, dtype=np.uint64))
PLACE = np.uint64((1 << 24) - 1)
PASSAGE = 51  # words of a passage that is worth removing


def _sequence(texts: list[bytes], words: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Running hash over all texts' bytes or words, and where each text begins and how many it has."""
    if words:
        found = split_words(texts)
        symbols, begin = found.codes, found.first[:-1]
        sizes = np.diff(found.first)
    else:
        symbols = RAW_CODES[np.frombuffer(b"".join(texts), np.uint8)]
        sizes = np.array([len(t) for t in texts], np.int64)
        begin = np.cumsum(sizes) - sizes
    prefix = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * powers(len(symbols))[0], out=prefix[1:])
    return prefix, begin, sizes


def _ranks(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix(span_codes(prefix, start, end) + (end - start).astype(np.uint64))


def _anchors(prefix: np.ndarray, length: int, first: int) -> np.ndarray:
    """For every window of ``length`` bytes the start of its least string of ``first`` bytes."""
    place = np.arange(len(prefix) - first)
    least = (_ranks(prefix, place, place + first) & ~PLACE) | (place.astype(np.uint64) & PLACE)
    reach, width = length - first + 1, 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if reach > width:
        least = np.minimum(least[: width - reach], least[reach - width :])
    place = place[: len(least)]
    return place + ((least & PLACE).astype(np.int64) - place) % (1 << 24)


RUNS = "doc_id long, low long, high long, place long, copies long, core long, around long"


def _runs(ids, prefix, low, high, place, copies, core, around_end, begin) -> dict:
    """Columns of RUNS; places in ``prefix`` become places in the document that starts at ``begin``."""
    return {"doc_id": ids, "low": low - begin, "high": high - begin, "place": place - begin, "copies": copies,
            "core": _ranks(prefix, *core).view(np.int64), "around": _ranks(prefix, low, around_end).view(np.int64)}


def _anchored_runs(docs: DataFrame, length: int, first: int, words: bool) -> DataFrame:
    """Runs of windows with one anchor: ``low`` to ``high`` are their starts, ``place`` is the anchor."""
    def runs(rows: pa.RecordBatch) -> dict:
        ids = rows["doc_id"].to_numpy()
        prefix, begin, sizes = _sequence(as_bytes(rows["text"]), words)
        if len(prefix) <= length:
            return {name.split()[0]: [] for name in RUNS.split(", ")}
        anchor = _anchors(prefix, length, first)
        whole = np.flatnonzero(sizes >= length)
        edge = np.zeros(len(anchor) + 1, bool)
        edge[0] = True
        edge[1:-1] = anchor[1:] != anchor[:-1]
        edge[begin[whole]] = edge[begin[whole] + sizes[whole] - length + 1] = True
        low = np.flatnonzero(edge[:-1])
        high = np.append(low[1:], len(anchor)) - 1
        owner = np.searchsorted(begin, low, "right") - 1
        inside = low + length <= begin[owner] + sizes[owner]
        low, high, owner = low[inside], high[inside], owner[inside]
        place = anchor[low]
        return _runs(ids[owner], prefix, low, high, place, np.ones_like(low), (place, place + first), high + length, begin[owner])

    return map_chunks(docs, "text", runs, RUNS)


def _shorter_runs(docs: DataFrame, length: int, width: int, words: bool) -> DataFrame:
    """Cut each document's ``runs`` into at most ``width`` windows, counted from the anchor."""
    def cut(rows: pa.RecordBatch) -> dict:
        parts = []
        for doc_id, text, runs in zip(rows["doc_id"].to_pylist(), as_bytes(rows["text"]), rows["runs"]):
            prefix = _sequence([text], words)[0]
            low, high, place, copies = (runs.values.field(k).to_numpy() for k in ("low", "high", "place", "copies"))
            nearest = (place - high) // width
            number = (place - low) // width - nearest + 1
            run = np.repeat(np.arange(len(low)), number)
            step = np.arange(len(run)) - np.repeat(np.cumsum(number) - number, number)
            last = place[run] - (nearest[run] + step) * width
            start = last - width + 1
            high = np.minimum(last, high[run])
            parts.append(_runs(np.full(len(run), doc_id), prefix, np.maximum(start, low[run]), high, place[run],
                               copies[run], (last, start + length), high + length, 0))
        return {k: np.concatenate([p[k] for p in parts]) for k in parts[0]}

    return map_chunks(docs, "text", cut, RUNS)


def _rank(runs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """One round: the runs that are repeated throughout, and one of each kind still open.

    Counts are stored before they are joined, so that Spark can split the rows of a widespread core.
    """
    runs = stored(runs, "runs", folder)
    again = stored(runs.groupBy("core").agg(F.sum("copies").alias("n")).where("n > 1").select("core"), "repeated", folder)
    alive = stored(runs.join(again, "core", "left_semi"), "alive", folder)
    kinds = stored(alive.groupBy("core", "around").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("doc_id", "low", "high", "place")).alias("at")), "kinds", folder)
    settled = (alive.where("copies = 1").join(kinds.where("copies > 1"), ["core", "around"], "left_semi")
               .select("doc_id", "low", "high"))
    mixed = stored(kinds.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core"), "mixed", folder)
    return settled, kinds.join(mixed, "core", "left_semi").select("at.*", "copies")


def repeated_starts(docs: DataFrame, length: int = 400, words: bool = False) -> DataFrame:
    """Where strings of ``length`` bytes, or so many ``words``, begin that also begin elsewhere, in any document.

    Takes ``doc_id`` and ``text``; returns ``doc_id`` and ``starts``, an array of ``low``, ``high``:
    each start from low to high is repeated. Documents without repeats have no row. Intermediate
    tables are gone at the end.
    """
    texts = docs.select("doc_id", "text")
    work = fresh_dir(docs.sparkSession, "repeats")
    found, still_open = _rank(_anchored_runs(texts, length, max(length // 4, 1), words), f"{work}/anchored")
    for width in (max(length // 25, 2), 1):
        by_document = still_open.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high", "place", "copies")).alias("runs"))
        folder = f"{work}/by-{width}"
        edges = stored(texts.join(by_document, "doc_id"), "edges", folder)
        texts = edges.select("doc_id", "text")
        settled, still_open = _rank(_shorter_runs(edges, length, width, words), folder)
        found = found.union(settled)
    starts = stored(found.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high")).alias("starts")), "starts")
    docs.sparkSession.range(0).write.mode("overwrite").parquet(work)  # an empty table replaces all of them
    return starts


def _covered(starts: pa.ListScalar, size: int, length: int) -> np.ndarray:
    """Which of a text's ``size`` bytes or words lie in a repeated string."""
    change = np.zeros(size + 1, np.int64)
    if starts.is_valid:
        np.add.at(change, starts.values.field("low").to_numpy(), 1)
        np.add.at(change, starts.values.field("high").to_numpy() + length, -1)
    return np.cumsum(change[:-1]) > 0


def _edges(covered: np.ndarray) -> np.ndarray:
    """Start and end of every covered run."""
    return np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0)).reshape(-1, 2)


def _cut(text: bytes, edges: list[list[int]]) -> bytes:
    """The text without these runs of bytes."""
    kept = [0, *(at for edge in edges for at in edge), len(text)]
    return b"".join(text[start:end] for start, end in zip(kept[::2], kept[1::2]))


def measure_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """What removing every byte covered by a string of ``length`` bytes that also starts elsewhere leaves.

    Takes ``doc_id`` and ``text``. Returns per document ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed) and ``kept_sha256`` of the remaining bytes. Matches may overlap and may lie in one
    document, never across two. A missing text is empty; an empty table gives an empty result.
    """
    def measure(rows: pa.RecordBatch) -> dict:
        texts = as_bytes(rows["text"])
        edges = [_edges(_covered(s, len(t), length)).tolist() for t, s in zip(texts, rows["starts"])]
        kept = [_cut(t, e) for t, e in zip(texts, edges)]
        return {"doc_id": rows["doc_id"], "n_bytes": [len(t) for t in texts], "n_removed": [len(t) - len(k) for t, k in zip(texts, kept)],
                "n_spans": [len(e) for e in edges], "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept]}

    docs = docs.select("doc_id", "text")
    return map_chunks(docs.join(repeated_starts(docs, length), "doc_id", "left"), "text", measure,
                      "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_words(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """``doc_id`` and ``n_repeated_words``: words in runs of ``length`` that also start elsewhere.

    Only documents that have such runs are returned. White space and the case of A-Z don't count.
    """
    def count(rows: pa.RecordBatch) -> dict:
        ends = [int(s.values.field("high").to_numpy().max()) + length for s in rows["starts"]]
        return {"doc_id": rows["doc_id"], "n_repeated_words": [int(_covered(s, end, length).sum()) for s, end in zip(rows["starts"], ends)]}

    starts = repeated_starts(docs, length, words=True).withColumn("text", F.lit(""))
    return map_chunks(starts, "text", count, "doc_id long, n_repeated_words long")


def without_repeats(docs: DataFrame, length: int = PASSAGE) -> DataFrame:
    """The same table without the runs of ``length`` words that also start elsewhere, in any document.

    White space and the case of A-Z don't count. Other columns stay as they are. Documents of which no
    word is left are dropped; those that had none before, or have no text, stay.
    """
    starts = repeated_starts(docs, length, words=True).withColumnRenamed("starts", "repeated starts")
    columns = docs.columns

    def cut(rows: pa.RecordBatch) -> dict:
        texts, left = rows["text"].to_pylist(), []
        for k, (text, starts) in enumerate(zip(texts, rows["repeated starts"])):
            if starts.is_valid:
                data = text.encode()
                words = split_words([data])
                runs = _edges(_covered(starts, len(words.codes), length))
                texts[k] = _cut(data, np.stack([words.start[runs[:, 0]], words.end[runs[:, 1] - 1]], axis=1).tolist()).decode()
                left.append(bool(texts[k].strip()))
            else:
                left.append(True)
        return {c: (pa.array(texts, pa.string()) if c == "text" else rows[c]).filter(pa.array(left, pa.bool_())) for c in columns}

    return map_chunks(docs.join(starts, "doc_id", "left"), "text", cut, docs.schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated strings of 400 bytes leaves of each document.

    Passages of 51 words are often shorter than that and stay; ``n_repeated_words`` tells how many of
    a document's words lie in passages of that length that also occur elsewhere.
    """
    docs = read(spark, data_dir, "documents")
    words = repeated_words(docs)
    return measure_repeats(docs).join(words, "doc_id", "left").fillna(0, ["n_repeated_words"])
