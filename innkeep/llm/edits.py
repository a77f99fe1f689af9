"""Document fingerprints that stay alike under edits.

A random walk copies a text into a longer one: at each output place a shared random bit, drawn for
the place and the current character, decides whether the walk moves on to the next character. Two
walks that an edit has set apart soon meet again, so similar texts agree in most output places. Now and then
they don't; therefore the walk starts anew after certain groups of characters, the same ones in every
text, and an edit leaves all other pieces as they were. A fingerprint samples 64 output places, named by their piece and
their number in it: each slot takes the place that comes first in a random order.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from innkeep.llm.links import smallest_linked
from innkeep.llm.texts import mix, read, stored

SLOTS = 64
KINDS, PERIOD = 64, 1024  # characters count by kind, random bits repeat after so many places
GROUP = 6  # characters that decide whether a piece ends after them
PIECE = 64  # one group in so many does
LONGEST = 1024  # characters of a piece at most
GROUP_CHARS = 500_000  # texts walked side by side
BANDS = 16
BLOCK = 8_192  # texts of a band that a task compares with as many others
LEAST_ALIKE = 0.2  # share of equal places below which two texts aren't compared

_bits = (mix(np.arange(KINDS * PERIOD, dtype=np.uint64) + np.uint64(77)) & np.uint64(1)).reshape(KINDS, PERIOD)
STAY = np.ones((KINDS, PERIOD), np.int64)  # output places that a character fills when the walk reaches it
for _ in range(40):
    _next = (np.arange(PERIOD) + STAY - 1) % PERIOD
    STAY += np.take_along_axis(_bits, _next, axis=1) == 0
STAY = STAY.ravel()


def _group_codes(codes: np.ndarray) -> np.ndarray:
    """Hash of every character with the five after it."""
    wide = np.zeros(len(codes) + GROUP, np.uint32)
    wide[: len(codes)] = codes
    pairs = wide[:-1] * np.uint32(0x9E3779B1) + wide[1:]
    n = len(codes)
    return (pairs[:n] * np.uint32(0x85EBCA6B) + pairs[2 : n + 2] * np.uint32(0xC2B2AE35) + pairs[4 : n + 4]) * np.uint32(0x27D4EB2F)


def _pieces(codes: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and name of every piece; a text without any group that ends a piece still has one."""
    group = _group_codes(codes)
    start = np.flatnonzero(group < (1 << 32) // PIECE) + GROUP
    name = group[start - GROUP].astype(np.uint64)
    inside = start < len(codes)
    start, name = start[inside], name[inside]
    owner = np.searchsorted(first, start, "right") - 1
    inside = start - GROUP >= first[owner]
    begin = first[size > 0]
    start, name = np.concatenate([begin, start[inside]]), np.concatenate([np.zeros(len(begin), np.uint64), name[inside]])
    order = np.argsort(start, kind="stable")
    start, name = start[order], name[order]
    length = np.diff(np.append(start, len(codes)))
    parts = -(-length // LONGEST)
    step = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.repeat(start, parts) + step * LONGEST, mix(np.repeat(name, parts) + step.astype(np.uint64))


def _walk(kinds: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Output place, within its piece, at which the walk reaches each character; pieces begin at ``start``."""
    places = np.zeros(len(kinds), np.int64)
    size = np.diff(np.append(start, len(kinds)))
    order = np.argsort(-size, kind="stable")
    start, now = start[order], np.zeros(len(start), np.int64)
    walking = np.searchsorted(-size[order], -np.arange(1, size.max(initial=0) + 1), "right")
    for step, n in enumerate(walking.tolist()):
        char, here = start[:n] + step, now[:n]
        places[char] = here
        here += STAY[kinds[char] * PERIOD + here % PERIOD]
    return places


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of SLOTS sampled symbols for each text: a hash of the three characters from the sampled one on.

    A slot for which a short text has no place copies the next one that has. Empty texts have zeros.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    size = np.array([len(t) for t in texts], np.int64)
    out = np.zeros((len(texts), SLOTS), np.uint8)
    if not len(codes):
        return out
    first = np.cumsum(size) - size
    start, name = _pieces(codes, first, size)
    places = _walk(codes * 40_503 >> 4 & KINDS - 1, start)
    order = mix(np.repeat(name, np.diff(np.append(start, len(codes)))) + places.astype(np.uint64) * np.uint64(0x94D049BB133111EB))
    after = np.minimum(np.arange(len(codes)) + np.array([[1], [2]]), np.repeat(first + size - 1, size))
    symbol = (mix((codes * 1_000_003 + codes[after[0]] * 8_191 + codes[after[1]]).astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
    slot = np.repeat(np.arange(len(texts)), size) * SLOTS + (order & np.uint64(SLOTS - 1)).astype(np.int64)
    least = np.full(out.size, np.iinfo(np.uint64).max)
    ranked = order & ~np.uint64(255) | symbol  # equal places of two pieces: the smaller symbol counts
    np.minimum.at(least, slot, ranked)
    filled = (least != np.iinfo(np.uint64).max).reshape(out.shape)
    near = np.where(np.concatenate([filled, filled], axis=1), np.arange(2 * SLOTS), 2 * SLOTS)
    near = np.minimum.accumulate(near[:, ::-1], axis=1)[:, ::-1][:, :SLOTS] % SLOTS
    symbols = (least & np.uint64(255)).astype(np.uint8).reshape(out.shape)
    return np.where(filled.any(axis=1, keepdims=True), np.take_along_axis(symbols, near, axis=1), 0)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots of two fingerprints in hexadecimal."""
    same = sum((F.substring(a, 2 * k + 1, 2) == F.substring(b, 2 * k + 1, 2)).cast("int") for k in range(SLOTS))
    return same / F.lit(SLOTS)


def _groups(batches, overlap: int):
    """Rows of a partition in lists of about GROUP_CHARS; the last ``overlap`` rows also start the next."""
    rows: list[dict] = []
    held = 0
    for batch in batches:
        for row in batch.to_pylist():
            rows.append(row)
            held += len(row["text"] or "")
            if held >= GROUP_CHARS and len(rows) > overlap:
                yield rows
                rows = rows[len(rows) - overlap :]
                held = sum(len(r["text"] or "") for r in rows)
    if len(rows) > overlap:
        yield rows


def _mapped(df: DataFrame, function, schema: str, overlap: int = 0) -> DataFrame:
    struct = T.StructType.fromDDL(schema)

    def run(batches):
        arrow = to_arrow_schema(struct)
        for rows in _groups(batches, overlap):
            yield pa.RecordBatch.from_pylist(function(rows), schema=arrow)

    return df.mapInArrow(run, struct)


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every text. Empty and missing texts share one fingerprint."""
    def each(rows: list[dict]) -> list[dict]:
        marks = fingerprints([r["text"] or "" for r in rows])
        return [{"doc_id": r["doc_id"], "fingerprint": m.tobytes().hex()} for r, m in zip(rows, marks)]

    return _mapped(docs.select("doc_id", "text"), each, "doc_id long, fingerprint string")


def _likely(table: pa.Table) -> pa.Table:
    """Pairs of a band's outsiders and texts of other groups that may be near by length and fingerprint."""
    ids, roots, sizes, outside, edits = (table[c].to_numpy() for c in ("a", "root", "size", "outside", "edits"))
    marks = np.frombuffer(bytes.fromhex("".join(table["fingerprint"].to_pylist())), np.uint8).reshape(-1, SLOTS)
    found = [np.zeros((2, 0), np.int64)]
    for k in np.flatnonzero(outside):
        other = np.flatnonzero(~outside & (roots != roots[k]) & (np.abs(sizes - sizes[k]) <= np.maximum(sizes, sizes[k]) * edits))
        other = other[(marks[other] == marks[k]).mean(axis=1) >= LEAST_ALIKE]
        found.append(np.stack([np.full(len(other), ids[k]), ids[other]]))
    a, b = np.concatenate(found, axis=1)
    return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})


def edit_groups(docs: DataFrame, edits: float = 0.1) -> DataFrame:
    """Group texts of which at most the share ``edits`` of characters differs: ``doc_id``, ``group_id``.

    Equal fingerprints that belong to equal texts count once. Texts that agree in one of 16 bands of four
    sampled places are compared with the band's first text, by edit distance. Where that leaves a band in
    several groups, texts outside its largest one are compared with all others of the band whose length and
    fingerprint (a fifth of its places) allow it, in blocks of bounded size. Empty texts stay alone.
    """
    docs = docs.select("doc_id", "text")
    sizes = docs.where(F.length("text") > 0).select("doc_id", F.length("text").alias("size"), F.xxhash64("text").alias("digest"))
    marked = stored(document_fingerprints(docs).join(sizes, "doc_id"), "fingerprints")
    kinds = stored(marked.groupBy("fingerprint", "digest", "size").agg(F.min("doc_id").alias("a")), "kinds")
    same = marked.join(kinds, ["fingerprint", "digest", "size"]).where("doc_id <> a").select("a", F.col("doc_id").alias("b"))

    def near(pairs: DataFrame) -> DataFrame:
        a, b = (docs.select(F.col("doc_id").alias(k), F.col("text").alias(f"{k}_text")) for k in ("a", "b"))
        limit = F.floor(F.greatest(F.length("a_text"), F.length("b_text")) * edits).cast("int")
        return (pairs.join(a, "a").join(b, "b").withColumn("limit", limit)
                .where(F.expr("levenshtein(a_text, b_text, limit) >= 0")).select("a", "b"))

    width = 2 * SLOTS // BANDS
    bands = F.explode(F.array(*(F.concat(F.lit(f"{k}:"), F.substring("fingerprint", k * width + 1, width)) for k in range(BANDS))))
    banded = kinds.select("a", bands.alias("band"))
    firsts = banded.groupBy("band").agg(F.min("a").alias("b"))
    links = stored(near(banded.join(firsts, "band").where("a <> b").select("a", "b").distinct()), "first-links")

    roots = smallest_linked(links).withColumnRenamed("node", "a")
    placed = stored(banded.join(roots, "a", "left").select("a", "band", F.coalesce("root", "a").alias("root")), "placed")
    mixed = (placed.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band")
             .agg(F.max(F.struct("n", "root"))["root"].alias("largest"), F.count("*").alias("groups"),
                  F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks")).where("groups > 1"))
    placed = (placed.join(mixed, "band").withColumn("own", F.pmod(F.xxhash64("a"), "blocks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    sides = (placed.withColumns({"outside": F.lit(False), "row": F.col("other"), "column": F.col("own")})
             .union(placed.where("root <> largest").withColumns({"outside": F.lit(True), "row": F.col("own"), "column": F.col("other")})))
    likely = (sides.select("a", "band", "root", "outside", "row", "column").join(kinds.select("a", "fingerprint", "size"), "a")
              .withColumn("edits", F.lit(float(edits))).groupBy("band", "row", "column").applyInArrow(_likely, "a long, b long"))
    links = links.union(near(stored(likely.distinct(), "likely"))).union(same)
    roots = smallest_linked(links).withColumnRenamed("node", "doc_id")
    return docs.select("doc_id").join(roots, "doc_id", "left").select("doc_id", F.coalesce("root", "doc_id").alias("group_id"))


def _with_followers(docs: DataFrame) -> DataFrame:
    """Documents in order of ``doc_id``, cut into parts; each part ends with a copy of the next one's first.

    The very first document also follows the last. Only the parts' bounds reach Spark's driver.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.select("doc_id")
    bounds = sorted(set(ids.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.2 / parts)))
    bounds = np.array(bounds)

    def part_of(ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(bounds, ids, "right")

    def first_ids(batches):
        for batch in batches:
            own = batch["doc_id"].to_numpy()
            order = np.lexsort((own, part_of(own)))
            part, first = np.unique(part_of(own)[order], return_index=True)
            yield pa.RecordBatch.from_pydict({"part": part, "first": own[order][first]})

    firsts = ids.mapInArrow(first_ids, "part long, first long").groupBy("part").agg(F.min("first").alias("first")).orderBy("part").collect()
    before = {row["first"]: firsts[k - 1]["part"] for k, row in enumerate(firsts)}

    def place(batches):
        for batch in batches:
            own = batch["doc_id"].to_numpy()
            yield pa.RecordBatch.from_pydict({"part": part_of(own), "follower": np.zeros(len(own), bool), **{c: batch[c] for c in ("doc_id", "text")}})
            again = np.flatnonzero(np.isin(own, list(before)))
            if len(again):
                copies = batch.take(pa.array(again))
                yield pa.RecordBatch.from_pydict({"part": np.array([before[x] for x in own[again].tolist()]), "follower": np.ones(len(again), bool),
                                                  **{c: copies[c] for c in ("doc_id", "text")}})

    placed = docs.mapInArrow(place, "part long, follower boolean, doc_id long, text string")
    return placed.repartition(parts, "part").sortWithinPartitions("part", "follower", "doc_id")


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, of an edited copy, and how alike they and neighbours are.

    In the edited copy the second half gives way to the beginning of the next document. Documents
    without an id have no place in the order and are left out.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text").where("doc_id is not null")

    def compare(rows: list[dict]) -> list[dict]:
        texts = [r["text"] or "" for r in rows]
        edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(texts, texts[1:])]
        marks, edited_marks = fingerprints(texts), fingerprints(edited)
        return [{"doc_id": row["doc_id"], "n_chars": len(text), "edited_sha256": hashlib.sha256(other.encode("utf-8", "surrogatepass")).hexdigest(),
                 "fingerprint": mark.tobytes().hex(), "edited_fingerprint": edited_mark.tobytes().hex(),
                 "near_edited": float((mark == edited_mark).mean()), "near_next": float((mark == after).mean())}
                for row, text, other, mark, edited_mark, after in zip(rows, texts, edited, marks, edited_marks, marks[1:]) if not row["follower"]]

    return _mapped(_with_followers(docs), compare, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                   "edited_fingerprint string, near_edited double, near_next double", overlap=1)
