"""Shared plumbing of the corpus operators: chunked text passes, word hashes, stored stages.

Texts are handled as UTF-8 bytes in chunks of about a megabyte, so memory stays flat whatever the
partition size; a text longer than a chunk is handled whole, on its own.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from innkeep.session import fresh_dir, table_path

CHUNK_BYTES = 1 << 20
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def stored(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` to the cluster's shared folder, or below ``folder`` there, and read it back: lineage
    ends here, and a lost executor costs only its running tasks."""
    path = posixpath.join(folder, name) if folder else fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def chunks(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch that hold about CHUNK_BYTES of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    chunk = np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def map_chunks(df: DataFrame, text: str, function: Callable[[pa.RecordBatch], dict], schema: str | T.StructType) -> DataFrame:
    """Apply ``function`` to chunks of rows; it returns the columns named in ``schema``."""
    struct = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def run(batches):
        arrow = to_arrow_schema(struct)
        for batch in batches:
            for rows in chunks(batch, text):
                yield pa.RecordBatch.from_pydict(function(rows), schema=arrow)

    return df.mapInArrow(run, struct)


def as_bytes(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8; a missing text is empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
BYTE_CODES[65:91] = BYTE_CODES[97:123]  # A-Z count as a-z
POSITION_CODES = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)

SPACED = np.ones(256, bool)  # words between white space
SPACED[[9, 10, 11, 12, 13, 32]] = False
LETTERS = np.zeros(256, bool)  # runs of letters, digits and non-ASCII bytes
for _low, _high in ((48, 58), (65, 91), (97, 123), (128, 256)):
    LETTERS[_low:_high] = True

_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < n, grown on demand."""
    if len(_powers[0]) < n:
        size = max(2 * CHUNK_BYTES, n)
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[k] = np.cumprod(row, dtype=np.uint64)
    return _powers[0][:n], _powers[1][:n]


def prefix_codes(data: np.ndarray, codes: np.ndarray = BYTE_CODES) -> np.ndarray:
    """Running polynomial hash; ``span_codes`` turns two of its entries into a string's hash."""
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * powers(len(data))[0], out=out[1:])
    return out


def span_codes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return (prefix[end] - prefix[start]) * powers(len(prefix))[1][start]


class Words(NamedTuple):
    """Words of several texts in a row; text i has words first[i] to first[i + 1]."""

    codes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    prefix: np.ndarray
    text_start: np.ndarray


def split_words(texts: list[bytes], kind: np.ndarray = SPACED) -> Words:
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    text_start = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    prefix = prefix_codes(data)
    return Words(mix(span_codes(prefix, start, end)), np.searchsorted(start, text_start), start, end, prefix, text_start)


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words; a shorter text is one run."""
    words = split_words(texts)
    size = max(0, len(words.codes) - width + 1)
    runs = np.zeros(size, np.uint64)
    for k in range(width):
        runs += words.codes[k : k + size] * POSITION_CODES[k]
    runs = mix(runs).view(np.int64)
    out = []
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if last - first >= width:
            out.append(np.unique(runs[first : last - width + 1]))
        elif last > first:
            short = words.codes[first:last] * POSITION_CODES[: last - first]
            out.append(mix(short.sum(dtype=np.uint64, keepdims=True) + np.uint64(last - first)).view(np.int64))
        else:
            out.append(np.zeros(0, np.int64))
    return out
