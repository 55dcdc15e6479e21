"""Shared helpers: reading tables, written intermediates, and texts as NumPy byte arrays.

Byte-level operators work on *blocks*: the texts of several rows joined into one ``uint8``
array with row offsets. Blocks are cut by bytes, so memory does not depend on how many rows an
Arrow batch holds; only a single text longer than the limit makes a larger block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path

BLOCK_BYTES = 1 << 18

# Odd multipliers of the polynomial text hashes (arithmetic modulo 2**64).
BASE = 0x9E3779B97F4A7C15
MIX = np.uint64(0xD6E8FEB86659FD93)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps read the files instead of recomputing, also after an executor is lost.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bucket_count(spark: SparkSession, df: DataFrame, per_input: int = 2) -> int:
    """Partitions for a shuffle whose tasks hold a whole partition: grows with the input's splits."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), per_input * df.rdd.getNumPartitions())


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield ``(rows, data, offsets)``: row ``i`` has the bytes ``data[offsets[i]:offsets[i + 1]]``."""
    for batch in batches:
        texts = batch.column(column)
        if not pa.types.is_string(texts.type):
            texts = texts.cast(pa.string())
        if texts.null_count:
            texts = texts.fill_null("")
        if not len(texts):
            continue
        _, ends, data = texts.buffers()
        offsets = np.frombuffer(ends, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
            last = min(max(last, first + 1), len(texts))
            yield (batch.slice(first, last - first), data[offsets[first]:offsets[last]],
                   offsets[first:last + 1] - offsets[first])
            first = last


@lru_cache(maxsize=1)
def _tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = np.random.default_rng(20).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    powers, inverses = np.ones(size, np.uint64), np.ones(size, np.uint64)
    powers[1:], inverses[1:] = np.uint64(BASE), np.uint64(pow(BASE, -1, 2**64))
    return values, np.cumprod(powers, dtype=np.uint64), np.cumprod(inverses, dtype=np.uint64)


class SpanHashes:
    """64-bit hashes of any span of a byte array, from one pass of prefix sums."""

    def __init__(self, data: np.ndarray):
        size = BLOCK_BYTES + 1
        while size <= len(data):
            size *= 2
        values, powers, self._inverses = _tables(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        terms = np.take(values, data)
        terms *= powers[:len(data)]
        np.cumsum(terms, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self._sums[ends] - self._sums[starts]) * self._inverses[starts]
        h = (h ^ (h >> np.uint64(32)) ^ (ends - starts).astype(np.uint64)) * MIX
        return h ^ (h >> np.uint64(29))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one integer; zeros follow the last byte."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, 0, (1,))


def spans_to_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given spans, span after span."""
    total = int(lengths.sum())
    begins = np.cumsum(lengths) - lengths
    return np.repeat(starts - begins, lengths) + np.arange(total)


def batch_of(schema: pa.Schema, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) if not isinstance(c, pa.Array) else c
                                       for c, f in zip(columns, schema)], schema=schema)


# Words are runs of ASCII digits and letters and of all other characters beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[65:91] = IN_WORD[97:123] = IN_WORD[128:] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def word_spans(data: np.ndarray, offsets: np.ndarray, members: np.ndarray = IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of ``members`` bytes within a row, and where each row's runs begin in that list."""
    word = np.append(members[data], False)
    edge = np.zeros(len(word), bool)
    edge[offsets] = True
    starts = np.flatnonzero(word & (edge | ~np.append(False, word[:-1])))
    ends = np.flatnonzero(word[:-1] & (edge[1:] | ~word[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, position in its row, and hash of every word."""
    starts, ends, begins = word_spans(data, offsets)
    counts = np.diff(begins)
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(begins[:-1], counts), SpanHashes(LOWER[data])(starts, ends)
