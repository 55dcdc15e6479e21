"""Removal of long passages that occur more than once, by a sorted array of suffixes.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else in the
corpus. Sorting every suffix would move the corpus many times over, so suffixes are sorted in
two rounds:

1. *Sampled suffixes.* Each ``length``-byte string has one anchor, the position with the least
   hash among its first ``WINDOW`` positions; equal strings have equal anchors. Neighbouring
   strings mostly share their anchor, and one suffix per anchor stands for all of them. Its
   leading tokens are a hash of the bytes every one of those strings contains from the anchor
   on, and a hash of all bytes the strings cover. Where the first token is unique, no string of
   the anchor repeats; where both tokens repeat, all of them do.
2. *Single suffixes.* What the first round leaves open, mostly around the ends of repeated
   passages, is settled string by string with tokens that cover exactly ``length`` bytes.

In both rounds Spark samples splitters and range-partitions the suffixes by their leading tokens
(then by position, so that a passage with very many copies spreads over many buckets). Each
bucket sorts locally by multikey quicksort and compares neighbours; the first and last suffix of
all buckets are compared once more across the boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .blocks import SpanHashes, batch_of, bucket_count, eight_bytes, materialize, read_table, spans_to_positions, text_blocks

LENGTH = 400
WINDOW = 128  # a power of two, below the length of the strings sought

SUFFIXES = "first long, second long, doc_id long, low int, high int"
SORTED = SUFFIXES + ", repeated boolean, open boolean, edge boolean"


def _schema(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "int": pa.int32(), "boolean": pa.bool_(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int, window: int) -> tuple[np.ndarray, ...]:
    """Row, anchor, first and last string start of each run of strings with a common anchor."""
    n = len(data)
    least = ((eight_bytes(data) * np.uint64(0x9FB21C651E98DF25)) & np.uint64(0xFFFFFFFF00000000)) | np.arange(n, dtype=np.uint64)
    step = 1
    while step < window:
        np.minimum(least[:-step], least[step:], out=least[:-step])
        step *= 2
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = spans_to_positions(offsets[:-1], sizes)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(anchors, prepend=-1) | np.diff(rows, prepend=-1))
    last = np.append(new[1:], len(starts)) - 1
    return rows[new], anchors[new], starts[new], starts[last] if len(new) else starts[:0]


def _sampled_suffixes(length: int, window: int):
    schema = _schema(SUFFIXES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            if len(data) < length:
                continue
            row, anchor, low, high = _anchors(data, offsets, length, window)
            hashes = SpanHashes(data)
            ids = rows.column("doc_id").take(pa.array(row))
            yield batch_of(schema, hashes(anchor, anchor + length - window + 1).view(np.int64),
                           hashes(low, high + length).view(np.int64), ids, low - offsets[row], high - offsets[row])
    return run


def multikey_quicksort(keys: list[np.ndarray], small: int = 1 << 15) -> np.ndarray:
    """Order of the rows by their keys: three-way partitions by one key, ties go on with the next."""
    def order(rows: np.ndarray, depth: int) -> np.ndarray:
        if depth == len(keys) or len(rows) < 2:
            return rows
        if len(rows) <= small:
            return rows[np.lexsort([key[rows] for key in keys[:depth - 1 if depth else None:-1]])]
        values = keys[depth][rows]
        pivot = np.sort(values[::len(values) // 999])[500]
        return np.concatenate([order(rows[values < pivot], depth), order(rows[values == pivot], depth + 1),
                               order(rows[values > pivot], depth)])
    return order(np.arange(len(keys[0])), 0)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort one bucket and mark suffixes whose tokens a neighbour shares; unshared ones are left out."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts)
    first, second = (table.column(i).to_numpy() for i in (0, 1))
    order = multikey_quicksort([first, second])
    first, second = first[order], second[order]
    n = len(first)
    same_first = first[1:] == first[:-1]
    same_both = same_first & (second[1:] == second[:-1])
    shared, repeated = np.zeros(n, bool), np.zeros(n, bool)
    shared[1:] |= same_first
    shared[:-1] |= same_first
    repeated[1:] |= same_both
    repeated[:-1] |= same_both
    # Of suffixes equal in both tokens the first one stands for all, if others share the first token only.
    leader = np.append(True, ~same_both)
    group = np.cumsum(np.append(True, ~same_first)) - 1
    mixed = np.bincount(group, weights=leader) > 1
    mixed[0] = mixed[-1] = True  # these groups may go on in the next bucket
    edge = np.zeros(n, bool)
    edge[0] = edge[-1] = True
    keep = shared | edge
    rows = table.take(pa.array(order[keep])).combine_chunks()
    columns = [c.combine_chunks() for c in rows.columns]
    yield batch_of(_schema(SORTED), *columns, repeated[keep], (shared & leader & mixed[group])[keep], edge[keep])


def repeated_suffixes(spark: SparkSession, suffixes: DataFrame, buckets: int, name: str) -> DataFrame:
    """Suffixes with a shared first token: ``repeated`` if both are, ``open`` if they need a closer look."""
    split = suffixes.repartitionByRange(buckets, "first", "second", "doc_id", "low")
    found = materialize(spark, split.mapInArrow(_compare_neighbours, SORTED), name)
    edges = found.filter("edge")
    firsts = edges.groupBy("first").agg((F.count("*") > 1).alias("shared"))
    seconds = edges.groupBy("first", "second").agg((F.count("*") > 1).alias("also"))
    across = (edges.join(firsts, "first").join(seconds, ["first", "second"])
              .withColumn("repeated", F.col("repeated") | F.col("also")).withColumn("open", F.col("open") | F.col("shared"))
              .filter("repeated or open").select(found.columns))
    return found.filter("not edge").unionAll(across)


def _starts(rows: pa.RecordBatch, name: str, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first and last start of the spans listed in the column ``name``."""
    spans = rows.column(name)
    counts = np.diff(np.asarray(spans.offsets)) if not spans.null_count else np.asarray(spans.value_lengths().fill_null(0))
    flat = spans.flatten()
    row = np.repeat(np.arange(len(spans)), counts)
    return (row, *(np.asarray(flat.field(i)).astype(np.int64) + offsets[row] for i in (0, 1)), flat)


def _covered(size: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Marks of the positions that some span from ``low`` to ``high`` (inclusive) covers."""
    edges = np.bincount(low, minlength=size + 1)[:size + 1] - np.bincount(np.minimum(high + 1, size), minlength=size + 1)[:size + 1]
    return np.cumsum(edges)[:size] > 0


def _single_suffixes(length: int):
    schema = _schema(SUFFIXES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            if len(data) < length:
                continue
            _, low, high, flat = _starts(rows, "spans", offsets)
            wanted = np.asarray(flat.field(2).cast(pa.int8())).astype(bool)
            starts = np.flatnonzero(_covered(len(data), low[wanted], high[wanted]))
            if not len(starts):
                continue
            hashes = SpanHashes(data)
            row = np.searchsorted(offsets, starts, side="right") - 1
            at = starts - offsets[row]
            half = length // 2
            yield batch_of(schema, hashes(starts, starts + half).view(np.int64), hashes(starts + half, starts + length).view(np.int64),
                           rows.column("doc_id").take(pa.array(row)), at, at)
    return run


REMOVED = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"


def _remove(length: int):
    schema = _schema(REMOVED)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            _, low, high, _ = _starts(rows, "spans", offsets)
            gone = _covered(len(data), low, high + length - 1)
            before = np.append(0, np.cumsum(gone))
            begins = gone & ~np.append(False, gone[:-1])
            begins[offsets[:-1][offsets[:-1] < len(data)]] = gone[offsets[:-1][offsets[:-1] < len(data)]]
            runs = np.append(0, np.cumsum(begins))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield batch_of(schema, rows.column("doc_id"), kept, np.diff(offsets), np.diff(before[offsets]), np.diff(runs[offsets]))
    return run


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte that a repeated string of ``length`` UTF-8 bytes covers.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns per row ``doc_id``,
    ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs).
    Null and short texts lose nothing, and strings never cross documents. Repeated rows repeat
    each other's text, so both lose it. A row without an id keeps its text but still counts as
    another place. Ids should be unique: spans found under an id apply to all rows that have it.
    """
    window = WINDOW
    while window * 2 > length:
        window //= 2
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    buckets = bucket_count(spark, texts)
    sampled = repeated_suffixes(spark, texts.mapInArrow(_sampled_suffixes(length, window), SUFFIXES), buckets, "sampled-suffixes")
    near = (sampled.groupBy("doc_id").agg(F.collect_list(F.struct("low", "high", "open")).alias("spans"), F.max("open").alias("any_open"))
            .filter("any_open").drop("any_open"))
    single = repeated_suffixes(spark, texts.join(near, "doc_id").mapInArrow(_single_suffixes(length), SUFFIXES),
                               buckets, "single-suffixes")
    spans = (sampled.unionAll(single).filter("repeated").groupBy("doc_id")
             .agg(F.collect_list(F.struct("low", "high")).alias("spans")))
    return texts.join(spans, "doc_id", "left").mapInArrow(_remove(length), REMOVED)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 400 bytes that repeat anywhere in the documents, cut from every place."""
    cut = remove_repeated_passages(spark, read_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
