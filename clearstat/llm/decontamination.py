"""Benchmark passages in training texts, found through a distributed positional index.

The index lists, for each term, the documents and word positions that hold it. It only stores
postings that can belong to a match: a word stays if it lies in a long enough run of adjacent
word pairs that occur in the benchmark too, which a bitmap of fixed size tells while the texts
are read. A phrase search looks up the rarest term of each benchmark window first, turns its
postings into alignments (document position minus benchmark position), and intersects those with
the offset-adjusted postings of the other terms. Only DataFrame joins hold the index together;
neither the driver nor any task sees all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .blocks import MIX, materialize, read_table, text_blocks, word_terms

WINDOW_WORDS = 13
MAP_BITS = 22  # the bitmaps of benchmark words and word pairs have 2**22 bits whatever the benchmark's size

POSTINGS = "doc_id long, term long, position int"


def _slots(terms: np.ndarray) -> np.ndarray:
    return ((terms * MIX) >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _pairs(row: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word with the next one, and whether the row has a next one."""
    following = np.append(terms[1:], np.uint64(0))
    return terms * np.uint64(3) + (following ^ (following >> np.uint64(7))), np.append(row[1:] == row[:-1], False)


def benchmark_terms(spark: SparkSession, benchmark: DataFrame) -> DataFrame:
    """One row per word of each distinct item: ``item`` (a key), ``item_id``, ``place``, ``term``, ``n_words``."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter("text is not null").distinct()
    schema = pa.schema([("item", pa.int64()), ("item_id", pa.int64()), ("place", pa.int32()), ("term", pa.int64()), ("n_words", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            row, place, terms = word_terms(data, offsets)
            words = np.bincount(row, minlength=rows.num_rows)
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays([rows.column("item").take(at), rows.column("item_id").take(at), pa.array(place, pa.int32()),
                                              pa.array(terms.view(np.int64)), pa.array(words[row], pa.int32())], schema=schema)

    keyed = items.withColumn("item", F.xxhash64("item_id", "text"))
    return materialize(spark, keyed.mapInArrow(run, "item long, item_id long, place int, term long, n_words int"), "benchmark-terms")


def _bitmaps(items: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Packed bitmaps of the benchmark's word pairs and of words that count alone (one-word items)."""
    after = F.lead("term").over(Window.partitionBy("item").orderBy("place"))
    rows = items.select("term", after.alias("after"), (F.col("n_words") == 1).alias("alone"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column("term").to_numpy().view(np.uint64)
            after = batch.column("after").fill_null(0).to_numpy().view(np.uint64)
            paired = batch.column("after").is_valid().to_numpy(zero_copy_only=False)
            alone = batch.column("alone").to_numpy(zero_copy_only=False)
            pairs = _slots(terms * np.uint64(3) + (after ^ (after >> np.uint64(7))))[paired]
            slots = np.unique(np.concatenate([pairs, _slots(terms[alone]) + (1 << MAP_BITS)]))
            yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32())], ["slot"])

    slots = rows.mapInArrow(run, "slot int").distinct().toArrow().to_pandas().slot.to_numpy()
    both = np.zeros(2 << MAP_BITS, bool)
    both[slots] = True
    return np.packbits(both[:1 << MAP_BITS]), np.packbits(both[1 << MAP_BITS:])


def build_index(spark: SparkSession, docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Postings (``doc_id``, ``term``, ``position``) that can take part in a match with ``items``.

    Each document also has one row with a null term whose position is its number of words.
    """
    packed_pairs, packed_alone = _bitmaps(items)
    shortest = items.filter("n_words > 1").agg(F.min("n_words")).first()[0] or window
    run_length = min(window, shortest) - 1  # adjacent pairs in the shortest phrase
    schema = pa.schema([("doc_id", pa.int64()), ("term", pa.int64()), ("position", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        in_pairs, in_alone = (np.unpackbits(p).view(bool) for p in (packed_pairs, packed_alone))
        for rows, data, offsets in text_blocks(batches):
            row, position, terms = word_terms(data, offsets)
            counts = np.bincount(row, minlength=rows.num_rows)
            keep = in_alone[_slots(terms)] if packed_alone.any() else np.zeros(len(terms), bool)
            pairs, paired = _pairs(row, terms)
            known = paired & in_pairs[_slots(pairs)]
            change = np.flatnonzero(np.diff(known, prepend=False, append=False))
            begin, end = change[::2], change[1::2]
            long = end - begin >= run_length
            marks = np.bincount(begin[long], minlength=len(terms) + 2) - np.bincount(end[long] + 1, minlength=len(terms) + 2)
            keep = np.flatnonzero(keep | (np.cumsum(marks)[:len(terms)] > 0))
            ids = rows.column("doc_id")
            yield pa.RecordBatch.from_arrays([ids, pa.nulls(len(ids), pa.int64()), pa.array(counts, pa.int32())], schema=schema)
            if len(keep):
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(row[keep])), pa.array(terms[keep].view(np.int64)),
                                                  pa.array(position[keep], pa.int32())], schema=schema)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return materialize(spark, texts.mapInArrow(run, POSTINGS), "postings")


def alignments(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Where the rarest term of some window puts an item in a document: ``doc_id``, ``item``, ``shift``."""
    postings = index.filter("term is not null")
    frequency = postings.groupBy("term").agg(F.count("*").alias("frequency"))
    ahead = Window.partitionBy("item").orderBy("place").rowsBetween(0, window - 1)
    rarest = (items.join(frequency, "term", "left")
              .withColumn("rarest", F.min(F.struct(F.coalesce("frequency", F.lit(0)).alias("frequency"), "place", "term")).over(ahead))
              .filter(f"place + least({window}, n_words) <= n_words and rarest.frequency > 0")
              .select("item", "rarest.place", "rarest.term").distinct())
    return postings.join(rarest, "term").select("doc_id", "item", (F.col("position") - F.col("place")).alias("shift")).distinct()


def phrase_matches(index: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Exact matches of at least ``window`` words, or of a whole shorter item, as spans of word positions.

    Returns ``doc_id``, ``item_id``, ``start`` and ``length``; matches are as long as they can be.
    """
    placed = alignments(index, items, window).join(items, "item").withColumn("position", F.col("shift") + F.col("place"))
    matched = (placed.join(index.filter("term is not null").distinct(), ["doc_id", "position", "term"])
               .select("doc_id", "item", "item_id", "shift", "position", "n_words"))
    order = Window.partitionBy("doc_id", "item", "shift").orderBy("position")
    return (matched.withColumn("stretch", F.col("position") - F.row_number().over(order))
            .groupBy("doc_id", "item", "item_id", "shift", "n_words", "stretch")
            .agg(F.min("position").alias("start"), F.count("*").cast("int").alias("length"))
            .filter(f"length >= least({window}, n_words)").select("doc_id", "item_id", "start", "length"))


def proximity_matches(index: DataFrame, items: DataFrame, slack: int = 3, share: float = 0.8, window: int = WINDOW_WORDS) -> DataFrame:
    """Items of which at least ``share`` of the words lie within ``slack`` positions of where an alignment puts them.

    Returns ``doc_id``, ``item_id`` and the best ``matched`` share among the indexed postings.
    """
    placed = alignments(index, items, window).join(items, "item")
    near = (placed.join(index.filter("term is not null"), ["doc_id", "term"])
            .filter(F.abs(F.col("position") - F.col("shift") - F.col("place")) <= slack))
    return (near.groupBy("doc_id", "item_id", "item", "shift", "n_words").agg(F.count_distinct("place").alias("found"))
            .withColumn("matched", F.col("found") / F.col("n_words")).filter(F.col("matched") >= share)
            .groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched")))


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per document its words, those inside benchmark phrases, and the items they come from.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``n_items``, ``items`` (sorted ids as text) and
    ``contaminated``: at least a twentieth of the words are hit. Null and empty texts have no words.
    Rows without an id get no hits; rows that share an id are seen as one text with overlapping
    positions. Items that are null or have no word match nothing; repeated items count once by id.
    """
    items = benchmark_terms(spark, benchmark)
    index = build_index(spark, docs, items, window)
    spans = phrase_matches(index, items, window)
    spans = materialize(spark, spans, "phrase-matches")
    hit = (spans.select("doc_id", F.explode(F.sequence("start", F.expr("start + length - 1"))).alias("position")).distinct()
           .groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    named = spans.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return (index.filter("term is null").select("doc_id", F.col("position").cast("long").alias("n_words"))
            .join(hit.join(named, "doc_id"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of 13 words, or whole shorter items, in every document."""
    found = contamination(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
