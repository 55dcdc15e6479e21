"""Near-duplicate texts by Order MinHash, verified by banded alignment.

A text is the sequence of its five-word shingles, each labelled with how often it occurred
before, so that no two are equal. For every hash function a sketch takes the few shingles with
the least hashes and keeps them in text order. Two texts share a sketch only if they share those
shingles in the same order, which makes sketches sensitive to edit similarity. Texts that share
one are aligned: the longest common subsequence of their shingles, searched only within the band
that the threshold leaves open, over the number of shingles in either. A changed word spoils five
shingles, so copies with scattered changes are better told by the words that the common shingles
cover, over all words of both (``by_words``). That links every pair that the shingles alone link.

Short texts have too few shingles for that: one changed word can touch every sketch. They also get
sketches of one shingle each, the least ones of the text under a single hash function, and so many
that two similar texts cannot do without a common one.

Texts with a common sketch are not all compared with each other. First one member is compared
with the rest, which merges groups of copies at once. Only sketches whose members are then still
in different classes are searched further, in blocks of bounded size, where texts that other
links have joined meanwhile are passed over.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .blocks import MIX, materialize, read_table, text_blocks, word_terms
from .components import connected_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 40
SKETCH_SHINGLES = 6
SHORT_SHINGLES = 12  # no near copy of a text with up to so many is missed
BLOCK_TEXTS = 256  # texts of one sketch that a task compares with as many others


def shingles(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all labelled shingles in text order, and where each row's begin (and the last ends).

    A text with fewer words than a shingle has one shingle of all its words; one without words has none.
    """
    row, _, terms = word_terms(data, offsets)
    rows = len(offsets) - 1
    begins = np.searchsorted(row, np.arange(rows + 1))
    values = terms.copy()
    for k in range(1, words):
        following = np.append(terms[k:], np.zeros(min(k, len(terms)), np.uint64))
        same = np.append(row[k:], np.full(min(k, len(row)), -1)) == row
        values = np.where(same, (values ^ (values >> np.uint64(31))) * MIX + following, values)
    sizes = np.diff(begins)
    counts = np.where(sizes > 0, np.maximum(sizes - words + 1, 1), 0)
    keep = np.arange(len(row)) - begins[row] < counts[row]
    values, row = values[keep], row[keep]
    # The label is the rank among equal shingles of the text; most have no equal.
    keyed = values + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    label = np.zeros(len(keyed), np.uint64)
    ordered = np.sort(keyed)
    repeated = np.flatnonzero(np.isin(keyed, ordered[1:][ordered[1:] == ordered[:-1]]))
    order = repeated[np.argsort(keyed[repeated], kind="stable")]
    new = np.append(True, keyed[order][1:] != keyed[order][:-1])[:len(order)]
    label[order] = np.arange(len(order)) - np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    values = (values + label * np.uint64(0xA0761D6478BD642F)) * MIX
    return values ^ (values >> np.uint64(32)), np.append(0, np.cumsum(counts))


def order_minhash(values: np.ndarray, sketches: int = SKETCHES, size: int = SKETCH_SHINGLES) -> np.ndarray:
    """One hash per sketch: the ``size`` shingles least under its hash function, in text order."""
    factors = np.random.default_rng(11).integers(0, 2**63, sketches, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    size = min(size, len(values))
    out = np.empty(sketches, np.uint64)
    step = max(1, (1 << 20) // len(values))
    for start in range(0, sketches, step):
        mixed = values * factors[start:start + step, None]
        limit = np.partition(mixed, size - 1, axis=1)[:, size - 1:size]
        least = np.nonzero(mixed <= limit)[1]
        if len(least) != len(mixed) * size:  # equal hashes
            least = np.sort(np.argsort(mixed, axis=1, kind="stable")[:, :size], axis=1)
        least = least.reshape(-1, size)
        total = np.arange(start, start + len(least), dtype=np.uint64)
        for k in range(size):
            total = (total ^ (total >> np.uint64(29))) * MIX + values[least[:, k]]
        out[start:start + step] = total
    return out


def single_shingles(values: np.ndarray, threshold: float) -> np.ndarray:
    """The shingles of a short text, or of one that can be similar to a short text, of which any similar text shares one."""
    common = ceil(len(values) * threshold - 1e-9)  # at least, with any similar text
    return np.sort(values)[:len(values) - common + 1] if common <= SHORT_SHINGLES else values[:0]


def _longest_rise(steps: np.ndarray) -> np.ndarray:
    """Places of a longest increasing subsequence."""
    tails: list[int] = []
    places: list[int] = []
    before = np.full(len(steps), -1)
    for i, value in enumerate(steps.tolist()):
        at = bisect_left(tails, value)
        tails[at:at + 1], places[at:at + 1] = [value], [i]
        before[i] = places[at - 1] if at else -1
    chain = places[-1:]
    while chain and before[chain[-1]] >= 0:
        chain.append(int(before[chain[-1]]))
    return np.array(chain[::-1], np.int64)


def _covered(places: np.ndarray) -> int:
    """Words under the shingles at these ascending places."""
    return int(np.minimum(np.diff(places), SHINGLE_WORDS).sum()) + SHINGLE_WORDS if len(places) else 0


def aligned_similarity(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY, by_words: bool = False) -> float:
    """Common shingles in order over all shingles of both, or the same of the words that they cover.

    Exact from ``threshold`` on (by words: for one longest alignment of shingles), else maybe too low.
    """
    total = len(a) + len(b) + (2 * (SHINGLE_WORDS - 1) if by_words else 0)
    band = total * (1 - threshold) / (1 + threshold) + 1e-9  # shingles or words that may be missing on either side
    _, left, right = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(left - right) <= band
    order = np.argsort(left[near])
    left, right = left[near][order], right[near][order]
    common = _covered(left) if by_words else len(left)
    if common >= total * threshold / (1 + threshold) - 1e-9:
        if not (np.diff(right) > 0).all():
            chain = _longest_rise(right)
            left, right = left[chain], right[chain]
        common = min(_covered(left), _covered(right)) if by_words else len(left)
    return common / (total - common) if total > common else 0.0


def _sketch(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            values, begins = shingles(data, offsets)
            full = np.flatnonzero(np.diff(begins))
            texts = [values[begins[i]:begins[i + 1]] for i in full]
            keys = [np.append(order_minhash(text), single_shingles(text, threshold)) for text in texts]
            flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, keys)]), pa.int32()), pa.array(flat))
            yield pa.RecordBatch.from_arrays([rows.column(n).take(pa.array(full)) for n in ("doc_id", "digest")] + [lists],
                                             ["doc_id", "digest", "sketches"])
    return run


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, offsets in text_blocks(batches):
        values, begins = shingles(data, offsets)
        yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(values.view(np.int64)))],
                                         ["doc_id", "shingles"])


def _verify(threshold: float, by_words: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [(c.flatten().to_numpy(), np.append(0, np.cumsum(c.value_lengths().to_numpy()))) for c in (batch.column("left"), batch.column("right"))]
            (left, x), (right, y) = values
            good = [aligned_similarity(left[x[i]:x[i + 1]], right[y[i]:y[i + 1]], threshold, by_words) >= threshold for i in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))
    return run


def _compare_blocks(threshold: float, by_words: bool):
    """Pairs of classes that similar texts of one sketch link, as few as join them."""
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, classes, block = (table.column(c).to_numpy() for c in ("doc_id", "class_id", "block"))
        sketch = table.column("sketch")[0].as_py()
        own = np.stack([row.values.to_numpy()[:SKETCHES] for row in table.column("sketches")])
        single = sketch not in own[0]
        texts = [row.values.to_numpy() for row in table.column("shingles")]
        lower = np.flatnonzero(block == table.column("low")[0].as_py())
        upper = np.flatnonzero(block == table.column("high")[0].as_py())
        parent = {c: c for c in classes.tolist()}

        def find(c: int) -> int:
            while parent[c] != c:
                parent[c] = c = parent[parent[c]]
            return c

        found = []
        for x in lower:
            others = upper[(classes[upper] != classes[x]) & ((ids[upper] > ids[x]) | (block[upper] != block[x]))]
            # A pair is compared under the first sketch it has in common only, and under single shingles if it has none.
            common = own[others] == own[x]
            for y in others[~common.any(1) if single else own[x][common.argmax(1)] == sketch]:
                a, b = find(int(classes[x])), find(int(classes[y]))
                if a != b and aligned_similarity(texts[x], texts[y], threshold, by_words) >= threshold:
                    parent[a] = b
                    found.append((classes[x], classes[y]))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, threshold: float = SIMILARITY, by_words: bool = False) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest id among the texts it is linked to directly or not.

    ``by_words`` also links copies with scattered changes: of texts of 100 words or more, nearly all with 3 % changed
    words and about nine in ten with 5 %. Exact copies always share a class. Rows whose text is null, empty or without words, and rows
    without an id, stay in classes of their own. Ids should be unique; rows that share an id share
    its class. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with_id = texts.filter("doc_id is not null")
    sketched = materialize(spark, with_id.withColumn("digest", F.unhex(F.md5("text"))).mapInArrow(
        _sketch(threshold), "doc_id long, digest binary, sketches array<long>"), "sketches")
    copies = sketched.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    # Each distinct text goes on under its smallest id.
    distinct = sketched.join(copies.select(F.col("first").alias("doc_id"), "digest"), ["doc_id", "digest"]).select("doc_id", "sketches")
    members = distinct.select("doc_id", F.explode("sketches").alias("sketch")).distinct()
    shared = members.groupBy("sketch").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"), F.count("*").alias("size")).filter("pivot <> last")
    members = materialize(spark, members.join(shared.drop("last"), "sketch"), "sketch-members")
    involved = with_id.join(members.select("doc_id").distinct(), "doc_id").mapInArrow(_shingle_rows, "doc_id long, shingles array<long>")
    sequences = materialize(spark, involved.dropDuplicates(["doc_id"]), "shingles")

    pairs = members.filter("doc_id <> pivot").select(F.col("pivot").alias("a"), F.col("doc_id").alias("b")).distinct()
    sided = (pairs.join(sequences.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right")), "b")
             .join(sequences.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left")), "a").select("a", "b", "left", "right"))
    same = sketched.join(copies.filter("first <> last"), "digest").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    links = materialize(spark, sided.mapInArrow(_verify(threshold, by_words), "a long, b long").unionAll(same), "near-links")
    classes = connected_components(spark, links).withColumnRenamed("id", "doc_id")

    placed = members.join(classes, "doc_id", "left").select("sketch", "doc_id", "size", F.coalesce("component", "doc_id").alias("class_id"))
    mixed = (placed.groupBy("sketch").agg(F.min("class_id").alias("low"), F.max("class_id").alias("high"), F.max("size").alias("size"))
             .filter("low <> high and size > 2").select("sketch"))
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS).cast("int")
    blocked = (placed.join(mixed, "sketch").withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
               .select("sketch", "doc_id", "class_id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    texts_of = sequences.join(distinct, "doc_id")
    more = (blocked.join(texts_of, "doc_id").groupBy("sketch", "low", "high").applyInArrow(_compare_blocks(threshold, by_words), "a long, b long"))
    # What the blocks found links whole classes, which are far fewer than the texts.
    merged = connected_components(spark, more).select(F.col("id").alias("class_id"), "component")
    return (texts.select("doc_id").join(classes.withColumnRenamed("component", "class_id"), "doc_id", "left")
            .withColumn("class_id", F.coalesce("class_id", "doc_id")).join(merged, "class_id", "left")
            .select("doc_id", F.coalesce("component", "class_id").alias("class_id")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document; the one with the class's id is kept."""
    return near_duplicates(spark, read_table(spark, folder, "documents"), by_words=True).withColumn("kept", F.expr("doc_id <=> class_id"))
