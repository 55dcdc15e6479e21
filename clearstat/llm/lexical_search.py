"""Ranked lexical search over all documents with Block-Max MaxScore.

Documents are indexed in shards. A shard keeps for every query term its postings in compressed
blocks, each with the most occurrences and the shortest document in it, which bound the score of
any document in the block whatever the rest of the corpus looks like. Per query, the term lists
whose bounds together cannot lift a document into the results are non-essential: only documents
of the other lists are candidates, and a non-essential list's blocks are decompressed only if
their own bound leaves a candidate in the race. A task carries its best documents on from shard
to shard, and those of all tasks are merged.

Scores are integers, so results do not depend on the order of additions.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .blocks import materialize, read_table, spans_to_positions, text_blocks, word_terms

RESULTS = 10
SHARD_DOCS = 1 << 14
SHARD_POSTINGS = 1 << 21
BLOCK_POSTINGS = 128
QUERIES_AT_ONCE = 5000  # queries whose terms are sent to all tasks together
LENGTH_PERCENT = 75  # how much a document's length counts

SHARD = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("terms", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                   ("gaps", pa.binary()), ("counts", pa.binary()), ("first", pa.list_(pa.int32())), ("most", pa.list_(pa.int64())), ("shortest", pa.list_(pa.int64()))])
SHARD_DDL = ("doc_ids array<long>, lengths array<long>, terms array<long>, sizes array<int>, gaps binary, counts binary,"
             " first array<int>, most array<long>, shortest array<long>")


def _block_starts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First posting of every block, and the first block of every list and the number of all."""
    blocks = -(-sizes // BLOCK_POSTINGS)
    lists = np.append(0, np.cumsum(blocks))
    begins = np.cumsum(sizes) - sizes
    rank = np.arange(lists[-1]) - np.repeat(lists[:-1], blocks)
    return np.repeat(begins, blocks) + rank * BLOCK_POSTINGS, lists


def _shard(ids: list, lengths: list, postings: list, terms: np.ndarray) -> pa.RecordBatch:
    doc_ids, lengths = np.concatenate(ids), np.concatenate(lengths)
    term, doc, count = (np.concatenate(p) for p in zip(*postings))
    order = np.lexsort((doc, term))
    term, doc, count = term[order], doc[order], count[order]
    held, sizes = np.unique(term, return_counts=True)
    starts, _ = _block_starts(sizes)
    gaps = np.diff(doc, prepend=0)
    gaps[starts] = 0
    most = np.maximum.reduceat(count, starts) if len(starts) else count
    shortest = np.minimum.reduceat(lengths[doc], starts) if len(starts) else count
    values = [doc_ids, lengths, terms[held].view(np.int64), sizes, gaps.astype("<u4").tobytes(), count.astype("<u4").tobytes(), doc[starts], most, shortest]
    return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, SHARD)], schema=SHARD)


def build_index(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Shards of postings of the given term hashes (sorted), with the ids and lengths of all documents that have any term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, postings, docs_held, postings_held = [], [], [], 0, 0
        for rows, data, offsets in text_blocks(batches):
            row, _, words = word_terms(data, offsets)
            size = np.bincount(row, minlength=rows.num_rows)
            at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
            found = terms[at] == words
            place = np.cumsum(size > 0) - 1 + docs_held
            pairs, counts = np.unique((at[found].astype(np.int64) << 32) | place[row[found]], return_counts=True)
            ids.append(rows.column("doc_id").to_numpy(zero_copy_only=False)[size > 0])
            lengths.append(size[size > 0])
            postings.append((pairs >> 32, pairs & 0xFFFFFFFF, counts))
            docs_held += len(ids[-1])
            postings_held += len(pairs)
            if docs_held >= SHARD_DOCS or postings_held >= SHARD_POSTINGS:
                yield _shard(ids, lengths, postings, terms)
                ids, lengths, postings, docs_held, postings_held = [], [], [], 0, 0
        if docs_held:
            yield _shard(ids, lengths, postings, terms)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SHARD_DDL)


class Shard:
    """One row of the index with the score bounds of its blocks."""

    def __init__(self, row: dict, documents: int, words: int):
        get = lambda name: row[name].values.to_numpy(zero_copy_only=False)
        self.doc_ids, self.terms, self._first = get("doc_ids"), get("terms").view(np.uint64), get("first")
        self._gaps, self._counts = (np.frombuffer(row[name].as_py(), kind) for name, kind in (("gaps", "<u4"), ("counts", "<u4")))
        self._starts, self._lists = _block_starts(get("sizes").astype(np.int64))
        self._ends = np.append(self._starts[1:], len(self._gaps))
        self._norm = self._norms(get("lengths"), documents, words)
        self._bounds = self._impact(get("most"), self._norms(get("shortest"), documents, words))
        self.most = np.maximum.reduceat(self._bounds, self._lists[:-1]) if len(self.terms) else self._bounds

    @staticmethod
    def _norms(lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
        return 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // max(words, 1)

    @staticmethod
    def _impact(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """A term's part of the score before its weight; it grows with the count and falls with the length."""
        counts = counts.astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + 8 * norms)

    def block_of(self, term: int, docs: np.ndarray) -> np.ndarray:
        """The only block of a list that can hold each document; the first one for documents before the list."""
        a, b = self._lists[term], self._lists[term + 1]
        return a + np.maximum(np.searchsorted(self._first[a:b], docs, "right") - 1, 0)

    def block_bounds(self, blocks: np.ndarray) -> np.ndarray:
        return self._bounds[blocks]

    def decompress(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of all postings in the given blocks."""
        starts, sizes = self._starts[blocks], self._ends[blocks] - self._starts[blocks]
        at = spans_to_positions(starts, sizes)
        run = np.cumsum(self._gaps[at], dtype=np.int64)
        begins = np.cumsum(sizes) - sizes
        docs = run + np.repeat(self._first[blocks] - run[begins], sizes)
        return docs, self._impact(self._counts[at], self._norm[docs])

    def blocks(self, term: int) -> np.ndarray:
        return np.arange(self._lists[term], self._lists[term + 1])


def search_shard(shard: Shard, terms: np.ndarray, weights: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all documents of a shard that score ``least`` or more for the terms; others may be among them."""
    at = np.minimum(np.searchsorted(shard.terms, terms), max(len(shard.terms) - 1, 0))
    held = (shard.terms[at] == terms) & (weights > 0) if len(shard.terms) else np.zeros(len(terms), bool)
    at, weights = at[held], weights[held]
    bounds = weights * shard.most[at]
    order = np.argsort(bounds, kind="stable")
    at, weights, reach = at[order], weights[order], np.cumsum(bounds[order])
    essential = int(np.searchsorted(reach, least))  # the lists before it do not reach the score even together
    scores = np.zeros(len(shard.doc_ids), np.int64)
    for term, weight in zip(at[essential:], weights[essential:]):
        docs, impact = shard.decompress(shard.blocks(term))
        scores[docs] += weight * impact
    candidates = np.flatnonzero(scores)
    for k in range(essential - 1, -1, -1):
        candidates = candidates[scores[candidates] + reach[k] >= least]
        blocks = shard.block_of(at[k], candidates)
        others = reach[k - 1] if k else 0
        possible = scores[candidates] + weights[k] * shard.block_bounds(blocks) + others >= least
        candidates, blocks = candidates[possible], blocks[possible]
        if not len(candidates):
            break
        docs, impact = shard.decompress(np.unique(blocks))
        place = np.minimum(np.searchsorted(docs, candidates), len(docs) - 1)
        scores[candidates] += np.where(docs[place] == candidates, weights[k] * impact[place], 0)
    candidates = candidates[scores[candidates] >= least]
    return candidates, scores[candidates]


def _query_terms(queries: DataFrame) -> DataFrame:
    """Distinct term hashes of each query and how often they occur in it. Texts of a repeated id count together."""
    texts = queries.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text"))
    schema = pa.schema([("item_id", pa.int64()), ("terms", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            row, _, words = word_terms(data, offsets)
            found = [np.unique(words[row == i], return_counts=True) for i in range(rows.num_rows)]
            yield pa.RecordBatch.from_arrays([rows.column("item_id"), pa.array([t.view(np.int64) for t, _ in found], schema[1].type),
                                              pa.array([n for _, n in found], schema[2].type)], schema=schema)

    return texts.mapInArrow(run, "item_id long, terms array<long>, times array<long>")


def _search(spark: SparkSession, docs: DataFrame, queries: list[dict], results: int) -> DataFrame:
    """The best documents that each task finds for the queries of one portion."""
    own = [np.array(q["terms"], np.int64).view(np.uint64) for q in queries]
    terms = np.unique(np.concatenate(own))
    index = materialize(spark, build_index(docs, terms), "search-index")
    documents, words = index.agg(F.sum(F.size("doc_ids")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()
    lists = index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("list")).groupBy("list.terms").agg(F.sum("list.sizes").alias("docs"))
    held = lists.toArrow()  # one row for each of the portion's terms
    frequency = dict(zip(held.column(0).to_pylist(), held.column(1).to_pylist()))
    weight = lambda term: floor(1000 * log((2 * documents + 2) / (2 * frequency[term] + 1))) if term in frequency else 0
    weights = [np.array([weight(t) * n for t, n in zip(q["terms"], q["times"])], np.int64) for q in queries]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries]
        for batch in batches:
            for i in range(batch.num_rows):
                shard = Shard({name: batch.column(name)[i] for name in batch.schema.names}, documents, words)
                for q, (ids, scores) in enumerate(best):
                    places, found = search_shard(shard, own[q], weights[q], int(scores[-1]) if len(ids) == results else 1)
                    if len(places):
                        ids, scores = np.append(ids, shard.doc_ids[places]), np.append(scores, found)
                        first = np.lexsort((ids, -scores))[:results]
                        best[q] = ids[first], scores[first]
        sizes = [len(ids) for ids, _ in best]
        items = pa.array([q["item_id"] for q, size in zip(queries, sizes) for _ in range(size)], pa.int64())
        yield pa.RecordBatch.from_arrays([items, *(pa.array(np.concatenate(column)) for column in zip(*best))], ["item_id", "doc_id", "score"])

    return index.mapInArrow(run, "item_id long, doc_id long, score long")


def search_documents(spark: SparkSession, docs: DataFrame, queries: DataFrame, results: int = RESULTS) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the best ``results`` documents for each query (``item_id``, ``text``).

    Terms are runs of digits, ASCII letters in either case and characters beyond ASCII, in whole texts. Scores follow BM25 with
    integer arithmetic; a term that the query repeats counts as often. Equal scores rank by ``doc_id``. Only documents that share a
    term of some weight are results, so null and empty texts on either side have none. Each row of ``docs`` (``doc_id``, ``text``)
    counts as a document; texts of a repeated ``item_id`` are one query; other columns are ignored. Any number of queries is
    worked off in portions whose terms fit into every task.
    """
    terms = materialize(spark, _query_terms(queries).filter(F.size("terms") > 0), "query-terms")
    portions = -(-terms.count() // QUERIES_AT_ONCE)
    found = spark.createDataFrame([], "item_id long, doc_id long, score long")
    for portion in range(portions):
        rows = terms.filter(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == portion).toArrow().to_pylist()
        if rows:
            found = found.unionAll(_search(spark, docs, rows, results))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= results).select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to see what a corpus says about it."""
    return search_documents(spark, read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
