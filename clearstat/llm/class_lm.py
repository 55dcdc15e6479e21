"""Log probabilities of texts under a class-based bigram model (Brown clustering).

The probability of a word is that of its class after the previous word's class, times that of the
word within its class. Frequent words have a type of their own and all others share the types of
their endings; exchange clustering moves types between classes as long as the likelihood of the
corpus grows. Counts of words and of neighbouring types cover every training text and are summed
by Spark. While texts are scored, counts of frequent words come from a table of bounded size and
those of all others from a join, so the vocabulary may grow without limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .blocks import LOWER, SpanHashes, materialize, read_table, text_blocks, word_spans

OWN_TYPES = 767  # frequent words that are clustered on their own
ENDINGS = 256
END_TYPE = OWN_TYPES + ENDINGS
TYPES = END_TYPE + 1
CLASSES = 32
SWEEPS = 6
FREQUENT_WORDS = 1 << 18  # counts sent to every task; others are joined
COUNTED_AT_ONCE = 4 << 20

NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[32, *range(9, 14)]] = False


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending (0 to 255) of each word, and where each row's words begin."""
    data = LOWER[data]
    starts, ends, begins = word_spans(data, offsets, NOT_SPACE)
    before = np.where(ends - starts > 1, data[ends - 2], 0).astype(np.uint64)
    ending = ((before * np.uint64(256) + data[ends - 1]) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)
    return SpanHashes(data)(starts, ends).view(np.int64), ending.astype(np.int16), begins


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, held = [], 0

    def summed() -> tuple[np.ndarray, ...]:
        words, endings, counts = (np.concatenate(c) for c in zip(*parts))
        order = np.argsort(words)
        words, endings, counts = words[order], endings[order], counts[order]
        first = np.flatnonzero(np.append(True, words[1:] != words[:-1]))
        return words[first], endings[first], np.add.reduceat(counts, first)

    for _, data, offsets in text_blocks(batches):
        words, endings, _ = _words(data, offsets)
        if not len(words):
            continue
        parts.append((words, endings, np.ones(len(words), np.int64)))
        held += len(words)
        if held > COUNTED_AT_ONCE:
            parts = [summed()]
            held = len(parts[0][0])
            if held > COUNTED_AT_ONCE // 2:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in parts[0]], ["word", "ending", "n"])
                parts, held = [], 0
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in summed()], ["word", "ending", "n"])


def _lookup(keys: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each word in the sorted ``keys``, and whether it is there."""
    if not len(keys):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
    return at, keys[at] == words


def _types(own: np.ndarray, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
    at, found = _lookup(own, words)
    return np.where(found, at, OWN_TYPES + endings)


def _sequence(types: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Types with an end after each row, and the type before each of them."""
    with_ends = np.insert(types, begins[1:], END_TYPE)
    return with_ends, np.append(END_TYPE, with_ends[:-1])


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """Class of each type, from a matrix of neighbour counts; types move while the likelihood grows."""
    score = lambda n: n * np.log(np.maximum(n, 1))
    size = len(pairs)
    total = pairs.sum(0) + pairs.sum(1)
    place = np.empty(size, np.int64)
    place[np.argsort(-total, kind="stable")] = np.arange(size) % classes
    one = np.eye(classes)
    for _ in range(sweeps):
        moved = 0
        for kind in np.argsort(-total, kind="stable"):
            if not total[kind]:
                break
            member = one[place]
            member[kind] = 0
            after, before, own = pairs[kind] @ member, pairs[:, kind] @ member, pairs[kind, kind]
            rest = member.T @ pairs @ member if not moved and kind == np.argmax(total) else joint - _added(one[place[kind]], after, before, own)
            options = rest + np.stack([_added(c, after, before, own) for c in one])
            value = score(options).sum((1, 2)) - score(options.sum(1)).sum(1) - score(options.sum(2)).sum(1)
            best = int(np.argmax(value)) if value.max() > value[place[kind]] + 1e-6 else place[kind]
            moved += best != place[kind]
            place[kind], joint = best, options[best]
        if not moved:
            break
    return place


def _added(target: np.ndarray, after: np.ndarray, before: np.ndarray, own: float) -> np.ndarray:
    """What a type in the class ``target`` adds to the counts of neighbouring classes."""
    return np.outer(target, after) + np.outer(before, target) + own * np.outer(target, target)


def train_and_score(spark: SparkSession, docs: DataFrame, training: str = "training") -> DataFrame:
    """Learn from the rows where the boolean column ``training`` holds; score all rows.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known``, ``train_tokens``,
    ``base_score`` (add-one unigrams) and ``score``, both base-10 logarithms. Null and empty texts
    have only their end. Rows that share an id share the counts of their rare words; rows without
    an id are scored with their frequent words. Without training texts all words are unknown.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col(training).alias("training"))
    learnt = texts.filter("training")
    counts = materialize(spark, learnt.select("text").mapInArrow(_count_words, "word long, ending short, n long")
                         .groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")
    ends = learnt.count()
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow().to_pandas()
    tokens, vocabulary = int(by_ending.n.sum()) + ends, int(by_ending.words.sum()) + (ends > 0)
    top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word", "ending", "n").toArrow().to_pandas()
    own = top.head(OWN_TYPES).sort_values("word")
    own_words = own.word.to_numpy()
    top = top.sort_values("word")
    frequent, frequent_counts = top.word.to_numpy(), top.n.to_numpy()

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(TYPES * TYPES, np.int64)
        for _, data, offsets in text_blocks(batches):
            words, endings, begins = _words(data, offsets)
            types, before = _sequence(_types(own_words, words, endings), begins)
            table += np.bincount(before * TYPES + types, minlength=TYPES * TYPES)
        cells = np.flatnonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(table[cells])], ["cell", "n"])

    cells = learnt.select("text").mapInArrow(neighbours, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow().to_pandas()
    pairs = np.zeros(TYPES * TYPES)
    pairs[cells.cell.to_numpy()] = cells.n.to_numpy()
    pairs = pairs.reshape(TYPES, TYPES)
    classes = exchange_clusters(pairs)

    member = np.eye(CLASSES)[classes]
    joint = member.T @ pairs @ member
    transition = np.log10((joint + 0.5) / (joint.sum(1, keepdims=True) + 0.5 * CLASSES))
    # Tokens and distinct words of each type, then of each class.
    sizes = np.zeros((TYPES, 2))
    sizes[OWN_TYPES + by_ending.ending.to_numpy(int)] = by_ending[["n", "words"]].to_numpy()
    np.subtract.at(sizes, OWN_TYPES + own.ending.to_numpy(int), np.stack([own.n, np.ones(len(own))], 1))
    sizes[:len(own)] = np.stack([own.n, np.ones(len(own))], 1)
    sizes[END_TYPE] = ends, ends > 0
    of_class = np.log10((member.T @ sizes).sum(1) + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(batches):
            words, endings, begins = _words(data, offsets)
            types, before = _sequence(_types(own_words, words, endings), begins)
            group, previous = classes[types], classes[before]
            at, found = _lookup(frequent, words)
            weight = np.where(found, np.log10(frequent_counts[at] + 1.0), 0) if len(frequent) else np.zeros(len(words))
            sizes = np.diff(begins)
            row = np.repeat(np.arange(len(sizes)), sizes)
            total = np.bincount(row, weight, len(sizes)) + np.log10(ends + 1)
            full = np.repeat(np.arange(len(sizes)), sizes + 1)
            context = np.bincount(full, transition[previous, group] - of_class[group], len(sizes))
            known = np.bincount(row, found, len(sizes)).astype(np.int64) + (ends > 0)
            ids = rows.column("doc_id")
            rare = np.flatnonzero(~found)
            none = lambda n, kind: pa.nulls(n, kind)
            yield pa.RecordBatch.from_arrays([ids, none(len(ids), pa.int64()), pa.array(sizes + 1), pa.array(known), pa.array(total), pa.array(context)], FIELDS)
            if len(rare) and len(frequent) == FREQUENT_WORDS:
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(row[rare])), pa.array(words[rare]), none(len(rare), pa.int64()), none(len(rare), pa.int64()),
                                                  none(len(rare), pa.float64()), none(len(rare), pa.float64())], FIELDS)

    parts = materialize(spark, texts.select("doc_id", "text").mapInArrow(
        score, "doc_id long, word long, n_tokens long, n_known long, weight double, context double"), "scored-words")
    rare = (parts.filter("word is not null").groupBy("word", "doc_id").agg(F.count("*").alias("times"))
            .join(counts.select("word", "n"), "word").groupBy("doc_id")
            .agg(F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("gain")))
    weight = F.col("weight") + F.coalesce("gain", F.lit(0.0))
    return (parts.filter("word is null").join(rare, "doc_id", "left")
            .select("doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
                    (weight - F.col("n_tokens") * float(np.log10(tokens + vocabulary + 1))).alias("base_score"), (weight + F.col("context")).alias("score")))


FIELDS = ["doc_id", "word", "n_tokens", "n_known", "weight", "context"]


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (~held_out).alias("training"))
    return train_and_score(spark, docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
