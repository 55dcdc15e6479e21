"""Toxicity scores from bags of character n-grams whose vectors feed a linear softmax.

Every word is seen as its byte n-grams, so a misspelling unseen in training shares most vectors
with the word it stands for. N-gram vectors and the softmax are trained jointly with NumPy on a
bounded sample of labelled texts. A text is scored in stretches of a few words, each averaged on
its own, and gets the score of its worst stretch: one insult weighs the same in a long text as
in a short one. Labels are per text, so training first takes a text's label for all of its
stretches, then keeps as positive only those stretches that stand out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .blocks import eight_bytes, read_table, text_blocks

SAMPLE_PER_LABEL = 1500  # labelled texts per label used for the fit
STRETCH_WORDS = 6
GRAMS = (3, 4, 5)
BUCKETS_LOG2 = 17
VECTOR_SIZE = 4

# Upper-case ASCII becomes lower case and all separators become spaces.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32
FOLD[:33] = 32


def stretches(data: np.ndarray, offsets: np.ndarray, words: int = STRETCH_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first byte and end of each stretch of ``words`` words; none reaches into the next row."""
    space = data == 32
    begins = np.flatnonzero(~space & np.append(True, space[:-1]))
    inner = offsets[1:-1][(np.diff(offsets)[1:] > 0)] if len(offsets) > 2 else offsets[:0]
    begins = np.unique(np.concatenate([begins, inner[~space[inner]]])) if len(inner) else begins
    row = np.searchsorted(offsets, begins, side="right") - 1
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    first = rank % words == 0
    row, begins = row[first], begins[first]
    return row, begins, np.minimum(np.append(begins[1:], len(data)), offsets[row + 1])


def grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size the bucket at every position, and whether the n-gram stays in one word of one row."""
    packed, space = eight_bytes(data), np.append(data == 32, np.ones(8, bool))
    n = len(data)
    inside = ~space[1:n + 1]
    for size in range(2, max(GRAMS) + 1):
        last = offsets[1:] - size + 1  # from here the n-gram would take one byte of the next row
        inside[last[last >= 0]] = False
        if size in GRAMS:
            key = (packed & np.uint64((1 << 8 * size) - 1)) * np.uint64(0xA0761D6478BD642F) + np.uint64(size)
            yield ((key ^ (key >> np.uint64(31))) * np.uint64(0xE7037ED1A0B428DB)) >> np.uint64(64 - BUCKETS_LOG2), inside
        inside = inside & ~space[size:n + size]


class SubwordModel:
    """Weights that one n-gram adds to the logit, already multiplied out, and the bias."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per row the probability of its worst stretch; 0 for a row without words."""
        return 1 / (1 + np.exp(-self.logits(data, offsets)))

    def logits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        out = np.full(len(offsets) - 1, -np.inf)
        data = FOLD[data]
        row, begin, end = stretches(data, offsets)
        if not len(row):
            return out
        total, count = np.zeros(len(data) + 1, np.float32), np.zeros(len(data) + 1, np.float32)
        for bucket, inside in grams(data, offsets):
            total[:-1] += self.weights[bucket] * inside
            count[:-1] += inside
        bounds = np.stack([begin, end], 1).ravel()
        logit = np.add.reduceat(total, bounds)[::2] / np.maximum(np.add.reduceat(count, bounds)[::2], 1) + self.bias
        np.maximum.at(out, row, np.clip(logit.astype(float), -30, 30))
        return out


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.append(0, np.cumsum([len(r) for r in raw]))


def calibrated(model: SubwordModel, texts: list[str], labels: np.ndarray) -> SubwordModel:
    """Move the bias so that a score of one half splits the labels of other texts with the least balanced error."""
    logit = np.maximum(model.logits(*_joined(texts)), -31)
    order = np.argsort(logit)
    logit, positive = logit[order], labels[order] == 1
    if positive.all() or not positive.any():
        return model
    missed = np.append(0, np.cumsum(positive)) / positive.sum()
    wrong = np.append(0, np.cumsum(~positive[::-1]))[::-1] / (~positive).sum()
    gaps = np.concatenate([[logit[0] - 2], logit, [logit[-1] + 2]])
    error = np.where(gaps[1:] > gaps[:-1], missed + wrong, np.inf)
    best = np.flatnonzero(error <= error.min() + 1e-9)
    widest = best[np.argmax(gaps[best + 1] - gaps[best])]
    return SubwordModel(model.weights, model.bias - (gaps[widest] + gaps[widest + 1]) / 2)


def _features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """N-gram buckets of all stretches in a row, where each stretch begins and ends, and its text."""
    parts, held = [], 0
    for first in range(0, len(texts), 50):  # a few texts at once keep the intermediate arrays small
        data, offsets = _joined(texts[first:first + 50])
        data = FOLD[data]
        row, begin, end = stretches(data, offsets)
        found = [(bucket.astype(np.int32), inside.copy()) for bucket, inside in grams(data, offsets)]
        inside = np.stack([i for _, i in found], 1).ravel()
        kept = np.append(0, np.cumsum(inside))
        parts.append((np.stack([b for b, _ in found], 1).ravel()[inside], kept[begin * len(GRAMS)] + held, kept[end * len(GRAMS)] + held, row + first))
        held += int(kept[-1])
    return tuple(np.concatenate(part) for part in zip(*parts))


def fit(texts: list[str], labels: np.ndarray, epochs: int = 2, rate: float = 0.05, seed: int = 7) -> SubwordModel:
    """Train n-gram vectors and softmax with Adam steps on mini-batches of stretches."""
    labels = np.asarray(labels)
    if not len(texts) or labels.min() == labels.max():
        share = float(labels.mean()) if len(labels) else 0.0
        return SubwordModel(np.zeros(1 << BUCKETS_LOG2, np.float32), 30.0 * np.sign(share - 0.5))
    rng = np.random.default_rng(seed)
    buckets, begins, ends, rows = _features(texts)
    usable = ends > begins
    begins, ends, rows = begins[usable], ends[usable], rows[usable]
    target = labels[rows].astype(np.float32)
    vectors = rng.normal(0, 0.1, (1 << BUCKETS_LOG2, VECTOR_SIZE)).astype(np.float32)
    out = rng.normal(0, 1, (VECTOR_SIZE, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares = np.full(1 << BUCKETS_LOG2, 1e-8, np.float32)
    use = np.ones(len(rows), bool)
    batch = int(np.clip(len(rows) // 100, 16, 2048))  # small samples get as many steps

    def sweep(update: bool, chosen: np.ndarray) -> np.ndarray:
        nonlocal out, bias
        result = np.zeros(len(chosen), np.float32)
        for start in range(0, len(chosen), batch):
            pick = chosen[start:start + batch]
            sizes = ends[pick] - begins[pick]
            first = np.cumsum(sizes) - sizes
            flat = buckets[np.repeat(begins[pick] - first, sizes) + np.arange(sizes.sum())]
            mean = np.add.reduceat(vectors[flat], first) / sizes[:, None]
            scores = mean @ out + bias
            p = 1 / (1 + np.exp(np.clip(scores[:, 0] - scores[:, 1], -30, 30)))
            result[start:start + batch] = p
            if update:
                error = (p - target[pick]) * np.where(target[pick] > 0, weight, 1)
                gradient = np.stack([-error, error], 1)
                down = np.repeat((gradient @ out.T) / np.sqrt(sizes)[:, None], sizes, axis=0)
                step = np.stack([np.bincount(flat, down[:, k], 1 << BUCKETS_LOG2) for k in range(VECTOR_SIZE)], 1)
                squares[:] += (step ** 2).mean(1)
                vectors[:] -= (rate * step / np.sqrt(squares)[:, None] * 4).astype(np.float32)
                out -= rate * mean.T @ gradient / np.sqrt(len(pick))
                bias -= rate * gradient.sum(0) / np.sqrt(len(pick))
        return result

    for stage in range(3):
        chosen = np.flatnonzero(use)
        weight = max(1.0, float((target[chosen] == 0).sum()) / max(1.0, float(target[chosen].sum())))
        for _ in range(epochs):
            sweep(True, rng.permutation(chosen))
        p = sweep(False, np.arange(len(rows)))
        # Of a positive text only the stretches near its worst one, or clearly above the rest, stay.
        worst = np.zeros(len(texts), np.float32)
        np.maximum.at(worst, rows, p)
        use = (target == 0) | (p >= np.maximum(0.5, 0.9 * worst[rows])) | (p == worst[rows])
    return SubwordModel((vectors @ (out[:, 1] - out[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> SubwordModel:
    """Fit on at most ``per_label`` texts of each label (``doc_id``, ``toxic`` 0 or 1), spread by a hash.

    Labels without a document, and null texts, ids and labels, teach nothing.
    """
    parts = [labels.filter(F.col("toxic") == value).select("doc_id", "toxic").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label)
             for value in (0, 1)]
    drawn = F.broadcast(parts[0].unionAll(parts[1]))  # at most twice per_label ids
    sample = (docs.select("doc_id", "text").join(drawn, "doc_id").filter("text is not null")
              .select("text", "toxic", F.xxhash64("doc_id").alias("place")).toPandas().sort_values(["place", "text"]))
    texts, toxic = sample.text.tolist(), sample.toxic.to_numpy()
    return calibrated(fit([t for i, t in enumerate(texts) if i % 4], toxic[np.arange(len(toxic)) % 4 > 0]), texts[::4], toxic[::4])


def toxicity(text: Column, model: SubwordModel) -> Column:
    """The score of each text, from 0 to 1; null, empty and wordless texts score 0."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        blocks = text_blocks([pa.RecordBatch.from_arrays([texts], ["text"])])
        return pa.array(np.concatenate([np.zeros(0)] + [model.score(data, offsets) for _, data, offsets in blocks]))

    return score(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, read_table(spark, folder, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
