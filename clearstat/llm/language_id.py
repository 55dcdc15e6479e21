"""Language identification with Bloom filters that answer for all languages at once.

A slot of the filter holds one bit per language, so looking up an n-gram reads a few slots, and
their conjunction names every language that has the n-gram. For a text the hits of each language
are counted, corrected for the false positives its filter is expected to give, and the language
with most hits wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from .blocks import eight_bytes, read_table, text_blocks

SAMPLE_PER_LANGUAGE = 1500  # texts per language used to fill the filters
GRAM_BYTES = 5
LEAST_COUNT = 3  # rarer n-grams of a language stay out of its filter
SLOTS_LOG2 = 20
PROBES = (0x9FB21C651E98DF25, 0xE7037ED1A0B428DB, 0xA0761D6478BD642F)

# ASCII characters other than letters only separate words.
LETTERS = np.arange(256, dtype=np.uint8)
LETTERS[:65] = LETTERS[91:97] = LETTERS[123:128] = 32
LETTERS[65:91] += 32


def _grams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The n-gram at every byte; those at the end of a row are shorter."""
    grams = eight_bytes(LETTERS[data]) & np.uint64((1 << 8 * GRAM_BYTES) - 1)
    for size in range(1, GRAM_BYTES):
        last = offsets[1:] - size
        grams[last[last >= 0]] &= np.uint64((1 << 8 * size) - 1)
    return grams


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    for probe in PROBES:
        yield ((grams ^ (grams >> np.uint64(17))) * np.uint64(probe)) >> np.uint64(64 - SLOTS_LOG2)


def _lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pc.utf8_lower(batch.column("text")))


class LanguageFilters:
    """Bit-sliced filters: ``planes[p][slot]`` has a bit for each of the languages ``8 * p`` to ``8 * p + 7``."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        self.planes = np.zeros(((len(samples) + 7) // 8, 1 << SLOTS_LOG2), np.uint8)
        for i, language in enumerate(self.languages):
            texts = np.frombuffer("  ".join(samples[language]).lower().encode(), np.uint8)
            grams = _grams(texts, np.array([0, len(texts)]))
            grams, counts = np.unique(grams, return_counts=True)
            for slots in _slots(grams[counts >= LEAST_COUNT]):
                self.planes[i // 8, slots] |= np.uint8(1 << i % 8)
        filled = np.concatenate([[(plane >> bit & 1).mean() for bit in range(8)] for plane in self.planes]) if samples else np.zeros(0)
        self.false_positives = np.minimum(filled[:len(samples)] ** len(PROBES), 0.99)

    def hits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Per row and language the share of n-grams the language has, without expected false positives."""
        rows = len(offsets) - 1
        sizes = np.diff(offsets)
        row = np.repeat(np.arange(rows), sizes) * 256
        slots = list(_slots(_grams(data, offsets)))
        bits = np.arange(256)[:, None] >> np.arange(8) & 1
        found = np.concatenate([np.bincount(row + (plane[slots[0]] & plane[slots[1]] & plane[slots[2]]), minlength=rows * 256)
                                .reshape(rows, 256) @ bits for plane in self.planes], axis=1)[:, :len(self.languages)]
        share = found / np.maximum(sizes, 1)[:, None]
        return np.clip((share - self.false_positives) / (1 - self.false_positives), 0, 1)


def train(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageFilters:
    """Fill the filters from at most ``per_language`` texts of each ``lang``, spread by a hash."""
    rows = docs.filter("lang is not null and text is not null").select("doc_id", "lang", F.xxhash64("doc_id").alias("place"), "text")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    drawn = rows.select("doc_id", "lang", "place").distinct().withColumn("rank", rank).filter(F.col("rank") <= per_language).select("doc_id", "lang")
    # Only the ids drawn, and then their texts, leave the tasks.
    sample = rows.join(F.broadcast(drawn), ["doc_id", "lang"]).toArrow().to_pandas().sort_values(["lang", "place", "doc_id", "text"])
    return LanguageFilters({lang: texts.tolist() for lang, texts in sample.groupby("lang").text})


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the winner's part of all languages' hits) of each row.

    Texts that are null or have no letter get ``und`` and score 0, as do all texts if nothing was
    learnt. Ties go to the language that comes first by name; other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in text_blocks(_lower(batches)):
            known = pc.fill_null(pc.match_substring_regex(rows.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
            if filters.languages:
                hits = filters.hits(data, offsets)
                names = np.where(known, np.array(filters.languages, object)[hits.argmax(1)], "und")
                score = np.where(known, hits.max(1) / np.maximum(hits.sum(1), 1e-12), 0.0)
            else:
                names, score = np.full(len(known), "und", object), np.zeros(len(known))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names, pa.string()), pa.array(score)], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with filters filled from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify(docs, train(docs.filter(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
