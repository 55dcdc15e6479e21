"""Cleaning of a text corpus for language-model training, stage by stage.

Every stage works on the documents that the one before it kept; its result is written as Parquet
and read back, so a stage can be repeated alone and no plan spans two of them. All stages but the
last return the documents' own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clearstat.llm import chunk_bpe, decontamination, minhash_dedup, suffix_dedup, toxicity
from clearstat.llm.blocks import materialize, read_table

PASSAGE = 256  # bytes; fifty words of running text rarely take fewer


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that a model of the labelled ones calls toxic. Null texts stay."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return docs.filter(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, minhash_dedup.near_duplicates(spark, docs).filter("doc_id <> class_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of ``PASSAGE`` bytes or more that still repeat; documents of which nothing is left go.

    A cut may divide a character; its remaining bytes go too. ``n_chars`` follows the text.
    """
    cut = suffix_dedup.remove_repeated_passages(spark, docs, PASSAGE).filter("n_removed > 0")

    @F.udf("string", useArrow=True)
    def text_of(kept: bytes) -> str:
        return bytes(kept).decode(errors="ignore")

    cut = materialize(spark, cut.select("doc_id", text_of("kept").alias("_text")), "cut-texts")
    joined = docs.join(cut, "doc_id", "left").filter("_text is null or _text <> ''")
    changed = {"text": F.coalesce("_text", "text"), "n_chars": F.when(F.col("_text").isNull(), F.col("n_chars")).otherwise(F.length("_text"))}
    return joined.select([changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else c for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents of which a twentieth or more is benchmark text."""
    return _without(docs, decontamination.contamination(spark, docs, read_table(spark, folder, "benchmark")).filter("contaminated"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document left, and the digest of the text they decode to."""
    decoded = chunk_bpe.decode(chunk_bpe.encode(docs))
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("contamination", drop_contaminated),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the encoded corpus."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, folder), f"corpus-{name}")
    return docs
