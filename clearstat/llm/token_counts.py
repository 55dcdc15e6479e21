"""Token counts of whole texts, without returning any ids.

Texts are divided at ASCII spaces and line ends, where the tokenizer's own rules never let a
token go on, and the count of a text is the sum over its pieces. Pieces repeat a lot, so a task
keeps the lengths of those it has met and encodes only new ones, in batches of equal size in
bytes. A very long text is then just many pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from .blocks import read_table, text_blocks

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_LIMIT = 2048
KEPT_BYTES = 64 << 20  # of the pieces whose lengths a task keeps
LONG_PIECE = 200  # characters; longer ones hardly repeat and are not kept
BATCH_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceLengths:
    """Token counts of pieces; forgotten together once they take ``limit`` bytes."""

    def __init__(self, tokenizer, limit: int = KEPT_BYTES):
        self._tokenizer, self._limit, self._size, self._known = tokenizer, limit, 0, {}

    def __call__(self, texts: list[list[str]]) -> list[int]:
        """Tokens of each text, given as its pieces."""
        if self._size > self._limit:
            self._known, self._size = {}, 0
        found = {}
        for batch in byte_balanced(list({piece for text in texts for piece in text if piece not in self._known})):
            found.update(zip(batch, map(len, self._tokenizer.encode_batch_fast(batch, add_special_tokens=False))))
        kept = {piece: size for piece, size in found.items() if len(piece) <= LONG_PIECE}
        self._known |= kept
        self._size += sum(map(len, kept)) + 160 * len(kept)
        known = self._known if len(kept) == len(found) else self._known | found
        return [sum(map(known.__getitem__, text)) for text in texts]


def byte_balanced(pieces: list[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """Consecutive pieces in batches of about ``limit`` characters each."""
    size, start = 0, 0
    for i, piece in enumerate(pieces):
        size += len(piece)
        if size >= limit:
            yield pieces[start:i + 1]
            size, start = 0, i + 1
    if start < len(pieces):
        yield pieces[start:]


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of each row's whole ``text``.

    Null and empty texts have no bytes and no tokens; repeated rows are counted each; other columns
    are ignored. ``tokenizer_path`` names, on every machine, the JSON file of a tokenizer that drops
    white space; by default the word tokenizer in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = PieceLengths(_tokenizer(path))
        for rows, data, offsets in text_blocks(batches):
            raw = data.tobytes().replace(b"\n", b" ")
            texts = [raw[a:b].decode().split(" ") for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(offsets)), pa.array(count(texts), pa.int64())], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a model's limit of 2,048."""
    return count_tokens(read_table(spark, folder, "documents")).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
