"""SentencePiece encoding of whole texts from a table of distinct marked words, and decoding.

SentencePiece writes white space as a marker in front of the word that follows. In vocabularies
whose pieces never hold a marker after another character, no piece reaches from one marked word
into the next. A text is then divided before its markers, each distinct marked word is segmented
once, and the ids are put together again by the words' positions. A task keeps the table of words
it has met, up to a size in bytes; a corpus-wide table would have to move every word's position
through a shuffle. Where a vocabulary has pieces that cross markers, texts are segmented whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .blocks import read_table, text_blocks

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
TABLE_BYTES = 48 << 20
LONG_WORD = 1000  # characters; longer ones hardly repeat and are not kept
BEGIN, END = 0, 1  # table keys of the ids around a text


@lru_cache(maxsize=2)
def _processor(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


class WordTable:
    """Ids of marked words; forgotten together once they take ``limit`` bytes."""

    def __init__(self, path: str, begin: bool = True, end: bool = True, limit: int = TABLE_BYTES):
        self._model, self._limit = _processor(path), limit
        pieces = map(self._model.id_to_piece, range(self._model.vocab_size()))
        self._divisible = not any(MARKER in piece.lstrip(MARKER) for piece in pieces)
        self._marker = [self._model.piece_to_id(MARKER)]
        self._around = {BEGIN: [self._model.bos_id()] * begin, END: [self._model.eos_id()] * end}
        self._ids, self._size = dict(self._around), 0

    def words(self, text: str) -> list:
        """The marked words of a text between the keys of its begin and end."""
        if not text:
            return [BEGIN, END]
        return [BEGIN, *(MARKED_WORD.findall(" " + text) if self._divisible else [" " + text]), END]

    def lookup(self, texts: list[list]) -> list[list[int]]:
        """The ids of every word of every text, text after text."""
        if self._size > self._limit:
            self._ids, self._size = dict(self._around), 0
        new = list({word for words in texts for word in words if word not in self._ids})
        # The model puts a marker in front of what it gets, unless that is nothing.
        found = dict(zip(new, self._model.encode([word[1:] for word in new], num_threads=1)))
        found |= {word: self._marker for word in (" ", MARKER) if word in found}
        kept = {word: ids for word, ids in found.items() if len(word) <= LONG_WORD}
        self._ids |= kept
        self._size += sum(300 + 2 * len(word) + 8 * len(ids) for word, ids in kept.items())
        known = self._ids if len(kept) == len(found) else self._ids | found
        return [known[word] for words in texts for word in words]


def _path(model_path: str | None) -> str:
    return model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode(docs: DataFrame, model_path: str | None = None, begin: bool = True, end: bool = True) -> DataFrame:
    """``doc_id`` and the piece ``ids`` of each row's whole ``text``, with begin and end ids if wanted.

    One row comes back for each row given, in any order. Null and empty texts have no ids but those of
    begin and end; a text of any length is encoded whole; other columns are ignored. ``model_path`` names
    the model on every machine and is by default the byte-pair one in ``$TOKENIZER_DIR``.
    """
    path = _path(model_path)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(path, begin, end)
        for rows, data, offsets in text_blocks(batches):
            raw = data.tobytes()
            texts = [table.words(raw[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:])]
            ids = table.lookup(texts)
            bounds, place, total = [0], 0, 0
            for words in texts:
                total += sum(map(len, ids[place:place + len(words)]))
                place += len(words)
                bounds.append(total)
            flat = pa.array(chain.from_iterable(ids), pa.int32(), size=total)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), flat)], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add the decoded ``text`` to rows with ``ids``; null ids give an empty text."""
    path = _path(model_path)

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        model = _processor(path)
        return pa.array([model.decode(row.as_py() or []) for row in ids], pa.string())

    return encoded.withColumn("text", text("ids"))


def ids_digest(ids: Column) -> Column:
    """SHA-256 of the ids as little-endian unsigned 32-bit integers."""
    @F.arrow_udf("string")
    def digest(rows: pa.Array) -> pa.Array:
        return pa.array([sha256(row.values.to_numpy().astype("<u4").tobytes() if row.is_valid else b"").hexdigest() for row in rows], pa.string())

    return digest(ids)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return piece counts and digests of ids and decoded text."""
    decoded = decode(encode(read_table(spark, folder, "documents")))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), ids_digest(F.col("ids")).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
