"""Byte-pair encoding of whole texts with reuse of content-defined chunks, and decoding.

A hash that rolls over the text cuts it into chunks at places that depend only on the bytes
around them, so documents that share passages share chunks, wherever the passages stand. Each
task encodes a distinct chunk once and keeps its ids. A cut may fall inside a word or special
token; the joins are repaired by encoding the text around a cut anew, widened on both sides up
to places where the two encodings are bound to agree: a single space between two printable
ASCII characters always starts a piece of its own. The ids equal those of the undivided text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from .blocks import eight_bytes, read_table, text_blocks

CHUNK_BITS = 11  # a cut about every 2**11 bytes
CACHED_BYTES = 32 << 20
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
# How the vocabulary's text is divided before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


LONG_RUN = regex.compile(r"\p{White_Space}{10000,}")


@lru_cache(maxsize=2)
def load_encoding(path: str, pieces: str = PIECES):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("bpe", pat_str=pieces, mergeable_ranks=ranks, special_tokens=SPECIAL)


def encode_text(path: str, text: str) -> list[int]:
    """Ids of a text. Very long runs of white space are more than the division into pieces can take,
    so they are cut out: such a run is one piece, but for its last character if text follows."""
    ids, start = [], 0
    for run in LONG_RUN.finditer(text) if len(text) >= 10000 else ():
        end = run.end() - (run.end() < len(text))
        ids += load_encoding(path).encode(text[start:run.start()], allowed_special="all")
        ids += load_encoding(path, r"(?s).+").encode(text[run.start():end])
        start = end
    return ids + load_encoding(path).encode(text[start:], allowed_special="all")


def chunk_bounds(data: np.ndarray, offsets: np.ndarray, bits: int = CHUNK_BITS) -> list[np.ndarray]:
    """Per row the bounds of its pieces: chunks, and between them the joins that span each cut."""
    rolled = (eight_bytes(data) * np.uint64(0xE7037ED1A0B428DB)) >> np.uint64(64 - bits)
    cuts = np.flatnonzero(rolled == 0)
    printable = (data > 32) & (data < 127)
    safe = np.flatnonzero((data[1:-1] == 32) & printable[:-2] & printable[2:]) + 1
    bounds = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        own = cuts[np.searchsorted(cuts, start, "right"):np.searchsorted(cuts, end)]
        places = safe[np.searchsorted(safe, start, "right"):np.searchsorted(safe, end)]
        at = np.searchsorted(places, own, "right")
        places = np.concatenate([[start], places, [end]])
        bounds.append(np.unique(np.concatenate([places[at], places[at + 1], [start, end]])) - start)
    return bounds


class ChunkCache:
    """Ids of the distinct chunks met so far; forgotten together once they take ``limit`` bytes."""

    def __init__(self, path: str, limit: int = CACHED_BYTES):
        self._path, self._limit, self._size, self._ids = path, limit, 0, {}

    def __call__(self, chunk: bytes) -> np.ndarray:
        ids = self._ids.get(chunk)
        if ids is None:
            ids = np.array(encode_text(self._path, chunk.decode()), np.int32)
            if self._size > self._limit:
                self._ids.clear()
                self._size = 0
            self._ids[chunk] = ids
            self._size += len(chunk) + ids.nbytes + 200
        return ids


def _path(ranks_path: str | None) -> str:
    return ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id`` and the token ``ids`` of each row's whole ``text``.

    One row comes back for each row given, in any order; null and empty texts have no ids. Other
    columns are ignored. ``ranks_path`` names the vocabulary's rank file on every machine and is
    by default the byte-level one in ``$TOKENIZER_DIR``. Texts may hold the special token's string.
    """
    path = _path(ranks_path)
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = ChunkCache(path)
        for rows, data, offsets in text_blocks(batches):
            raw = data.tobytes()
            pieces, sizes = [np.zeros(0, np.int32)], []
            for start, bounds in zip(offsets, chunk_bounds(data, offsets)):
                own = [cache(raw[start + a:start + b]) for a, b in zip(bounds[:-1], bounds[1:])]
                pieces += own
                sizes.append(sum(map(len, own)))
            ids = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(np.concatenate(pieces)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), ids], schema=schema)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add the decoded ``text`` to rows with ``ids``; null ids give an empty text."""
    path = _path(ranks_path)

    @F.arrow_udf("string")
    def text(ids: pa.Array) -> pa.Array:
        encoding = load_encoding(path)
        return pa.array([encoding.decode(row.values.to_numpy(), errors="replace") if row.is_valid else "" for row in ids], pa.string())

    return encoded.withColumn("text", text("ids"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; return token counts and digests of ids and decoded text."""
    return digests(decode(encode(read_table(spark, folder, "documents"))))


def digests(decoded: DataFrame) -> DataFrame:
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
