"""Ids from the table of marked words against the model's own, on made-up texts."""

import os
from hashlib import sha256

import numpy as np
import pytest

from clearstat.llm import piece_table

MARK = piece_table.MARKER
# Made-up texts with odd white space, markers and special strings as text, long runs and several scripts.
ODD = [None, "", " ", "  ", "a", "a ", " a", "  two  spaces  ", f"x{MARK}y {MARK} z{MARK}", MARK, "line\n\n end\r\n\ttab", "<s> in </s>text <unk> <0x41>", "\x00a b",
       "x" * 9000, "é" * 5000 + " ñ", "日本語の文 漢字 123 4567", "🙂🙂 👩‍👩‍👧 ok", "word " * 6000, "word " * 6000, " " * 70000]


@pytest.fixture(scope="module")
def model():
    from sentencepiece import SentencePieceProcessor
    return SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_table.MODEL_FILE))


def test_ids_and_texts_equal_the_model(spark, model):
    rng = np.random.default_rng(4)
    pieces = ["the", "lo", " ", "  ", "\n", "é", ".", "12", MARK, "X", "<s>", "ß"]
    texts = ODD + ["".join(rng.choice(pieces, int(rng.integers(1, 5000)))) for _ in range(20)] + ["words of more than one block " * 50_000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    decoded = piece_table.decode(piece_table.encode(docs))
    rows = {r.doc_id: r for r in decoded.withColumn("digest", piece_table.ids_digest(decoded.ids)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = model.encode(text or "", add_bos=True, add_eos=True)
        assert rows[i].ids == ids, i
        assert rows[i].text == model.decode(ids)
        assert rows[i].digest == sha256(np.array(ids, "<u4").tobytes()).hexdigest()


def test_a_full_table_is_forgotten(model):
    table = piece_table.WordTable(os.path.join(os.environ["TOKENIZER_DIR"], piece_table.MODEL_FILE), begin=False, limit=1000)
    for text in ("one two three four five six", "two seven", "x" * 2000 + " one"):
        assert sum(table.lookup([table.words(text)]), []) == model.encode(text, add_eos=True)


def test_no_rows(spark):
    assert piece_table.decode(piece_table.encode(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
