"""Encoding, counting, scoring, languages, licences and benchmark matches on small made-up texts."""

import os
import re
import textwrap

import numpy as np
import pytest
from pyspark.sql import functions as F

from clearstat.llm import chunk_bpe, class_lm, decontamination, language_id, license_rules, token_counts, toxicity

# Made-up texts with odd white space, special strings, long runs and several scripts.
ODD = [None, "", " ", "a", "  two  spaces ", "line\n\n end\r\n\ttab wide ", "<|endoftext|> in <|endoftext|>text", "don't we'll I'M x's",
       "x" * 9000, "é" * 5000 + " ñ", "日本語の文 漢字 123 4567", "é combining ẞ ΑΣ ΑΣ.", "a\x1cb\x1d c\x85d", "🙂🙂 👩‍👩‍👧 ok", "word " * 6000, "= = = ==  ==\t=="]


@pytest.fixture(scope="module")
def odd_docs(spark):
    rng = np.random.default_rng(4)
    pieces = ["the", "lo", "ra", " ", "  ", "\n", "é", ".", ",", "12", "'s", "X", "<|endoftext|>", "ß"]
    texts = ODD + ["".join(rng.choice(pieces, int(rng.integers(1, 9000)))) for _ in range(12)]
    return texts, spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)


def _tokenizer(name):
    from tokenizers import Tokenizer
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_encoding_equals_the_undivided_text(odd_docs):
    texts, docs = odd_docs
    tokenizer = _tokenizer("byte_bpe_50k.json")
    rows = {r.doc_id: r for r in chunk_bpe.decode(chunk_bpe.encode(docs)).collect()}
    for i, text in enumerate(texts):
        assert rows[i].ids == tokenizer.encode(text or "", add_special_tokens=False).ids, i
        assert rows[i].text == (text or "")


def test_token_counts_equal_the_undivided_text(odd_docs):
    texts, docs = odd_docs
    tokenizer = _tokenizer("word_bpe_49k.json")
    rows = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs).collect()}
    assert rows == {i: (len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)}


def test_contamination_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(40)] + ["the"] * 20
    items = [" ".join(rng.choice(words, n)) for n in (30, 20, 13, 12, 5, 1)] + [None, "", "?!"]
    texts = [None, "", "..."]
    for k in range(60):
        item = (items[k % 6]).split()
        part = item[int(rng.integers(0, 3)):][:int(rng.integers(1, 31))]
        texts.append(" ".join(rng.choice(words[1:], int(rng.integers(0, 90)))) + " - " + ", ".join(part).upper() + "! " + " ".join(rng.choice(words, 9)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(list(enumerate(items)) + [(1, items[1])], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(spark, docs, bench).collect()}
    split = lambda t: re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (t or "").lower())
    for i, text in enumerate(texts):
        own, hit, named = split(text), set(), set()
        for key, item in enumerate(map(split, items)):
            size = min(13, len(item))
            for a in range(len(item) - size + 1 if item else 0):
                for p in range(len(own) - size + 1):
                    if own[p:p + size] == item[a:a + size]:
                        hit |= set(range(p, p + size))
                        named.add(str(key))
        assert got[i] == (len(own), len(hit), sorted(named)), i


def test_toxicity_finds_unseen_misspellings():
    rng = np.random.default_rng(8)
    plain = ["".join(rng.choice(list("aeioulnrst"), 6)) for _ in range(300)]
    texts = [" ".join(rng.choice(plain, 60)) for _ in range(500)]
    labels = np.arange(500) % 2
    texts = [t.replace(t.split()[9], "blockhead") if y else t for t, y in zip(texts, labels)]
    model = toxicity.fit(texts, labels)
    model = toxicity.calibrated(model, texts, labels)
    score = lambda *t: model.score(*toxicity._joined(list(t)))
    assert (score(*texts) >= 0.5).astype(int).tolist() == labels.tolist()
    assert score("you blokhead " + texts[0])[0] > score(texts[0])[0]
    assert score("", "  ").tolist() == [0, 0]


def test_languages(spark):
    made = {"aa": "karto menil sovat", "bb": "züri fölan gräst", "cc": "wick thorn blyth"}
    rows = [(i, " ".join(np.random.default_rng(i).permutation((text * 9).split())), lang) for i, (lang, text) in enumerate(list(made.items()) * 20)]
    docs = spark.createDataFrame(rows + [(100, None, "aa"), (101, "12 !", "bb"), (102, "", None)], "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language_id.identify(docs, language_id.train(docs)).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert [(got[i].lang_pred, got[i].score) for i in (100, 101, 102)] == [("und", 0.0)] * 3


def test_licences(spark):
    bsd = [s for s, i in license_rules.SENTENCES.items() if i.startswith("bsd")]
    texts = ["Title\nReleased under the MIT License.\nMore.", " ".join(bsd).replace("conditions and", "conditions\nand"), " ".join(bsd[:3]), None, "", "A license."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in license_rules.scan_licenses(docs).collect()}
    assert [got[i] for i in range(6)] == [["MIT"], ["BSD-3-Clause"], ["BSD-2-Clause"], [], [], []]


GNU_NOTICE = ("{0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published by the Free Software"
              " Foundation{3} either version {4} of the License, or (at your option) any later version.")
MIT_GRANT = next(s for s, i in license_rules.SENTENCES.items() if i == "mit-grant")
BSD = [s.replace("...", "Example Works Inc.") for s, i in license_rules.SENTENCES.items() if i.startswith("bsd")]

# Usual licence texts under made-up copyright lines.
STANDARD = [
    ("MIT", ["MIT License", "", "Copyright (c) 2020 A. Name", MIT_GRANT, "",
             "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."]),
    ("BSD-3-Clause", ["Copyright (c) 2020, A. Name", "All rights reserved.", "", BSD[0], "", "1. " + BSD[1], "2. " + BSD[2], "3. " + BSD[4]]),
    ("BSD-2-Clause", ["Copyright (c) 2020, A. Name", BSD[0], "* " + BSD[1], "* " + BSD[2]]),
    ("Apache-2.0", ["Copyright 2020 A. Name", "", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
                    " compliance with the License. You may obtain a copy of the License at"]),
    ("ISC", ["Copyright (c) 2020 A. Name", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
             " granted, provided that the above copyright notice and this permission notice appear in all copies."]),
    ("GPL-2.0-or-later", ["Copyright (C) 2020 A. Name", GNU_NOTICE.format("This program", ";", "General Public License", ";", "2")]),
    ("GPL-3.0-or-later", ["Copyright (C) 2020 A. Name", GNU_NOTICE.format("This program", ":", "General Public License", ",", "3")]),
    ("LGPL-2.1-or-later", [GNU_NOTICE.format("This library", ";", "Lesser General Public License", ";", "2.1")]),
    ("LGPL-3.0-or-later", [GNU_NOTICE.format("Example", ":", "Lesser General Public License", ",", "3")]),
    ("AGPL-3.0-or-later", [GNU_NOTICE.format("This program", ":", "Affero General Public License", ",", "3")]),
    ("GPL-2.0-only", ["      GNU GENERAL PUBLIC LICENSE", "         Version 2, June 1991", "", "Preamble", GNU_NOTICE.format("This program", ";", "General Public License", ";", "2")]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file,"]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain.", "", "Anyone is free to copy"]),
    ("CC0-1.0", ["To the extent possible under law, A. Name has waived all copyright and related or neighboring rights to this work."]),
    ("CC-BY-SA-4.0", ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License. To view a copy"]),
]


@pytest.mark.parametrize("prefix", ["", " * "])
def test_standard_licence_texts(spark, prefix):
    texts = ["\n".join(prefix + line for part in parts for line in textwrap.wrap(part, 70) or [""]) for _, parts in STANDARD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in license_rules.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [[name] for name, _ in STANDARD]


def test_language_model_base_score_and_gain(spark, monkeypatch):
    monkeypatch.setattr(class_lm, "FREQUENT_WORDS", 30)  # makes the join supply the other counts
    rng = np.random.default_rng(9)
    left, right = [f"l{i}x" for i in range(40)], [f"r{i}y" for i in range(40)]
    texts = [None, "", "New words"] + [" ".join(w for pair in zip(rng.choice(left, 50), rng.choice(right, 50)) for w in pair) for _ in range(60)]
    rows = [(i, t, i % 7 != 2) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in class_lm.train_and_score(spark, spark.createDataFrame(rows, "doc_id long, text string, training boolean")).collect()}
    tokens = lambda t: (t or "").lower().split() + [None]
    counts = {}
    for _, t, training in rows:
        for w in tokens(t) if training else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, t, _ in rows:
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in tokens(t))
        assert got[i].base_score == pytest.approx(base) and got[i].train_tokens == total
        assert got[i].n_known == sum(w in counts for w in tokens(t))
    assert sum(got[i].score - got[i].base_score for i in range(3, len(rows))) > 500


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    bench = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    results = [chunk_bpe.encode(docs), token_counts.count_tokens(docs), decontamination.contamination(spark, docs, bench),
               language_id.identify(docs, language_id.train(docs)), license_rules.scan_licenses(docs),
               class_lm.train_and_score(spark, docs.withColumn("training", F.lit(True))), docs.select(toxicity.toxicity(F.col("text"), model))]
    assert [r.count() for r in results] == [0] * len(results)


def test_scores_do_not_depend_on_neighbouring_texts():
    """Made-up texts scored one by one and together, also with bounds inside words and white space at their ends."""
    rng = np.random.default_rng(2)
    words = ["karto", "menil", "blockhead", "züri", " ", "\n", "a", "wick thorn"]
    texts = [" ".join(rng.choice(words, int(rng.integers(0, 30)))) for _ in range(300)] + ["", " ", "kar", "to", "b", ""]
    labels = np.array(["blockhead" in t for t in texts]).astype(int)
    model = toxicity.fit(texts, labels)
    alone = [model.score(*toxicity._joined([t]))[0] for t in texts]
    assert model.score(*toxicity._joined(texts)).tolist() == alone
    filters = language_id.LanguageFilters({"aa": texts[:150], "bb": texts[150:]})
    alone = np.concatenate([filters.hits(*toxicity._joined([t])) for t in texts])
    assert (filters.hits(*toxicity._joined(texts)) == alone).all()


def test_very_long_white_space(spark):
    tokenizer = _tokenizer("byte_bpe_50k.json")
    texts = [" " * 5_000_000, "a" + "\n" * 20_000 + " b" + " \t" * 9000, " " * 9_999 + "\x1c" + " " * 10_001 + "é"]
    rows = {r.doc_id: r for r in chunk_bpe.decode(chunk_bpe.encode(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))).collect()}
    for i, text in enumerate(texts):
        assert rows[i].ids == tokenizer.encode(text, add_special_tokens=False).ids and rows[i].text == text


def test_token_lengths_are_forgotten():
    tokenizer = _tokenizer("word_bpe_49k.json")
    count = token_counts.PieceLengths(tokenizer, limit=300)
    for texts in [["a", "bcd"], ["x" * 900, "a"]], [["a", "new"]]:
        assert count(texts) == [sum(len(tokenizer.encode(p, add_special_tokens=False).ids) for p in text) for text in texts]


def test_short_licence_notices_and_tags(spark):
    # Made-up files that only cite their licence.
    cases = [("MIT", "// SPDX-License-Identifier: MIT\nint main;"), ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0"),
             ("GPL-3.0-or-later", "/* SPDX-License-Identifier: GPL-3.0-or-later */"), ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
             ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"), ("Apache-2.0 OR MIT", "SPDX-License-Identifier: MIT OR Apache-2.0"),
             ("MIT", "## License\nThis project is licensed under the MIT License - see the [LICENSE](LICENSE) file for details."),
             ("Apache-2.0", "Text. Distributed under the Apache License 2.0. More."), ("CC-BY-4.0", "SPDX-License-Identifier: CC-BY-4.0"),
             ("Apache-2.0 OR MIT", "Licensed under the Apache License, Version 2.0 or MIT license."),
             ("GPL-3.0-only", "This software is released under the GNU General Public License v3.0, see COPYING"),
             (None, "MIT"), (None, "The plant was licensed under the MIT programme of 1990."), (None, "SPDX-License-Identifier: Unheard-Of")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in license_rules.scan_licenses(docs).collect()}
    assert got == {i: [name] if name else [] for i, (name, _) in enumerate(cases)}
