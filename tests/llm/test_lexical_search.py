"""Ranked results against scores of all pairs, on texts made up for the test."""

import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from clearstat.llm import lexical_search


def terms(text):
    return re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(texts, items, results=10):
    bags = {i: Counter(terms(t)) for i, t in texts if terms(t)}
    count, words = len(bags), sum(b.total() for b in bags.values())
    holding = Counter(t for b in bags.values() for t in b)
    ranked = {}
    for item, text in items:
        scores = []
        for doc, bag in bags.items():
            norm = 25 + 75 * bag.total() * count // words
            scores.append((-sum(floor(1000 * log((2 * count + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * norm))
                                for t in terms(text) if t in bag), doc))
        for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0])[:results], 1):
            ranked[item, rank] = doc, -score
    return ranked


@pytest.mark.parametrize("limits", [{}, {"SHARD_DOCS": 40, "BLOCK_POSTINGS": 4, "QUERIES_AT_ONCE": 7}])
def test_results_equal_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    rng = np.random.default_rng(12)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "漢字", "The", "x_y"]
    share = 1 / np.arange(1, len(words) + 1)
    made = lambda size: " ".join(rng.choice(words, size, p=share / share.sum()))
    texts = [None, "", "?!", "w5 " * 70_000] + [made(int(rng.integers(1, 120))) for _ in range(500)]
    texts += texts[10:20] * 3  # equal scores
    items = [(i, made(int(rng.integers(1, 40)))) for i in range(30)] + [(30, None), (31, "..."), (32, "unheard"), (33, "w299 w299 w7"), (33, "w299 w299 w7")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, rank string").repartition(3)
    found = lexical_search.search_documents(spark, docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in found} == by_brute_force(list(enumerate(texts)), items)


def test_no_rows(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search_documents(spark, docs, items).count() == lexical_search.search_documents(spark, docs, items.limit(0)).count() == 0
