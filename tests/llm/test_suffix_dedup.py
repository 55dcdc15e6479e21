import numpy as np
import pytest

from clearstat.llm.suffix_dedup import multikey_quicksort, remove_repeated_passages


def brute_force(texts, length):
    """(n_removed, n_spans, kept) per text, by a dictionary of all strings of ``length`` bytes."""
    places = {}
    for i, t in enumerate(texts):
        for p in range(len(t) - length + 1):
            places.setdefault(t[p:p + length], []).append((i, p))
    gone = [bytearray(len(t)) for t in texts]
    for spots in places.values():
        if len(spots) > 1:
            for i, p in spots:
                gone[i][p:p + length] = b"\1" * length
    return [(sum(g), len([x for x in bytes(g).split(b"\0") if x]), bytes(c for c, x in zip(t, g) if not x))
            for t, g in zip(texts, gone)]


def test_multikey_quicksort_orders_by_all_keys():
    rng = np.random.default_rng(1)
    keys = [rng.integers(0, 50, 5000), rng.integers(0, 9, 5000)]
    order = multikey_quicksort(keys, small=16 * 1000)
    fine = multikey_quicksort(keys, small=1000)
    expected = sorted(zip(*keys))
    for o in (order, fine):
        assert [(keys[0][i], keys[1][i]) for i in o] == expected


@pytest.mark.parametrize("length", [40, 400])
def test_matches_brute_force(spark, length):
    # Made-up texts: random words with shared passages, edited copies, runs of one letter, odd rows.
    rng = np.random.default_rng(length)
    words = ["".join(rng.choice(list("abcdeé"), rng.integers(1, 7))) for _ in range(400)]
    make = lambda n: " ".join(rng.choice(words, n))
    shared = [make(200) for _ in range(4)]
    texts = [None, "", "short", "a" * 3 * length, "a" * (length + 1), shared[0], shared[0], shared[0] + shared[0]]
    for i in range(60):
        parts = [make(int(rng.integers(1, 150)))]
        s = shared[i % 4]
        a = int(rng.integers(0, len(s) // 2))
        copy = s[a:a + int(rng.integers(length // 2, len(s)))]
        if i % 3 == 0:
            cut = len(copy) // 2
            copy = copy[:cut] + "X" + copy[cut + 1:]
        texts.append(parts[0] + copy + make(30))
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, make(100), "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(5)
    got = {r.doc_id: r for r in remove_repeated_passages(spark, docs, length).collect()}
    expected = brute_force([(t or "").encode() for _, t, _ in rows], length)
    assert sum(e[0] > 0 for e in expected) > 20
    for (i, _, _), (removed, spans, kept) in zip(rows[:-1], expected):
        assert (got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (removed, spans, kept), i


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(spark, docs).count() == 0
