import numpy as np

from clearstat.llm.minhash_dedup import aligned_similarity, near_duplicates


def labelled(text):
    words, seen, out = text.lower().split(), {}, []
    for i in range(max(1, len(words) - 4) if words else 0):
        s = tuple(words[i:i + 5])
        seen[s] = seen.get(s, 0) + 1
        out.append((s, seen[s]))
    return out


def brute_similarity(a, b):
    """Longest common subsequence by the full table."""
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b):
            row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
    return row[-1] / (len(a) + len(b) - row[-1]) if a and b else 0.0


def test_alignment_equals_full_table():
    rng = np.random.default_rng(3)
    for _ in range(200):
        a = rng.permutation(60)
        b = np.delete(a, rng.integers(0, 60, rng.integers(0, 12)))
        if rng.random() < 0.5:
            i = int(rng.integers(0, len(b) - 5))
            b[i:i + 4] = b[i:i + 4][::-1]
        full = brute_similarity(a.tolist(), b.tolist())
        got = aligned_similarity(a, b, 0.8)
        assert got == full if full >= 0.8 else got < 0.8


def test_classes_match_brute_force(spark):
    # Made-up texts: copies with a few changed words, moved halves, exact copies, odd rows.
    rng = np.random.default_rng(5)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", "!!", "one two", "one two", "One, two!", "one three"]
    for g in range(25):
        base = rng.choice(words, int(rng.integers(30, 250))).tolist()
        texts.append(" ".join(base))
        for k in range(g % 5):
            copy = list(base)
            for _ in range(int(rng.integers(0, max(2, len(base) // 25)))):
                copy[int(rng.integers(0, len(copy)))] = "changed"
            texts.append(" ".join(copy))
        if g % 6 == 0:
            texts.append(" ".join(base[len(base) // 2:] + base[:len(base) // 2]))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows + [(None, "one two")], "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.class_id for r in near_duplicates(spark, docs).collect()}
    import re
    clean = [" ".join(re.findall(r"[0-9a-z]+", (t or "").lower())) for t in texts]
    parent = list(range(len(texts)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    seqs = [labelled(t) for t in clean]
    for i in range(len(texts)):
        for j in range(i):
            if seqs[i] and seqs[j] and set(seqs[i]) & set(seqs[j]) and brute_similarity(seqs[i], seqs[j]) >= 0.8:
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    assert {i: find(i) for i in range(len(texts))} == {k: v for k, v in got.items() if k is not None}
    assert got[None] is None
    assert len(set(got.values())) < len(texts) - 20


def test_short_texts_with_a_word_more(spark):
    # Made-up texts of 8 to 20 words, each followed by a copy with one word more at an end, and by one that differs too much.
    rng = np.random.default_rng(6)
    rows = []
    for n in [*range(8, 21)] * 12:
        words = [f"w{i}" for i in rng.integers(0, 10**9, n)]
        rows += [words, words + ["more"] if rng.random() < 0.5 else ["more"] + words, words[:5] + ["other"] * n]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates(spark, docs).collect()}
    assert got == {i: i - (i % 3 == 1) for i in range(len(rows))}


def test_words_under_common_shingles_equal_a_plain_count():
    rng = np.random.default_rng(8)
    for _ in range(200):
        a = rng.permutation(80)
        b = np.where(rng.random(80) < rng.choice([0, 0.05, 0.2]), -1 - np.arange(80), a)[:int(rng.integers(70, 81))]
        common = {i + k for i, x in enumerate(a) if i < len(b) and b[i] == x for k in range(5)}
        full = len(common) / (len(a) + len(b) + 8 - len(common))
        got = aligned_similarity(a, b, 0.8, by_words=True)
        assert got == full if full >= 0.8 else got < 0.8
        assert got >= 0.8 or aligned_similarity(a, b, 0.8) < 0.8


def test_copies_with_scattered_changes(spark):
    # Made-up texts of 200 words: originals, and a copy of each with 3 or 5 in 100 words replaced.
    rng = np.random.default_rng(9)
    rows = []
    for g in range(160):
        words = [f"w{i}" for i in rng.integers(0, 10**6, 200)]
        copy = list(words)
        for at in rng.choice(200, 6 if g % 2 else 10, replace=False):
            copy[at] = f"new{rng.integers(0, 10**6)}"
        rows += [words, copy]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates(spark, docs, by_words=True).collect()}
    assert all(got[i] in (i, i - i % 2) for i in got)
    found = [got[2 * g + 1] == 2 * g for g in range(160)]
    assert np.mean(found[1::2]) >= 0.97 and np.mean(found[::2]) >= 0.85


def test_empty_table(spark):
    assert near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
