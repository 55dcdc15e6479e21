from hashlib import sha256

import numpy as np

import corpus_pipeline


def test_encoded_texts_decode_to_themselves(spark):
    texts = ["Two  words\n", "é 日本語 🙂", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in corpus_pipeline.encode_texts(spark, docs, "").collect()}
    assert {i: r.decoded_sha256 for i, r in got.items()} == {i: sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)}
    assert all(r.n_tokens == len(r.ids) for r in got.values())


def test_filtering_stages_remove_what_they_are_for(spark, tmp_path):
    """Made-up documents: near copies, a passage that two share, benchmark text, and clean ones that stay as they are."""
    rng = np.random.default_rng(7)
    words = ["".join(rng.choice(list("aeioulnrstkm"), 7)) for _ in range(3000)]
    made = lambda size: " ".join(rng.choice(words, size))
    clean, passage, item = [made(150) for _ in range(10)], made(80), made(30)
    texts = clean + [clean[0], clean[1] + " more", made(60) + " " + passage + " " + made(60), made(60) + " " + passage + " " + made(60), made(20) + " " + item, None]
    docs = spark.createDataFrame([(i, t, "xx", "s", len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    ids = lambda df: {r.doc_id for r in df.collect()}
    folder, everything = str(tmp_path), set(range(len(texts)))
    assert ids(corpus_pipeline.drop_near_copies(spark, docs, folder)) == everything - {10, 11}
    assert ids(corpus_pipeline.drop_contaminated(spark, docs, folder)) == everything - {14}
    unique = docs.filter("doc_id not in (10, 11)")
    cut = corpus_pipeline.cut_repeated_passages(spark, unique, folder)
    assert cut.columns == docs.columns
    found = {r.doc_id: r.text for r in cut.collect()}
    assert all(found[i] == texts[i] for i in range(10)) and passage not in found[12] + found[13]


def test_repeated_passage_of_fifty_words_goes(spark):
    """Made-up documents: two share 51 words that take fewer than 400 bytes, two share only 20 words."""
    rng = np.random.default_rng(11)
    words = ["".join(rng.choice(list("aeioulnrstkm"), 5)) for _ in range(3000)]
    made = lambda size: " ".join(rng.choice(words, size))
    long, short = made(51), made(20)
    texts = [f"{made(60)} {shared} {made(60)}" for shared in (long, long, short, short)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert all(long not in found[i].text and len(found[i].text) == found[i].n_chars == len(texts[i]) - len(long) - 2 for i in (0, 1))
    assert [found[2].text, found[3].text] == texts[2:]


def test_toxic_documents_go(spark, tmp_path):
    # "blockhead" stands for an insult in these made-up texts.
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("aeioulnrst"), 6)) for _ in range(300)]
    texts = [" ".join(rng.choice(words, 60)) + (" you blockhead" if i % 2 else "") for i in range(400)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = {r.doc_id for r in corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).collect()}
    assert kept == {i for i in range(401) if i % 2 == 0}
