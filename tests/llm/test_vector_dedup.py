import numpy as np

from clearstat.llm import vector_dedup
from clearstat.llm.vector_dedup import near_duplicate_vectors


def test_links_match_brute_force(spark):
    # Made-up vectors: random ones, tight groups, exact copies, and rows that must not link.
    rng = np.random.default_rng(2)
    vectors, labels = [], []
    for group in range(12):
        centre = rng.normal(size=32)
        for _ in range(int(rng.integers(1, 90))):
            vectors.append(centre + rng.normal(size=32) * rng.choice([0.08, 0.16]))
            labels.append(group % 2)
    vectors += list(rng.normal(size=(1500, 32)))
    labels += [0] * 1500
    vectors += [vectors[0]] * 20 + [vectors[0] * 3]
    labels += [0] * 20 + [0]
    rows = [(i * 3, [float(x) for x in v], l) for i, (v, l) in enumerate(zip(vectors, labels))]
    odd = [(90001, None, 0), (90002, [0.0] * 32, 0), (90003, [float("nan")] * 32, 0), (90004, [None] * 32, 0), (90005, rows[0][1], None), (90006, [], 0), (90007, [1.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").repartition(4)
    got = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(spark, table).collect()}

    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(near, False)
    least = np.arange(len(rows))
    for _ in range(len(rows)):
        new = np.minimum(least, np.where(near, least, len(rows)).min(1))
        if (new == least).all():
            break
        least = new
    assert near.sum() > 1000
    assert {k: got[k] for k, _, _ in rows} == {r[0]: (int(n), int(c) * 3) for r, n, c in zip(rows, near.sum(1), least)}
    assert all(got[i] == (0, i) for i, _, _ in odd)


def test_empty_table(spark):
    assert near_duplicate_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0


def test_one_group_holds_a_third_of_all_vectors(spark, monkeypatch):
    """A dense group of made-up vectors is searched and counted in blocks; links between shards are not lost."""
    monkeypatch.setattr(vector_dedup, "LARGE_SHARD", 300)
    monkeypatch.setattr(vector_dedup, "BLOCK_VECTORS", 100)
    monkeypatch.setattr(vector_dedup, "SHARD_VECTORS", 60)
    rng = np.random.default_rng(5)
    centre = rng.normal(size=32)
    pairs = np.repeat(rng.normal(size=(600, 32)), 2, axis=0)
    vectors = np.concatenate([centre + rng.normal(size=(600, 32)) * 0.1, pairs + rng.normal(size=pairs.shape) * 0.05])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in near_duplicate_vectors(spark, table).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    truth = (unit @ unit.T >= 0.98).sum(1) - 1
    found = np.array([got[i] for i in range(len(vectors))])
    assert (found[:600] == truth[:600]).all() and truth[:600].max() > 500
    assert (found <= truth).all() and found[600:].sum() >= 0.99 * truth[600:].sum() > 1000
