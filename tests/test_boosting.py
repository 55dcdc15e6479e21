"""Boosted trees on made-up rows: against plain loops, with missing values, going on, and stopping."""

import numpy as np
import pytest


def made_up(spark, n=900):
    rng = np.random.default_rng(5)
    a, b, noise = rng.normal(size=n), rng.integers(0, 4, n).astype(float), rng.normal(size=n)
    missing = rng.random(n) < 0.3
    y = (rng.random(n) < np.where(missing, 0.9, np.where(a > 0.3, 0.7, 0.1))).astype(int)
    rows = [(None if m else float(x), float(k), float(z), int(t), bool(i % 4 == 0)) for i, (m, x, k, z, t) in enumerate(zip(missing, a, b, noise, y))]
    return spark.createDataFrame(rows, "a double, b double, noise double, y int, held boolean").repartition(3).cache()


def log_loss(rows, p):
    return -np.mean([np.log(r[p] if r.y else 1 - r[p]) for r in rows])


def test_missing_stays_apart_and_unseen_categories_count_as_missing(spark):
    from clearstat.models.pipeline import NumbersOrNull, preprocessing
    train = spark.createDataFrame([(1, "b", 2.0), (2, "a", None), (3, None, float("nan"))], "id int, letter string, size double")
    more = spark.createDataFrame([(4, "new", 5.0), (5, "b", None)], "id int, letter string, size double")
    got = {r.id: (r.letter, r["size"]) for r in NumbersOrNull(train, ["letter", "size"]).transform(train.unionAll(more)).collect()}
    assert got == {1: (1, 2), 2: (0, None), 3: (None, None), 4: (None, 5), 5: (1, None)}
    filled = preprocessing(train, ["letter"]).fit(train).transform(more).select("letter__ord").collect()
    assert [r[0] for r in filled] == [-1, 1]
