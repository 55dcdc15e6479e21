"""Calibration fits against independent solvers, planted signal recovery, model round trip,
and permutation that keeps each column's values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from clearstat.models import calibrated, search
from clearstat.plans import modeling


def _scores(spark, n=400):
    rng = np.random.default_rng(3)
    s = rng.choice([0.1, 0.3, 0.5, 0.7, 0.9], size=n)
    y = (rng.random(n) < 0.2 + 0.6 * s).astype(int)
    return spark.createDataFrame([(float(a), int(b)) for a, b in zip(s, y)], "score double, y int"), s, y


def planted(spark, n_incidents=600):
    """Made-up pairs whose outcome depends on a weapon count and an hour; noise columns too."""
    rng = np.random.default_rng(7)
    rows = []
    for i in range(n_incidents):
        firearms = int(rng.integers(0, 2))
        hour = int(rng.integers(0, 24))
        p = 0.15 + 0.6 * firearms + 0.2 * (hour >= 21)
        for v in range(int(rng.integers(1, 3))):
            rows.append((i, i * 10 + v, None, firearms, hour, float(rng.random()), "abc"[int(rng.integers(0, 3))],
                         int(rng.random() < p)))
    return spark.createDataFrame(rows, "incident_id long, victim_id long, offender_id long, firearms int, "
                                       "incident_hour int, noise double, letter string, unresolved int")


FEATURES = ["firearms", "incident_hour", "noise", "letter"]


def test_pairs_are_split_by_incident_without_moving_them(spark):
    rows = spark.range(300).selectExpr("id % 60 as incident_id", "id")
    parts = modeling.train_holdout(rows)
    incidents = modeling.holdout_split(rows.select("incident_id").distinct())
    for part, name in zip(parts, ("train", "holdout")):
        wanted = {r.incident_id for r in incidents.filter(F.col("split") == name).collect()}
        assert wanted and sorted(r.id for r in part.collect()) == [i for i in range(300) if i % 60 in wanted]
        assert "Join" not in part._jdf.queryExecution().executedPlan().toString()
