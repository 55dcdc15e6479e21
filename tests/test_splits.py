"""Splits and folds: incident-whole, complete, stable shares, balanced, order-independent."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from clearstat.operators import splits
from clearstat.plans import splits as split_plans


@pytest.fixture(scope="module")
def units(spark):
    return spark.range(0, 5003).select(F.col("id").alias("incident_id"))


def test_share_split_is_stable(spark, units):
    a = splits.share_split(units, "incident_id", [("holdout", 0.2), ("train", 1.0)], seed=1).toPandas()
    assert len(a) == 5003 and a.incident_id.is_unique
    assert abs((a.split == "holdout").mean() - 0.2) < 0.02
    shuffled = units.union(units).distinct().repartition(7)
    b = splits.share_split(shuffled, "incident_id", [("holdout", 0.2), ("train", 1.0)], seed=1).toPandas()
    merged = a.merge(b, on="incident_id")
    assert (merged.split_x == merged.split_y).all()


def test_more_units_move_no_earlier_one(spark):
    shares = [("holdout", 0.15), ("eval", 0.17), ("train", 1.0)]
    small, large = (splits.share_split(spark.range(n).withColumnRenamed("id", "incident_id"), "incident_id", shares).toPandas().set_index("incident_id").split
                    for n in (15000, 20000))
    assert (small == large[:15000].reindex(small.index)).all()
    assert (large.value_counts(normalize=True) - pd.Series({"train": 0.7055, "eval": 0.1445, "holdout": 0.15})).abs().max() < 0.01


def test_small_split_has_both_sides(spark):
    tiny = spark.range(0, 10).select(F.col("id").alias("incident_id"))
    out = splits.share_split(tiny, "incident_id", [("holdout", 0.2), ("train", 1.0)]).toPandas()
    assert set(out.split) == {"holdout", "train"}


def test_round_robin_balances_sizes_and_strata(spark):
    rows = [(i, 1 + (i * 7919) % 6, i % 3 == 0) for i in range(600)]
    df = spark.createDataFrame(rows, "incident_id long, size int, flag boolean")
    out = splits.round_robin_folds(df, "incident_id", 5, size_col="size").toPandas()
    totals = out.groupby("fold")["size"].sum()
    assert totals.max() - totals.min() <= out["size"].max()
    strat = splits.round_robin_folds(df, "incident_id", 5, strata="flag").toPandas()
    counts = strat.groupby(["flag", "fold"]).size().unstack()
    assert (counts.max(axis=1) - counts.min(axis=1)).max() <= 1


def test_registered_splits_obey_their_laws(spark, small_dir):
    g = split_plans.group_kfold(spark, small_dir).toPandas()
    assert g.groupby("incident_id").fold.nunique().max() == 1
    sizes = g.groupby("incident_id").size()
    per_fold = g.groupby("fold").size()
    assert per_fold.max() - per_fold.min() <= sizes.max()
    three = split_plans.three_way_group_split(spark, small_dir).toPandas()
    assert three.incident_id.is_unique and set(three.split) == {"train", "eval", "holdout"}
    check = split_plans.split_conservation_check(spark, small_dir).first()
    assert check.train_rows + check.holdout_rows == check.input_rows
    assert (check.missing_rows, check.extra_rows, check.shared_incidents) == (0, 0, 0)
    s = split_plans.stratified_kfold(spark, small_dir).toPandas()
    counts = s.groupby(["unresolved", "fold"]).size().unstack()
    assert (counts.max(axis=1) - counts.min(axis=1)).max() <= 1
    assert isinstance(counts, pd.DataFrame)


def test_conservation_counts_lost_added_and_shared_rows(spark):
    labelled = spark.createDataFrame([(1, 0), (1, 0), (2, 1), (3, 1), (None, 0)], "incident_id long, unresolved int")
    split = spark.createDataFrame([(1, 0, "train"), (1, 0, "holdout"), (2, 1, "train"), (2, 1, "train"), (None, 0, "train")],
                                  "incident_id long, unresolved int, split string")
    found = split_plans.conservation(labelled, split).first().asDict()
    assert found == {"input_rows": 5, "train_rows": 4, "holdout_rows": 1, "missing_rows": 1, "extra_rows": 1, "shared_incidents": 1}
