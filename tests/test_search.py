"""Model searches on made-up pairs whose outcome depends on a weapon count."""

from inspect import signature

import pytest

from clearstat.models import calibrated, search
from clearstat.models.feature_sets import LABEL
from clearstat.plans import modeling
from clearstat.plans.modeling import rank_importances
from test_models import FEATURES, planted


@pytest.fixture(scope="module")
def pairs(spark):
    return planted(spark, 600).cache()


def test_halving_keeps_a_third_and_triples_the_sample(spark, pairs):
    grid = {"numTrees": [1, 3, 5], "maxDepth": [2]}
    trials = search.halving_search(spark, pairs, FEATURES, grid).toPandas()
    assert trials.groupby("round").candidate.count().tolist() == [3, 1]
    assert trials.groupby("round").kept.sum().tolist() == [1, 1]
    assert trials.groupby("round").sample_share.first().tolist() == pytest.approx([1 / 3, 1])
    assert trials[trials["round"] == 1].sample_rows.item() == pairs.count()
    first = trials[trials["round"] == 0]
    winner = first.loc[first.mean_cv_brier.idxmin()]
    assert winner.kept and winner.candidate == trials[trials["round"] == 1].candidate.item()


def test_grid_search_chooses_the_least_error(spark, pairs):
    table, model = search.grid_search(spark, pairs, FEATURES, {"maxDepth": [0, 3]}, k=2)
    trials = table.toPandas()
    assert len(trials) == 2 and trials.chosen.sum() == 1
    assert trials.mean_cv_brier[trials.chosen].item() == trials.mean_cv_brier.min()
    # a tree of depth 0 cannot see the planted weapon count
    assert "3" in trials.settings[trials.chosen].item() and model.stages[-1].getMaxDepth() == 3


@pytest.mark.parametrize("gain, budget, reason, steps", [(9.0, 600.0, "gain_below_threshold", 2), (-9.0, 0.0, "time_budget", 1)])
def test_growth_ends_by_gain_or_time(spark, pairs, gain, budget, reason, steps):
    history = search.ensemble_growth(spark, pairs, FEATURES, start=2, min_gain=gain, budget_seconds=budget, maxDepth=3).toPandas()
    assert history.num_trees.tolist() == [2, 4][:steps] and set(history.stop_reason) == {reason}
    assert history.best.sum() == 1 and history.cv_skill[history.best].item() == history.cv_skill.max()


def test_importances_rank_worst_first(spark):
    drawn = spark.createDataFrame([("a", 0, 0.2), ("a", 1, 0.4), ("b", 0, -0.1), ("b", 1, 0.1)], "feature string, repeat int, importance double")
    worst, best = rank_importances(drawn).collect()
    assert (worst.feature, best.feature, worst.repeats) == ("b", "a", 2)
    assert best.mean_importance == pytest.approx(0.3) and best.std_importance == pytest.approx(0.1)
    assert [r.feature for r in rank_importances(drawn, 1).collect()] == ["b"]


def test_pruning_ranks_features_on_as_many_repeats_as_their_importance():
    repeats = [signature(f).parameters["repeats"].default for f in (modeling.feature_pruning_search, modeling.permutation_importance)]
    assert repeats == [50, 50]
