"""Homicide outcome models: training, calibration, comparison, search, explanation, scoring.

All queries start from the model table (pair grain), checkpointed to the shared checkpoint
folder so the iterative fits read a short lineage. Holdout and folds keep incidents whole.
Registered settings are small (about ten trees, depth five, two to four folds) so every query
runs in seconds to minutes; the functions take the settings as arguments.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import calibrated, explain, feature_sets as fs, search
from ..models.evaluation import positive_probability
from ..models.pipeline import FEATURES_COL, estimator, feature_names, fit_vectors, preprocessing
from ..operators import extract, metrics, splits
from ..session import cut_lineage, scratch_path
from ..sources.parquet import Tables
from ..sources.snapshot import write_snapshot
from .splits import holdout_split

FOREST_SETTINGS = dict(numTrees=10, maxDepth=5)
CAL_FOLDS = 3


def model_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The model table, checkpointed (reliable checkpoint in the shared folder)."""
    table = extract.model_table(extract.wide_extract(Tables(spark, folder)))
    return cut_lineage(spark, table)


def train_holdout(rows: DataFrame, test_share: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Split pairs by their incidents (seed 1). A pair's part follows from its incident's id alone, so no rows are moved."""
    tagged = holdout_split(rows, fs.GROUP, test_share)
    return (tagged.filter(F.col("split") == "train").drop("split"),
            tagged.filter(F.col("split") == "holdout").drop("split"))


def _fit_calibrated(train: DataFrame, features=fs.FULL, kind: str = "forest", method: str = "isotonic",
                    ensemble: bool = True, k: int = CAL_FOLDS, **params) -> PipelineModel:
    folded = search.group_folds(train, k)
    settings = {**FOREST_SETTINGS, **params} if kind == "forest" else params
    return calibrated.fit_calibrated(folded, list(features), "fold", kind, method, ensemble, **settings)


def calibrated_forest_holdout(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrated forest trained on 80% of incidents; unresolved chance of each holdout pair."""
    train, holdout = train_holdout(model_rows(spark, folder))
    # Many trees with large leaves and a two-parameter calibration keep their skill on few incidents too.
    model = _fit_calibrated(train, method="sigmoid", numTrees=50, maxDepth=4, minInstancesPerNode=10)
    return calibrated.predict(model, holdout).select(*fs.PAIR_KEYS, "p_unresolved")


def _score_row(scored: DataFrame, p: str, name: str, extra: dict | None = None) -> DataFrame:
    table = metrics.score_table(scored, p, fs.LABEL)
    cols = [F.lit(name).alias("model")] + [F.lit(v).alias(k) for k, v in (extra or {}).items()]
    return table.select(*cols, F.col("rows").alias("holdout_rows"), "brier", "skill", "log_loss")


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout Brier score and skill of forest and boosted models, with and without calibration.

    Both families share one fitted preprocessing and one fold assignment, and are fitted
    concurrently; each family's calibrators share its per-fold trees.
    """
    from concurrent.futures import ThreadPoolExecutor

    train, holdout = train_holdout(model_rows(spark, folder))
    features = list(fs.FULL)
    folded = search.group_folds(train, CAL_FOLDS)
    prep, vectors = fit_vectors(folded, features, (fs.LABEL,))

    def family(kind_params):
        kind, params = kind_params
        raw = PipelineModel(stages=list(prep.stages) + [estimator(kind, **params).fit(vectors)])
        scored = raw.transform(holdout).withColumn("_p", positive_probability("prob"))
        rows = [_score_row(scored, "_p", f"{kind}_uncalibrated")]
        models = calibrated.fit_calibrated_many(folded, features, "fold", kind, ("isotonic", "sigmoid"),
                                                prep=prep, **params)
        rows += [_score_row(calibrated.predict(m, holdout), "p_unresolved", f"{kind}_{method}")
                 for method, m in models.items()]
        return rows

    with ThreadPoolExecutor(max_workers=2) as pool:
        parts = [r for rows in pool.map(family, (("forest", FOREST_SETTINGS), ("boosted", {"maxIter": 20, "maxDepth": 3})))
                 for r in rows]
    result = parts[0]
    for o in parts[1:]:
        result = result.unionByName(o)
    return result


def calibrated_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    """Ensemble of per-fold calibrated forests versus one refit forest calibrated out of fold."""
    train, holdout = train_holdout(model_rows(spark, folder))
    out = None
    for ensemble in (True, False):
        model = _fit_calibrated(train, ensemble=ensemble)
        row = _score_row(calibrated.predict(model, holdout), "p_unresolved",
                         "ensemble" if ensemble else "refit_out_of_fold", {"folds": CAL_FOLDS})
        out = row if out is None else out.unionByName(row)
    return out


INCIDENT_FEATURES = ("incident_year", "incident_monthday", "incident_yearday", "incident_hour", "report_date_flag",
                     "state_abbr", "agency_type_name", "population", "officer_rate", "large_city")


def incident_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Incident-grain features and label for every homicide incident."""
    from ..operators import cohort
    t = Tables(spark, folder)
    out = cohort.incident_outcomes(t.offenses, t.arrestees, t.incidents, t.code_lookups, keep_absent=True)
    agency = (t.agency_years.groupBy("agency_id", "data_year")
              .agg(F.min(F.struct("yearly_agency_id", "state_abbr", "agency_type_name", "population",
                                  "officer_rate")).alias("_a")))
    trusted = F.coalesce(F.col("report_date_flag") == "f", F.lit(False))
    d = F.col("incident_date")
    return (out.join(agency, ["agency_id", "data_year"], "left")
            .select("incident_id",
                    F.when(trusted, F.year(d)).cast("int").alias("incident_year"),
                    F.when(trusted, F.dayofmonth(d)).cast("int").alias("incident_monthday"),
                    F.when(trusted, F.dayofyear(d)).cast("int").alias("incident_yearday"),
                    F.when(trusted, F.col("incident_hour")).cast("int").alias("incident_hour"),
                    F.when(trusted, 0).otherwise(1).alias("report_date_flag"),
                    F.col("_a.state_abbr").alias("state_abbr"), F.col("_a.agency_type_name").alias("agency_type_name"),
                    F.when(F.col("_a.population") != 0, F.col("_a.population")).cast("int").alias("population"),
                    F.col("_a.officer_rate").cast("double").alias("officer_rate"),
                    (F.col("agency_id") == 10001).cast("int").alias("large_city"),
                    F.col("unresolved").cast("int").alias("unresolved")))


def model_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit a calibrated forest on incident features, save it, load it back, score both ways."""
    rows = cut_lineage(spark, incident_rows(spark, folder))
    model = _fit_calibrated(rows, INCIDENT_FEATURES)
    path = path or scratch_path(spark, "calibrated-forest")
    model.write().overwrite().save(path)
    loaded = PipelineModel.load(path)
    before = calibrated.predict(model, rows, "p_before").select("incident_id", "p_before")
    after = calibrated.predict(loaded, rows, "p_after").select("incident_id", "p_after")
    return before.join(after, "incident_id")


GRID = {"numTrees": [5, 10], "maxDepth": [3, 5, 7], "featureSubsetStrategy": ["sqrt", "7"]}


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Twelve forest settings cross-validated on four incident-whole folds; best refit."""
    train, _ = train_holdout(model_rows(spark, folder))
    table, _best = search.grid_search(spark, train, list(fs.FULL), GRID, k=4)
    return table


HALVING_GRID = {"maxDepth": [3, 5, 7], "minInstancesPerNode": [1, 5, 20], "numTrees": [10]}


def halving_search(spark: SparkSession, folder: str) -> DataFrame:
    """Successive halving over nine forest settings on growing incident samples."""
    train, _ = train_holdout(model_rows(spark, folder))
    return search.halving_search(spark, train, list(fs.FULL), HALVING_GRID)


def forest_model_search(spark: SparkSession, folder: str) -> DataFrame:
    """Halving search for forest settings, then a calibrated forest scored on the holdout."""
    train, holdout = train_holdout(model_rows(spark, folder))
    trials = search.halving_search(spark, train, list(fs.FULL), HALVING_GRID)
    best = search.best_from_trials(trials, HALVING_GRID)
    model = _fit_calibrated(train, **best)
    return _score_row(calibrated.predict(model, holdout), "p_unresolved", "calibrated_forest",
                      {"settings": str(sorted(best.items()))})


def forest_growth_search(spark: SparkSession, folder: str, budget_seconds: float = 900.0) -> DataFrame:
    """Double the tree count until cross-validated skill gains under 1% or time runs out."""
    train, _ = train_holdout(model_rows(spark, folder))
    return search.ensemble_growth(spark, train, list(fs.FULL), start=5, budget_seconds=budget_seconds,
                                  maxDepth=5)


def _holdout_model(spark, folder, features=fs.FULL):
    train, holdout = train_holdout(model_rows(spark, folder))
    return _fit_calibrated(train, features), train, holdout.cache()


def reduced_feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout skill of the full model and of the model without 22 year and agency columns."""
    train, holdout = train_holdout(model_rows(spark, folder))
    reduced = [c for c in fs.FULL if c not in fs.YEAR_AND_AGENCY]
    out = None
    for name, features in (("full", list(fs.FULL)), ("reduced", reduced)):
        model = _fit_calibrated(train, features)
        row = _score_row(calibrated.predict(model, holdout), "p_unresolved", name, {"features": len(features)})
        out = row if out is None else out.unionByName(row)
    return out


def permutation_importance(spark: SparkSession, folder: str, repeats: int = 50) -> DataFrame:
    """Drop in holdout Brier skill per shuffled raw feature column, fifty repeats."""
    model, _train, holdout = _holdout_model(spark, folder)
    return explain.permutation_importance(model, holdout, list(fs.FULL), repeats=repeats)


def rank_importances(importances: DataFrame, k: int | None = None) -> DataFrame:
    """Mean and population standard deviation per feature, worst (lowest mean) first."""
    ranked = (importances.groupBy("feature").agg(F.avg("importance").alias("mean_importance"),
                                                 F.stddev_pop("importance").alias("std_importance"),
                                                 F.count("*").alias("repeats"))
              .orderBy("mean_importance", "feature"))
    return ranked.limit(k) if k else ranked


def importance_rank(spark: SparkSession, folder: str, k: int = 15) -> DataFrame:
    """The k features with the lowest mean permutation importance, with their spread."""
    return rank_importances(permutation_importance(spark, folder), k)


NUMERIC_PD = ("num_of_victims", "num_of_killers", "incident_hour", "population")
CATEGORICAL_PD = ("sex_code", "victim_type_name", "criminal_act_name", "state_abbr")


def partial_dependence_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Mean predicted unresolved chance with a numeric feature forced to each grid value."""
    model, _train, holdout = _holdout_model(spark, folder)
    return explain.partial_dependence(model, holdout, explain.numeric_grids(holdout, list(NUMERIC_PD)))


def partial_dependence_categorical(spark: SparkSession, folder: str) -> DataFrame:
    """Mean predicted unresolved chance with a categorical feature forced to each level."""
    model, _train, holdout = _holdout_model(spark, folder)
    return explain.partial_dependence(model, holdout, explain.categorical_grids(holdout, list(CATEGORICAL_PD)))


def extremes(curves: DataFrame) -> DataFrame:
    """Per feature, the grid values with the highest and lowest mean prediction (first wins ties)."""
    key = F.struct(F.col("mean_prediction"), (-F.col("grid_index")).alias("_first"), F.col("value"))
    low = F.struct((-F.col("mean_prediction")).alias("_m"), (-F.col("grid_index")).alias("_first"), F.col("value"))
    return curves.groupBy("feature").agg(
        F.max(key).getField("value").alias("highest_value"), F.max("mean_prediction").alias("highest_mean"),
        F.max(low).getField("value").alias("lowest_value"), F.min("mean_prediction").alias("lowest_mean"))


def dependence_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Highest- and lowest-prediction grid values of the partial dependence curve of every feature."""
    model, _train, holdout = _holdout_model(spark, folder)
    numeric, categorical = fs.split_by_type(holdout, fs.FULL)
    grids = explain.numeric_grids(holdout, numeric) | explain.categorical_grids(holdout, categorical)
    return extremes(explain.partial_dependence(model, holdout, grids))


def split_count_importance(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Number of splits on each named feature in a fitted boosted model, read from its saved
    node table (leaves carry no split)."""
    train, _ = train_holdout(model_rows(spark, folder))
    from pyspark.ml import Pipeline
    model = Pipeline(stages=preprocessing(train, list(fs.FULL)).getStages()
                     + [estimator("boosted", maxIter=20, maxDepth=3)]).fit(train)
    path = path or scratch_path(spark, "boosted-model")
    model.stages[-1].write().overwrite().save(path)
    nodes = spark.read.parquet(os.path.join(path, "data"))
    names = feature_names(PipelineModel(stages=model.stages[:-1]))
    index = spark.createDataFrame(list(enumerate(names)), "feature_index int, feature string")
    splits_used = (nodes.select(F.col("nodeData.split.featureIndex").alias("feature_index"))
                   .filter(F.col("feature_index") >= 0).groupBy("feature_index").agg(F.count("*").alias("splits")))
    return (F.broadcast(index).join(splits_used, "feature_index", "left")
            .select("feature", F.coalesce(F.col("splits"), F.lit(0)).cast("bigint").alias("splits")))


def feature_pruning_search(spark: SparkSession, folder: str, repeats: int = 50) -> DataFrame:
    """Backward elimination: rank by permutation importance on the evaluation part, drop the
    worst feature, refit, and stop after the first evaluation skill below the starting score.
    Selection uses the evaluation part only, never the final holdout."""
    rows = model_rows(spark, folder)
    tagged = splits.share_split(rows, fs.GROUP, [("holdout", 0.15), ("eval", 0.17), ("train", 1.0)], seed=1)
    train, valid = tagged.filter(F.col("split") == "train").drop("split"), tagged.filter(F.col("split") == "eval").drop("split").cache()
    features = list(fs.FULL)
    prep, vectors = fit_vectors(search.group_folds(train, CAL_FOLDS), features, (fs.LABEL, "fold"))
    model = PipelineModel(stages=list(prep.stages) + calibrated.calibrated_stages(vectors, "fold", **FOREST_SETTINGS)["isotonic"])
    start = metrics.score_table(calibrated.predict(model, valid), "p_unresolved", fs.LABEL).first()["skill"]
    order = [r["feature"] for r in rank_importances(
        explain.permutation_importance(model, valid, features, repeats=repeats)).collect()]
    judged = prep.transform(valid).select(FEATURES_COL, fs.LABEL).cache()
    scores = search.skills_without(vectors, judged, feature_names(prep), order[:len(features) - 1], "fold", **FOREST_SETTINGS)
    trace = [(0, None, len(features), start, True)]
    for step, (feature, score) in enumerate(zip(order, scores), start=1):
        kept = score is not None and start is not None and score >= start
        trace.append((step, feature, len(features) - step, score, kept))
        if not kept:
            break
    for frame in (vectors, judged, valid):
        frame.unpersist()
    return spark.createDataFrame(trace, "step int, dropped_feature string, features int, eval_skill double, "
                                        "accepted boolean")


def wide_incident_extract(spark: SparkSession, folder: str, out_root: str | None = None,
                          snapshot_date: str | None = None) -> DataFrame:
    """The wide decoded homicide extract at pair grain, arrests included, saved as a dated snapshot."""
    t = Tables(spark, folder)
    wide = extract.with_arrests_and_names(extract.wide_extract(t), t)
    return write_snapshot(spark, wide, "wide_incident_extract", out_root, snapshot_date)


def model_table_build(spark: SparkSession, folder: str, out_root: str | None = None,
                      snapshot_date: str | None = None) -> DataFrame:
    """The model table (features, indicators, label) saved as a dated snapshot."""
    table = extract.model_table(extract.wide_extract(Tables(spark, folder)))
    return write_snapshot(spark, table, "model_table", out_root, snapshot_date)
