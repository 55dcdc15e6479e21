"""Model search on incident-whole folds: grid search, successive halving, ensemble growth and backward feature elimination.

The driver only sequences fits and collects metrics; every fit and every evaluation is a
distributed MLlib job over the cached training frame.
"""

from __future__ import annotations

import itertools
import time
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import metrics, splits
from .calibrated import calibrated_stages, predict
from .evaluation import BrierEvaluator, positive_probability
from .feature_sets import GROUP, LABEL
from .pipeline import FEATURES_COL, estimator, fit_vectors


def group_folds(df: DataFrame, k: int, seed: int = 11, group: str = GROUP) -> DataFrame:
    """Add ``fold``: incident-whole folds balanced by pair count (descending round-robin)."""
    sizes = df.groupBy(group).agg(F.count("*").alias("_size"))
    folds = splits.round_robin_folds(sizes, group, k, seed=seed, size_col="_size").select(group, "fold")
    return df.join(folds, group)


def vectorised(df: DataFrame, features, keep=(), label: str = LABEL) -> DataFrame:
    """Fit the feature preprocessing once and return the cached (features, label, keep...)
    frame. Only unsupervised statistics (medians, category codes) are shared across folds."""
    return fit_vectors(df, features, (label, *keep))[1]


def cv_score(df: DataFrame, features, kind: str, params: dict, fold_col: str = "fold", label: str = LABEL) -> dict:
    """Mean Brier and Brier skill over the folds of ``df`` for one setting. ``df`` may be raw
    (preprocessing is fitted once) or already hold the assembled ``features`` vector."""
    if "features" not in df.columns:
        df = vectorised(df, features, keep=[fold_col], label=label)
    folds = [r[0] for r in df.select(fold_col).distinct().collect()]
    briers, skills = [], []
    for k in sorted(folds):
        train, test = df.filter(F.col(fold_col) != k), df.filter(F.col(fold_col) == k)
        model = estimator(kind, **params).fit(train)
        row = metrics.score_table(model.transform(test).select(positive_probability("prob").alias("_p"), label),
                                  "_p", label).first()
        briers.append(row["brier"])
        if row["skill"] is not None:
            skills.append(row["skill"])
    return {"brier": sum(briers) / len(briers), "skill": sum(skills) / len(skills) if skills else None}


def grid_search(spark: SparkSession, train: DataFrame, features, grid: dict, k: int = 4, kind: str = "forest",
                parallelism: int = 4) -> tuple[DataFrame, object]:
    """Cross-validate every setting of ``grid`` on k incident-whole folds with MLlib's
    CrossValidator (fold column, parallel fits) over the vectorised frame; the best setting is
    refit on all rows. Returns (trial table, preprocessing + refit best model)."""
    folded = group_folds(train, k)
    prep, data = fit_vectors(folded, features, (LABEL, "fold"))
    est = estimator(kind)
    builder = ParamGridBuilder()
    for name, values in grid.items():
        builder = builder.addGrid(est.getParam(name), values)
    maps = builder.build()
    cv = CrossValidator(estimator=est, estimatorParamMaps=maps, evaluator=BrierEvaluator("prob"), foldCol="fold",
                        numFolds=k, parallelism=parallelism, seed=1)
    fitted = cv.fit(data)
    best = min(range(len(maps)), key=lambda i: fitted.avgMetrics[i])
    rows = []
    for i, (pm, score) in enumerate(zip(maps, fitted.avgMetrics)):
        settings = {p.name: v for p, v in pm.items()}
        rows.append((i, str(sorted(settings.items())), float(score), i == best))
    table = spark.createDataFrame(rows, "candidate int, settings string, mean_cv_brier double, chosen boolean")
    data.unpersist()
    return table, PipelineModel(stages=list(prep.stages) + [fitted.bestModel])


def expand_grid(grid: dict) -> list[dict]:
    names = list(grid)
    return [dict(zip(names, values)) for values in itertools.product(*[grid[n] for n in names])]


def parallel_scores(data: DataFrame, features, kind: str, candidates: dict, parallelism: int = 4) -> dict:
    """Mean cross-validated Brier of each candidate; candidates are fitted from a few driver
    threads at once, so their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = {i: pool.submit(cv_score, data, features, kind, params) for i, params in candidates.items()}
        return {i: f.result()["brier"] for i, f in futures.items()}


def halving_search(spark: SparkSession, train: DataFrame, features, grid: dict, kind: str = "forest",
                   factor: int = 3, k: int = 2, seed: int = 5, group: str = GROUP, parallelism: int = 4) -> DataFrame:
    """Successive halving: every candidate starts on a small incident-hash sample; each round
    keeps the best 1/factor of candidates and multiplies the sampled incidents by ``factor``.
    Samples are nested (an incident in a smaller sample is in every larger one).
    Returns the trial table."""
    candidates = expand_grid(grid)
    rounds = 0
    while factor ** rounds < len(candidates):
        rounds += 1
    u = splits.unit_hash(F.col(group), seed)
    data = vectorised(group_folds(train.withColumn("_u", u), k), features, keep=["fold", "_u"])
    trials = []
    alive = list(range(len(candidates)))
    for r in range(rounds + 1):
        share = min(1.0, float(factor) ** (r - rounds))
        sample = data.filter(F.col("_u") < share) if share < 1.0 else data
        n_rows = sample.count()
        scores = parallel_scores(sample, features, kind, {i: candidates[i] for i in alive}, parallelism)
        keep = max(1, len(alive) // factor)
        ranked = sorted(alive, key=lambda i: (scores[i], i))
        for i in alive:
            trials.append((r, i, str(sorted(candidates[i].items())), share, n_rows, scores[i], i in ranked[:keep]))
        alive = ranked[:keep]
        if len(alive) == 1 and share >= 1.0:
            break
    data.unpersist()
    return spark.createDataFrame(trials, "round int, candidate int, settings string, sample_share double, "
                                         "sample_rows bigint, mean_cv_brier double, kept boolean")


def best_from_trials(trials: DataFrame, grid: dict) -> dict:
    last = trials.agg(F.max("round")).first()[0]
    row = trials.filter((F.col("round") == last) & F.col("kept")).orderBy("mean_cv_brier", "candidate").first()
    return expand_grid(grid)[row["candidate"]]


def ensemble_growth(spark: SparkSession, train: DataFrame, features, start: int = 5, min_gain: float = 0.01,
                    budget_seconds: float = 600.0, k: int = 2, **params) -> DataFrame:
    """Double the tree count while cross-validated skill gains at least ``min_gain`` (relative)
    and time remains. Returns the history; the best row is flagged (not merely the last)."""
    data = vectorised(group_folds(train, k), features, keep=["fold"])
    history = []
    began = time.time()
    trees, previous = start, None
    while True:
        t0 = time.time()
        skill = cv_score(data, features, "forest", {**params, "numTrees": trees})["skill"]
        history.append([trees, skill, time.time() - t0])
        if previous is not None and (skill is None or skill < previous + min_gain * abs(previous)):
            stop = "gain_below_threshold"
            break
        if time.time() - began > budget_seconds:
            stop = "time_budget"
            break
        previous, trees = skill, trees * 2
    data.unpersist()
    best = max(range(len(history)), key=lambda i: (history[i][1] if history[i][1] is not None else float("-inf")))
    rows = [(h[0], h[1], h[2], i == best, stop) for i, h in enumerate(history)]
    return spark.createDataFrame(rows, "num_trees int, cv_skill double, seconds double, best boolean, stop_reason string")


def skills_without(train: DataFrame, judged: DataFrame, names: list[str], order: list[str], fold_col: str,
                   parallelism: int = 4, **params) -> Iterator[float | None]:
    """Brier skill of a calibrated forest on ``judged`` without the first feature of ``order``, without the first two, and so on.

    Both frames hold vectors of the features ``names``, which are only cut for each fit. A few fits run at
    once; no more are begun than the caller asks for, but for these.
    """
    def skill(dropped: list[str]) -> float | None:
        cut = VectorSlicer(inputCol=FEATURES_COL, outputCol="_kept", indices=[i for i, name in enumerate(names) if name not in dropped])
        kept, scored = (cut.transform(df).drop(FEATURES_COL).withColumnRenamed("_kept", FEATURES_COL) for df in (train, judged))
        model = PipelineModel(stages=calibrated_stages(kept, fold_col, **params)["isotonic"])
        return metrics.score_table(predict(model, scored), "p_unresolved", LABEL).first()["skill"]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        for start in range(0, len(order), parallelism):
            yield from pool.map(skill, [order[:end] for end in range(start + 1, min(start + parallelism, len(order)) + 1)])
