"""Calibrated tree ensembles as plain MLlib pipeline models.

Two ways to calibrate over k incident-whole folds:

* ensemble: for each fold, fit the trees on the other folds and a calibrator on the fold's
  own scores; the model averages the k calibrated probabilities;
* refit: fit one calibrator on out-of-fold scores and one tree model on all rows.

Calibrators are isotonic (MLlib IsotonicRegression reading the class-1 element of the
probability vector) or sigmoid (Platt scaling: a one-feature logistic regression on smoothed
targets, fitted on two weighted rows per score). The fitted result is a ``PipelineModel`` of
standard stages, so it saves and loads with MLlib's own persistence; ``predict`` reads the
calibrated columns back into one probability.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler, VectorSlicer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .evaluation import positive_probability
from .feature_sets import LABEL
from .pipeline import estimator, fit_vectors

CAL_PREFIX = "cal_p_"
FOLD_PARALLELISM = 4
CAL_VECTOR_PREFIX = "cal_prob_"


def _smoothed_rows(scored: DataFrame, score_col: str, label: str) -> DataFrame:
    """Each row twice: label 1 with weight t, label 0 with weight 1 - t (smoothed targets)."""
    totals = scored.agg(F.sum(F.col(label)).alias("P"), F.count("*").alias("n")).first()
    pos = float(totals["P"] or 0)
    neg = float(totals["n"]) - pos
    tp, tn = (pos + 1) / (pos + 2), 1 / (neg + 2)
    t = F.when(F.col(label) == 1, F.lit(tp)).otherwise(F.lit(tn))
    return (scored.select(score_col, F.lit(1.0).alias("_y"), t.alias("_w"))
            .unionByName(scored.select(score_col, F.lit(0.0).alias("_y"), (1 - t).alias("_w"))))


SCORE_DIGITS = 6


def _score_groups_as_vectors(scored: DataFrame, prob_col: str, label: str) -> DataFrame:
    """(prob vector [1 - s, s], rate, weight) per distinct rounded score s.

    MLlib finishes the isotonic fit on the driver from per-partition pools, so the scores are
    first reduced to at most 10^SCORE_DIGITS distinct points by a distributed aggregation.
    """
    s = F.round(positive_probability(prob_col), SCORE_DIGITS)
    groups = scored.groupBy(s.alias("_s")).agg(F.avg(F.col(label).cast("double")).alias("_rate"),
                                               F.count("*").cast("double").alias("_w"))
    assembled = VectorAssembler(inputCols=["_neg", "_s"], outputCol=prob_col).transform(
        groups.withColumn("_neg", 1 - F.col("_s")))
    return assembled.select(prob_col, "_rate", "_w")


def fit_calibrator(scored: DataFrame, suffix: str, method: str, label: str = LABEL) -> list:
    """Stages mapping ``prob<suffix>`` to a calibrated probability column."""
    if method == "isotonic":
        points = _score_groups_as_vectors(scored, f"prob{suffix}", label)
        iso = IsotonicRegression(featuresCol=f"prob{suffix}", featureIndex=1, labelCol="_rate", weightCol="_w",
                                 predictionCol=CAL_PREFIX + suffix.strip("_"), isotonic=True)
        return [iso.fit(points)]
    slicer = VectorSlicer(inputCol=f"prob{suffix}", outputCol=f"score{suffix}", indices=[1])
    sliced = slicer.transform(scored)
    rows = _smoothed_rows(sliced, f"score{suffix}", label)
    lr = LogisticRegression(featuresCol=f"score{suffix}", labelCol="_y", weightCol="_w", regParam=0.0,
                            standardization=False, maxIter=100, tol=1e-10,
                            probabilityCol=CAL_VECTOR_PREFIX + suffix.strip("_"),
                            rawPredictionCol=f"cal_raw{suffix}", predictionCol=f"cal_pred{suffix}")
    return [slicer, lr.fit(rows)]


def fit_calibrated_many(train: DataFrame, features, fold_col: str, kind: str = "forest",
                        methods=("isotonic",), ensemble: bool = True, label: str = LABEL,
                        prep: PipelineModel | None = None, **params) -> dict[str, PipelineModel]:
    """Fit preprocessing once on ``train`` (or use ``prep``), then the base trees over its
    folds once, and one calibrated model per method on the shared fold scores.
    Returns {method: model}."""
    prep, data = fit_vectors(train, features, (label, fold_col), prep)
    fitted = calibrated_stages(data, fold_col, kind, methods, ensemble, label, **params)
    data.unpersist()
    return {m: PipelineModel(stages=list(prep.stages) + stages) for m, stages in fitted.items()}


def calibrated_stages(data: DataFrame, fold_col: str, kind: str = "forest", methods=("isotonic",), ensemble: bool = True,
                      label: str = LABEL, **params) -> dict[str, list]:
    """Per method the fitted stages that follow the preprocessing, for ``data`` that already holds feature vectors."""
    folds = [r[0] for r in data.select(fold_col).distinct().orderBy(fold_col).collect()]
    stages = {m: [] for m in methods}
    if ensemble:
        def fit_fold(k):
            suffix = f"_{k}"
            model = estimator(kind, suffix, label=label, **params).fit(data.filter(F.col(fold_col) != k))
            held = model.transform(data.filter(F.col(fold_col) == k)).select(f"prob{suffix}", label).cache()
            calibrators = {m: fit_calibrator(held, suffix, m, label) for m in methods}
            held.unpersist()
            return model, calibrators

        # Fold fits are independent Spark jobs; a few driver threads submit them together.
        with ThreadPoolExecutor(max_workers=min(len(folds), FOLD_PARALLELISM) or 1) as pool:
            fitted = list(pool.map(fit_fold, folds))
        for model, calibrators in fitted:
            for m in methods:
                stages[m] += [model] + calibrators[m]
    else:
        oof = None
        for k in folds:
            model = estimator(kind, "_oof", label=label, **params).fit(data.filter(F.col(fold_col) != k))
            part = model.transform(data.filter(F.col(fold_col) == k)).select("prob_oof", label)
            oof = part if oof is None else oof.unionByName(part)
        oof = oof.withColumnRenamed("prob_oof", "prob_all").cache()
        full = estimator(kind, "_all", label=label, **params).fit(data)
        for m in methods:
            stages[m] += [full] + fit_calibrator(oof, "_all", m, label)
        oof.unpersist()
    return stages


def fit_calibrated(train: DataFrame, features, fold_col: str, kind: str = "forest", method: str = "isotonic",
                   ensemble: bool = True, label: str = LABEL, **params) -> PipelineModel:
    """Fit preprocessing once on ``train``, then a calibrated ensemble over its folds."""
    return fit_calibrated_many(train, features, fold_col, kind, (method,), ensemble, label, **params)[method]


def predict(model: PipelineModel, df: DataFrame, out: str = "p_unresolved") -> DataFrame:
    """Score rows with a calibrated model: the mean of its calibrated probability columns."""
    scored = model.transform(df)
    cols = [F.col(c) for c in scored.columns if c.startswith(CAL_PREFIX)]
    cols += [positive_probability(c) for c in scored.columns if c.startswith(CAL_VECTOR_PREFIX)]
    if not cols:
        cols = [positive_probability(c) for c in scored.columns if c.startswith("prob")]
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    p = F.least(F.greatest(total / F.lit(len(cols)), F.lit(0.0)), F.lit(1.0))
    return scored.withColumn(out, p)
