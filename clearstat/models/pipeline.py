"""Feature preprocessing and tree-ensemble classifiers as MLlib pipelines.

Numbers are filled with training medians (MLlib's Imputer, an approximate median); text
categories get 'null_value' for null and are coded by sorted order (unseen categories get -1); codes are re-emitted without category metadata so trees split them as
ordered numbers; everything is assembled into one vector.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import Imputer, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.preprocess import NULL_CATEGORY
from .feature_sets import LABEL, split_by_type

FEATURES_COL = "features"
TASK_ROWS = 250_000


def usable_numeric(train: DataFrame, numeric: list[str]) -> list[str]:
    """Numeric features with at least one training value (an all-null column cannot be filled)."""
    if not numeric:
        return []
    row = train.agg(*[F.count(F.col(c)).alias(c) for c in numeric]).first()
    return [c for c in numeric if row[c] > 0]


def category_codes(train: DataFrame, columns: list[str], out: list[str]) -> StringIndexerModel:
    """Codes of the training categories by sorted order; nulls and unseen categories get the next code."""
    return StringIndexer(inputCols=columns, outputCols=out, stringOrderType="alphabetAsc", handleInvalid="keep").fit(train)


class NumbersOrNull:
    """Features as numbers in which what is missing stays null, also categories that training did not have."""

    def __init__(self, train: DataFrame, features):
        self.numeric, self.categorical = split_by_type(train, features)
        self.features = list(features)
        self._codes = category_codes(train, self.categorical, [c + "__idx" for c in self.categorical]) if self.categorical else None

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the features of ``df``; other columns stay."""
        others = [c for c in df.columns if c not in self.features]
        columns = {c: F.nanvl(F.col(c).cast("double"), F.lit(None)) for c in self.numeric}
        if self._codes:
            df = self._codes.transform(df)
            columns |= {c: F.when(F.col(c + "__idx") < len(labels), F.col(c + "__idx")) for c, labels in zip(self.categorical, self._codes.labelsArray)}
        return df.select(*others, *(columns[c].alias(c) for c in self.features))


def preprocessing(train: DataFrame, features) -> Pipeline:
    numeric, categorical = split_by_type(train, features)
    numeric = usable_numeric(train, numeric)
    stages = []
    if numeric:
        stages.append(Imputer(inputCols=numeric, outputCols=[c + "__num" for c in numeric], strategy="median"))
    if categorical:
        fill = ", ".join(f"coalesce(`{c}`, '{NULL_CATEGORY}') AS `{c}__cat`" for c in categorical)
        filled = SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__")
        codes = category_codes(filled.transform(train), [c + "__cat" for c in categorical], [c + "__idx" for c in categorical])
        plain = ", ".join(f"CASE WHEN `{c}__idx` < {len(labels)} THEN `{c}__idx` ELSE -1.0 END AS `{c}__ord`"
                          for c, labels in zip(categorical, codes.labelsArray))
        stages += [filled, codes, SQLTransformer(statement=f"SELECT *, {plain} FROM __THIS__")]
    inputs = [c + "__num" for c in numeric] + [c + "__ord" for c in categorical]
    stages.append(VectorAssembler(inputCols=inputs, outputCol=FEATURES_COL, handleInvalid="keep"))
    return Pipeline(stages=stages)


def fit_vectors(df: DataFrame, features, keep=(), prep: PipelineModel | None = None) -> tuple[PipelineModel, DataFrame]:
    """Preprocessing fitted on ``df`` (or ``prep``), and the cached feature vectors with the ``keep`` columns.

    The rows are put together once. Tree fits pass over the vectors many times, and every task of a pass
    reports to the driver, so many rows are kept in no more partitions than they need.
    """
    df = df.cache()
    rows = df.count()
    prep = prep or preprocessing(df, list(features)).fit(df)
    data = prep.transform(df).select(FEATURES_COL, *keep)
    if rows > TASK_ROWS:
        data = data.coalesce(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)))
    data = data.cache()
    data.count()
    df.unpersist()
    return prep, data


def feature_names(prep: PipelineModel) -> list[str]:
    """Original feature name of each position of the assembled vector."""
    assembler = prep.stages[-1]
    return [c.rsplit("__", 1)[0] for c in assembler.getInputCols()]


FOREST_DEFAULTS = dict(numTrees=10, maxDepth=5, featureSubsetStrategy="sqrt", impurity="gini",
                       minInstancesPerNode=1, maxBins=32, seed=1)
BOOSTED_DEFAULTS = dict(maxIter=20, maxDepth=3, stepSize=0.1, subsamplingRate=1.0, seed=1)


def forest(suffix: str = "", label: str = LABEL, **params) -> RandomForestClassifier:
    p = {**FOREST_DEFAULTS, **params}
    return RandomForestClassifier(featuresCol=FEATURES_COL, labelCol=label, probabilityCol=f"prob{suffix}",
                                  rawPredictionCol=f"raw{suffix}", predictionCol=f"pred{suffix}", **p)


def boosted(suffix: str = "", label: str = LABEL, **params) -> GBTClassifier:
    p = {**BOOSTED_DEFAULTS, **params}
    gbt = GBTClassifier(featuresCol=FEATURES_COL, labelCol=label, predictionCol=f"pred{suffix}", **p)
    return gbt.setProbabilityCol(f"prob{suffix}").setRawPredictionCol(f"raw{suffix}")


def estimator(kind: str, suffix: str = "", **params):
    return forest(suffix, **params) if kind == "forest" else boosted(suffix, **params)
