"""Evaluators and probability extraction for binary probability models."""

from __future__ import annotations

from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import metrics
from .feature_sets import LABEL


def positive_probability(col: str) -> Column:
    """Probability of class 1 from an MLlib probability vector."""
    return vector_to_array(F.col(col))[1]


class BrierEvaluator(Evaluator):
    """Brier score (lower is better) or Brier skill (higher is better) of a probability vector
    or a probability column."""

    def __init__(self, probability_col: str = "prob", label_col: str = LABEL, vector: bool = True,
                 metric: str = "brier"):
        super().__init__()
        self.probability_col = probability_col
        self.label_col = label_col
        self.vector = vector
        self.metric = metric

    def _evaluate(self, dataset: DataFrame) -> float:
        p = positive_probability(self.probability_col) if self.vector else F.col(self.probability_col)
        row = metrics.score_table(dataset.select(p.alias("_p"), F.col(self.label_col).alias("_y")), "_p", "_y").first()
        value = row["brier"] if self.metric == "brier" else row["skill"]
        return float("nan") if value is None else float(value)

    def isLargerBetter(self) -> bool:
        return self.metric != "brier"
