"""A fixed, rule-based stand-in score of homicide incidents: metrics and calibration.

The stand-in scores 0.3, plus 0.4 for the large-city agency, plus 0.2 for a night-time hour;
it exercises the evaluation and calibration code on real outcomes without a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calibration, cohort, metrics
from ..sources.parquet import Tables
from .oracle_common import CURRENT_BY_CLEARANCE, YEARLY_LOOKUP, norm

LARGE_CITY_AGENCY = 10001
NIGHT_HOURS = (21, 22, 23, 0, 1, 2, 3, 4)


def stand_in_score() -> F.Column:
    return (F.lit(0.3) + F.when(F.col("agency_id") == LARGE_CITY_AGENCY, 0.4).otherwise(0.0)
            + F.when(F.col("incident_hour").isin(*NIGHT_HOURS), 0.2).otherwise(0.0))


def scored_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """(incident_id, data_year, score, unresolved) of each homicide incident's current row."""
    t = Tables(spark, folder)
    out = cohort.incident_outcomes(t.offenses, t.arrestees, t.incidents, t.code_lookups, by_submission=False)
    return out.select("incident_id", "data_year", F.round(stand_in_score(), 10).alias("score"), "unresolved")


def fixed_score_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Brier score, Brier skill and log loss of the stand-in score per data year."""
    table = metrics.score_table(scored_incidents(spark, folder), "score", "unresolved", by=["data_year"])
    return table.withColumnRenamed("rows", "incidents")


_SCORED_SQL = f"""
WITH {YEARLY_LOOKUP},
hom AS (SELECT DISTINCT incident_id FROM offenses WHERE {norm('offense_code')} = '09A'),
cur AS (
  SELECT * FROM (SELECT i.*, row_number() OVER (PARTITION BY incident_id
     ORDER BY {CURRENT_BY_CLEARANCE}) AS rn
     FROM incidents i WHERE incident_id IN (SELECT incident_id FROM hom)) WHERE rn = 1
), arr AS (SELECT DISTINCT incident_id FROM arrestees WHERE {norm('offense_code')} = '09A'),
s AS (
  SELECT c.incident_id, c.data_year,
    0.3 + CASE WHEN agency_id = 10001 THEN 0.4 ELSE 0 END
        + CASE WHEN incident_hour IN (21, 22, 23, 0, 1, 2, 3, 4) THEN 0.2 ELSE 0 END AS score,
    CASE WHEN c.incident_id IN (SELECT incident_id FROM arr) THEN 0
         WHEN EXISTS (SELECT 1 FROM lk WHERE lk.lookup_name = 'cleared_except' AND lk.batch_year = c.data_year
                      AND lk.code_id = c.cleared_except_id AND lk.code IN ('A', 'C')) THEN 0 ELSE 1 END AS y
  FROM cur c
)"""

FIXED_SCORE_METRICS_SQL = f"""{_SCORED_SQL}
SELECT data_year, count(*)::BIGINT AS incidents, sum(y)::BIGINT AS positives, avg((score - y) ^ 2) AS brier,
  CASE WHEN avg(y) > 0 AND avg(y) < 1 THEN 1 - avg((score - y) ^ 2) / (avg(y) * (1 - avg(y))) END AS skill,
  avg(-(y * ln(score) + (1 - y) * ln(1 - score))) AS log_loss
FROM s GROUP BY 1
"""


def platt_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Sigmoid calibration of the stand-in score: one row per distinct score."""
    groups = calibration.score_groups(scored_incidents(spark, folder), "score", "unresolved").cache()
    a, b = calibration.platt_fit(groups)
    out = calibration.platt_apply(groups, "score", a, b)
    return out.select("score", F.col("rows").alias("incidents"), "p_calibrated")


def isotonic_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Monotone calibration of the stand-in score: one row per distinct score."""
    groups = calibration.score_groups(scored_incidents(spark, folder), "score", "unresolved").cache()
    model = calibration.isotonic_fit(groups)
    out = calibration.isotonic_apply(model, groups, "score")
    return out.select("score", F.col("rows").alias("incidents"), "p_calibrated",
                      (F.col("positives") / F.col("rows")).alias("unresolved_rate"))
