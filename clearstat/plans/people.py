"""Age information of victims and offenders: status class and age in years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.extract import age_in_years, age_status
from ..sources.parquet import Tables


def _age_profile(df: DataFrame, id_col: str, unknown_label: str) -> DataFrame:
    base = df.select(id_col, "age_id", "age_range_low_num", "age_range_high_num").distinct()
    return base.select("*", age_status(F.col("age_id"), F.col("age_range_low_num"), F.col("age_range_high_num"),
                                       unknown_label).alias("age_status"),
                       age_in_years(F.col("age_id")).alias("age_years"))


def victim_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Age status ('unknown', 'range_known', 'age_known', 'age_not_specified') and years per victim."""
    return _age_profile(Tables(spark, folder).victims, "victim_id", "unknown")


def offender_age_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Age status (unknown spelt 'age_unknown') and years per offender."""
    return _age_profile(Tables(spark, folder).offenders, "offender_id", "age_unknown")


def _age_sql(table: str, id_col: str, unknown: str) -> str:
    return f"""
SELECT {id_col}, age_id, age_range_low_num, age_range_high_num,
  CASE WHEN age_id = 103 OR (age_range_low_num = 1 AND age_range_high_num = 99) THEN '{unknown}'
       WHEN age_range_low_num IS NOT NULL AND age_range_high_num IS NOT NULL THEN 'range_known'
       WHEN (age_range_low_num IS NOT NULL AND age_range_high_num IS NULL) OR age_id <= 3 THEN 'age_known'
       WHEN age_id = 104 THEN 'age_not_specified' END AS age_status,
  CASE WHEN age_id = 1 THEN 0.5 / 365 WHEN age_id = 2 THEN 3.5 / 365 WHEN age_id = 3 THEN 178.5 / 365
       WHEN age_id BETWEEN 4 AND 102 THEN (age_id - 3)::DOUBLE END AS age_years
FROM (SELECT DISTINCT {id_col}, age_id, age_range_low_num, age_range_high_num FROM {table})
"""


VICTIM_AGE_PROFILE_SQL = _age_sql("victims", "victim_id", "unknown")
OFFENDER_AGE_PROFILE_SQL = _age_sql("offenders", "offender_id", "age_unknown")
