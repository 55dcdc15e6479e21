"""Fitted preprocessing on DataFrames: median fills, ordinal codes, null indicators, ranks.

Fitting reads only the training rows and yields a small table (one row per column or per
category) that is then joined or broadcast onto the rows to transform.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NULL_CATEGORY = "null_value"


def _long_values(df: DataFrame, cols: list[str], value_type: str = "double") -> DataFrame:
    """Unpivot columns into (column_name, value) rows, one per input row and column."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast(value_type).alias("value")) for c in cols]
    return df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def median_fill_values(train: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, fill_value): the exact median of each column's non-null training values
    (mean of the two middle values for an even count; null if none)."""
    long = _long_values(train, cols).filter(F.col("value").isNotNull())
    return long.groupBy("column_name").agg(F.median("value").alias("fill_value"))


def approx_median_fill_values(train: DataFrame, cols: list[str], rank_error: float = 0.01) -> DataFrame:
    """(column_name, fill_value) from a quantile sketch whose rank error is below ``rank_error``."""
    accuracy = max(int(round(2.0 / rank_error)), 1)
    long = _long_values(train, cols).filter(F.col("value").isNotNull())
    return long.groupBy("column_name").agg(F.percentile_approx("value", 0.5, accuracy).alias("fill_value"))


def category_text(c: Column) -> Column:
    return F.coalesce(c, F.lit(NULL_CATEGORY))


def ordinal_codes(train: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, code): distinct training values sorted by code point, numbered from 0."""
    long = _long_values(train.select(*[category_text(F.col(c)).alias(c) for c in cols]), cols, "string").distinct()
    order = Window.partitionBy("column_name").orderBy("value")
    return long.withColumn("code", (F.row_number().over(order) - 1).cast("int"))


def apply_ordinal_codes(df: DataFrame, codes: DataFrame, cols: list[str], unknown: int = -1) -> DataFrame:
    """Replace each category column by its training code; unseen values get ``unknown``."""
    out = df
    for c in cols:
        lk = F.broadcast(codes.filter(F.col("column_name") == c)
                         .select(F.col("value").alias("_v"), F.col("code").alias("_code")))
        out = (out.join(lk, category_text(F.col(c)) == F.col("_v"), "left")
               .withColumn(c, F.coalesce(F.col("_code"), F.lit(unknown)).cast("int")).drop("_v", "_code"))
    return out


def null_indicators(df: DataFrame, cols: list[str], suffix: str = "_is_null") -> DataFrame:
    return df.withColumns({c + suffix: F.col(c).isNull().cast("int") for c in cols})


def average_ranks(long: DataFrame, group_cols: list[str], value_col: str = "value") -> DataFrame:
    """(group..., value, rank): 1-based rank of each distinct value within its group, ties
    sharing the mean of their positions. Computed from distinct-value counts, so the sorted
    window holds distinct values only."""
    counts = long.groupBy(*group_cols, value_col).agg(F.count("*").alias("_c"))
    order = Window.partitionBy(*group_cols).orderBy(value_col).rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_c").over(order), F.lit(0))
    return counts.select(*group_cols, value_col, (before + (F.col("_c") + 1) / 2.0).alias("rank"))
