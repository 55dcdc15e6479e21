"""Incident-whole splits and folds of the homicide cohort, and the split conservation check."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort, splits
from ..session import cut_lineage
from ..sources.parquet import Tables

HOLDOUT_SEED = 1


def homicide_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.homicide_incident_ids(Tables(spark, folder).offenses)


def labelled_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """(incident_id, unresolved) for every homicide incident, absent incident rows included."""
    t = Tables(spark, folder)
    out = cohort.incident_outcomes(t.offenses, t.arrestees, t.incidents, t.code_lookups,
                                   by_submission=False, keep_absent=True)
    return out.select("incident_id", F.col("unresolved").cast("int").alias("unresolved"))


def holdout_split(units: DataFrame, key: str = "incident_id", test_share: float = 0.2,
                  seed: int = HOLDOUT_SEED) -> DataFrame:
    return splits.share_split(units, key, [("holdout", test_share), ("train", 1.0)], seed)


def incident_group_split(spark: SparkSession, folder: str) -> DataFrame:
    """About a fifth of homicide incidents held out by their hash, incidents whole."""
    return holdout_split(homicide_incidents(spark, folder)).select("incident_id", "split")


def three_way_group_split(spark: SparkSession, folder: str) -> DataFrame:
    """15% holdout, 17% of the rest for evaluation, the remainder for training."""
    units = homicide_incidents(spark, folder)
    return splits.share_split(units, "incident_id", [("holdout", 0.15), ("eval", 0.17), ("train", 1.0)],
                              seed=HOLDOUT_SEED).select("incident_id", "split")


def group_kfold(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five folds of homicide offense rows, incidents whole, balanced by row count."""
    t = Tables(spark, folder)
    rows = cohort.homicide_offenses(t.offenses).select("offense_id", "incident_id").distinct()
    sizes = rows.groupBy("incident_id").agg(F.count("*").alias("_size"))
    folds = splits.round_robin_folds(sizes, "incident_id", k, size_col="_size")
    return rows.join(folds.select("incident_id", "fold"), "incident_id").select("offense_id", "incident_id", "fold")


def stratified_group_kfold(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five incident-whole folds balancing the unresolved share (round-robin per outcome)."""
    units = labelled_incidents(spark, folder)
    return splits.round_robin_folds(units, "incident_id", k, strata="unresolved").select(
        "incident_id", "unresolved", "fold")


def stratified_kfold(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Five folds stratified by outcome: per outcome, fold counts differ by at most one."""
    units = labelled_incidents(spark, folder)
    return splits.round_robin_folds(units, "incident_id", k, seed=7, strata="unresolved").select(
        "incident_id", "unresolved", "fold")


def split_conservation_check(spark: SparkSession, folder: str) -> DataFrame:
    """Train plus holdout equals the input as a multiset; no incident lands on both sides."""
    labelled = cut_lineage(spark, labelled_incidents(spark, folder))
    return conservation(labelled, holdout_split(labelled))


def conservation(labelled: DataFrame, split: DataFrame) -> DataFrame:
    """Compare the rows of ``labelled`` with both sides of ``split`` by their counts: lost and added rows, and shared incidents."""
    sides = labelled.select("incident_id", "unresolved", F.lit("input").alias("side")).unionAll(
        split.select("incident_id", "unresolved", "split"))
    count = {side: F.count(F.when(F.col("side") == side, 1)).alias(side) for side in ("input", "train", "holdout")}
    lost = F.col("input") - F.col("train") - F.col("holdout")
    rows = sides.groupBy("incident_id", "unresolved").agg(*count.values()).withColumns(
        {"missing": F.greatest(lost, F.lit(0)), "extra": F.greatest(-lost, F.lit(0))})
    totals = ("input", "train", "holdout", "missing", "extra")
    incidents = rows.groupBy("incident_id").agg(*(F.sum(c).alias(c) for c in totals))
    return incidents.agg(*(F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"{c}_rows") for c in totals),
                         F.count(F.when((F.col("train") > 0) & (F.col("holdout") > 0), 1)).alias("shared_incidents"))
