"""Dated Parquet snapshots of pipeline stages, so later stages resume from a chosen one.

A snapshot is written under ``<root>/<name>/snapshot_date=<yymmdd>`` with overwrite mode, so
rerunning a stage on the same day replaces its snapshot instead of appending to it.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_path


def snapshot_path(root: str, name: str, snapshot_date: str) -> str:
    return os.path.join(root, name, f"snapshot_date={snapshot_date}")


def write_snapshot(spark: SparkSession, df: DataFrame, name: str, root: str | None = None,
                   snapshot_date: str | None = None) -> DataFrame:
    """Write ``df`` as the dated snapshot ``name`` and return the snapshot read back.

    Without ``root`` the snapshot goes to a run-unique folder under the shared checkpoint
    folder; with it, rerunning on the same date replaces that date's snapshot.
    """
    root = root or scratch_path(spark, "snapshots")
    snapshot_date = snapshot_date or dt.date.today().strftime("%y%m%d")
    path = snapshot_path(root, name, snapshot_date)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def read_snapshot(spark: SparkSession, root: str, name: str, snapshot_date: str) -> DataFrame:
    return spark.read.parquet(snapshot_path(root, name, snapshot_date))
