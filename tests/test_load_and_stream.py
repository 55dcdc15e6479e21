"""Reruns and restarts never double rows: warehouse partitions are replaced, and the
streaming counter resumes from its checkpoint."""

import os
import tempfile

from pyspark.sql import functions as F
from clearstat.plans import warehouse
from clearstat.sources.schemas import SCHEMAS
from clearstat.streaming.offense_counts import read_counts, run_offense_counts


def offense(oid, iid, code, year):
    return (oid, iid, year, code, "C", 1, None, None)


def test_warehouse_rerun_replaces_partitions(spark, small_dir):
    out = tempfile.mkdtemp(prefix="warehouse-test-")
    first = {(r.table_name, r.data_year): r.row_count for r in warehouse.warehouse_load(spark, small_dir, out).collect()}
    second = {(r.table_name, r.data_year): r.row_count for r in warehouse.warehouse_load(spark, small_dir, out).collect()}
    assert first == second
    assert all(k[0] != "offenses" or v > 0 for k, v in first.items())


def test_stream_counts_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    source, ckpt, table = (os.path.join(root, p) for p in ("source", "ckpt", "table"))
    waves = [[offense(1, 1, "09A", 2023), offense(2, 1, " 09a", 2023), offense(3, 2, "13A", 2024)],
             [offense(4, 3, "09A", 2024), offense(4, 3, "09A", 2024)]]
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, SCHEMAS["offenses"]).coalesce(1).write.mode("append").parquet(source)
        run_offense_counts(spark, source, ckpt, table)
        # a restart with no new files must not change the counts
        run_offense_counts(spark, source, ckpt, table)
    counts = {(r.data_year, r.offense_code): r.offenses for r in read_counts(spark, table).collect()}
    assert counts == {(2023, "09A"): 2, (2024, "13A"): 1, (2024, "09A"): 2}
    batch = (spark.read.parquet(source).groupBy("data_year", F.upper(F.trim("offense_code")).alias("c")).count()
             .collect())
    assert {(r.data_year, r.c): r["count"] for r in batch} == counts
