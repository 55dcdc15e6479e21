"""Code-table reports: the tables in force after loading, name drift and batch coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.lookups import settled_lookups, state_rank
from ..functions.text import strip_ws
from ..sources.parquet import Tables
from .oracle_common import STATE_LIST


def current_code_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in force after every batch is loaded in order (see ``settled_lookups``)."""
    return settled_lookups(Tables(spark, folder).code_lookups)


CURRENT_CODE_LOOKUPS_SQL = f"""
WITH b AS (
  SELECT *, batch_year * 100 + list_position({STATE_LIST}, batch_state) AS ord
  FROM code_lookups
  WHERE batch_year IS NOT NULL AND list_position({STATE_LIST}, batch_state) > 0
    AND lookup_name NOT IN ('relationship', 'prop_desc_type', 'offense_type')
)
SELECT lookup_name, code_id, code, name, description FROM b
WHERE ord = (SELECT max(ord) FROM b b2 WHERE b2.lookup_name = b.lookup_name)
UNION ALL
SELECT lookup_name, code_id, code, name, description FROM code_lookups
WHERE lookup_name IN ('relationship', 'prop_desc_type', 'offense_type') AND batch_state = 'ALL'
"""


def lookup_refresh_order(spark: SparkSession, folder: str, lookup: str = "weapon_type") -> DataFrame:
    """One code table after loading the newest year first, with the batch its rows came from.

    Each batch that holds the table replaces all of it, so the last one loaded leaves no ids of others.
    """
    rank = state_rank(F.col("batch_state"))
    rows = (Tables(spark, folder).code_lookups.filter((F.col("lookup_name") == lookup) & F.col("batch_year").isNotNull() & (rank > 0))
            .withColumn("_order", F.struct(-F.col("batch_year"), rank)))
    last = rows.agg(F.max("_order").alias("_order"))
    return (rows.join(F.broadcast(last), "_order", "left_semi")
            .select("code_id", "code", "name", "description", "batch_state", "batch_year"))


LOOKUP_REFRESH_ORDER_SQL = f"""
SELECT code_id, code, name, description, batch_state, batch_year FROM code_lookups
WHERE lookup_name = 'weapon_type' AND (batch_state, batch_year) = (
  SELECT (batch_state, batch_year) FROM code_lookups
  WHERE lookup_name = 'weapon_type' AND batch_year IS NOT NULL AND list_position({STATE_LIST}, batch_state) > 0
  ORDER BY batch_year, list_position({STATE_LIST}, batch_state) DESC LIMIT 1)
"""


def lookup_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup ids whose trimmed name differs between delivered batches."""
    rows = (Tables(spark, folder).code_lookups
            .filter(F.col("batch_year").isNotNull())
            .select("lookup_name", "code_id", "batch_state", "batch_year",
                    strip_ws(F.col("name")).alias("name")))
    drift = (rows.groupBy("lookup_name", "code_id")
             .agg(F.array_sort(F.collect_set("name")).alias("names"),
                  F.count_distinct("batch_state", "batch_year").alias("batches"),
                  F.min("batch_year").alias("first_year"),
                  F.max("batch_year").alias("last_year")))
    return drift.filter(F.size("names") > 1)


LOOKUP_DRIFT_REPORT_SQL = """
WITH r AS (
  SELECT lookup_name, code_id, batch_state, batch_year,
         regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name
  FROM code_lookups WHERE batch_year IS NOT NULL
)
SELECT lookup_name, code_id,
       list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names,
       count(DISTINCT (batch_state, batch_year))::BIGINT AS batches,
       min(batch_year) AS first_year, max(batch_year) AS last_year
FROM r GROUP BY 1, 2
HAVING count(DISTINCT name) > 1
"""


def batch_coverage_check(spark: SparkSession, folder: str) -> DataFrame:
    """(batch, lookup) pairs where a delivered batch lacks a lookup some other batch carries.

    Per batch the set of lookups it holds is compared with the union over all batches; both
    sets are bounded by the number of lookup names, so no pairing of batches with lookups
    is ever materialised beyond the missing ones.
    """
    rows = Tables(spark, folder).code_lookups.filter(F.col("batch_year").isNotNull())
    per_batch = rows.groupBy("batch_state", "batch_year").agg(F.collect_set("lookup_name").alias("_held"))
    everything = Window.partitionBy(F.lit(0))
    with_all = per_batch.withColumn("_all", F.array_distinct(F.flatten(F.collect_list("_held").over(everything))))
    return (with_all
            .select("batch_state", "batch_year", F.explode(F.array_except("_all", "_held")).alias("lookup_name")))


BATCH_COVERAGE_CHECK_SQL = """
WITH r AS (SELECT * FROM code_lookups WHERE batch_year IS NOT NULL),
b AS (SELECT DISTINCT batch_state, batch_year FROM r),
n AS (SELECT DISTINCT lookup_name FROM r)
SELECT b.batch_state, b.batch_year, n.lookup_name FROM b, n
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.batch_state = b.batch_state AND r.batch_year = b.batch_year
                  AND r.lookup_name = n.lookup_name)
"""
