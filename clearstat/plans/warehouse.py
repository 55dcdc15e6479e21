"""Warehouse load, and the quarantine of raw rows whose keys do not hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quarantine, warehouse
from ..session import scratch_path
from ..sources.parquet import Tables
from .oracle_common import STATE_LIST, norm


def warehouse_load(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Load the raw tables into a homicide-scoped warehouse and report rows per table and year."""
    t = Tables(spark, folder)
    root = out_root or scratch_path(spark, "warehouse")
    tables = warehouse.scoped_tables(t)
    return warehouse.load_report(spark, warehouse.write_warehouse(spark, tables, root), tables)


def _warehouse_sql() -> str:
    hom = f"{norm('offense_code')} = '09A'"
    kept_off = f"(SELECT offense_id FROM offenses WHERE {hom})"
    kept_vic = f"(SELECT victim_id FROM victims WHERE incident_id IN (SELECT incident_id FROM offenses WHERE {hom}))"
    per_year = {
        "offenses": f"SELECT data_year FROM offenses WHERE {hom}",
        "arrestees": f"SELECT data_year FROM arrestees WHERE {hom}",
        "victims": f"SELECT data_year FROM victims WHERE incident_id IN (SELECT incident_id FROM offenses WHERE {hom})",
        "victim_offenses": f"SELECT data_year FROM victim_offenses WHERE offense_id IN {kept_off}",
        "offense_details": (f"SELECT data_year FROM offense_details WHERE (detail_type IN ('weapon', 'suspect_using') "
                            f"AND offense_id IN {kept_off}) OR NOT coalesce(detail_type IN ('weapon', 'suspect_using'), false)"),
        "victim_offender_rels": f"SELECT data_year FROM victim_offender_rels WHERE victim_id IN {kept_vic}",
        "incidents": "SELECT data_year FROM incidents",
        "properties": "SELECT data_year FROM properties",
        "agency_years": "SELECT data_year FROM agency_years",
    }
    parts = [f"SELECT '{n}' AS table_name, data_year, count(*)::BIGINT AS row_count FROM ({q}) GROUP BY 2"
             for n, q in per_year.items()]
    lookups = f"""
SELECT 'code_lookups' AS table_name, NULL::INTEGER AS data_year, count(*)::BIGINT AS row_count FROM (
  SELECT * FROM (SELECT *, batch_year * 100 + list_position({STATE_LIST}, batch_state) AS ord FROM code_lookups
                 WHERE batch_year IS NOT NULL AND list_position({STATE_LIST}, batch_state) > 0
                   AND lookup_name NOT IN ('relationship', 'prop_desc_type', 'offense_type')) b
  WHERE ord = (SELECT max(batch_year * 100 + list_position({STATE_LIST}, batch_state)) FROM code_lookups c
               WHERE c.lookup_name = b.lookup_name AND c.batch_year IS NOT NULL
                 AND list_position({STATE_LIST}, c.batch_state) > 0)
  UNION ALL
  SELECT *, 0 FROM code_lookups WHERE lookup_name IN ('relationship', 'prop_desc_type', 'offense_type')
    AND batch_state = 'ALL')"""
    return "\nUNION ALL\n".join(parts + [lookups])


WAREHOUSE_LOAD_SQL = _warehouse_sql()


def warehouse_quarantine(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Split the raw incident tables into clean rows and a quarantine; rows per table and outcome."""
    written = quarantine.write_quarantine(spark, Tables(spark, folder), out_root or scratch_path(spark, "quarantine"))
    return reduce(DataFrame.unionAll, [rows.groupBy("outcome").agg(F.sum("copies").alias("row_count")).select(F.lit(name).alias("table_name"), "outcome", "row_count")
                                       for name, rows in written.items()])


def _quarantine_sql() -> str:
    steps = []
    for name, (key, parents) in quarantine.KEYS.items():
        orphan = "".join(f" WHEN NOT EXISTS (SELECT 1 FROM {parent}_judged p WHERE p.outcome = 'clean' AND p.{c} IS NOT DISTINCT FROM d.{c}) THEN 'orphan'"
                         for c, parent in parents.items())
        keys = ", ".join(key)
        steps.append(f"""{name}_distinct AS (SELECT *, count(*) AS copies FROM {name} GROUP BY ALL),
{name}_placed AS (
  SELECT *, max(data_year) OVER (PARTITION BY {keys}) AS newest, count(*) OVER (PARTITION BY {keys}, data_year) AS variants FROM {name}_distinct
), {name}_judged AS MATERIALIZED (
  SELECT *, CASE WHEN data_year < newest THEN 'outdated' WHEN variants > 1 THEN 'conflicting'{orphan} ELSE 'clean' END AS outcome FROM {name}_placed d
)""")
    counts = " UNION ALL ".join(f"SELECT '{name}' AS table_name, outcome, count(*) AS n FROM {name}_judged GROUP BY 2 "
                                f"UNION ALL SELECT '{name}', 'repeated', sum(copies - 1) FROM {name}_judged" for name in quarantine.KEYS)
    return f"WITH {', '.join(steps)} SELECT table_name, outcome, n::BIGINT AS row_count FROM ({counts}) WHERE n > 0"


WAREHOUSE_QUARANTINE_SQL = _quarantine_sql()
