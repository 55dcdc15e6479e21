"""Homicide-scoped warehouse load from raw batch tables.

Offenses and arrestees are cut to homicides; dependent rows are pruned with semi-joins in
dependency order (victims by incident, bridges and weapon/suspect-using details by offense,
relationships by surviving victim); the code tables are settled as a truncate-and-reload
loader leaves them. Each table is written partitioned by data_year and replaces the whole table
that an earlier load left, years that are no longer delivered included.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lookups import settled_lookups
from ..functions.text import is_homicide

PRUNED_DETAIL_TYPES = ("weapon", "suspect_using")


def scoped_tables(tables) -> dict[str, DataFrame]:
    """The warehouse tables as lazy DataFrames, pruned in dependency order."""
    offenses = tables["offenses"].filter(is_homicide(F.col("offense_code")))
    arrestees = tables["arrestees"].filter(is_homicide(F.col("offense_code")))
    kept_incidents = offenses.select("incident_id").distinct()
    kept_offense_ids = offenses.select("offense_id").distinct()
    victims = tables["victims"].join(kept_incidents, "incident_id", "left_semi")
    victim_offenses = tables["victim_offenses"].join(kept_offense_ids, "offense_id", "left_semi")
    details = tables["offense_details"]
    pruned = details.filter(F.col("detail_type").isin(*PRUNED_DETAIL_TYPES)).join(
        kept_offense_ids, "offense_id", "left_semi")
    whole = details.filter(~F.coalesce(F.col("detail_type").isin(*PRUNED_DETAIL_TYPES), F.lit(False)))
    rels = tables["victim_offender_rels"].join(victims.select("victim_id").distinct(), "victim_id", "left_semi")
    return {
        "offenses": offenses, "arrestees": arrestees, "victims": victims, "victim_offenses": victim_offenses,
        "offense_details": pruned.unionByName(whole), "victim_offender_rels": rels,
        "incidents": tables["incidents"], "properties": tables["properties"],
        "agency_years": tables["agency_years"], "code_lookups": settled_lookups(tables["code_lookups"]),
    }


def write_warehouse(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write every table under ``root/<name>``; returns the paths written."""
    paths = {}
    for name, df in tables.items():
        path = os.path.join(root, name)
        writer = df.write.mode("overwrite")
        if "data_year" in df.columns:
            writer = writer.option("partitionOverwriteMode", "static").partitionBy("data_year")
        writer.parquet(path)
        paths[name] = path
    return paths


def load_report(spark: SparkSession, paths: dict[str, str], tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, data_year, row_count) read back from the written tables, empty ones included."""
    parts = []
    for name, path in paths.items():
        df = spark.read.schema(tables[name].schema).parquet(path)
        year = F.col("data_year").cast("int") if "data_year" in df.columns else F.lit(None).cast("int")
        parts.append(df.groupBy(year.alias("data_year")).agg(F.count("*").alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "data_year", "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
