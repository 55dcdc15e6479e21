"""Splits raw tables into rows whose declared keys hold and a quarantine with a reason for every other row.

A table is judged once its parents are, since a row may only refer to clean ones. Identical rows are
kept once, with the number of their ``copies``, so that a row delivered a million times stays one row.
Keys are judged from counts per key and year, never from all rows of a key in one place.

Few keys have several rows, and few rows refer to a key that is not clean. These exceptions are found from the
keys alone and written first. Spark then knows their size, and hands them to all tasks if they are small, so
that the bulk of the rows goes from its table to the clean one without being moved.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import scratch_path

# Table: its key, and the parent table of each referring column. Parents come before their children.
KEYS: dict[str, tuple[tuple[str, ...], dict[str, str]]] = {
    "incidents": (("incident_id",), {}),
    "offenses": (("offense_id",), {"incident_id": "incidents"}),
    "victims": (("victim_id",), {"incident_id": "incidents"}),
    "offenders": (("offender_id",), {"incident_id": "incidents"}),
    "arrestees": (("arrestee_id",), {"incident_id": "incidents"}),
    "properties": (("property_id", "prop_desc_id"), {"incident_id": "incidents"}),
    "victim_offenses": (("victim_id", "offense_id"), {"victim_id": "victims", "offense_id": "offenses"}),
    "victim_offender_rels": (("victim_id", "offender_id"), {"victim_id": "victims", "offender_id": "offenders"}),
    "offense_details": (("offense_id", "detail_type", "detail_id"), {"offense_id": "offenses"}),
}


def _written(keys: DataFrame) -> DataFrame:
    path = scratch_path(keys.sparkSession, "exceptions")
    keys.write.parquet(path)
    return keys.sparkSession.read.schema(keys.schema).parquet(path)


def _same(columns: Mapping[str, str]) -> Column:
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(other)) for c, other in columns.items()])


def _missing(rows: DataFrame, c: str, clean: DataFrame) -> DataFrame:
    """The values of a column of ``rows`` that its ``clean`` parent table lacks."""
    values = rows.select(F.col(c).alias(f"_parent_{c}"), F.lit(False).alias("_has")).unionAll(clean.select(c, F.lit(True)))
    return values.groupBy(f"_parent_{c}").agg(F.max("_has").alias("_has")).filter("not _has").select(f"_parent_{c}", F.lit(True).alias(f"_no_{c}"))


def judged_rows(rows: DataFrame, key: tuple[str, ...], parents: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct ``rows`` with their ``outcome`` and how many ``copies`` have it.

    The first that applies: ``repeated`` (all but one of identical rows), ``outdated`` (the key has a
    later year), ``conflicting`` (another row has the key and year), ``orphan`` (a column of ``parents``
    refers to a key that its table lacks), ``clean``. Nulls equal each other.
    """
    own = {c: f"_{c}" for c in key}
    shared = _written(rows.groupBy(*[F.col(c).alias(k) for c, k in own.items()]).agg(F.count("*").alias("_rows")).filter("_rows > 1").drop("_rows"))
    distinct = rows.join(shared, _same(own), "left_semi").groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    years = distinct.groupBy(*[F.col(c).alias(k) for c, k in own.items()], F.col("data_year").alias("_year")).agg(F.count("*").alias("_variants"))
    years = years.withColumn("_newest", F.max("_year").over(Window.partitionBy(*own.values())))
    several = distinct.join(years, _same(own | {"data_year": "_year"})).select(*rows.columns, "_copies", "_variants", "_year", "_newest")
    one = F.lit(1).cast("long")
    judged = rows.join(shared, _same(own), "left_anti").select(*rows.columns, one.alias("_copies"), one.alias("_variants"), F.col("data_year").alias("_year"),
                                                               F.col("data_year").alias("_newest")).unionAll(several)
    known = F.lit(True)
    for c, clean in parents.items():
        judged = judged.join(_written(_missing(rows, c, clean)), _same({c: f"_parent_{c}"}), "left")
        known &= F.col(f"_no_{c}").isNull()
    outcome = (F.when(F.col("_year") < F.col("_newest"), "outdated").when(F.col("_variants") > 1, "conflicting")
               .when(~known, "orphan").otherwise("clean"))
    kept = F.struct(outcome.alias("outcome"), F.lit(1).cast("long").alias("copies"))
    further = F.when(F.col("_copies") > 1, F.struct(F.lit("repeated").alias("outcome"), (F.col("_copies") - 1).alias("copies")))
    return judged.select(*rows.columns, F.inline(F.array_compact(F.array(kept, further))))


def write_quarantine(spark: SparkSession, tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write every table of ``KEYS`` to ``root/<table>/outcome=<outcome>`` and return them read back.

    The folder ``outcome=clean`` is the clean table, the others are its quarantine.
    """
    written: dict[str, DataFrame] = {}
    for name, (key, parents) in KEYS.items():
        clean = {c: written[parent].filter("outcome = 'clean'") for c, parent in parents.items()}
        judged = judged_rows(tables[name], key, clean)
        path = os.path.join(root, name)
        judged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(path)
        written[name] = spark.read.schema(judged.schema).parquet(path)
    return written
