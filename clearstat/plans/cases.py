"""Reports that follow single homicide cases: nested case files and the time until an arrest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..functions.lookups import decode_one
from ..functions.text import is_homicide
from ..operators.cohort import homicide_incident_ids
from ..sources.parquet import Tables
from .oracle_common import YEARLY_LOOKUP, norm


def _entries(rows: DataFrame, alias: str, fields: list[str | Column]) -> DataFrame:
    """Per incident the distinct entries made of ``fields``, sorted by them with nulls first."""
    return rows.groupBy("incident_id").agg(F.array_sort(F.collect_set(F.struct(*fields))).alias(alias))


def homicide_case_files(spark: SparkSession, folder: str) -> DataFrame:
    """One nested record per homicide incident: its clearances, victims, offenders, arrests and properties.

    Codes become names where their year's code table knows them. A kind without rows is an empty list.
    """
    t = Tables(spark, folder)
    ids = homicide_incident_ids(t.offenses)

    def decoded(table: str, **names: tuple[str, str]) -> DataFrame:
        rows = t[table].join(ids, "incident_id", "left_semi")
        for name, (lookup, id_col) in names.items():
            rows = decode_one(rows, t.code_lookups, lookup, id_col, name)
        return rows

    person = {"age": ("age", "age_id"), "ethnicity": ("ethnicity", "ethnicity_id")}
    lists = {
        "clearances": (decoded("incidents", clearance=("cleared_except", "cleared_except_id")),
                       ["data_year", "clearance", "cleared_except_date"]),
        "victims": (decoded("victims", victim_type=("victim_type", "victim_type_id"), **person),
                    ["victim_id", "victim_type", "age", "sex_code", "ethnicity"]),
        "offenders": (decoded("offenders", **person),
                      ["offender_id", "offender_seq_num", "age", "sex_code", "ethnicity"]),
        "arrests": (decoded("arrestees", arrest_type=("arrest_type", "arrest_type_id")),
                    ["arrestee_id", "arrestee_seq_num", "arrest_date", "arrest_type", "offense_code"]),
        "properties": (decoded("properties", loss=("prop_loss_type", "prop_loss_id")),
                       ["property_id", "loss", "property_value", "date_recovered"]),
    }
    files = ids
    for alias, (rows, fields) in lists.items():
        files = files.join(_entries(rows, alias, fields), "incident_id", "left")
    return files.select("incident_id", *[F.coalesce(alias, F.array()).alias(alias) for alias in lists])


def _entries_sql(table: str, alias: str, fields: str, *lookups: tuple[str, str, str]) -> str:
    names = "".join(f", {name}_codes.name AS {name}" for name, _, _ in lookups)
    joins = "".join(f" LEFT JOIN one_name {name}_codes ON {name}_codes.lookup_name = '{lookup}' AND {name}_codes.batch_year = r.data_year"
                    f" AND {name}_codes.code_id = r.{id_col}" for name, lookup, id_col in lookups)
    order = ", ".join(f"{f} NULLS FIRST" for f in fields.split(", "))
    entry = ", ".join(f"{f} := {f}" for f in fields.split(", "))
    return f"""{alias} AS (
  SELECT incident_id, list(struct_pack({entry}) ORDER BY {order}) AS entries
  FROM (SELECT DISTINCT incident_id, {fields} FROM (SELECT r.*{names} FROM {table} r{joins} WHERE incident_id IN (SELECT incident_id FROM ids)))
  GROUP BY 1)"""


_AGE, _ETHNICITY = ("age", "age", "age_id"), ("ethnicity", "ethnicity", "ethnicity_id")

HOMICIDE_CASE_FILES_SQL = f"""
WITH {YEARLY_LOOKUP},
one_name AS MATERIALIZED (SELECT lookup_name, batch_year, code_id, min(name) AS name FROM lk GROUP BY 1, 2, 3),
ids AS (SELECT DISTINCT incident_id FROM offenses WHERE {norm('offense_code')} = '09A'),
{_entries_sql('incidents', 'c', 'data_year, clearance, cleared_except_date', ('clearance', 'cleared_except', 'cleared_except_id'))},
{_entries_sql('victims', 'v', 'victim_id, victim_type, age, sex_code, ethnicity', ('victim_type', 'victim_type', 'victim_type_id'), _AGE, _ETHNICITY)},
{_entries_sql('offenders', 'o', 'offender_id, offender_seq_num, age, sex_code, ethnicity', _AGE, _ETHNICITY)},
{_entries_sql('arrestees', 'a', 'arrestee_id, arrestee_seq_num, arrest_date, arrest_type, offense_code', ('arrest_type', 'arrest_type', 'arrest_type_id'))},
{_entries_sql('properties', 'p', 'property_id, loss, property_value, date_recovered', ('loss', 'prop_loss_type', 'prop_loss_id'))}
SELECT ids.incident_id, coalesce(c.entries, []) AS clearances, coalesce(v.entries, []) AS victims,
       coalesce(o.entries, []) AS offenders, coalesce(a.entries, []) AS arrests, coalesce(p.entries, []) AS properties
FROM ids LEFT JOIN c USING (incident_id) LEFT JOIN v USING (incident_id) LEFT JOIN o USING (incident_id)
LEFT JOIN a USING (incident_id) LEFT JOIN p USING (incident_id)
"""


def time_to_arrest_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of homicides still without an arrest after so many days (a Kaplan-Meier curve).

    A case without an arrest counts as at risk until the data end, so recent cases do not
    pass for unsolved ones. Only incidents with a true incident date take part.
    """
    t = Tables(spark, folder)
    started = (t.incidents.filter("report_date_flag = 'f' and incident_date is not null")
               .join(homicide_incident_ids(t.offenses), "incident_id", "left_semi")
               .groupBy("incident_id").agg(F.min("incident_date").alias("start")))
    arrested = (t.arrestees.filter(is_homicide(F.col("offense_code")) & F.col("arrest_date").isNotNull())
                .groupBy("incident_id").agg(F.min("arrest_date").alias("arrest")))
    end = (t.incidents.select(F.col("incident_date").alias("d")).unionAll(t.arrestees.select("arrest_date"))
           .select(F.max("d")).scalar())
    days = F.greatest(F.datediff(F.coalesce("arrest", end), "start"), F.lit(0))
    per_day = (started.join(arrested, "incident_id", "left").groupBy(days.alias("days"))
               .agg(F.count("*").alias("cases"), F.count("arrest").alias("arrests")))
    # One row per day of the data's period is left, so these windows stay small.
    later, earlier = (Window.orderBy(F.desc("days")), Window.orderBy("days"))
    return (per_day.withColumn("at_risk", F.sum("cases").over(later)).filter("arrests > 0")
            .select("days", "at_risk", "arrests", F.product(1 - F.col("arrests") / F.col("at_risk")).over(earlier).alias("share_open")))


TIME_TO_ARREST_CURVE_SQL = f"""
WITH s AS (
  SELECT incident_id, min(incident_date)::DATE AS start FROM incidents
  WHERE report_date_flag = 'f' AND incident_date IS NOT NULL
    AND incident_id IN (SELECT incident_id FROM offenses WHERE {norm('offense_code')} = '09A')
  GROUP BY 1
), a AS (
  SELECT incident_id, min(arrest_date)::DATE AS arrest FROM arrestees WHERE {norm('offense_code')} = '09A' GROUP BY 1
), e AS (
  SELECT greatest((SELECT max(incident_date) FROM incidents), (SELECT max(arrest_date) FROM arrestees))::DATE AS last_day
), cases AS (
  SELECT greatest(coalesce(arrest, last_day) - start, 0)::INTEGER AS days, arrest IS NOT NULL AS arrested
  FROM s LEFT JOIN a USING (incident_id) CROSS JOIN e
), steps AS (
  SELECT d.days, (SELECT count(*) FROM cases c WHERE c.days >= d.days) AS at_risk, d.arrests
  FROM (SELECT days, count(*) AS arrests FROM cases WHERE arrested GROUP BY 1) d
)
SELECT days, at_risk, arrests, product(1 - arrests / at_risk) OVER (ORDER BY days) AS share_open FROM steps
"""
