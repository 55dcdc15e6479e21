"""Documented look-up queries of the warehouse: incidents, offenses and victims of one area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lookups import decode
from ..functions.text import norm_code
from ..operators import cohort
from ..sources.parquet import Tables
from .oracle_common import YEARLY_LOOKUP, norm


def _agencies_of(agency_years: DataFrame, state: str, year: int) -> DataFrame:
    return (agency_years.filter((F.col("data_year") == year) & (F.col("state_abbr") == state))
            .select("agency_id").distinct())


def _offenses_in_area(t: Tables, state: str, year: int, code: str) -> DataFrame:
    agencies = _agencies_of(t.agency_years, state, year)
    incidents = t.incidents.select("incident_id", "agency_id").join(agencies, "agency_id", "left_semi")
    return (t.offenses
            .filter((F.col("data_year") == year) & (norm_code(F.col("offense_code")) == code.upper()))
            .join(incidents, "incident_id", "left_semi"))


def incidents_by_state_year(spark: SparkSession, folder: str, state: str = "RI",
                            year: int = 2024) -> DataFrame:
    """Incident reports of one batch year whose agency belongs to the state that year."""
    t = Tables(spark, folder)
    agencies = _agencies_of(t.agency_years, state, year)
    return (t.incidents.filter(F.col("data_year") == year)
            .join(agencies, "agency_id", "left_semi")
            .select("incident_id", "agency_id", "incident_date", "cleared_except_id").distinct())


INCIDENTS_BY_STATE_YEAR_SQL = """
SELECT DISTINCT incident_id, agency_id, incident_date, cleared_except_id
FROM incidents i
WHERE data_year = 2024
  AND agency_id IN (SELECT agency_id FROM agency_years WHERE data_year = 2024 AND state_abbr = 'RI')
"""


def offenses_by_code(spark: SparkSession, folder: str, state: str = "MA", year: int = 2023,
                     code: str = "09A") -> DataFrame:
    """Offenses of one code reported in one year by agencies of one state."""
    t = Tables(spark, folder)
    return (_offenses_in_area(t, state, year, code)
            .select("offense_id", "incident_id", "location_id").distinct())


OFFENSES_BY_CODE_SQL = f"""
SELECT DISTINCT o.offense_id, o.incident_id, o.location_id
FROM offenses o
WHERE o.data_year = 2023 AND {norm('o.offense_code')} = '09A'
  AND o.incident_id IN (
    SELECT incident_id FROM incidents
    WHERE agency_id IN (SELECT agency_id FROM agency_years WHERE data_year = 2023 AND state_abbr = 'MA'))
"""


def victims_by_offense(spark: SparkSession, folder: str, state: str = "RI", year: int = 2024,
                       code: str = "09A") -> DataFrame:
    """Decoded demographics of victims tied to offenses of one code, state and year.

    Every decode is an inner join, so a victim with a code missing from its lookup is left out.
    """
    t = Tables(spark, folder)
    offenses = _offenses_in_area(t, state, year, code).select("offense_id").distinct()
    links = t.victim_offenses.select("offense_id", "victim_id").join(offenses, "offense_id", "left_semi")
    vic = t.victims.select("victim_id", "data_year", "age_id", "sex_code", "race_id",
                           "ethnicity_id", "victim_type_id")
    df = links.join(vic, "victim_id")
    for lookup, id_col, name in (("age", "age_id", "age_name"), ("race", "race_id", "race_name"),
                                 ("ethnicity", "ethnicity_id", "ethnicity_name"),
                                 ("victim_type", "victim_type_id", "victim_type_name")):
        df = decode(df, t.code_lookups, lookup, id_col, name_as=name, how="inner")
    return df.select("offense_id", "victim_id", "age_name", "sex_code", "race_name",
                     "ethnicity_name", "victim_type_name").distinct()


VICTIMS_BY_OFFENSE_SQL = f"""
WITH {YEARLY_LOOKUP},
off AS (
  SELECT DISTINCT o.offense_id FROM offenses o
  WHERE o.data_year = 2024 AND {norm('o.offense_code')} = '09A'
    AND o.incident_id IN (SELECT incident_id FROM incidents WHERE agency_id IN
        (SELECT agency_id FROM agency_years WHERE data_year = 2024 AND state_abbr = 'RI'))
)
SELECT DISTINCT vo.offense_id, v.victim_id, a.name AS age_name, v.sex_code, r.name AS race_name,
       e.name AS ethnicity_name, t.name AS victim_type_name
FROM victim_offenses vo
JOIN off ON off.offense_id = vo.offense_id
JOIN victims v ON v.victim_id = vo.victim_id
JOIN lk a ON a.lookup_name = 'age' AND a.batch_year = v.data_year AND a.code_id = v.age_id
JOIN lk r ON r.lookup_name = 'race' AND r.batch_year = v.data_year AND r.code_id = v.race_id
JOIN lk e ON e.lookup_name = 'ethnicity' AND e.batch_year = v.data_year AND e.code_id = v.ethnicity_id
JOIN lk t ON t.lookup_name = 'victim_type' AND t.batch_year = v.data_year AND t.code_id = v.victim_type_id
"""


def offense_location_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Homicide offense rows per (data_year, decoded location name)."""
    t = Tables(spark, folder)
    hom = cohort.homicide_offenses(t.offenses).select("data_year", "location_id")
    counts = hom.groupBy("data_year", "location_id").agg(F.count("*").alias("_n"))
    decoded = decode(counts, t.code_lookups, "location_type", "location_id", name_as="location_name")
    return (decoded.groupBy("data_year", "location_name")
            .agg(F.sum("_n").cast("bigint").alias("offenses")))


OFFENSE_LOCATION_COUNTS_SQL = f"""
WITH {YEARLY_LOOKUP}
SELECT o.data_year, lk.name AS location_name, count(*)::BIGINT AS offenses
FROM offenses o
LEFT JOIN lk ON lk.lookup_name = 'location_type' AND lk.batch_year = o.data_year
            AND lk.code_id = o.location_id
WHERE {norm('o.offense_code')} = '09A'
GROUP BY 1, 2
"""


def incident_agency_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct incident row with its agency's attributes of the same data year."""
    t = Tables(spark, folder)
    inc = t.incidents.select("incident_id", "data_year", "agency_id").distinct()
    agency = t.agency_years.distinct().select(
        "agency_id", "data_year", "state_abbr", "agency_type_name", "population", "county_name",
        F.lit(True).alias("_found"))
    joined = inc.join(agency, ["agency_id", "data_year"], "left")
    return joined.select("incident_id", "data_year", "agency_id", "state_abbr", "agency_type_name",
                         "population", "county_name",
                         F.coalesce(F.col("_found"), F.lit(False)).alias("matched"))


INCIDENT_AGENCY_ATTRIBUTES_SQL = """
SELECT i.incident_id, i.data_year, i.agency_id, a.state_abbr, a.agency_type_name, a.population,
       a.county_name, a.agency_id IS NOT NULL AS matched
FROM (SELECT DISTINCT incident_id, data_year, agency_id FROM incidents) i
LEFT JOIN (SELECT DISTINCT * FROM agency_years) a
  ON a.agency_id = i.agency_id AND a.data_year = i.data_year
"""
