"""Scoring-request queries: agency options and agency matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lookups import decode
from ..operators import scenarios
from ..operators.cohort import PERSON_VICTIM_CODES, homicide_offenses
from ..sources.parquet import Tables
from .agency_features import _sql_full_name
from .oracle_common import YEARLY_LOOKUP, norm


def scenario_agency_options(spark: SparkSession, folder: str) -> DataFrame:
    """Agencies of each request's state in its clamped year."""
    t = Tables(spark, folder)
    return scenarios.agency_options(t.scenario_requests, t.agency_years)


_AG_YEAR_SQL = """
d AS (
  SELECT r.*, year(TRY_STRPTIME(CASE WHEN regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                                     THEN date_text END, '%Y-%m-%d')) AS y
  FROM scenario_requests r
), req AS (
  SELECT d.*, CASE WHEN y IS NOT NULL THEN greatest((SELECT min(data_year) FROM agency_years),
                                                   least(y, (SELECT max(data_year) FROM agency_years))) END::INTEGER AS ag_year
  FROM d
)"""

SCENARIO_AGENCY_OPTIONS_SQL = f"""
WITH {_AG_YEAR_SQL}
SELECT DISTINCT req.request_id, req.ag_year, {_sql_full_name('a.')} AS agency_full_name
FROM req JOIN agency_years a ON a.data_year = req.ag_year AND a.state_abbr = req.state
"""


def scenario_agency_match(spark: SparkSession, folder: str) -> DataFrame:
    """The agency-year each request's chosen display name refers to."""
    t = Tables(spark, folder)
    m = scenarios.agency_match(t.scenario_requests, t.agency_years)
    return m.select("request_id", "ag_year", "yearly_agency_id", "population", "county_name",
                    F.col("officer_rate").cast("double").alias("officer_rate"), "matched")


SCENARIO_AGENCY_MATCH_SQL = f"""
WITH {_AG_YEAR_SQL},
cand AS (
  SELECT req.request_id, a.yearly_agency_id, a.population, a.county_name, a.officer_rate::DOUBLE AS officer_rate,
         row_number() OVER (PARTITION BY req.request_id ORDER BY a.yearly_agency_id, a.population NULLS LAST,
                            a.county_name NULLS LAST, a.officer_rate NULLS LAST) AS rn
  FROM req JOIN agency_years a ON a.data_year = req.ag_year AND a.state_abbr = req.state
   AND {_sql_full_name('a.')} = req.choice
)
SELECT req.request_id, req.ag_year, c.yearly_agency_id, c.population, c.county_name, c.officer_rate,
       c.request_id IS NOT NULL AS matched
FROM req LEFT JOIN (SELECT * FROM cand WHERE rn = 1) c ON c.request_id = req.request_id
"""


def unseen_form_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values that requests carry but no homicide of the data has, with the number of such requests.

    A model can only treat them as unknown, so they point to misspelt or outdated form choices.
    """
    t = Tables(spark, folder)
    typed = decode(t.victims, t.code_lookups, "victim_type", "victim_type_id", code_as="_code")
    persons = (typed.filter(F.col("_code").isin(*PERSON_VICTIM_CODES))
               .select("victim_id", "data_year", "victim_type_id", "sex_code").distinct())
    links = t.victim_offenses.select("victim_id", "offense_id").join(persons, "victim_id", "left_semi")
    homicides = homicide_offenses(t.offenses).select("offense_id", "incident_id").join(links, "offense_id", "left_semi")
    victims = persons.join(links.join(homicides, "offense_id", "left_semi"), "victim_id", "left_semi")
    agencies = t.incidents.join(homicides, "incident_id", "left_semi").select("agency_id", "data_year")
    acts = t.offense_details.filter("detail_type = 'criminal_act'").join(homicides, "offense_id", "left_semi")
    known = {
        "state": t.agency_years.join(agencies, ["agency_id", "data_year"], "left_semi").select("state_abbr"),
        "vic_sex": victims.select("sex_code"),
        "vic_type": decode(victims, t.code_lookups, "victim_type", "victim_type_id", name_as="_name").select("_name"),
        "gang": decode(acts, t.code_lookups, "criminal_act_type", "detail_id", name_as="_name").select("_name"),
    }
    unseen = [(t.scenario_requests.groupBy(F.lit(field).alias("field"), F.col(field).alias("value"))
               .agg(F.count("*").alias("requests")).filter("value is not null")
               .join(values.toDF("value").distinct(), "value", "left_anti").select("field", "value", "requests"))
              for field, values in known.items()]
    return unseen[0].unionAll(unseen[1]).unionAll(unseen[2]).unionAll(unseen[3])


UNSEEN_FORM_VALUES_SQL = f"""
WITH {YEARLY_LOOKUP},
tied AS (
  SELECT o.offense_id, o.incident_id, v.sex_code, v.victim_type_id, v.data_year
  FROM offenses o JOIN victim_offenses vo ON vo.offense_id = o.offense_id JOIN victims v ON v.victim_id = vo.victim_id
  JOIN lk ON lk.lookup_name = 'victim_type' AND lk.batch_year = v.data_year AND lk.code_id = v.victim_type_id
  WHERE {norm('o.offense_code')} = '09A' AND lk.code IN ('I', 'L')
), known AS (
  SELECT 'state' AS field, a.state_abbr AS value
  FROM agency_years a JOIN incidents i ON i.agency_id = a.agency_id AND i.data_year = a.data_year
  WHERE i.incident_id IN (SELECT incident_id FROM tied)
  UNION SELECT 'vic_sex', sex_code FROM tied
  UNION SELECT 'vic_type', lk.name FROM tied
  JOIN lk ON lk.lookup_name = 'victim_type' AND lk.batch_year = tied.data_year AND lk.code_id = tied.victim_type_id
  UNION SELECT 'gang', lk.name FROM offense_details d
  JOIN lk ON lk.lookup_name = 'criminal_act_type' AND lk.batch_year = d.data_year AND lk.code_id = d.detail_id
  WHERE d.detail_type = 'criminal_act' AND d.offense_id IN (SELECT offense_id FROM tied)
), asked AS (
  SELECT 'state' AS field, state AS value FROM scenario_requests UNION ALL SELECT 'vic_sex', vic_sex FROM scenario_requests
  UNION ALL SELECT 'vic_type', vic_type FROM scenario_requests UNION ALL SELECT 'gang', gang FROM scenario_requests
)
SELECT field, value, count(*) AS requests FROM asked
WHERE value IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known k WHERE k.field = asked.field AND k.value = asked.value)
GROUP BY 1, 2
"""
