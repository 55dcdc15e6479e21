"""Homicide outcome queries: the cohort, labels, pairs and arrest matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lookups import decode_canonical
from ..functions.text import whole_number
from ..operators import cohort
from ..sources.parquet import Tables
from .oracle_common import CANONICAL_LOOKUP, CURRENT_BY_SUBMISSION, PERSON_VICTIMS, YEARLY_LOOKUP, norm


def unresolved_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Homicide incidents and unresolved ones per (state_abbr, data_year) of the current row."""
    t = Tables(spark, folder)
    outcomes = cohort.incident_outcomes(t.offenses, t.arrestees, t.incidents, t.code_lookups)
    states = (t.agency_years.groupBy("agency_id", "data_year")
              .agg(F.min("state_abbr").alias("state_abbr")))
    return (outcomes.select("incident_id", "agency_id", "data_year", "unresolved")
            .join(states, ["agency_id", "data_year"], "left")
            .groupBy("state_abbr", "data_year")
            .agg(F.count("*").alias("incidents"), F.sum("unresolved").cast("bigint").alias("unresolved")))


UNRESOLVED_BY_STATE_YEAR_SQL = f"""
WITH lk AS (
  SELECT l.lookup_name, l.batch_year, l.code_id, l.code
  FROM code_lookups l
  JOIN (SELECT lookup_name, batch_year,
               max(list_position(['NH','ME','MA','RI','VT','CT'], batch_state)) AS r
        FROM code_lookups WHERE batch_year IS NOT NULL
          AND list_position(['NH','ME','MA','RI','VT','CT'], batch_state) > 0
        GROUP BY 1, 2) m
    ON l.lookup_name = m.lookup_name AND l.batch_year = m.batch_year
   AND list_position(['NH','ME','MA','RI','VT','CT'], l.batch_state) = m.r
), hom AS (
  SELECT DISTINCT incident_id FROM offenses WHERE upper(regexp_replace(offense_code, '^\\s+|\\s+$', '', 'g')) = '09A'
), cur AS (
  SELECT * FROM (
    SELECT i.*, row_number() OVER (PARTITION BY i.incident_id
        ORDER BY {CURRENT_BY_SUBMISSION}) AS rn
    FROM incidents i JOIN hom USING (incident_id)) WHERE rn = 1
), arr AS (
  SELECT DISTINCT incident_id FROM arrestees WHERE upper(regexp_replace(offense_code, '^\\s+|\\s+$', '', 'g')) = '09A'
), lab AS (
  SELECT c.incident_id, c.agency_id, c.data_year,
         CASE WHEN c.incident_id IN (SELECT incident_id FROM arr) THEN 0
              WHEN EXISTS (SELECT 1 FROM lk WHERE lk.lookup_name = 'cleared_except'
                           AND lk.batch_year = c.data_year AND lk.code_id = c.cleared_except_id
                           AND lk.code IN ('A', 'C')) THEN 0
              ELSE 1 END AS unresolved
  FROM cur c
), st AS (
  SELECT agency_id, data_year, min(state_abbr) AS state_abbr FROM agency_years GROUP BY 1, 2
)
SELECT st.state_abbr, lab.data_year, count(*)::BIGINT AS incidents, sum(unresolved)::BIGINT AS unresolved
FROM lab LEFT JOIN st USING (agency_id, data_year)
GROUP BY 1, 2
"""


def offender_outcome_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Unresolved label of every (incident, victim, offender) homicide pair."""
    t = Tables(spark, folder)
    return cohort.pair_labels(t.offenses, t.victim_offenses, t.victims, t.offenders,
                              t.arrestees, t.incidents, t.code_lookups)


def homicide_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Homicide offenses with at least one individual or law-enforcement victim."""
    t = Tables(spark, folder)
    hom = cohort.homicide_offenses(t.offenses).select("offense_id", "incident_id", "data_year").distinct()
    person = cohort.person_victims(t.victims, t.code_lookups)
    linked = t.victim_offenses.select("offense_id", "victim_id").join(person, "victim_id", "left_semi")
    return hom.join(linked, "offense_id", "left_semi")


def victim_offender_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every victim x offender pair sharing an incident, with the recorded relationship name.

    The pair table is this query's product; it is formed by an equi-join on incident_id.
    Relationship names come from the canonical copy, smallest name when several differ.
    """
    t = Tables(spark, folder)
    vic = t.victims.select("incident_id", "victim_id").distinct()
    off = t.offenders.select("incident_id", "offender_id").distinct()
    rels = decode_canonical(t.victim_offender_rels.select("victim_id", "offender_id", "relationship_id"),
                            t.code_lookups, "relationship", "relationship_id", name_as="_rel_name")
    rel = (rels.groupBy("victim_id", "offender_id")
           .agg(F.min("_rel_name").alias("relationship_name"), F.lit(True).alias("has_relation")))
    return (vic.join(off, "incident_id")
            .join(rel, ["victim_id", "offender_id"], "left")
            .select("incident_id", "victim_id", "offender_id", "relationship_name",
                    F.coalesce(F.col("has_relation"), F.lit(False)).alias("has_relation")))


def arrest_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Each offender's arrestee: same incident, sequence text equal as a whole number."""
    t = Tables(spark, folder)
    off = t.offenders.select("offender_id", "incident_id", "offender_seq_num").distinct()
    arr = (t.arrestees
           .select(F.col("incident_id").alias("_a_inc"), "arrestee_id",
                   whole_number(F.col("arrestee_seq_num")).alias("_seq"))
           .filter(F.col("_seq").isNotNull())
           .groupBy("_a_inc", "_seq").agg(F.min("arrestee_id").alias("arrestee_id")))
    joined = off.join(arr, (F.col("incident_id") == F.col("_a_inc"))
                      & (F.col("offender_seq_num").cast("int") == F.col("_seq")), "left")
    return joined.select("offender_id", "incident_id", "offender_seq_num", "arrestee_id",
                         F.col("arrestee_id").isNotNull().alias("matched"))


_CURRENT_INCIDENT = f"""
cur AS (
  SELECT * FROM (
    SELECT i.*, row_number() OVER (PARTITION BY i.incident_id
        ORDER BY {CURRENT_BY_SUBMISSION}) AS rn
    FROM incidents i) WHERE rn = 1
), clr AS (
  SELECT cur.incident_id,
         bool_or(lk.code IN ('A', 'C')) AS cleared_ac
  FROM cur LEFT JOIN lk ON lk.lookup_name = 'cleared_except' AND lk.batch_year = cur.data_year
                        AND lk.code_id = cur.cleared_except_id
  GROUP BY 1
)"""

OFFENDER_OUTCOME_LABELS_SQL = f"""
WITH {YEARLY_LOOKUP}, {PERSON_VICTIMS}, {_CURRENT_INCIDENT},
arr AS (
  SELECT DISTINCT incident_id,
         TRY_CAST(regexp_replace(arrestee_seq_num, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS seq
  FROM arrestees
  WHERE {norm('offense_code')} = '09A'
    AND regexp_matches(regexp_replace(arrestee_seq_num, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
), pairs AS (
  SELECT DISTINCT cv.incident_id, cv.victim_id, o.offender_id, o.offender_seq_num
  FROM cv LEFT JOIN offenders o ON o.incident_id = cv.incident_id
)
SELECT p.incident_id, p.victim_id, p.offender_id,
       min(CASE WHEN a.seq IS NOT NULL THEN 0 WHEN coalesce(c.cleared_ac, false) THEN 0 ELSE 1 END)::INTEGER
         AS unresolved
FROM pairs p
LEFT JOIN arr a ON a.incident_id = p.incident_id AND a.seq = p.offender_seq_num
LEFT JOIN clr c ON c.incident_id = p.incident_id
GROUP BY 1, 2, 3
"""

HOMICIDE_COHORT_SQL = f"""
WITH {YEARLY_LOOKUP}, {PERSON_VICTIMS}
SELECT DISTINCT h.offense_id, h.incident_id, h.data_year
FROM hom h
WHERE EXISTS (SELECT 1 FROM victim_offenses vo JOIN pv USING (victim_id) WHERE vo.offense_id = h.offense_id)
"""

VICTIM_OFFENDER_PAIRS_SQL = f"""
WITH {CANONICAL_LOOKUP},
rel AS (
  SELECT r.victim_id, r.offender_id, min(clk.name) AS relationship_name
  FROM victim_offender_rels r
  LEFT JOIN clk ON clk.lookup_name = 'relationship' AND clk.code_id = r.relationship_id
  GROUP BY 1, 2
)
SELECT DISTINCT v.incident_id, v.victim_id, o.offender_id, rel.relationship_name,
       (rel.victim_id IS NOT NULL) AS has_relation
FROM victims v JOIN offenders o ON o.incident_id = v.incident_id
LEFT JOIN rel ON rel.victim_id = v.victim_id AND rel.offender_id = o.offender_id
"""

ARREST_MATCHES_SQL = """
WITH a AS (
  SELECT incident_id, arrestee_id,
         TRY_CAST(regexp_replace(arrestee_seq_num, '^\\s+|\\s+$', '', 'g') AS INTEGER) AS seq
  FROM arrestees
  WHERE regexp_matches(regexp_replace(arrestee_seq_num, '^\\s+|\\s+$', '', 'g'), '^[+-]?[0-9]+$')
), o AS (SELECT DISTINCT offender_id, incident_id, offender_seq_num FROM offenders)
SELECT o.offender_id, o.incident_id, o.offender_seq_num, min(a.arrestee_id) AS arrestee_id,
       min(a.arrestee_id) IS NOT NULL AS matched
FROM o LEFT JOIN a ON a.incident_id = o.incident_id AND a.seq = o.offender_seq_num
GROUP BY 1, 2, 3
"""
