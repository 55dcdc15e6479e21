"""DuckDB SQL fragments shared by the reference SQL of several queries.

``YEARLY_LOOKUP`` is the decoding copy of every lookup per batch year: the rows of the last
state in load order (NH, ME, MA, RI, VT, CT) delivering that lookup in that year, names trimmed.
"""

STATE_LIST = "['NH','ME','MA','RI','VT','CT']"

YEARLY_LOOKUP = f"""
lk AS (
  SELECT DISTINCT l.lookup_name, l.batch_year, l.code_id, l.code,
         regexp_replace(l.name, '^\\s+|\\s+$', '', 'g') AS name
  FROM code_lookups l
  JOIN (SELECT lookup_name, batch_year, max(list_position({STATE_LIST}, batch_state)) AS r
        FROM code_lookups
        WHERE batch_year IS NOT NULL AND list_position({STATE_LIST}, batch_state) > 0
        GROUP BY 1, 2) m
    ON l.lookup_name = m.lookup_name AND l.batch_year = m.batch_year
   AND list_position({STATE_LIST}, l.batch_state) = m.r
)"""

CANONICAL_LOOKUP = """
clk AS (
  SELECT DISTINCT lookup_name, code_id, code,
         regexp_replace(name, '^\\s+|\\s+$', '', 'g') AS name
  FROM code_lookups WHERE batch_state = 'ALL'
)"""

NORM = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


def norm(c: str) -> str:
    return NORM.format(c=c)


PERSON_VICTIMS = f"""
pv AS (
  SELECT DISTINCT v.victim_id FROM victims v
  JOIN lk ON lk.lookup_name = 'victim_type' AND lk.batch_year = v.data_year
         AND lk.code_id = v.victim_type_id
  WHERE lk.code IN ('I', 'L')
), hom AS (
  SELECT * FROM offenses WHERE {norm('offense_code')} = '09A'
), cv AS (
  SELECT DISTINCT h.incident_id, vo.victim_id
  FROM hom h JOIN victim_offenses vo ON vo.offense_id = h.offense_id
  WHERE vo.victim_id IN (SELECT victim_id FROM pv)
)"""

_REST = ("agency_id", "data_year", "nibrs_month_id", "cargo_theft_flag", "submission_date", "incident_date",
         "report_date_flag", "incident_hour", "cleared_except_id", "cleared_except_date", "orig_format")
_TIE = ", ".join(f"{c} DESC NULLS LAST" for c in _REST)

# Current incident row orders: with the submission date before the clearance, or after it.
CURRENT_BY_SUBMISSION = f"data_year DESC, submission_date DESC NULLS LAST, cleared_except_id ASC, {_TIE}"
CURRENT_BY_CLEARANCE = f"data_year DESC, cleared_except_id ASC, submission_date DESC NULLS LAST, {_TIE}"
