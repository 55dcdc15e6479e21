"""Declared schemas of the incident-report tables, in stored column order.

Every reader binds these types explicitly instead of inferring them, so a batch whose file
drifts from the declared layout is caught at read time rather than silently retyped.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "smallint": T.ShortType(),
    "string": T.StringType(), "double": T.DoubleType(), "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(), "decimal(18,6)": T.DecimalType(18, 6),
    "timestamp": T.TimestampType(), "array<string>": T.ArrayType(T.StringType()),
}


def _schema(spec: str) -> T.StructType:
    fields = []
    for part in re.split(r",(?![^()]*\))", spec):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "agency_years": _schema(
        "yearly_agency_id bigint, agency_id bigint, data_year int, ori string, ucr_agency_name string,"
        " ncic_agency_name string, pub_agency_name string, pub_agency_unit string, agency_status string,"
        " state_id int, state_name string, state_abbr string, division_name string, region_name string,"
        " agency_type_name string, population bigint, suburban_area_flag string,"
        " population_group_desc string, pop_sort_order int, male_officer int, male_civilian int,"
        " male_total int, female_officer int, female_civilian int, female_total int,"
        " officer_rate decimal(18,6), employee_rate decimal(18,6), nibrs_start_date date,"
        " county_name string, msa_name string, publishable_flag string"),
    "incidents": _schema(
        "incident_id bigint, agency_id bigint, data_year int, nibrs_month_id bigint,"
        " cargo_theft_flag string, submission_date timestamp_ntz, incident_date timestamp_ntz,"
        " report_date_flag string, incident_hour smallint, cleared_except_id smallint,"
        " cleared_except_date timestamp_ntz, orig_format string"),
    "offenses": _schema(
        "offense_id bigint, incident_id bigint, data_year int, offense_code string,"
        " attempt_complete_flag string, location_id bigint, num_premises_entered smallint,"
        " method_entry_code string"),
    "victims": _schema(
        "victim_id bigint, incident_id bigint, data_year int, victim_seq_num smallint,"
        " victim_type_id smallint, assignment_type_id smallint, activity_type_id smallint,"
        " age_id smallint, age_num string, sex_code string, race_id smallint, ethnicity_id smallint,"
        " resident_status_code string, age_range_low_num smallint, age_range_high_num smallint"),
    "offenders": _schema(
        "offender_id bigint, incident_id bigint, data_year int, offender_seq_num smallint,"
        " age_id smallint, age_num string, sex_code string, race_id smallint, ethnicity_id smallint,"
        " age_range_low_num smallint, age_range_high_num smallint"),
    "arrestees": _schema(
        "arrestee_id bigint, incident_id bigint, data_year int, arrestee_seq_num string,"
        " arrest_date timestamp_ntz, arrest_type_id smallint, multiple_indicator string,"
        " offense_code string, age_id smallint, age_num string, sex_code string, race_id smallint,"
        " ethnicity_id smallint, resident_code string, clearance_ind string,"
        " age_range_low_num smallint, age_range_high_num smallint"),
    "victim_offenses": _schema("victim_id bigint, offense_id bigint, data_year int"),
    "victim_offender_rels": _schema(
        "victim_id bigint, offender_id bigint, data_year int, relationship_id smallint,"
        " nibrs_victim_offender_id bigint"),
    "offense_details": _schema(
        "offense_id bigint, data_year int, detail_type string, detail_id smallint"),
    "properties": _schema(
        "property_id bigint, incident_id bigint, data_year int, prop_loss_id smallint,"
        " stolen_count smallint, recovered_count smallint, prop_desc_id smallint,"
        " property_value bigint, date_recovered timestamp_ntz"),
    "code_lookups": _schema(
        "lookup_name string, batch_state string, batch_year int, code_id smallint, code string,"
        " name string, description string"),
    "scenario_requests": _schema(
        "request_id bigint, submitted_at timestamp_ntz, date_text string, state string,"
        " choice string, vic_sex string, vic_type string, gang string, num_victims int,"
        " num_killers int, options array<string>"),
}

# Columns each table promises never to leave null.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "agency_years": ("agency_id", "data_year", "yearly_agency_id"),
    "incidents": ("incident_id", "agency_id", "nibrs_month_id", "cleared_except_id", "data_year"),
    "offenses": ("offense_id", "incident_id", "offense_code", "location_id", "data_year"),
    "victims": ("victim_id", "incident_id", "victim_type_id", "data_year"),
    "offenders": ("offender_id", "incident_id", "data_year"),
    "arrestees": ("arrestee_id", "incident_id", "offense_code", "age_id", "race_id", "data_year"),
    "victim_offenses": ("victim_id", "offense_id", "data_year"),
    "victim_offender_rels": ("victim_id", "offender_id", "relationship_id", "data_year"),
    "offense_details": ("offense_id", "detail_type", "detail_id", "data_year"),
    "properties": ("property_id", "incident_id", "prop_loss_id", "data_year"),
    "code_lookups": ("lookup_name", "batch_state", "code_id"),
    "scenario_requests": ("request_id", "submitted_at"),
}

FACT_TABLES = ("incidents", "offenses", "victims", "offenders", "arrestees", "victim_offenses",
               "victim_offender_rels", "offense_details", "properties")
ALL_TABLES = ("agency_years",) + FACT_TABLES + ("code_lookups", "scenario_requests")
