"""Feature sets of the homicide outcome model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ..functions.agency import RATES, STAFF_COUNTS
from ..functions.classes import PROPERTY_LOSS_CLASSES, WEAPON_CLASSES

LABEL = "unresolved"
GROUP = "incident_id"
PAIR_KEYS = ("incident_id", "victim_id", "offender_id")

TIME = ("incident_year", "incident_month", "incident_monthday", "incident_hour", "incident_weekday",
        "incident_yearday", "report_date_flag")
AGENCY_CATEGORIES = ("state_abbr", "agency_type_name", "suburban_area_flag", "population_group_desc", "county_name",
                     "msa_name")
AGENCY_NUMBERS = ("population", "pop_sort_order") + STAFF_COUNTS + RATES
VICTIM = ("sex_code", "resident_status_code", "victim_age_status", "ethnicity_name", "race_desc", "victim_type_name",
          "age_range_low_num", "age_range_high_num", "age_decimal")
OFFENSE = ("criminal_act_name", "location_name")
COUNTS = tuple(PROPERTY_LOSS_CLASSES) + tuple(WEAPON_CLASSES) + ("num_of_victims", "num_of_killers")
INDICATORS = tuple(c + "_is_null" for c in ("population",) + STAFF_COUNTS + RATES
                   + ("criminal_act_name", "resident_status_code"))

FULL = TIME + AGENCY_CATEGORIES + AGENCY_NUMBERS + VICTIM + OFFENSE + COUNTS + INDICATORS

# Columns the served model leaves out.
SERVED_OMITS = ("incident_month", "incident_hour", "incident_weekday", "msa_name", "resident_status_code",
                "ethnicity_name", "race_desc", "age_range_low_num", "age_decimal", "location_name", "firearms",
                "edged_weapon", "resident_status_code_is_null")
SERVED = tuple(c for c in FULL if c not in SERVED_OMITS)

# Year and agency columns removed in the reduced-feature comparison.
YEAR_AND_AGENCY = (("incident_year", "agency_type_name", "population", "population_group_desc", "pop_sort_order")
                   + STAFF_COUNTS + RATES + tuple(c + "_is_null" for c in ("population",) + STAFF_COUNTS + RATES))


def split_by_type(df: DataFrame, features) -> tuple[list[str], list[str]]:
    """(numeric, categorical) feature lists: a feature is categorical exactly when it is text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    numeric = [c for c in features if not isinstance(types[c], T.StringType)]
    categorical = [c for c in features if isinstance(types[c], T.StringType)]
    return numeric, categorical
