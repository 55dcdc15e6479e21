"""The wide homicide extract and the model table, both at (incident, victim, offender) grain.

The extract attaches every decoded attribute of a homicide pair. Multi-valued attributes
(weapons, criminal acts, biases, suspect-using entries, property items, locations) are
collected per incident into arrays before the join, so the extract keeps exactly one row per
pair instead of one row per combination of attribute values. The model table derives the
cleaned features, class counts, null indicators and the label from the extract.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.agency import NUMERIC_ATTRS, RATES, STAFF_COUNTS, null_zero_population, unguarded_rate
from ..functions.classes import PROPERTY_LOSS_CLASSES, WEAPON_CLASSES
from ..functions.lookups import decode, decode_canonical, decode_one, yearly_lookup
from ..functions.text import qualified_key
from ..session import cut_lineage
from . import cohort

NO_GANG_NAME = "None/Unknown"
LOCATION = "location"
# Detail type: its code table, and the column of the extract with its names.
DETAIL_NAMES = {"weapon": ("weapon_type", "weapon_names"), "criminal_act": ("criminal_act_type", "criminal_act_names"),
                "bias": ("bias_list", "bias_names"), "suspect_using": ("using_list", "suspect_using_names")}


def _names_per_incident(offense_details: DataFrame, hom: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """Per incident the sorted distinct names of each kind of ``DETAIL_NAMES`` and of its locations; null if it has none."""
    lookups = reduce(DataFrame.unionAll, [yearly_lookup(code_lookups, lookup).select(F.lit(kind).alias("detail_type"), F.col("batch_year").alias("data_year"),
                                                                                     F.col("code_id").alias("detail_id"), F.col("name").alias("_n"))
                                          for kind, (lookup, _) in DETAIL_NAMES.items()])
    details = (offense_details.select("offense_id", "data_year", "detail_type", "detail_id")
               .join(F.broadcast(lookups), ["detail_type", "data_year", "detail_id"])
               .join(hom.select("offense_id", "incident_id"), "offense_id").select("incident_id", "detail_type", "_n"))
    places = decode(hom, code_lookups, "location_type", "location_id", name_as="_n").select("incident_id", F.lit(LOCATION).alias("detail_type"), "_n")
    names = {LOCATION: "location_names"} | {kind: alias for kind, (_, alias) in DETAIL_NAMES.items()}
    sets = places.unionAll(details).groupBy("incident_id").agg(
        *[F.array_sort(F.collect_set(F.when(F.col("detail_type") == kind, F.col("_n")))).alias(alias) for kind, alias in names.items()])
    return sets.select("incident_id", *[F.when(F.size(c) > 0, F.col(c)).alias(c) for c in names.values()])


def _one_per_key(df: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """Deterministically keep one row per key: the smallest (order..., rest...), nulls last."""
    rest = [c for c in df.columns if c not in key and c not in order]
    ranked = [part for c in order + rest for part in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    best = df.groupBy(*key).agg(F.min(F.struct(*ranked)).alias("_b"))
    return best.select(*key, *[F.col("_b")[c].alias(c) for c in order + rest])


def wide_extract(t) -> DataFrame:
    """One row per homicide pair with decoded incident, agency, victim, offender and
    relationship attributes and per-incident arrays of the multi-valued attributes.

    The labelled pairs are checkpointed, as they also select the rows of most other tables.
    """
    labels = cohort.pair_labels(t.offenses, t.victim_offenses, t.victims, t.offenders, t.arrestees,
                                t.incidents, t.code_lookups)
    labels = cut_lineage(labels.sparkSession, labels)
    ids = labels.select("incident_id").distinct()
    inc = cohort.current_incidents(t.incidents.join(ids, "incident_id", "left_semi")).select(
        "incident_id", "agency_id", F.col("data_year").alias("incident_data_year"), "incident_date",
        "report_date_flag", "incident_hour", "cleared_except_id")
    agency_cols = ["yearly_agency_id", "state_abbr", "agency_type_name", "suburban_area_flag",
                   "population_group_desc", "county_name", "msa_name"] + list(NUMERIC_ATTRS)
    agency = _one_per_key(t.agency_years.select("agency_id", F.col("data_year").alias("incident_data_year"),
                                                *agency_cols), ["agency_id", "incident_data_year"], ["yearly_agency_id"])
    vic = t.victims.join(labels.select("victim_id").distinct(), "victim_id", "left_semi")
    vic = decode(vic, t.code_lookups, "victim_type", "victim_type_id", name_as="victim_type_name")
    vic = decode(vic, t.code_lookups, "race", "race_id", name_as="race_desc")
    vic = decode(vic, t.code_lookups, "ethnicity", "ethnicity_id", name_as="ethnicity_name")
    vic = _one_per_key(vic.select("victim_id", "sex_code", "resident_status_code", "age_id", "age_range_low_num",
                                  "age_range_high_num", "victim_type_name", "race_desc", "ethnicity_name"),
                       ["victim_id"], ["sex_code"])
    off = t.offenders.join(ids, "incident_id", "left_semi")
    off = decode(off, t.code_lookups, "race", "race_id", name_as="offender_race_desc")
    off = _one_per_key(off.select("offender_id", F.col("sex_code").alias("offender_sex_code"),
                                  F.col("age_id").alias("offender_age_id"), "offender_race_desc",
                                  "offender_seq_num"), ["offender_id"], ["offender_seq_num"])
    rel = decode_canonical(t.victim_offender_rels.select("victim_id", "offender_id", "relationship_id"),
                           t.code_lookups, "relationship", "relationship_id", name_as="_rel")
    rel = rel.groupBy("victim_id", "offender_id").agg(F.min("_rel").alias("relationship_name"))
    hom = cohort.homicide_offenses(t.offenses).select("offense_id", "incident_id", "data_year", "location_id").distinct()
    names = _names_per_incident(t.offense_details, hom, t.code_lookups)
    props = t.properties.join(ids, "incident_id", "left_semi").select("incident_id", "data_year", "prop_loss_id",
                                                                      "prop_desc_id")
    props = decode_canonical(props, t.code_lookups, "prop_desc_type", "prop_desc_id", name_as="description")
    props = decode(props, t.code_lookups, "prop_loss_type", "prop_loss_id", name_as="loss")
    props = (props.select("incident_id", "description", "loss").distinct().groupBy("incident_id")
             .agg(F.array_sort(F.collect_list(F.struct("description", "loss"))).alias("property_items")))
    # The pairs are exactly cohort victims x offender rows, so the incident's distinct victims
    # and offenders (a missing offender counting as one) come from the pairs themselves.
    people = labels.groupBy("incident_id").agg(
        F.count_distinct("victim_id").cast("int").alias("num_of_victims"),
        F.greatest(F.count_distinct("offender_id"), F.lit(1)).cast("int").alias("num_of_killers"))
    # What an incident has once is put together first, so that its arrays are not moved with every join of its pairs.
    incidents = people
    for part in (inc.join(agency, ["agency_id", "incident_data_year"], "left"), names, props):
        incidents = incidents.join(part, "incident_id", "left")
    pairs = (labels.join(vic, "victim_id", "left").join(off, "offender_id", "left")
             .join(rel, ["victim_id", "offender_id"], "left").join(incidents, "incident_id", "left"))
    return pairs.select(*dict.fromkeys(["incident_id", "victim_id", "offender_id", "agency_id", "incident_data_year", "unresolved",
                                        *(c for part in (inc, agency, vic, off, rel, names, props, people) for c in part.columns)]))


def with_arrests_and_names(wide: DataFrame, t) -> DataFrame:
    """Add the incident's arrests and the names of its clearance and of both ages to the wide extract.

    ``arrests`` lists the incident's distinct arrestees with decoded attributes, whatever they were charged with.
    These columns tell the outcome, so the model table is built without them.
    """
    arrests = t.arrestees.join(wide.select("incident_id").distinct(), "incident_id", "left_semi")
    for name, id_col in {"arrest_type": "arrest_type_id", "age": "age_id", "race": "race_id", "ethnicity": "ethnicity_id"}.items():
        arrests = decode_one(arrests, t.code_lookups, name, id_col, name)
    entry = F.struct("arrestee_id", "arrestee_seq_num", "arrest_date", "arrest_type", "offense_code", "age", "sex_code", "race", "ethnicity", "resident_code")
    arrests = arrests.groupBy("incident_id").agg(F.array_sort(F.collect_set(entry)).alias("arrests"))
    for lookup, id_col, name in (("cleared_except", "cleared_except_id", "clearance_name"), ("age", "age_id", "age_name"), ("age", "offender_age_id", "offender_age_name")):
        wide = decode_one(wide, t.code_lookups, lookup, id_col, name, year_col="incident_data_year")
    return wide.join(arrests, "incident_id", "left").withColumn("arrests", F.coalesce("arrests", F.array()))


def age_status(age_id, low, high, unknown_label: str = "unknown") -> F.Column:
    """First match wins: unknown (id 103 or range 1-99), range_known (both bounds), age_known
    (low only, or an infant id 1-3), age_not_specified (id 104); else null."""
    return (F.when((age_id == 103) | ((low == 1) & (high == 99)), F.lit(unknown_label))
            .when(low.isNotNull() & high.isNotNull(), F.lit("range_known"))
            .when(low.isNotNull() | (age_id <= 3), F.lit("age_known"))
            .when(age_id == 104, F.lit("age_not_specified")))


def age_in_years(age_id) -> F.Column:
    """Age code to years: infant codes 1, 2, 3 -> 0.5, 3.5, 178.5 days; 4-102 -> code - 3."""
    return (F.when(age_id == 1, 0.5 / 365).when(age_id == 2, 3.5 / 365).when(age_id == 3, 178.5 / 365)
            .when(age_id.between(4, 102), (age_id - 3).cast("double")))


def _class_count(names: str, classes) -> F.Column:
    return F.size(F.array_intersect(F.coalesce(F.col(names), F.array().cast("array<string>")),
                                    F.array(*[F.lit(n) for n in classes]))).cast("int")


def _property_count(classes) -> F.Column:
    items = F.coalesce(F.col("property_items"), F.array().cast("array<struct<description:string,loss:string>>"))
    return F.size(F.filter(items, lambda p: p["loss"].isin(*classes))).cast("int")


def chosen_act() -> F.Column:
    """One criminal act per incident: a gang act other than None/Unknown when present."""
    acts = F.col("criminal_act_names")
    gang = F.filter(acts, lambda a: a != F.lit(NO_GANG_NAME))
    return F.when(F.size(gang) > 0, F.array_max(gang)).otherwise(F.element_at(acts, 1))


INDICATOR_COLUMNS = ("population",) + STAFF_COUNTS + RATES + ("criminal_act_name", "resident_status_code")


def model_table(wide: DataFrame) -> DataFrame:
    """Features and label at pair grain; ids kept for grouping and joins."""
    trusted = F.coalesce(F.col("report_date_flag") == "f", F.lit(False))
    d = F.col("incident_date")

    def masked(c):
        return F.when(trusted, c).cast("int")

    cols = {
        "incident_year": masked(F.year(d)), "incident_month": masked(F.month(d)),
        "incident_monthday": masked(F.dayofmonth(d)), "incident_hour": masked(F.col("incident_hour")),
        "incident_weekday": masked(F.weekday(d) + 1), "incident_yearday": masked(F.dayofyear(d)),
        "report_date_flag": F.when(trusted, 0).otherwise(1),
        "state_abbr": F.col("state_abbr"), "agency_type_name": F.col("agency_type_name"),
        "suburban_area_flag": F.col("suburban_area_flag"), "population_group_desc": F.col("population_group_desc"),
        "county_name": qualified_key(F.col("state_abbr"), F.col("county_name")), "msa_name": F.col("msa_name"),
        "population": null_zero_population(F.col("population")).cast("int"),
        "pop_sort_order": F.col("pop_sort_order").cast("int"),
        **{c: F.col(c).cast("int") for c in STAFF_COUNTS},
        **{c: unguarded_rate(F.col(c)) for c in RATES},
        "sex_code": F.col("sex_code"), "resident_status_code": F.col("resident_status_code"),
        "victim_age_status": age_status(F.col("age_id"), F.col("age_range_low_num"), F.col("age_range_high_num")),
        "ethnicity_name": F.col("ethnicity_name"), "race_desc": F.col("race_desc"),
        "victim_type_name": F.col("victim_type_name"),
        "age_range_low_num": F.col("age_range_low_num").cast("int"),
        "age_range_high_num": F.col("age_range_high_num").cast("int"),
        "age_decimal": age_in_years(F.col("age_id")),
        "criminal_act_name": chosen_act(), "location_name": F.element_at(F.col("location_names"), 1),
        **{k: _property_count(v) for k, v in PROPERTY_LOSS_CLASSES.items()},
        **{k: _class_count("weapon_names", v) for k, v in WEAPON_CLASSES.items()},
        "num_of_victims": F.col("num_of_victims").cast("int"), "num_of_killers": F.col("num_of_killers").cast("int"),
    }
    base = wide.select("incident_id", "victim_id", "offender_id", *[c.alias(n) for n, c in cols.items()], "unresolved")
    return base.withColumns({c + "_is_null": F.col(c).isNull().cast("int") for c in INDICATOR_COLUMNS}).select(
        "incident_id", "victim_id", "offender_id", *cols, *[c + "_is_null" for c in INDICATOR_COLUMNS],
        F.col("unresolved").cast("int").alias("unresolved"))
