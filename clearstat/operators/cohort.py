"""The homicide cohort, the current row of each incident and the unresolved label.

A homicide is an offense coded '09A'. The model's unit is the (incident, victim, offender)
pair of an incident with a homicide offense and an individual or law-enforcement victim.
A pair is resolved when an arrestee of the incident charged with homicide carries the
offender's sequence number, or when the incident was cleared exceptionally because the
offender died ('A') or is held by another jurisdiction ('C').

All per-incident choices are aggregations (``max`` of a struct), never sorted windows, so a
hot incident or agency is combined map-side instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.lookups import decode, yearly_lookup
from ..functions.text import is_homicide, whole_number

PERSON_VICTIM_CODES = ("I", "L")
EXCEPTIONAL_RESOLVED_CODES = ("A", "C")


def homicide_offenses(offenses: DataFrame) -> DataFrame:
    return offenses.filter(is_homicide(F.col("offense_code")))


def homicide_incident_ids(offenses: DataFrame) -> DataFrame:
    """Distinct incident_id of incidents with a homicide offense."""
    return homicide_offenses(offenses).select("incident_id").distinct()


def person_victims(victims: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """Victims whose type decodes, in the victim row's year, to an individual or officer."""
    decoded = decode(victims.select("victim_id", "incident_id", "data_year", "victim_type_id"),
                     code_lookups, "victim_type", "victim_type_id", code_as="_vt_code")
    return decoded.filter(F.col("_vt_code").isin(*PERSON_VICTIM_CODES)).select("victim_id").distinct()


def cohort_victims(offenses: DataFrame, victim_offenses: DataFrame, victims: DataFrame,
                   code_lookups: DataFrame) -> DataFrame:
    """Distinct (incident_id, victim_id): person victims tied to a homicide offense.

    The incident is the homicide offense's incident, as in the extract's join order.
    """
    hom = homicide_offenses(offenses).select("offense_id", "incident_id").distinct()
    links = victim_offenses.select("victim_id", "offense_id").distinct()
    return (hom.join(links, "offense_id")
            .join(person_victims(victims, code_lookups), "victim_id", "left_semi")
            .select("incident_id", "victim_id").distinct())


def current_incidents(incidents: DataFrame, by_submission: bool = True) -> DataFrame:
    """One row per incident_id: greatest data_year, then latest submission_date, then smallest
    cleared_except_id (``by_submission``), or greatest data_year, then smallest
    cleared_except_id, then latest submission_date; remaining ties go to the greatest values of
    the other columns in table order, so the choice is deterministic.

    Computed as ``max(struct(...))`` per incident: a partial aggregation that is skew-safe.
    """
    cols = [c for c in incidents.columns if c != "incident_id"]
    keys = [F.col("data_year").alias("_k1")]
    if by_submission:
        keys.append(F.col("submission_date").alias("_k2"))
    keys.append((-F.col("cleared_except_id").cast("int")).alias("_k3"))
    if not by_submission:
        keys.append(F.col("submission_date").alias("_k2"))
    struct_fields = keys + [F.col(c).alias(c) for c in cols]
    best = incidents.groupBy("incident_id").agg(F.max(F.struct(*struct_fields)).alias("_best"))
    return best.select("incident_id", *[F.col("_best")[c].alias(c) for c in cols])


def resolving_clearances(code_lookups: DataFrame) -> DataFrame:
    """(batch_year, code_id, cleared_ac): whether a clearance id decodes to A or C in a batch year.

    One row per id, so duplicated code rows cannot multiply incidents.
    """
    return (yearly_lookup(code_lookups, "cleared_except").groupBy("batch_year", "code_id")
            .agg(F.max(F.col("code").isin(*EXCEPTIONAL_RESOLVED_CODES)).alias("cleared_ac")))


def with_clearance(reports: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """Add ``cleared_ac`` to rows with ``data_year`` and ``cleared_except_id``."""
    cond = (F.col("data_year") == F.col("batch_year")) & (F.col("cleared_except_id") == F.col("code_id"))
    return (reports.join(F.broadcast(resolving_clearances(code_lookups)), cond, "left").drop("batch_year", "code_id")
            .withColumn("cleared_ac", F.coalesce("cleared_ac", F.lit(False))))


def cleared_exceptionally(current: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """(incident_id, cleared_ac): whether the current clearance decodes to A or C."""
    return with_clearance(current, code_lookups).select("incident_id", "cleared_ac")


def homicide_arrest_incidents(arrestees: DataFrame) -> DataFrame:
    """Distinct incident_id having an arrestee charged with homicide."""
    return arrestees.filter(is_homicide(F.col("offense_code"))).select("incident_id").distinct()


def incident_outcomes(offenses: DataFrame, arrestees: DataFrame, incidents: DataFrame,
                      code_lookups: DataFrame, by_submission: bool = True,
                      keep_absent: bool = False) -> DataFrame:
    """One row per homicide incident: its current row's columns plus ``unresolved``
    (0 when a homicide arrest exists or the current clearance is A/C, else 1).

    Incidents absent from ``incidents`` are dropped unless ``keep_absent``, in which case they
    keep null incident columns and only an arrest can resolve them.
    """
    ids = homicide_incident_ids(offenses)
    current = current_incidents(incidents.join(ids, "incident_id", "left_semi"), by_submission)
    if keep_absent:
        current = ids.join(current, "incident_id", "left")
    cleared = cleared_exceptionally(current.select("incident_id", "data_year", "cleared_except_id"),
                                    code_lookups)
    arrested = homicide_arrest_incidents(arrestees).withColumn("_arrested", F.lit(True))
    return (current
            .join(cleared, "incident_id", "left")
            .join(arrested, "incident_id", "left")
            .withColumn("unresolved",
                        F.when(F.col("_arrested"), 0)
                        .when(F.coalesce(F.col("cleared_ac"), F.lit(False)), 0)
                        .otherwise(1))
            .drop("_arrested", "cleared_ac"))


def matched_homicide_arrests(arrestees: DataFrame) -> DataFrame:
    """Distinct (incident_id, seq) of homicide arrestees whose sequence text is a whole number."""
    return (arrestees.filter(is_homicide(F.col("offense_code")))
            .select("incident_id", whole_number(F.col("arrestee_seq_num")).alias("_seq"))
            .filter(F.col("_seq").isNotNull())
            .distinct()
            .withColumn("_arrest_match", F.lit(True)))


def offender_labels(incident_ids: DataFrame, offenders: DataFrame, arrestees: DataFrame,
                    incidents: DataFrame, code_lookups: DataFrame) -> DataFrame:
    """(incident_id, offender_id, unresolved) for each offender of the given incidents.

    An incident without offender rows yields one row with a null offender_id. The label of an
    offender depends only on its incident and sequence number, never on the victim, so the
    pair grain is a join of this table with the incident's victims.
    """
    offs = (offenders.join(incident_ids, "incident_id", "left_semi")
            .select("incident_id", "offender_id", "offender_seq_num").distinct())
    slots = incident_ids.join(offs, "incident_id", "left")
    arrests = matched_homicide_arrests(arrestees).withColumnRenamed("incident_id", "_a_incident")
    matched = (slots
               .join(arrests, (F.col("incident_id") == F.col("_a_incident"))
                     & (F.col("offender_seq_num").cast("int") == F.col("_seq")), "left")
               .drop("_a_incident", "_seq"))
    current = current_incidents(incidents.join(incident_ids, "incident_id", "left_semi"))
    cleared = cleared_exceptionally(current.select("incident_id", "data_year", "cleared_except_id"),
                                    code_lookups)
    labelled = (matched.join(cleared, "incident_id", "left")
                .withColumn("unresolved",
                            F.when(F.coalesce(F.col("_arrest_match"), F.lit(False)), 0)
                            .when(F.coalesce(F.col("cleared_ac"), F.lit(False)), 0)
                            .otherwise(1)))
    return (labelled.groupBy("incident_id", "offender_id")
            .agg(F.min("unresolved").alias("unresolved")))


def pair_labels(offenses: DataFrame, victim_offenses: DataFrame, victims: DataFrame,
                offenders: DataFrame, arrestees: DataFrame, incidents: DataFrame,
                code_lookups: DataFrame) -> DataFrame:
    """Distinct (incident_id, victim_id, offender_id, unresolved) at the model grain.

    Every cohort victim is paired with every offender row of the homicide's incident
    (offender_id null when the incident has none). The exceptional clearance comes from the
    incident's current row; incidents absent from ``incidents`` count as not cleared.
    """
    cv = cohort_victims(offenses, victim_offenses, victims, code_lookups)
    ids = cv.select("incident_id").distinct()
    labels = offender_labels(ids, offenders, arrestees, incidents, code_lookups)
    return cv.join(labels, "incident_id").select("incident_id", "victim_id", "offender_id", "unresolved")
