"""Hand-built incidents covering the label, grain, age, date and lookup rules."""

from decimal import Decimal

import pytest

from builders import BASE_LOOKUPS, lookup_rows, ts, write_tables
from clearstat.plans import agency_features, lookup_reports, outcomes, scenarios


def incident(iid, clear=6, year=2024, flag="f", date=None, hour=None, agency=1, sub=None):
    return (iid, agency, year, 1, None, sub, date or ts(2024, 3, 3), flag, hour, clear, None, None)


def offense(oid, iid, code="09A", year=2024, loc=1):
    return (oid, iid, year, code, "C", loc, None, None)


def victim(vid, iid, vtype=4, age_id=33, low=30, high=None, year=2024):
    return (vid, iid, year, 1, vtype, None, None, age_id, "30", "M", 1, 1, "R", low, high)


def offender(fid, iid, seq, year=2024, age_id=30, sex="M"):
    return (fid, iid, year, seq, age_id, "27", sex, 1, 1, None, None)


def arrestee(aid, iid, seq, code="09A"):
    return (aid, iid, 2024, seq, None, 1, "N", code, 30, "27", "M", 1, 1, "R", None, None, None)


@pytest.fixture(scope="module")
def case_folder(spark):
    rows = {
        "incidents": [incident(1), incident(2, clear=1), incident(3, clear=2), incident(4, clear=3),
                      incident(5, clear=6), incident(6, clear=6), incident(7, clear=6),
                      # re-sent in a later batch with a changed clearance: the later row wins
                      incident(8, clear=6, year=2023), incident(8, clear=1, year=2024)],
        "offenses": [offense(11, 1), offense(21, 2), offense(31, 3), offense(41, 4), offense(51, 5),
                     offense(61, 6, code=" 09a"), offense(71, 7), offense(81, 8),
                     offense(12, 1, code="13A"), offense(99, 999)],
        "victims": [victim(101, 1), victim(102, 1), victim(201, 2), victim(301, 3), victim(401, 4), victim(501, 5),
                    victim(601, 6, vtype=8), victim(701, 7), victim(801, 8)],
        "victim_offenses": [(101, 11, 2024), (102, 11, 2024), (201, 21, 2024), (301, 31, 2024), (401, 41, 2024),
                            (501, 51, 2024), (601, 61, 2024), (701, 71, 2024), (801, 81, 2024)],
        "offenders": [offender(1001, 1, 1), offender(1002, 1, 2), offender(2001, 2, 1), offender(3001, 3, 1),
                      offender(4001, 4, 1), offender(6001, 6, 1), offender(8001, 8, 1)],
        "arrestees": [arrestee(9001, 1, " 02"), arrestee(9002, 7, "A")],
        "offense_details": [(11, 2024, "weapon", 1), (11, 2024, "weapon", 1), (11, 2024, "weapon", 2),
                            (11, 2024, "criminal_act", 1), (11, 2024, "criminal_act", 2)],
        "properties": [(1, 1, 2024, 7, None, None, 1, 10, None), (2, 1, 2024, 7, None, None, 2, 10, None),
                       (3, 1, 2024, 1, None, None, 1, 10, None)],
        "code_lookups": BASE_LOOKUPS,
    }
    return write_tables(spark, rows)


def test_labels_follow_arrest_sequence_and_clearance(spark, case_folder):
    labels = {(r.incident_id, r.victim_id, r.offender_id): r.unresolved
              for r in outcomes.offender_outcome_labels(spark, case_folder).collect()}
    # two victims x two offenders; the arrestee ' 02' matches offender 2 only
    assert labels[(1, 101, 1001)] == 1 and labels[(1, 101, 1002)] == 0
    assert labels[(1, 102, 1001)] == 1 and labels[(1, 102, 1002)] == 0
    # clearances A, B, C give 0, 1, 0; no offender row gives a null offender
    assert labels[(2, 201, 2001)] == 0 and labels[(3, 301, 3001)] == 1 and labels[(4, 401, 4001)] == 0
    assert labels[(5, 501, None)] == 1
    # only a Society victim: no row; text that is no whole number matches nothing
    assert not any(k[0] == 6 for k in labels)
    assert labels[(7, 701, None)] == 1
    # the latest batch's clearance (A) resolves incident 8
    assert labels[(8, 801, 8001)] == 0
    assert len(labels) == 10


def test_unresolved_counts_ignore_missing_incidents(spark, case_folder):
    rows = outcomes.unresolved_by_state_year(spark, case_folder).collect()
    assert sum(r.incidents for r in rows) == 8


def test_date_parts_trust_only_flag_f(spark):
    folder = write_tables(spark, {"incidents": [incident(1, flag="f", hour=5), incident(2, flag="t", hour=5),
                                                incident(3, flag=None, hour=5), incident(3, flag=None, hour=5)]})
    rows = {r.incident_id: r for r in agency_features.incident_date_parts(spark, folder).collect()}
    assert (rows[1].incident_weekday, rows[1].incident_yearday, rows[1].incident_hour) == (7, 63, 5)
    assert rows[2].incident_weekday is None and rows[3].incident_hour is None
    assert [rows[i].report_date_flag_code for i in (1, 2, 3)] == [0, 1, 1]


def agency(yid, aid, year, state="RI", pop=500, rate=0.0, county="KENT", unit=None):
    return (yid, aid, year, None, "UCR", "NCIC", "Pub", unit, "A", 1, "Rhode Island", state, None, None, "City",
            pop, "Y", "Cities", 3, 1, 1, 2, 0, 0, 0, Decimal(str(rate)), Decimal(str(rate)), None, county, None, "Y")


def test_agency_dimension_guards_rates_and_names(spark):
    folder = write_tables(spark, {"agency_years": [agency(1, 1, 2024, pop=500, rate=0.0),
                                                   agency(2, 2, 2024, pop=0, rate=0.0, county=None)]})
    dim = {r.yearly_agency_id: r for r in agency_features.agency_dimension(
        agency_features.Tables(spark, folder).agency_years).collect()}
    assert dim[1].officer_rate == 0.0 and dim[1].population == 500
    assert dim[2].officer_rate is None and dim[2].population is None
    assert dim[1].agency_full_name == "UCR | NCIC | Pub | City"
    keys = {r.yearly_agency_id: r.county_key for r in agency_features.agency_keys_and_names(spark, folder).collect()}
    assert keys == {1: "RI_KENT", 2: None}
    ind = {r.yearly_agency_id: r for r in agency_features.agency_null_indicators(spark, folder).collect()}
    assert ind[1].officer_rate_is_null == 1 and ind[1].population_is_null == 0


def test_year_clamp_and_gap_year(spark):
    requests = [(i, ts(2024, 1, 1), d, "RI", "UCR | NCIC | Pub | City", "M", "Individual", "None/Unknown", 0, 1, [])
                for i, d in ((1, "2019-05-01"), (2, "2023-05-01"), (3, "2030-05-01"), (4, "2023-02-30"), (5, ""))]
    folder = write_tables(spark, {"agency_years": [agency(1, 1, 2022), agency(2, 1, 2024)],
                                  "scenario_requests": requests})
    m = {r.request_id: r for r in scenarios.scenario_agency_match(spark, folder).collect()}
    assert (m[1].ag_year, m[1].matched) == (2022, True)
    assert (m[2].ag_year, m[2].matched) == (2023, False)
    assert (m[3].ag_year, m[3].yearly_agency_id) == (2024, 2)
    assert m[4].ag_year is None and m[5].ag_year is None


def test_last_batch_wins_and_drift(spark):
    rows = [("weapon_type", "NH", 2022, 3, "12", "Handgun", None), ("weapon_type", "CT", 2022, 3, "12", "Handgun", None),
            ("weapon_type", "NH", 2024, 3, "13", "Firearm (Automatic)\r", None),
            ("weapon_type", "NH", 2022, 9, "99", "Gone", None)]
    folder = write_tables(spark, {"code_lookups": rows})
    current = lookup_reports.current_code_lookups(spark, folder).collect()
    assert [(r.code_id, r.name) for r in current] == [(3, "Firearm (Automatic)\r")]
    drift = lookup_reports.lookup_drift_report(spark, folder).collect()
    assert drift[0].names == ["Firearm (Automatic)", "Handgun"] and drift[0].batches == 3


def test_ordinal_codes_sorted_with_unseen_minus_one(spark):
    from clearstat.operators import preprocess
    train = spark.createDataFrame([("b",), ("a",), (None,)], "c string")
    codes = preprocess.ordinal_codes(train, ["c"])
    scored = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z"), (4, None)], "id int, c string")
    out = {r.id: r.c for r in preprocess.apply_ordinal_codes(scored, codes, ["c"]).collect()}
    assert out == {1: 0, 2: 1, 3: -1, 4: 2}
