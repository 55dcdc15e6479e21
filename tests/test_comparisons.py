"""Precedents against a brute-force ranking, group rates, quarantine reasons and arrests in the wide extract, on made-up rows."""

import random

from clearstat.operators import precedents
from clearstat.operators.precedents import similar_cases
from clearstat.operators.quarantine import judged_rows
from clearstat.plans import modeling


def test_precedents_equal_a_ranking_of_all_pairs(spark):
    rng = random.Random(4)
    cases = [(i, sorted(rng.sample("abcdefg", rng.choice([0, 1, 2, 3]))), rng.choice([None, *range(6)])) for i in range(300)]
    cases += [(1000, ["rare"], 3), (1001, ["rare"], 2), (1002, ["rare", "rarer"], None), (1003, ["unseen"], 1), (1005, ["unseen"], None)]
    schema = "incident_id long, traits array<string>, day long"
    opened, closed = [c for c in cases if c[0] % 2], [c for c in cases if not c[0] % 2]
    expected = set()
    for i, traits, day in opened:
        def place(other):
            both = set(traits) | set(other[1])
            apart = None if day is None or other[2] is None else abs(day - other[2])
            return -(len(set(traits) & set(other[1])) / len(both) if both else 0.0), apart is None, apart, other[0]
        ranked = sorted(map(place, closed))[:5]
        expected |= {(i, rank + 1, found[3], -found[0]) for rank, found in enumerate(ranked)}
    got = similar_cases(spark.createDataFrame(opened, schema), spark.createDataFrame(closed, schema))
    assert set(map(tuple, got.collect())) == expected


def test_profiles_with_precedents_of_their_own_are_not_compared_with_others(spark):
    schema = "profile long, traits array<string>, n long"
    closed = [(1, ["a", "b", "c"], 5), (2, ["a", "b"], 3), (3, ["c"], 4), (4, ["a", "b", "c", "d"], 1), (5, [], 9)]
    wanted = spark.createDataFrame([*closed, (6, ["e"], 0)], schema)
    found = precedents._profile_pairs(wanted, spark.createDataFrame(closed, schema), 5)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 1, 1.0), (2, 2, 1.0), (2, 1, 2 / 3), (3, 3, 1.0), (3, 1, 1 / 3), (4, 4, 1.0), (4, 1, 0.75), (5, None, 0.0), (6, None, 0.0)], key=str)


def test_quarantine_gives_the_first_reason_and_counts_copies(spark):
    rows = [(1, 9, 2020, "a"), (1, 9, 2021, "a"), (2, 9, 2021, "a"), (2, 9, 2021, "b"), (3, 8, 2021, "a"), (4, 9, 2021, "a"), (4, 9, 2021, "a"),
            (4, 9, 2021, "a"), (None, 9, 2021, "a"), (5, None, 2021, "a")]
    parents = spark.createDataFrame([(9,), (None,)], "parent int")
    judged = judged_rows(spark.createDataFrame(rows, "id int, parent int, data_year int, note string"), ("id",), {"parent": parents})
    found = {(r.id, r.data_year, r.note, r.outcome): r.copies for r in judged.collect()}
    assert found == {(1, 2020, "a", "outdated"): 1, (1, 2021, "a", "clean"): 1, (2, 2021, "a", "conflicting"): 1, (2, 2021, "b", "conflicting"): 1,
                     (3, 2021, "a", "orphan"): 1, (4, 2021, "a", "clean"): 1, (4, 2021, "a", "repeated"): 2, (None, 2021, "a", "clean"): 1,
                     (5, 2021, "a", "clean"): 1}


def test_rows_that_no_exception_touches_are_judged_where_they_are(spark):
    rows = spark.range(100).selectExpr("id", "id % 9 as parent", "2021 as data_year", "'a' as note")
    judged = judged_rows(rows, ("id",), {"parent": spark.range(8).selectExpr("id as parent")})
    assert sum(r.outcome == "orphan" for r in judged.collect()) == 11
    final_plan = judged._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "isFinalPlan=true" in final_plan and "hashpartitioning" not in final_plan


def test_wide_extract_lists_arrests_without_adding_rows(spark, small_dir):
    wide = modeling.wide_incident_extract(spark, small_dir)
    pairs = ["incident_id", "victim_id", "offender_id"]
    assert wide.count() == wide.select(*pairs).distinct().count()
    listed = wide.selectExpr("incident_id", "explode(arrests.arrestee_id) as arrestee_id").distinct()
    arrestees = spark.read.parquet(f"{small_dir}/arrestees.parquet").join(wide.select("incident_id").distinct(), "incident_id")
    assert listed.count() > 0 and listed.exceptAll(arrestees.select("incident_id", "arrestee_id").distinct()).isEmpty()
    assert arrestees.select("incident_id", "arrestee_id").distinct().exceptAll(listed).isEmpty()
    assert not wide.filter("clearance_name is not null and age_name is not null").isEmpty()
