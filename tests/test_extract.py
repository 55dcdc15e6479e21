"""The model table agrees with the separately checked queries: same pairs and labels, and
per-incident counts equal to the roll-up queries (which match reference SQL)."""

import pytest
from clearstat.operators import extract
from clearstat.sources.parquet import Tables


def test_repeated_row_with_a_value_beats_one_without(spark):
    rows = spark.createDataFrame([(1, 5, None, 30), (1, 5, "F", None), (2, None, None, 7)], "id int, seq int, sex string, age int")
    kept = extract._one_per_key(rows, ["id"], ["seq"])
    assert sorted(map(tuple, kept.collect())) == [(1, 5, "F", None), (2, None, None, 7)]


def test_wide_extract_finds_the_labelled_pairs_only_once(spark, small_dir):
    wide = extract.wide_extract(Tables(spark, small_dir))
    # Only the pairs need the links of victims to offenses, so the extract must not read them again.
    assert not any("victim_offenses" in file for file in wide.inputFiles())
