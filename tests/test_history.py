"""Incident states and outcome history: later batches never show in earlier states, repeated ones change nothing."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from clearstat.operators.outcome_history import OutcomeHistory
from clearstat.sources.parquet import Tables
from clearstat.sources.schemas import FACT_TABLES

YEARS = (2021, 2022, 2023, 2024)


def until(t, year):
    """The tables as they were after the batch of ``year``."""
    return SimpleNamespace(code_lookups=t.code_lookups, agency_years=t.agency_years.filter(F.col("data_year") <= year),
                           **{name: t[name].filter(F.col("data_year") <= year) for name in FACT_TABLES})


def rows(df):
    return sorted(map(str, df.drop("until").collect()))


def test_a_batch_that_comes_twice_changes_nothing(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    tables = t.offenses, t.incidents, t.arrestees, t.code_lookups
    kept = OutcomeHistory.create(spark, str(tmp_path / "history"))
    for year in YEARS[:2]:
        kept.apply(year, *tables)
    once = rows(kept.table())
    kept.apply(YEARS[1], *tables)
    assert rows(OutcomeHistory(spark, str(tmp_path / "history")).table()) == once
    kept.apply(YEARS[2], *tables)
    assert len(rows(kept.table())) > len(once)
