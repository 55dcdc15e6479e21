"""Agency-year name, key and sentinel rules shared by training and scoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import display_name, qualified_key

# The five name parts of an agency's display name, in display order.
NAME_PARTS = ("ucr_agency_name", "ncic_agency_name", "pub_agency_name", "pub_agency_unit",
              "agency_type_name")

# Numeric agency attributes used as model features.
NUMERIC_ATTRS = ("population", "pop_sort_order", "male_officer", "male_civilian", "male_total",
                 "female_officer", "female_civilian", "female_total", "officer_rate", "employee_rate")
STAFF_COUNTS = ("male_officer", "male_civilian", "male_total", "female_officer", "female_civilian",
                "female_total")
RATES = ("officer_rate", "employee_rate")


def agency_full_name(prefix: str = "") -> Column:
    return display_name([F.col(prefix + c) for c in NAME_PARTS])


def county_key() -> Column:
    return qualified_key(F.col("state_abbr"), F.col("county_name"))


def null_zero_population(population: Column) -> Column:
    """Population 0 means 'no resident population' and becomes null."""
    return F.when(population != 0, population)


def guarded_rate(rate: Column, population: Column) -> Column:
    """Scoring rule: a rate is nulled only when it is 0 and the population is also 0."""
    both_zero = F.coalesce((rate == 0) & (population == 0), F.lit(False))
    return F.when(~both_zero, rate.cast("double"))


def unguarded_rate(rate: Column) -> Column:
    """Training rule: a zero rate is always treated as missing."""
    return F.when(rate != 0, rate.cast("double"))


def with_guarded_nulls(df: DataFrame) -> DataFrame:
    """Apply the scoring rule to population and both rates, judged on the input row."""
    pop = F.col("population")
    return df.withColumns({
        "officer_rate": guarded_rate(F.col("officer_rate"), pop),
        "employee_rate": guarded_rate(F.col("employee_rate"), pop),
        "population": null_zero_population(pop),
    })
