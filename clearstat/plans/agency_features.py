"""Agency-year features: keys and names, null indicators, the scoring dimension, fills,
category codes and rank correlations; plus incident date parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.agency import (NAME_PARTS, NUMERIC_ATTRS, RATES, STAFF_COUNTS, agency_full_name, county_key,
                                null_zero_population, unguarded_rate, with_guarded_nulls)
from ..operators import preprocess
from ..sources.parquet import Tables
from ..sources.snapshot import write_snapshot


def incident_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Trusted date parts of each distinct incident row; null unless the date is the true one."""
    inc = Tables(spark, folder).incidents.distinct()
    trusted = F.coalesce(F.col("report_date_flag") == "f", F.lit(False))
    d = F.col("incident_date")

    def masked(c):
        return F.when(trusted, c).cast("int")

    return inc.select("incident_id", "data_year",
                      masked(F.year(d)).alias("incident_year"), masked(F.month(d)).alias("incident_month"),
                      masked(F.dayofmonth(d)).alias("incident_monthday"),
                      masked(F.weekday(d) + 1).alias("incident_weekday"),
                      masked(F.dayofyear(d)).alias("incident_yearday"),
                      masked(F.col("incident_hour")).alias("incident_hour"),
                      F.when(trusted, 0).otherwise(1).alias("report_date_flag_code"))


INCIDENT_DATE_PARTS_SQL = """
SELECT incident_id, data_year,
  CASE WHEN report_date_flag = 'f' THEN year(incident_date) END::INTEGER AS incident_year,
  CASE WHEN report_date_flag = 'f' THEN month(incident_date) END::INTEGER AS incident_month,
  CASE WHEN report_date_flag = 'f' THEN day(incident_date) END::INTEGER AS incident_monthday,
  CASE WHEN report_date_flag = 'f' THEN isodow(incident_date) END::INTEGER AS incident_weekday,
  CASE WHEN report_date_flag = 'f' THEN dayofyear(incident_date) END::INTEGER AS incident_yearday,
  CASE WHEN report_date_flag = 'f' THEN incident_hour END::INTEGER AS incident_hour,
  CASE WHEN report_date_flag = 'f' THEN 0 ELSE 1 END AS report_date_flag_code
FROM (SELECT DISTINCT * FROM incidents)
"""


def agency_keys_and_names(spark: SparkSession, folder: str) -> DataFrame:
    """State-qualified county key and display name of every distinct agency-year."""
    ag = Tables(spark, folder).agency_years.select(
        "yearly_agency_id", "state_abbr", "county_name", *NAME_PARTS).distinct()
    return ag.select("yearly_agency_id", county_key().alias("county_key"), agency_full_name().alias("agency_full_name"))


def _sql_full_name(prefix: str = "") -> str:
    parts = ", ".join(prefix + p for p in NAME_PARTS)
    nn = " OR ".join(f"{prefix}{p} IS NOT NULL" for p in NAME_PARTS)
    return f"CASE WHEN {nn} THEN concat_ws(' | ', {parts}) END"


AGENCY_KEYS_AND_NAMES_SQL = f"""
SELECT yearly_agency_id, state_abbr || '_' || county_name AS county_key, {_sql_full_name()} AS agency_full_name
FROM (SELECT DISTINCT yearly_agency_id, state_abbr, county_name, {', '.join(NAME_PARTS)} FROM agency_years)
"""

INDICATOR_COLS = ("population",) + STAFF_COUNTS + RATES


def training_agency_values(agency_years: DataFrame) -> DataFrame:
    """Training rule for agency numbers: population 0 and any zero rate count as missing."""
    return agency_years.withColumns({
        "population": null_zero_population(F.col("population")),
        "officer_rate": unguarded_rate(F.col("officer_rate")),
        "employee_rate": unguarded_rate(F.col("employee_rate")),
    })


def agency_null_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 null indicators of agency population, staff counts and rates (training rule)."""
    ag = training_agency_values(Tables(spark, folder).agency_years.distinct())
    return preprocess.null_indicators(ag, list(INDICATOR_COLS)).select(
        "yearly_agency_id", "data_year", *[c + "_is_null" for c in INDICATOR_COLS])


AGENCY_NULL_INDICATORS_SQL = f"""
SELECT yearly_agency_id, data_year,
  {', '.join(f"(({c} IS NULL) OR {c} = 0)::INTEGER AS {c}_is_null" if c in ('population',) + RATES
             else f"({c} IS NULL)::INTEGER AS {c}_is_null" for c in INDICATOR_COLS)}
FROM (SELECT DISTINCT * FROM agency_years)
"""

DIMENSION_COLS = ("yearly_agency_id", "agency_id", "data_year", "state_abbr", "agency_type_name", "population",
                  "suburban_area_flag", "population_group_desc", "pop_sort_order") + STAFF_COUNTS + RATES + (
                  "county_name", "msa_name", "agency_full_name")


def agency_dimension(agency_years: DataFrame) -> DataFrame:
    """The agency-year table used for scoring: guarded nulls and the display name."""
    ag = agency_years.distinct().withColumn("agency_full_name", agency_full_name())
    return with_guarded_nulls(ag).select(*DIMENSION_COLS)


def agency_dimension_export(spark: SparkSession, folder: str, out_root: str | None = None,
                            snapshot_date: str | None = None) -> DataFrame:
    """Build the scoring dimension and save it as a dated Parquet snapshot; returns the saved table."""
    dim = agency_dimension(Tables(spark, folder).agency_years)
    return write_snapshot(spark, dim, "agency_dimension", out_root, snapshot_date)


AGENCY_DIMENSION_EXPORT_SQL = f"""
SELECT yearly_agency_id, agency_id, data_year, state_abbr, agency_type_name,
  CASE WHEN population <> 0 THEN population END AS population,
  suburban_area_flag, population_group_desc, pop_sort_order, {', '.join(STAFF_COUNTS)},
  CASE WHEN coalesce(officer_rate = 0 AND population = 0, false) THEN NULL ELSE officer_rate::DOUBLE END AS officer_rate,
  CASE WHEN coalesce(employee_rate = 0 AND population = 0, false) THEN NULL ELSE employee_rate::DOUBLE END AS employee_rate,
  county_name, msa_name, {_sql_full_name()} AS agency_full_name
FROM (SELECT DISTINCT * FROM agency_years)
"""


def _fill_report(agency_years: DataFrame, fills: DataFrame, apply_year: int) -> DataFrame:
    target = agency_years.filter(F.col("data_year") == apply_year)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().cast("int").alias("_null"))
               for c in NUMERIC_ATTRS]
    nulls = (target.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
             .groupBy("column_name").agg(F.sum("_null").cast("bigint").alias("filled_rows")))
    names = fills.sparkSession.createDataFrame([(c,) for c in NUMERIC_ATTRS], "column_name string")
    return (names.join(fills, "column_name", "left").join(nulls, "column_name", "left")
            .select("column_name", "fill_value", F.coalesce(F.col("filled_rows"), F.lit(0)).cast("bigint").alias("filled_rows")))


def median_imputation(spark: SparkSession, folder: str, train_years=(2021, 2023), apply_year: int = 2024) -> DataFrame:
    """Exact median fill per numeric agency attribute from training years; nulls it would fill."""
    ag = Tables(spark, folder).agency_years
    train = ag.filter(F.col("data_year").between(*train_years))
    return _fill_report(ag, preprocess.median_fill_values(train, list(NUMERIC_ATTRS)), apply_year)


MEDIAN_IMPUTATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, (SELECT median({c}::DOUBLE) FROM agency_years WHERE data_year BETWEEN 2021 AND 2023) AS fill_value, "
    f"(SELECT count(*) FROM agency_years WHERE data_year = 2024 AND {c} IS NULL)::BIGINT AS filled_rows"
    for c in NUMERIC_ATTRS)


def approx_median_imputation(spark: SparkSession, folder: str, train_years=(2021, 2023), apply_year: int = 2024,
                             rank_error: float = 0.01) -> DataFrame:
    """Median fills from a mergeable quantile sketch: one pass, bounded memory per column."""
    ag = Tables(spark, folder).agency_years
    train = ag.filter(F.col("data_year").between(*train_years))
    return _fill_report(ag, preprocess.approx_median_fill_values(train, list(NUMERIC_ATTRS), rank_error), apply_year)


CATEGORY_ATTRS = ("agency_type_name", "population_group_desc", "county_name", "suburban_area_flag")


def ordinal_encoding(spark: SparkSession, folder: str, train_years=(2021, 2023), apply_year: int = 2024) -> DataFrame:
    """Training-year codes of agency text attributes applied to the latest year (-1 unseen)."""
    ag = Tables(spark, folder).agency_years
    cols = list(CATEGORY_ATTRS)
    codes = preprocess.ordinal_codes(ag.filter(F.col("data_year").between(*train_years)), cols)
    target = preprocess._long_values(
        ag.filter(F.col("data_year") == apply_year).select(*[preprocess.category_text(F.col(c)).alias(c) for c in cols]),
        cols, "string").distinct()
    return (target.join(codes, ["column_name", "value"], "left")
            .select("column_name", "value", F.coalesce(F.col("code"), F.lit(-1)).cast("int").alias("code")))


ORDINAL_ENCODING_SQL = "\nUNION ALL\n".join(f"""
SELECT '{c}' AS column_name, v.value, coalesce(t.code, -1)::INTEGER AS code
FROM (SELECT DISTINCT coalesce({c}, 'null_value') AS value FROM agency_years WHERE data_year = 2024) v
LEFT JOIN (SELECT value, (row_number() OVER (ORDER BY value COLLATE "binary") - 1) AS code
           FROM (SELECT DISTINCT coalesce({c}, 'null_value') AS value FROM agency_years
                 WHERE data_year BETWEEN 2021 AND 2023)) t ON t.value = v.value""" for c in CATEGORY_ATTRS)


def agency_spearman(spark: SparkSession, folder: str) -> DataFrame:
    """Spearman correlation of every pair of numeric agency attributes, pairwise-complete rows.

    Ranks are computed per pair from distinct-value counts (ties share the mean rank), then
    Pearson's correlation of the ranks is one aggregation per pair.
    """
    ag = Tables(spark, folder).agency_years
    cols = list(NUMERIC_ATTRS)
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    entries = [F.struct(F.lit(i).alias("pair"), F.col(a).cast("double").alias("x"), F.col(b).cast("double").alias("y"))
               for i, (a, b) in enumerate(pairs)]
    long = (ag.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
            .filter(F.col("x").isNotNull() & F.col("y").isNotNull()))
    rx = preprocess.average_ranks(long.select("pair", F.col("x").alias("value")), ["pair"]).withColumnsRenamed(
        {"value": "x", "rank": "rx"})
    ry = preprocess.average_ranks(long.select("pair", F.col("y").alias("value")), ["pair"]).withColumnsRenamed(
        {"value": "y", "rank": "ry"})
    ranked = long.join(rx, ["pair", "x"]).join(ry, ["pair", "y"])
    stats = ranked.groupBy("pair").agg(F.count("*").alias("n"), F.corr("rx", "ry").alias("_rho"),
                                       F.stddev_pop("rx").alias("_sx"), F.stddev_pop("ry").alias("_sy"))
    names = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "pair int, col_a string, col_b string")
    out = F.broadcast(names).join(stats, "pair", "left")
    ok = (F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0)
    return out.select("col_a", "col_b", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
                      F.when(ok, F.col("_rho")).alias("rho"))


def _spearman_sql() -> str:
    cols = list(NUMERIC_ATTRS)
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1:]:
            parts.append(f"""
SELECT '{a}' AS col_a, '{b}' AS col_b, count(*)::BIGINT AS n,
  CASE WHEN count(*) >= 2 AND stddev_pop(rx) > 0 AND stddev_pop(ry) > 0 THEN corr(rx, ry) END AS rho
FROM (SELECT rank() OVER (ORDER BY {a}::DOUBLE) + (count(*) OVER (PARTITION BY {a}::DOUBLE) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY {b}::DOUBLE) + (count(*) OVER (PARTITION BY {b}::DOUBLE) - 1) / 2.0 AS ry
      FROM agency_years WHERE {a} IS NOT NULL AND {b} IS NOT NULL)""")
    return "\nUNION ALL\n".join(parts)


AGENCY_SPEARMAN_SQL = _spearman_sql()
