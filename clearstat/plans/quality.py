"""Data-quality audits of the delivered tables: constraints, keys, references, repeats, nulls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_ws
from ..sources.parquet import Tables

# Declared rules of the fact tables, as (table, column, rule, argument).
CONSTRAINT_RULES = (
    [("incidents", c, "not_null", None) for c in ("incident_id", "agency_id", "nibrs_month_id", "cleared_except_id")]
    + [("offenses", c, "not_null", None) for c in ("offense_id", "incident_id", "offense_code", "location_id")]
    + [("victims", c, "not_null", None) for c in ("victim_id", "incident_id", "victim_type_id")]
    + [("offenders", c, "not_null", None) for c in ("offender_id", "incident_id")]
    + [("arrestees", c, "not_null", None) for c in ("arrestee_id", "incident_id", "offense_code", "age_id", "race_id")]
    + [("offenses", "offense_code", "max_length", 5), ("arrestees", "offense_code", "max_length", 5),
       ("incidents", "report_date_flag", "max_length", 1),
       ("victims", "sex_code", "max_length", 1), ("offenders", "sex_code", "max_length", 1),
       ("arrestees", "sex_code", "max_length", 1),
       ("victims", "age_num", "max_length", 3), ("offenders", "age_num", "max_length", 3),
       ("arrestees", "arrestee_seq_num", "max_length", 10),
       ("arrestees", "arrestee_seq_num", "integer_text", (-32768, 32767))]
)


def _violation(rule: str, column: str, arg):
    c = F.col(column)
    if rule == "not_null":
        return c.isNull()
    if rule == "max_length":
        return F.length(c) > arg
    if rule == "integer_text":
        t = strip_ws(c)
        lo, hi = arg
        value = F.when(t.rlike(r"^[+-]?[0-9]{1,18}$"), t.try_cast("bigint"))
        return c.isNotNull() & (value.isNull() | (value < lo) | (value > hi))
    raise ValueError(rule)


def _unpivot_one_row(agg_row: DataFrame, labels: list[tuple], value_name: str, label_names: list[str]) -> DataFrame:
    """Turn a one-row aggregate with columns _v0.._vn into one row per label tuple."""
    entries = [F.struct(*[F.lit(x).alias(n) for x, n in zip(lab, label_names)],
                        F.col(f"_v{i}").alias(value_name)) for i, lab in enumerate(labels)]
    return agg_row.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def fact_constraint_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking each declared not-null, length and numeric-text rule (one scan per table)."""
    t = Tables(spark, folder)
    parts = []
    for table in dict.fromkeys(r[0] for r in CONSTRAINT_RULES):
        rules = [r for r in CONSTRAINT_RULES if r[0] == table]
        agg = t[table].agg(*[F.count_if(_violation(rule, col, arg)).alias(f"_v{i}")
                             for i, (_, col, rule, arg) in enumerate(rules)])
        parts.append(_unpivot_one_row(agg, [(tb, col, rule) for tb, col, rule, _ in rules],
                                      "violations", ["table_name", "column_name", "rule"]))
    return reduce(DataFrame.unionByName, parts)


def _sql_violation(column: str, rule: str, arg) -> str:
    if rule == "not_null":
        return f"{column} IS NULL"
    if rule == "max_length":
        return f"length({column}) > {arg}"
    t = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return (f"{column} IS NOT NULL AND NOT coalesce(regexp_matches({t}, '^[+-]?[0-9]{{1,18}}$') "
            f"AND TRY_CAST({t} AS BIGINT) BETWEEN {arg[0]} AND {arg[1]}, false)")


FACT_CONSTRAINT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{tb}' AS table_name, '{col}' AS column_name, '{rule}' AS rule, "
    f"count(*) FILTER (WHERE {_sql_violation(col, rule, arg)})::BIGINT AS violations FROM {tb}"
    for tb, col, rule, arg in CONSTRAINT_RULES)

# Declared keys, in key-column order.
PRIMARY_KEYS = (
    ("incidents", ("incident_id",)), ("offenses", ("offense_id",)), ("victims", ("victim_id",)),
    ("offenders", ("offender_id",)), ("arrestees", ("arrestee_id",)),
    ("victim_offenses", ("victim_id", "offense_id")), ("victim_offender_rels", ("victim_id", "offender_id")),
    ("agency_years", ("agency_id", "data_year")),
)


def _key_text(cols) -> F.Column:
    return F.concat_ws(":", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def primary_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Key values held by more than one row, with how many distinct whole rows share them.

    Whole rows are grouped first (a partial aggregation), then grouped again by key, so a
    key repeated on a third of all rows is still combined map-side.
    """
    t = Tables(spark, folder)
    parts = []
    for table, keys in PRIMARY_KEYS:
        df = t[table]
        whole = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        per_key = (whole.groupBy(_key_text(keys).alias("key_value"))
                   .agg(F.sum("_n").cast("bigint").alias("copies"), F.count("*").alias("distinct_rows"))
                   .filter(F.col("copies") > 1))
        parts.append(per_key.select(F.lit(table).alias("table_name"), "key_value", "copies", "distinct_rows"))
    return reduce(DataFrame.unionByName, parts)


def _sql_key(keys) -> str:
    return " || ':' || ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in keys)


PRIMARY_KEY_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{tb}' AS table_name, {_sql_key(keys)} AS key_value, count(*)::BIGINT AS copies, "
    f"count(DISTINCT t)::BIGINT AS distinct_rows FROM {tb} t GROUP BY 2 HAVING count(*) > 1"
    for tb, keys in PRIMARY_KEYS)

# Declared references: (label, child, child columns, parent, parent columns).
FOREIGN_KEYS = tuple(
    [(f"{c}.incident_id->incidents", c, ("incident_id",), "incidents", ("incident_id",))
     for c in ("offenses", "victims", "offenders", "arrestees", "properties")]
    + [("victim_offenses.victim_id->victims", "victim_offenses", ("victim_id",), "victims", ("victim_id",)),
       ("victim_offenses.offense_id->offenses", "victim_offenses", ("offense_id",), "offenses", ("offense_id",)),
       ("victim_offender_rels.victim_id->victims", "victim_offender_rels", ("victim_id",), "victims", ("victim_id",)),
       ("victim_offender_rels.offender_id->offenders", "victim_offender_rels", ("offender_id",), "offenders",
        ("offender_id",)),
       ("offense_details.offense_id->offenses", "offense_details", ("offense_id",), "offenses", ("offense_id",)),
       ("incidents.(agency_id, data_year)->agency_years", "incidents", ("agency_id", "data_year"), "agency_years",
        ("agency_id", "data_year")),
       ("victim_offender_rels.relationship_id->code_lookups", "victim_offender_rels", ("relationship_id",),
        "relationship_lookup", ("code_id",))]
)


def foreign_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows (and distinct keys) whose fully non-null reference finds no parent row."""
    t = Tables(spark, folder)
    parents = {"relationship_lookup": t.code_lookups.filter(
        (F.col("lookup_name") == "relationship") & (F.col("batch_state") == "ALL"))}
    parts = []
    for label, child, ccols, parent, pcols in FOREIGN_KEYS:
        pdf = parents.get(parent, None) or t[parent]
        pkeys = pdf.select(*[F.col(p).alias(f"_k{i}") for i, p in enumerate(pcols)]).distinct()
        cdf = t[child].select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(ccols)])
        cdf = cdf.filter(reduce(lambda a, b: a & b, [F.col(f"_k{i}").isNotNull() for i in range(len(ccols))]))
        keys = [f"_k{i}" for i in range(len(ccols))]
        orphans = cdf.join(pkeys, keys, "left_anti")
        per_key = orphans.groupBy(*keys).agg(F.count("*").alias("_n"))
        parts.append(per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                                 F.count("*").alias("orphan_keys"))
                     .select(F.lit(label).alias("relation"), "orphan_rows", "orphan_keys"))
    return reduce(DataFrame.unionByName, parts)


def _sql_fk(label, child, ccols, parent, pcols) -> str:
    parent_sql = ("(SELECT code_id FROM code_lookups WHERE lookup_name = 'relationship' AND batch_state = 'ALL')"
                  if parent == "relationship_lookup" else parent)
    nn = " AND ".join(f"c.{c} IS NOT NULL" for c in ccols)
    match = " AND ".join(f"p.{p} = c.{c}" for c, p in zip(ccols, pcols))
    tup = "(" + ", ".join(f"c.{c}" for c in ccols) + ")"
    return (f"SELECT '{label}' AS relation, count(*)::BIGINT AS orphan_rows, "
            f"count(DISTINCT {tup})::BIGINT AS orphan_keys FROM {child} c "
            f"WHERE {nn} AND NOT EXISTS (SELECT 1 FROM {parent_sql} p WHERE {match})")


FOREIGN_KEY_AUDIT_SQL = "\nUNION ALL\n".join(_sql_fk(*fk) for fk in FOREIGN_KEYS)

AUDITED_TABLES = ("agency_years", "incidents", "offenses", "victims", "offenders", "arrestees",
                  "victim_offenses", "victim_offender_rels", "offense_details", "properties",
                  "code_lookups", "scenario_requests")


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, distinct whole rows and extra copies per table (nulls compare equal)."""
    t = Tables(spark, folder)
    parts = []
    for table in AUDITED_TABLES:
        df = t[table]
        whole = df.groupBy(*df.columns).agg(F.count("*").alias("_n"))
        parts.append(whole.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                               F.count("*").alias("distinct_rows"))
                     .select(F.lit(table).alias("table_name"), "row_count", "distinct_rows",
                             (F.col("row_count") - F.col("distinct_rows")).alias("extra_copies")))
    return reduce(DataFrame.unionByName, parts)


EXACT_DUPLICATE_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{tb}' AS table_name, (SELECT count(*) FROM {tb})::BIGINT AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {tb}))::BIGINT AS distinct_rows, "
    f"((SELECT count(*) FROM {tb}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {tb})))::BIGINT AS extra_copies"
    for tb in AUDITED_TABLES)


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count of every stored column of every table, one scan per table."""
    t = Tables(spark, folder)
    parts = []
    for table in AUDITED_TABLES:
        df = t[table]
        agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_v{i}") for i, c in enumerate(df.columns)])
        long = _unpivot_one_row(agg, [(table, c) for c in df.columns], "null_count", ["table_name", "column_name"])
        parts.append(long.withColumn("has_null", F.col("null_count") > 0))
    return reduce(DataFrame.unionByName, parts)


def _null_profile_sql() -> str:
    from ..sources.schemas import SCHEMAS
    out = []
    for tb in AUDITED_TABLES:
        for f in SCHEMAS[tb].fields:
            out.append(f"SELECT '{tb}' AS table_name, '{f.name}' AS column_name, "
                       f"count(*) FILTER (WHERE \"{f.name}\" IS NULL)::BIGINT AS null_count, "
                       f"count(*) FILTER (WHERE \"{f.name}\" IS NULL) > 0 AS has_null FROM {tb}")
    return "\nUNION ALL\n".join(out)


NULL_PROFILE_SQL = _null_profile_sql()


def top_duplicate_incidents(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k incidents with the most offense rows among those with more than one (a top-k report)."""
    counts = (Tables(spark, folder).offenses.groupBy("incident_id")
              .agg(F.count("*").alias("offense_rows")).filter(F.col("offense_rows") > 1))
    return counts.orderBy(F.desc("offense_rows"), F.asc("incident_id")).limit(k)


TOP_DUPLICATE_INCIDENTS_SQL = """
SELECT incident_id, count(*)::BIGINT AS offense_rows FROM offenses GROUP BY 1 HAVING count(*) > 1
ORDER BY 2 DESC, 1 LIMIT 20
"""
