"""Raw state-year CSV batches: selection, typed position-bound reads and line prefilters.

A delivery is a folder per batch, ``<root>/<ST>/<ST>-<YYYY>/``, holding one CSV per table
with a header line, or a folder of that name with several such parts. Columns are bound by position to the declared schema (the header's names
are ignored, as they drift between deliveries); an unparseable value fails the read. The
batch state and year come from each row's file path, so every batch is read by one scan and
all batches are appended (repeats kept) in a single DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SCHEMAS

# File name of each table inside a batch folder (matched without regard to letter case).
BATCH_FILES = {
    "offenses": "NIBRS_OFFENSE.csv", "arrestees": "NIBRS_ARRESTEE.csv", "incidents": "NIBRS_incident.csv",
    "victims": "NIBRS_VICTIM.csv", "offenders": "NIBRS_OFFENDER.csv", "victim_offenses": "NIBRS_VICTIM_OFFENSE.csv",
    "victim_offender_rels": "NIBRS_VICTIM_OFFENDER_REL.csv", "properties": "NIBRS_PROPERTY.csv",
    "agency_years": "agencies.csv", "bias_list": "NIBRS_BIAS_LIST.csv",
}

BATCH_PATH_PATTERN = r"/([A-Z]{2})/[A-Z]{2}-([0-9]{4})/[^/]+(?:/[^/]+)?$"

CSV_OPTIONS = {"header": "true", "enforceSchema": "true", "mode": "FAILFAST", "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def any_case(name: str) -> str:
    """A glob matching ``name`` in any letter case ('ab.csv' -> '[aA][bB].[cC][sS][vV]')."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in name)


def batch_paths(root: str, table: str, states=None, years=None) -> list[str]:
    """Glob paths of a table's file in the chosen batches (all states / years when None)."""
    state_glob = "{" + ",".join(states) + "}" if states else "[A-Z][A-Z]"
    year_glob = "{" + ",".join(str(y) for y in years) + "}" if years else "[0-9][0-9][0-9][0-9]"
    return [os.path.join(root, state_glob, f"*-{year_glob}", any_case(BATCH_FILES[table]))]


# Quoted empty text is read as this marker and turned back into '' afterwards, because Spark
# would otherwise read both an empty field and a quoted empty field as null.
EMPTY_MARK = "\u0001"


def _restore_empty_text(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.withColumns({f.name: F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
                           for f in schema.fields if isinstance(f.dataType, T.StringType)})


def _with_batch(df: DataFrame, path_col: F.Column) -> DataFrame:
    return df.withColumns({
        "batch_state": F.regexp_extract(path_col, BATCH_PATH_PATTERN, 1),
        "batch_year": F.regexp_extract(path_col, BATCH_PATH_PATTERN, 2).cast("int"),
    })


# Charsets Spark reads without its setting for other Java charsets.
STANDARD_CHARSETS = ("iso-8859-1", "us-ascii", "utf-16", "utf-16be", "utf-16le", "utf-32", "utf-8")


def read_batches(spark: SparkSession, root: str, table: str, states=None, years=None,
                 schema: T.StructType | None = None, encoding: str = "UTF-8") -> DataFrame:
    """All chosen batches of one table, typed by position, with batch_state and batch_year.

    Quoted values may hold line breaks, so a file is read by one task; large tables come in parts.
    Values are checked against their types in the columns that the caller uses.
    Files in other encodings (such as windows-1251) turn on Spark's setting for other Java
    charsets for this session.
    """
    schema = schema or SCHEMAS[table]
    if encoding.lower() not in STANDARD_CHARSETS:
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    reader = (spark.read.schema(schema).options(**CSV_OPTIONS).option("encoding", encoding)
              .options(emptyValue=EMPTY_MARK, multiLine="true"))
    df = reader.csv(batch_paths(root, table, states, years))
    df = _restore_empty_text(df.select("*", "_metadata.file_path"), schema)
    return _with_batch(df, F.col("file_path")).drop("file_path")


def read_filtered_batches(spark: SparkSession, root: str, table: str, pattern: str, states=None, years=None,
                          schema: T.StructType | None = None) -> DataFrame:
    """Keep only raw lines matching ``pattern`` (case-insensitive) before parsing them.

    Lines are read as text, filtered, then parsed with the declared schema. Header lines, known by
    the name of the first column, are dropped; any other line that does not parse fails the read.
    """
    schema = schema or SCHEMAS[table]
    lines = spark.read.text(batch_paths(root, table, states, years)).select("value", "_metadata.file_path")
    header = F.lower(F.trim(F.split("value", ",")[0], F.lit('" \ufeff'))) == schema.fields[0].name.lower()
    kept = lines.filter(F.col("value").rlike("(?i)" + pattern) & ~header)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {"mode": "FAILFAST", "escape": '"', "emptyValue": EMPTY_MARK}
    parsed = kept.select(F.from_csv("value", ddl, options).alias("_r"), "file_path")
    rows = _restore_empty_text(parsed.select("_r.*", "file_path"), schema)
    return _with_batch(rows, F.col("file_path")).drop("file_path")


def load_batches(spark: SparkSession, root: str, target: str, tables: dict[str, tuple[T.StructType, str]], states=None,
                 years=None) -> dict[str, DataFrame]:
    """Load tables of the chosen batches, each with its schema and character encoding, into tables of their own.

    A table is written as ``<target>/<name>.parquet`` and read back. Repeated rows are kept; a value that does not fit
    its type fails the load.
    """
    loaded = {}
    for name, (schema, encoding) in tables.items():
        path = os.path.join(target, f"{name}.parquet")
        read_batches(spark, root, name, states, years, schema, encoding).drop("batch_state", "batch_year").write.parquet(path)
        loaded[name] = spark.read.schema(schema).parquet(path)
    return loaded
