"""State-year zip archives and the batch manifest.

An archive ``<root>/<ST>/<ST>-<YYYY>.zip`` holds one batch, or is a folder of archives with a
part of it each; its members may sit under
redundant nested folders. Archives are listed by a binary-file scan (one row per archive) and
a small per-archive helper streams the wanted member's lines out of the zip inside the task,
so archives are never unpacked to disk and each is read by one task. The lines are then
parsed by position with the declared schema.

The manifest check lists the files of every batch folder (paths only; file contents are not
read) and reports the required files each batch lacks.
"""

from __future__ import annotations

import io
import os
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batches import BATCH_FILES, EMPTY_MARK, _restore_empty_text
from .schemas import SCHEMAS

ARCHIVE_PATH_PATTERN = r"/([A-Z]{2})/[A-Z]{2}-([0-9]{4})\.(?i:zip)(?:/[^/]+)?$"
LINES_SCHEMA = "archive string, member string, line_no long, line string"
LINES_PER_BATCH = 10_000


def _member_lines(member_name: str, encoding: str):
    wanted = member_name.lower()

    def extract(frames):
        for pdf in frames:
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in archive.infolist():
                        if info.is_dir() or os.path.basename(info.filename).lower() != wanted:
                            continue
                        rows = []
                        with archive.open(info) as raw:
                            for i, line in enumerate(io.TextIOWrapper(raw, encoding=encoding, newline="")):
                                rows.append((path, info.filename, i, line.rstrip("\r\n")))
                                if len(rows) >= LINES_PER_BATCH:
                                    yield pd.DataFrame(rows, columns=["archive", "member", "line_no", "line"])
                                    rows = []
                        if rows:
                            yield pd.DataFrame(rows, columns=["archive", "member", "line_no", "line"])

    return extract


def archive_paths(root: str, states=None, years=None) -> str:
    state_glob = "{" + ",".join(states) + "}" if states else "[A-Z][A-Z]"
    year_glob = "{" + ",".join(str(y) for y in years) + "}" if years else "[0-9][0-9][0-9][0-9]"
    return os.path.join(root, state_glob, f"*-{year_glob}.[zZ][iI][pP]")


def read_archive_table(spark: SparkSession, root: str, table: str, states=None, years=None,
                       schema: T.StructType | None = None, encoding: str = "utf-8") -> DataFrame:
    """One table read straight out of the chosen batch archives, typed by position, with
    batch_state and batch_year from the archive name. Header lines (line 0) are skipped."""
    schema = schema or SCHEMAS[table]
    archives = spark.read.format("binaryFile").load(archive_paths(root, states, years)).select("path", "content")
    lines = archives.mapInPandas(_member_lines(BATCH_FILES[table], encoding), LINES_SCHEMA)
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = {"mode": "FAILFAST", "escape": '"', "emptyValue": EMPTY_MARK}
    body = lines.filter(F.col("line_no") > 0)
    parsed = body.select(F.from_csv("line", ddl, options).alias("_r"), "archive").select("_r.*", "archive")
    parsed = _restore_empty_text(parsed, schema)
    return parsed.withColumns({
        "batch_state": F.regexp_extract("archive", ARCHIVE_PATH_PATTERN, 1),
        "batch_year": F.regexp_extract("archive", ARCHIVE_PATH_PATTERN, 2).cast("int"),
    }).drop("archive")


BATCH_DIR_PATTERN = r"/([A-Z]{2})/[A-Z]{2}-([0-9]{4})/([^/]+)(?:/[^/]+)?$"


def batch_manifest(spark: SparkSession, root: str, required: list[str]) -> DataFrame:
    """(batch_state, batch_year, missing_file) for every batch folder lacking a required file.

    File names compare without regard to letter case. Only paths are listed.
    """
    files = (spark.read.format("binaryFile").load(os.path.join(root, "[A-Z][A-Z]", "*-[0-9][0-9][0-9][0-9]", "*"))
             .select("path"))
    parts = files.select(F.regexp_extract("path", BATCH_DIR_PATTERN, 1).alias("batch_state"),
                         F.regexp_extract("path", BATCH_DIR_PATTERN, 2).cast("int").alias("batch_year"),
                         F.lower(F.regexp_extract("path", BATCH_DIR_PATTERN, 3)).alias("_file"))
    held = parts.groupBy("batch_state", "batch_year").agg(F.collect_set("_file").alias("_held"))
    wanted = F.array(*[F.lit(r.lower()) for r in required])
    names = F.create_map(*[x for r in required for x in (F.lit(r.lower()), F.lit(r))])
    return (held.select("batch_state", "batch_year", F.explode(F.array_except(wanted, F.col("_held"))).alias("_m"))
            .select("batch_state", "batch_year", names[F.col("_m")].alias("missing_file")))
