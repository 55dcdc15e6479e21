"""Reloads replace whole tables, bad raw lines fail, and archives may end in upper case."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clearstat.operators import warehouse
from clearstat.sources.archives import ARCHIVE_PATH_PATTERN
from clearstat.sources.batches import read_filtered_batches


def test_reload_drops_years_no_longer_delivered(spark, tmp_path):
    def load(df):
        tables = {"offenses": df}
        return {(r.data_year, r.row_count) for r in warehouse.load_report(spark, warehouse.write_warehouse(spark, tables, str(tmp_path)), tables).collect()}

    rows = spark.range(6).select("id", (F.lit(2021) + F.col("id") % 2).cast("int").alias("data_year"))
    assert load(rows) == {(2021, 3), (2022, 3)}
    assert load(rows.filter("data_year = 2022")) == {(2022, 3)}
    assert load(rows.filter("data_year = 1999")) == set()


def test_malformed_line_fails_the_read(spark, tmp_path):
    # Made-up lines of a raw batch file; the second one has a damaged id.
    folder = tmp_path / "NH" / "NH-2021"
    folder.mkdir(parents=True)
    schema = "offense_id long, incident_id long, code string"

    def read(*lines):
        (folder / "NIBRS_OFFENSE.csv").write_text("\n".join(("offense_id,incident_id,09A", *lines)))
        return read_filtered_batches(spark, str(tmp_path), "offenses", "09A", schema=StructType.fromDDL(schema)).collect()

    assert [r.offense_id for r in read("1,2,09A", "x,2,13A")] == [1]
    with pytest.raises(Exception, match="MALFORMED"):
        read("1,2,09A", "x1,2,09A")


def test_upper_case_archives_are_recognised():
    assert re.search(ARCHIVE_PATH_PATTERN, "/a/NH/NH-2021.ZIP") and re.search(ARCHIVE_PATH_PATTERN, "/a/NH/NH-2021.zip")
