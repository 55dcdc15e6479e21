"""Raw batch reads: position binding, quoting, empty text versus null, file-name case, batch
columns from the path, line prefilters, failing on bad values; snapshots overwrite."""

import os

import pytest
from pyspark.sql import types as T

from clearstat.sources import batches
from clearstat.sources.snapshot import read_snapshot, write_snapshot

SCHEMA = T.StructType([T.StructField("offense_id", T.LongType()), T.StructField("incident_id", T.LongType()),
                       T.StructField("offense_code", T.StringType()), T.StructField("note", T.StringType())])


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


@pytest.fixture()
def root(tmp_path):
    # made-up rows; the header names differ from the schema on purpose
    write(str(tmp_path / "RI" / "RI-2024" / "NIBRS_OFFENSE.csv"),
          'ID,INC,CODE,NOTE\n1,10,09A,"a, b"\n2,10,13A,\n3,11, 09a,""\n')
    write(str(tmp_path / "NH" / "NH-2023" / "nibrs_offense.csv"), "ID,INC,CODE,NOTE\n4,12,09A,x\n")
    write(str(tmp_path / "NH" / "NH-2019" / "NIBRS_OFFENSE.CSV"), "ID,INC,CODE,NOTE\n5,13,09A,x\n")
    return str(tmp_path)


def test_position_bound_typed_read(spark, root):
    df = batches.read_batches(spark, root, "offenses", years=[2023, 2024], schema=SCHEMA)
    rows = {r.offense_id: r for r in df.collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1].note == "a, b" and rows[2].note is None and rows[3].note == ""
    assert rows[3].offense_code == " 09a"
    assert (rows[1].batch_state, rows[1].batch_year) == ("RI", 2024)
    assert (rows[4].batch_state, rows[4].batch_year) == ("NH", 2023)


def test_state_selection_and_prefilter(spark, root):
    df = batches.read_filtered_batches(spark, root, "offenses", "09a", states=["RI"], schema=SCHEMA)
    assert sorted(r.offense_id for r in df.collect()) == [1, 3]


def test_bad_value_fails_the_read(spark, tmp_path):
    write(str(tmp_path / "VT" / "VT-2022" / "NIBRS_OFFENSE.csv"), "ID,INC,CODE,NOTE\nseven,1,09A,x\n")
    with pytest.raises(Exception):
        batches.read_batches(spark, str(tmp_path), "offenses", schema=SCHEMA).collect()


def test_snapshot_overwrites_on_rerun(spark, tmp_path):
    df = spark.range(5)
    write_snapshot(spark, df, "stage", str(tmp_path), "270110")
    write_snapshot(spark, df, "stage", str(tmp_path), "270110")
    assert read_snapshot(spark, str(tmp_path), "stage", "270110").count() == 5


def test_windows_1251_batch(spark, tmp_path):
    # made-up Cyrillic place name in a legacy single-byte encoding
    path = tmp_path / "RI" / "RI-2024" / "NIBRS_OFFENSE.csv"
    os.makedirs(path.parent)
    path.write_bytes("ID,INC,CODE,NOTE\n1,10,09A,Москва\n".encode("windows-1251"))
    rows = batches.read_batches(spark, str(tmp_path), "offenses", schema=SCHEMA, encoding="windows-1251").collect()
    assert rows[0].note == "Москва"


def test_archive_members_read_in_place(spark, tmp_path):
    import zipfile

    from clearstat.sources import archives
    os.makedirs(tmp_path / "RI")
    # made-up rows inside a redundant nested folder, member name in another letter case
    with zipfile.ZipFile(tmp_path / "RI" / "RI-2024.zip", "w") as z:
        z.writestr("RI-2024/RI/nibrs_offense.CSV", 'A,B,C,D\r\n1,10,09A,"x, y"\r\n2,11,13A,""\r\n')
        z.writestr("RI-2024/RI/NIBRS_ARRESTEE.csv", "A,B\n9,9\n")
    rows = {r.offense_id: r for r in archives.read_archive_table(spark, str(tmp_path), "offenses", schema=SCHEMA).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].note == "x, y" and rows[2].note == ""
    assert (rows[1].batch_state, rows[1].batch_year) == ("RI", 2024)


def test_manifest_lists_missing_files(spark, tmp_path):
    from clearstat.sources import archives
    write(str(tmp_path / "RI" / "RI-2024" / "nibrs_offense.csv"), "x\n")
    write(str(tmp_path / "RI" / "RI-2024" / "NIBRS_ARRESTEE.csv"), "x\n")
    write(str(tmp_path / "NH" / "NH-2023" / "NIBRS_OFFENSE.csv"), "x\n")
    out = archives.batch_manifest(spark, str(tmp_path), ["NIBRS_OFFENSE.csv", "NIBRS_ARRESTEE.csv"]).collect()
    assert [(r.batch_state, r.batch_year, r.missing_file) for r in out] == [("NH", 2023, "NIBRS_ARRESTEE.csv")]


def test_values_with_line_breaks_and_parts(spark, tmp_path):
    # made-up notes: line breaks inside quotes, outer spaces, quotes; one batch comes in two parts
    batch = tmp_path / "RI" / "RI-2024" / "NIBRS_OFFENSE.csv"
    write(str(batch / "part-0.csv"), 'ID,INC,CODE,NOTE\n1,10,09A,"two\nlines, ""quoted"""\n2,10,09A, spaced \n')
    write(str(batch / "part-1.csv"), 'A,B,C,D\n3,11,09A,"a\r\nb"\n3,11,09A,"a\r\nb"\n')
    loaded = batches.load_batches(spark, str(tmp_path), str(tmp_path / "loaded"), {"offenses": (SCHEMA, "UTF-8")}, ["RI"], [2024])["offenses"]
    rows = sorted((r.offense_id, r.note) for r in loaded.collect())
    assert rows == [(1, 'two\nlines, "quoted"'), (2, " spaced "), (3, "a\r\nb"), (3, "a\r\nb")]
