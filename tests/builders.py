"""Builds small incident-report tables for tests: every table of the schema, empty unless
rows are given, written as Parquet into a fresh folder. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from clearstat.sources.schemas import ALL_TABLES, SCHEMAS

STATES = ("NH", "ME", "MA", "RI", "VT", "CT")


def lookup_rows(name: str, codes: list[tuple], years=(2022, 2023, 2024), states=("NH",)):
    """Code table rows (lookup_name, batch_state, batch_year, code_id, code, name, description)."""
    return [(name, s, y, cid, code, nm, None) for y in years for s in states for cid, code, nm in codes]


BASE_LOOKUPS = (
    lookup_rows("victim_type", [(1, "B", "Business"), (4, "I", "Individual"), (5, "L", "Law Enforcement Officer"),
                                (8, "S", "Society/Public")])
    + lookup_rows("cleared_except", [(1, "A", "Death of Offender"), (2, "B", "Prosecution Declined"),
                                     (3, "C", "In Custody of Other Jurisdiction"), (6, "N", "Not Applicable")])
    + lookup_rows("weapon_type", [(1, "11", "Handgun"), (2, "12", "Rifle"), (3, "20", "Knife/Cutting Instrument"),
                                  (4, "95", "Unknown")])
    + lookup_rows("prop_loss_type", [(1, None, "Burned"), (5, None, "Seized"), (7, None, "Stolen/Etc")])
    + [("prop_desc_type", "ALL", None, 1, "01", "Aircraft", None), ("prop_desc_type", "ALL", None, 2, "02", "Alcohol", None)]
    + [("relationship", "ALL", None, 1, "SE", "Victim Was Spouse", None)]
)


def write_tables(spark, rows: dict[str, list[tuple]]) -> str:
    folder = tempfile.mkdtemp(prefix="clearstat-test-")
    for name in ALL_TABLES:
        data = rows.get(name, [])
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def ts(y, m, d, h=0):
    return dt.datetime(y, m, d, h)
