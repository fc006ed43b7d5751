"""Intake, cleaning and comparison of deliveries, on small extracts made up for the tests."""

from __future__ import annotations

from dataclasses import replace

import pytest

from crashlens.plans.deliveries import CLEAN_TABLES_SQL, changed_crashes, clean_tables
from crashlens.sources.intake import take_in
from crashlens.sources.tables import CrashTables, MissingColumnError, load_crash_tables
from tests.helpers import duck, duck_rows, normalise, rows, sorted_rows


@pytest.fixture(scope="module")
def small(spark):
    """One charge hangs on a person without a unit; some rows repeat."""
    unit = "CRASH_ID bigint, UNIT_NBR int, NOTE string"
    return CrashTables(
        units=rows(spark, "units", [{}, {}, {"UNIT_NBR": 2, "EXTRA": None}]),
        person=rows(spark, "person", [{}, {"UNIT_NBR": 3}, {"UNIT_NBR": 3}, {"UNIT_NBR": 2, "DRVR_ZIP": None}]),
        charges=rows(spark, "charges", [{}, {"UNIT_NBR": 3}, {"UNIT_NBR": 2, "CHARGE": None}, {"UNIT_NBR": 2, "CHARGE": None}]),
        damages=rows(spark, "damages", [{}, {"CRASH_ID": 9}]),
        endorsements=spark.createDataFrame([(1, 2, "x"), (1, 3, "x")], unit),
        restrictions=spark.createDataFrame([], unit),
    )


def test_cleaning_cascades_and_is_final(spark, small, fresh):
    out = fresh("clean")
    found = {r[0]: tuple(r)[1:] for r in clean_tables(small, out).collect()}
    assert found == {
        "person": (4, 1, 1, 2),
        "units": (3, 1, 0, 2),
        "charges": (4, 1, 1, 2),
        "damages": (2, 0, 1, 1),
        "endorsements": (2, 0, 1, 1),
        "restrictions": (0, 0, 0, 0),
    }
    assert [r.CRASH_ID for r in spark.read.parquet(f"{out}/set_aside/damages.parquet").collect()] == [9]
    again = clean_tables(load_crash_tables(spark, f"{out}/kept"), fresh("clean_again"))
    assert all(r.copies_removed == r.orphan_rows == 0 for r in again.collect())


def test_cleaning_matches_sql(spark, sf0001, fresh):
    found = clean_tables(load_crash_tables(spark, sf0001), fresh("clean_table"))
    assert normalise(sorted_rows(found)) == normalise(duck_rows(duck(sf0001), CLEAN_TABLES_SQL)[1])


def test_changes_count_distinct_rows_and_mirror(spark, small):
    units = rows(spark, "units", [{}, {"UNIT_NBR": 2, "EXTRA": ""}, {"CRASH_ID": 5}])
    new = replace(small, units=units, damages=rows(spark, "damages", [{"CRASH_ID": 9}] * 2 + [{}]))
    assert sorted_rows(changed_crashes(small, new)) == [("units", 1, 1, 1), ("units", 5, 1, 0)]
    assert sorted_rows(changed_crashes(new, small)) == [("units", 1, 1, 1), ("units", 5, 0, 1)]


def test_intake_reads_by_header_and_sets_lines_aside(spark, fresh):
    lines = ['CHARGE,PRSN_NBR,CRASH_ID', '"say ""speed"", fast",1,10', '"",2,11', ",3,12", " padded ,4,X13", "short,5", "none,6,", "no,seven,14"]
    path, out = fresh("Charges_May.csv"), fresh("taken_in")
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(path)
    found = take_in(spark, {"charges": path}, out).collect()
    assert [tuple(r) for r in found] == [("charges", "out", 3, 3, 4)]
    stored = spark.read.parquet(f"{out}/charges.parquet")
    assert stored.dtypes == [("CHARGE", "string"), ("PRSN_NBR", "int"), ("CRASH_ID", "bigint")]
    assert sorted(map(tuple, stored.collect()), key=lambda r: r[2]) == [('say "speed", fast', 1, 10), ("", 2, 11), (None, 3, 12)]
    rejected = {r.line for r in spark.read.parquet(f"{out}/rejected/charges").collect()}
    assert rejected == {" padded ,4,X13", "short,5", "none,6,", "no,seven,14"}
    with pytest.raises(MissingColumnError):
        take_in(spark, {"damages": path}, fresh("other"))
