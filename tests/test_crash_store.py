"""Merging deliveries into a store of crash tables, on small extracts made up for the tests."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crashlens.sources.crash_store import merge_delivery, stored_tables
from crashlens.sources.tables import TABLE_NAMES, CrashTables
from tests.helpers import rows, sorted_rows


@pytest.fixture(scope="module")
def first(spark):
    """Crashes 1 and 2 in one part of ten ids, crash 15 in another."""
    ids = [{"CRASH_ID": c} for c in (1, 2, 2, 15)]
    none = spark.createDataFrame([], "CRASH_ID bigint, NOTE string")
    return CrashTables(*[rows(spark, t, ids) for t in ("person", "units", "charges")], damages=rows(spark, "damages", ids), endorsements=none, restrictions=none)


def _held(tables):
    return {name: sorted_rows(tables.get(name)) for name in TABLE_NAMES}


def test_delivered_crashes_are_replaced_in_all_tables(spark, first, fresh):
    store = fresh("store")
    created = {r[0]: tuple(r)[1:] for r in merge_delivery(spark, store, first, crashes_per_part=10).collect()}
    assert created["units"] == (0, 0, 4, 4) and created["restrictions"] == (0, 0, 0, 0)
    assert _held(stored_tables(spark, store)) == _held(first)

    units = rows(spark, "units", [{"CRASH_ID": 2, "VEH_MAKE_ID": "B"}, {"CRASH_ID": 3}, {"CRASH_ID": None}]).withColumn("NEW", F.lit("n"))
    delivery = replace(first, units=units, **{t: first.get(t).limit(0) for t in ("person", "charges", "damages")})
    found = {r[0]: tuple(r)[1:] for r in merge_delivery(spark, store, delivery).collect()}
    assert found["units"] == (4, 2, 2, 4)
    assert found["person"] == found["damages"] == (4, 2, 0, 2)
    merged = stored_tables(spark, store)
    assert sorted_rows(merged.units.select("CRASH_ID", "VEH_MAKE_ID", "NEW")) == [(1, "A", None), (15, "A", None), (2, "B", "n"), (3, "A", "n")]
    # Only the part of crashes 0 to 9 was written again.
    assert len(list(Path(store).glob("*/units/_crash_part=0"))) == 2
    assert len(list(Path(store).glob("*/units/_crash_part=1"))) == 1

    held = _held(merged)
    again = {r[0]: tuple(r)[1:] for r in merge_delivery(spark, store, delivery).collect()}
    assert again["units"] == (4, 2, 2, 4)
    assert _held(stored_tables(spark, store)) == held


def test_a_stop_leaves_the_old_store(spark, first, fresh):
    store = fresh("store")
    merge_delivery(spark, store, first)
    held = _held(stored_tables(spark, store))
    for broken in TABLE_NAMES:
        failing = spark.range(1).select(F.col("id").alias("CRASH_ID"), F.raise_error(F.lit("made up for the test")).cast("string").alias("NOTE"))
        with pytest.raises(Exception, match="made up for the test"):
            merge_delivery(spark, store, replace(first, **{broken: failing}))
    assert _held(stored_tables(spark, store)) == held


def test_an_unknown_store_is_an_error(spark, fresh):
    with pytest.raises(ValueError, match="no crash tables"):
        stored_tables(spark, fresh("nothing"))
