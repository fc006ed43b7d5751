"""Circumstances of deaths, vehicle records, column profiles and released persons, on small tables made up for the tests."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from crashlens.plans.circumstances import CIRCUMSTANCES, collision_partner_deaths, death_circumstances
from crashlens.plans.columns import profile_columns
from crashlens.plans.release import RELEASED_PERSONS_SQL, release_persons
from crashlens.plans.vehicles import vehicle_register
from crashlens.sources.tables import CrashTables
from tests.helpers import duck, duck_rows, normalise, rows, sorted_rows


def _persons(spark, severities, **traits):
    """Persons 1, 2, ... of unit 1 with the given severities; circumstances that are not named are missing."""
    plain = {c: F.lit(None).cast("string") for c in CIRCUMSTANCES[:-1]} | {c: F.lit(v) for c, v in traits.items()}
    return rows(spark, "person", [{"PRSN_NBR": i, "PRSN_INJRY_SEV_ID": s} for i, s in enumerate(severities, 1)]).withColumns(plain)


def test_combinations_leave_missing_values_open(spark):
    belted = _persons(spark, ["KILLED", "NOT INJURED", None], PRSN_REST_ID="BELT", PRSN_TYPE_ID="NA")
    thrown = _persons(spark, ["KILLED"], PRSN_EJCT_ID="YES").withColumn("UNIT_NBR", F.lit(2))
    units = rows(spark, "units", [{"VEH_BODY_STYL_ID": "VAN"}] * 2)
    found = death_circumstances(belted.union(thrown).union(thrown), units)
    by_values = {tuple(v for v in r[:7] if v): tuple(r)[7:] for r in found.collect()}
    assert len(by_values) == found.count() == 8
    assert by_values["NA", "BELT", "VAN"] == by_values["VAN",] == (2, 1, 0.5, 0.75)
    assert by_values["YES",] == (1, 1, 1.0, 1.5)


def test_combinations_need_their_share_of_the_killed(spark):
    many = _persons(spark, ["KILLED"] * 201, PRSN_REST_ID="BELT")
    rest = F.when(F.col("PRSN_NBR") > 3, "BELT").when(F.col("PRSN_NBR") > 1, "NONE").otherwise("HARNESS")
    found = death_circumstances(many.withColumn("PRSN_REST_ID", rest), rows(spark, "units", []))
    assert [(r.PRSN_REST_ID, r.killed) for r in found.collect()] == [("BELT", 198)]
    assert death_circumstances(many, rows(spark, "units", []), 0).count() == 1
    assert death_circumstances(many.limit(0), rows(spark, "units", [])).count() == 0


def test_partners_of_two_unit_crashes_only(spark):
    style = "VEH_BODY_STYL_ID"
    units = [{style: "VAN"}, {style: "VAN"}, {"UNIT_NBR": 2, style: None}]
    units += [{"CRASH_ID": 2, "UNIT_NBR": n, style: "VAN"} for n in (1, 2)]
    units += [{"CRASH_ID": 3, "UNIT_NBR": n} for n in (1, 2, 3)] + [{"CRASH_ID": 4}]
    person = [{"UNIT_NBR": 2}, {"UNIT_NBR": 2}, {"UNIT_NBR": 2, "PRSN_NBR": 2}, {"CRASH_ID": 3}, {"CRASH_ID": 2, "PRSN_INJRY_SEV_ID": "NA"}]
    found = sorted_rows(collision_partner_deaths(rows(spark, "units", units), rows(spark, "person", person)))
    assert found == [("VAN", "VAN", 2, 0, 0.0), ("VAN", None, 1, 0, 0.0), (None, "VAN", 1, 2, 2.0)]


def test_vehicle_records_settle_by_units(spark):
    schema = "VIN string, CRASH_ID bigint, UNIT_NBR int, VEH_MAKE_ID string, VEH_MOD_ID string, VEH_MOD_YEAR int, VEH_COLOR_ID string, VEH_BODY_STYL_ID string"
    data = [
        ("v", 1, 1, "B", "NA", 9999, "RED", "VAN"),
        ("v", 1, 1, "B", "NA", 9999, "RED", "VAN"),
        ("v", 1, 2, "A", None, 2010, "BLU", "VAN"),
        ("v", 2, 1, "UNKNOWN", None, 2012, "BLU", None),
        ("w", 2, 2, None, None, None, None, "NOT STATED"),
        (None, 3, 1, "A", None, None, None, None),
    ]
    found = sorted_rows(vehicle_register(spark.createDataFrame(data, schema)))
    assert found == [("v", 3, 2, "A", None, 2010, "BLU", "VAN", 3), ("w", 1, 1, None, None, None, None, None, 0)]


def test_profile_shows_times_in_utc_and_empty_tables(spark):
    time = datetime(2021, 3, 28, 1, 30, 0, 250000, tzinfo=timezone.utc)
    damages = spark.createDataFrame([(1, "b", time), (2, "a", time), (3, None, None), (3, "", None)], "CRASH_ID bigint, NOTE string, AT timestamp")
    empty = spark.createDataFrame([], "CRASH_ID bigint")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        found = {tuple(r)[:2]: tuple(r)[2:] for r in profile_columns(CrashTables(empty, empty, empty, damages, empty, empty)).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(found) == 8
    assert found["person", "CRASH_ID"] == (0, 0, 0, None, 0)
    assert found["damages", "CRASH_ID"] == (4, 0, 3, "3", 2)
    assert found["damages", "NOTE"] == (4, 1, 3, "", 1)
    assert found["damages", "AT"] == (4, 2, 1, "2021-03-28 01:30:00.250000", 2)


def test_released_persons_are_never_few(spark, data_root, fresh):
    def people(first, count, zip_code, age=34):
        return [{"PRSN_NBR": n, "DRVR_ZIP": zip_code, "PRSN_AGE": age} for n in range(first, first + count)]

    given = people(1, 5, "75001") + people(1, 1, "75001") + people(10, 3, "80") + people(20, 2, None) + people(30, 4, "75001", 41)
    person = rows(spark, "person", given).drop("PRSN_AGE").withColumn("PRSN_AGE", F.when(F.col("PRSN_NBR") >= 30, 41).otherwise(34))
    found = sorted_rows(release_persons(person, fresh("released")))
    assert found == [(30, "MALE", "G1", "750", "KILLED")] * 5 + [(30, "MALE", "G1", None, "KILLED")] * 5
    for extract in ("sf0.01", "odd"):
        folder = str(data_root / extract)
        stored = release_persons(spark.read.parquet(f"{folder}/person.parquet"), fresh("released"))
        assert normalise(sorted_rows(stored)) == normalise(duck_rows(duck(folder), RELEASED_PERSONS_SQL)[1])
