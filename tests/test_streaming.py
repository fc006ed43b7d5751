"""Streaming jobs: final answers equal the batch answers whatever the arrivals.

Rows are landed in waves as separate files; a query is stopped after the
first wave and a new query resumes from the same checkpoint.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans.report import run_report
from crashlens.sources.tables import load_crash_tables
from crashlens.streaming import counts
from crashlens.streaming.alerts import airbag_alerts, start_airbag_alerts
from crashlens.streaming.ingest import UNITS_COLUMNS, ingested_units, quarantined_lines, start_units_ingest
from crashlens.streaming.report import compact_summaries, refresh_report
from tests.helpers import rows, sorted_rows


def _waves(df, count):
    wave = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(count))
    return [df.filter(wave == i) for i in range(count)]


def _stream(spark, df, landing):
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(landing)


def _run_twice(spark, df, start, base):
    landing, store, checkpoint = f"{base}/landing", f"{base}/store", f"{base}/cp"
    first, *rest = _waves(df, 3)
    first.coalesce(1).write.mode("append").parquet(landing)
    start(_stream(spark, df, landing), store, checkpoint).awaitTermination()
    for wave in rest:
        wave.coalesce(1).write.mode("append").parquet(landing)
    start(_stream(spark, df, landing), store, checkpoint).awaitTermination()
    return store


def test_two_wheeler_and_make_counts_survive_a_restart(spark, sf0001, fresh):
    units = spark.read.parquet(f"{sf0001}/units.parquet")
    store = _run_twice(spark, units, counts.start_two_wheeler_count, fresh("two_wheeler"))
    assert counts.two_wheeler_count(spark, store).collect() == A.two_wheeler_count(units).collect()
    store = _run_twice(spark, units, counts.start_make_counts, fresh("makes"))
    expected = units.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n"))
    assert sorted_rows(counts.make_counts(spark, store)) == sorted_rows(expected)


def test_male_deaths_count_late_rows_of_a_crash(spark, fresh):
    # Made-up persons: crash 1 crosses the threshold only with its third row,
    # which arrives in a later file than the first two.
    base = fresh("male_deaths")
    early = rows(spark, "person", [{"DEATH_CNT": 1}, {"DEATH_CNT": 1}, {"CRASH_ID": 2, "DEATH_CNT": 3}])
    late = rows(spark, "person", [{"DEATH_CNT": 1}, {"CRASH_ID": 3, "DEATH_CNT": None}])
    landing, store, cp = f"{base}/landing", f"{base}/store", f"{base}/cp"
    early.coalesce(1).write.mode("append").parquet(landing)
    counts.start_male_deaths(_stream(spark, early, landing), store, cp).awaitTermination()
    assert counts.male_fatality_crash_count(spark, store).collect()[0]["n"] == 1
    late.coalesce(1).write.mode("append").parquet(landing)
    counts.start_male_deaths(_stream(spark, early, landing), store, cp).awaitTermination()
    assert counts.male_fatality_crash_count(spark, store).collect()[0]["n"] == 2
    assert counts.male_fatality_crash_count(spark, store).collect() == A.male_fatality_crash_count(
        early.unionByName(late)
    ).collect()


def test_empty_stores_answer_zero(spark, fresh):
    assert counts.two_wheeler_count(spark, fresh("none")).collect()[0]["n"] == 0
    assert counts.male_fatality_crash_count(spark, fresh("none")).collect()[0]["n"] == 0


def test_units_ingest_types_rows_and_quarantines_malformed_lines(spark, sf0001, fresh):
    base = fresh("ingest")
    landing = f"{base}/landing"
    units = spark.read.parquet(f"{sf0001}/units.parquet").select(*UNITS_COLUMNS)
    first, *rest = _waves(units, 2)
    exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    first.coalesce(1).write.mode("append").options(**exact).csv(landing)
    filler = ["NA"] * (len(UNITS_COLUMNS) - 2)
    # Made-up malformed lines: too few fields, text crash id, empty unit number.
    bad = [",".join(UNITS_COLUMNS), "1,2,3", ",".join(["x1", "1"] + filler), ",".join(["5", ""] + filler)]
    spark.createDataFrame([(b,) for b in bad], "value string").coalesce(1).write.mode("append").text(landing)
    args = (spark, landing, f"{base}/table", f"{base}/quarantine", f"{base}/cp")
    start_units_ingest(*args, files_per_trigger=1).awaitTermination()
    for wave in rest:
        wave.coalesce(1).write.mode("append").options(**exact).csv(landing)
    start_units_ingest(*args, files_per_trigger=1).awaitTermination()
    ingested = ingested_units(spark, f"{base}/table")
    assert ingested.dtypes == units.dtypes
    assert ingested.exceptAll(units).isEmpty() and units.exceptAll(ingested).isEmpty()
    quarantined = quarantined_lines(spark, f"{base}/quarantine").collect()
    assert len(quarantined) == 3
    assert all(r["source_file"].endswith(".txt") for r in quarantined)


def test_report_refresh_cycles_end_at_the_batch_report(spark, sf0001, fresh):
    base = fresh("report_stream")
    tables = load_crash_tables(spark, sf0001)
    names = ("person", "units", "charges", "damages")
    split = {n: _waves(tables.get(n), 2) for n in names}

    def streams():
        return {n: _stream(spark, tables.get(n), f"{base}/landing/{n}") for n in names}

    for n in names:
        split[n][0].coalesce(1).write.mode("append").parquet(f"{base}/landing/{n}")
    refresh_report(spark, streams(), f"{base}/state", f"{base}/out")
    compact_summaries(spark, streams(), f"{base}/state")
    for n in names:
        split[n][1].coalesce(1).write.mode("append").parquet(f"{base}/landing/{n}")
    streamed = refresh_report(spark, streams(), f"{base}/state", f"{base}/out")
    batch = run_report(tables, f"{base}/batch")
    assert sorted_rows(streamed) == sorted_rows(batch)


def test_compacted_change_log_reads_the_same_counts(spark, fresh):
    from crashlens.streaming.store import compact, epoch_writer, latest_per_key

    store = fresh("changelog")
    write = epoch_writer(store)
    schema = "k string, n bigint"
    write(spark.createDataFrame([("a", 1), ("b", 1), (None, 4)], schema), 0)
    write(spark.createDataFrame([("a", 2)], schema), 1)
    assert compact(spark, store, schema, ["k"]) == 1
    write(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    write(spark.createDataFrame([("b", 5), ("c", 1)], schema), 2)
    expected = [("a", 2), ("b", 5), ("c", 1), (None, 4)]
    assert sorted_rows(latest_per_key(spark, store, schema, ["k"])) == sorted_rows(
        spark.createDataFrame(expected, schema)
    )
    assert compact(spark, store, schema, ["k"]) == 2
    assert sorted_rows(latest_per_key(spark, store, schema, ["k"])) == sorted_rows(
        spark.createDataFrame(expected, schema)
    )


def test_airbag_alerts_come_once_and_in_any_order(spark, fresh):
    # Made-up arrivals: the first driver comes before their unit, the second after it, the third never has one.
    base, vehicle = fresh("alerts"), {"VIN": "v", "VEH_MOD_ID": None, "VEH_MOD_YEAR": 2010}
    columns = {c: F.lit(v).cast("int" if c == "VEH_MOD_YEAR" else "string") for c, v in vehicle.items()}
    driver, unit = {"PRSN_NBR": 1}, {"UNIT_NBR": 2}
    waves = [
        ([driver, driver, {"PRSN_NBR": 2, "PRSN_AIRBAG_ID": "DEPLOYED"}], [unit]),
        ([driver, unit, {"UNIT_NBR": 3}], [{}, unit]),
        ([driver, unit], [{}, {}, {"CRASH_ID": 2}]),
    ]
    seen = []
    for persons, units in waves:
        person, units = rows(spark, "person", persons), rows(spark, "units", units).withColumns(columns)
        person.write.mode("append").parquet(f"{base}/person")
        units.write.mode("append").parquet(f"{base}/units")
        streams = (spark.readStream.schema(df.schema).parquet(f"{base}/{name}") for name, df in (("person", person), ("units", units)))
        start_airbag_alerts(*streams, f"{base}/store", f"{base}/cp").awaitTermination()
        seen.append(sorted_rows(airbag_alerts(spark, f"{base}/store")))
    both = [(1, 1, 1, "v", "A", None, 2010), (1, 2, 1, "v", "A", None, 2010)]
    assert seen == [[], both, both]
    # State in memory is saved as .delta files.
    assert Path(f"{base}/cp/state").exists() and not list(Path(f"{base}/cp/state").rglob("*.delta"))
