"""Plan shape: lazy building, no Python in the analyses, pruned scans, no pair explosion."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans import checks as C
from crashlens.plans import profiles as PR
from crashlens.sources.tables import load_crash_tables


def plan_text(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return load_crash_tables(spark, sf0001)


def _all(t):
    return {
        "male_fatality_crash_count": A.male_fatality_crash_count(t.person),
        "two_wheeler_count": A.two_wheeler_count(t.units),
        "top_makes_fatal_no_airbag": A.top_makes_fatal_no_airbag(t.person, t.units),
        "licensed_hit_and_run_count": A.licensed_hit_and_run_count(t.person, t.units),
        "top_state_non_female": A.top_state_non_female(t.person),
        "injury_makes_rank_band": A.injury_makes_rank_band(t.person, t.units),
        "top_ethnicity_per_body_style": A.top_ethnicity_per_body_style(t.person, t.units),
        "top_zips_alcohol": A.top_zips_alcohol(t.person, t.units),
        "insured_severe_no_property_count": A.insured_severe_no_property_count(t.units, t.damages),
        "top_makes_speeding": A.top_makes_speeding(t.person, t.units, t.charges),
        "make_measures": PR.make_measures(t.person, t.units, t.charges),
        "crash_table_counts": PR.crash_table_counts(t),
    }


def test_building_the_analyses_starts_no_job(spark, tables):
    sc = spark.sparkContext
    sc.setJobGroup("building", "build only")
    try:
        _all(tables)
        assert list(sc.statusTracker().getJobIdsForGroup("building")) == []
    finally:
        sc.setJobGroup("other", "other")


def test_plans_have_no_python_and_no_cartesian_product(tables):
    for name, df in _all(tables).items():
        text = plan_text(df)
        for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert forbidden not in text, f"{name} plan has {forbidden}"


def test_scan_reads_only_the_columns_it_needs(tables):
    text = plan_text(A.two_wheeler_count(tables.units))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("VEH_BODY_STYL_ID" in s and "VEH_MAKE_ID" not in s for s in schemas)
    assert "PushedFilters: [IsNotNull(VEH_BODY_STYL_ID), StringContains(VEH_BODY_STYL_ID,MOTORCYCLE)]" in text


def test_top_lists_are_the_only_broadcast_hints(tables):
    df = A.top_makes_speeding(tables.person, tables.units, tables.charges)
    text = plan_text(df, "extended")
    analyzed = text.split("== Analyzed Logical Plan ==")[1].split("== Optimized Logical Plan ==")[0]
    assert analyzed.count("ResolvedHint (strategy=broadcast)") == 2
    hinted_inputs = analyzed.split("ResolvedHint (strategy=broadcast)")[1:]
    assert all("GlobalLimit" in part.split("ResolvedHint")[0][:400] for part in hinted_inputs)


def test_key_sets_are_not_gathered_in_one_place(tables):
    df = C.orphan_charge_rows(tables.charges, tables.person)
    df.collect()  # the plan may change while it runs
    joins = [line for line in plan_text(df, "simple").split("== Initial Plan ==")[0].splitlines() if "LeftAnti" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_repeated_rows_are_grouped_without_their_texts(spark, tables):
    exchanges = [line for line in plan_text(C.repeated_unit_rows(tables.units), "simple").splitlines() if "hashpartitioning" in line]
    assert exchanges and all("VIN" not in line for line in exchanges)
    rows = [(1, 1, "a", None), (1, 1, None, "a"), (1, 2, None, "a"), (1, 2, None, "a"), (None, 2, "a", "a"), (None, 2, "a", "a")]
    found = C.repeated_unit_rows(spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, VIN string, VEH_MAKE_ID string"))
    assert sorted(map(str, map(tuple, found.collect()))) == ["(1, 2, 2)", "(None, 2, 2)"]


def test_pile_up_crash_is_counted_without_forming_pairs(spark):
    # One made-up crash with 20,000 persons and 5,000 units: 100 million
    # pairs, counted from per-crash counts in well under a minute.
    person = spark.range(20000).select(
        F.lit(7000001).cast("bigint").alias("CRASH_ID"),
        F.when(F.col("id") % 2 == 0, "E1").otherwise("E2").alias("PRSN_ETHNICITY_ID"),
    )
    units = spark.range(5000).select(
        F.lit(7000001).cast("bigint").alias("CRASH_ID"), F.lit("VAN").alias("VEH_BODY_STYL_ID")
    )
    got = sorted(tuple(r) for r in A.top_ethnicity_per_body_style(person, units).collect())
    assert got == [("VAN", "E1", 50_000_000), ("VAN", "E2", 50_000_000)]
