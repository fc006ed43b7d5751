"""Sketch estimates against exact answers, and the connected components."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from crashlens.operators.components import TASK_LINKS, connected_components
from crashlens.operators.sketches import approx_distinct, approx_distinct_per_group, heavy_hitters
from crashlens.plans.vehicles import repeat_vehicle_crash_groups
from crashlens.sources.tables import load_crash_tables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return load_crash_tables(spark, sf001)


def test_distinct_crashes_per_make_within_ten_percent(tables):
    units = tables.units
    estimate = {r[0]: r[1] for r in approx_distinct_per_group(units, "VEH_MAKE_ID", "CRASH_ID").collect()}
    exact = {
        r[0]: r[1]
        for r in units.filter("VEH_MAKE_ID IS NOT NULL")
        .groupBy("VEH_MAKE_ID")
        .agg(F.count_distinct("CRASH_ID"))
        .collect()
    }
    assert set(estimate) == set(exact)
    assert all(abs(estimate[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_distinct_zips_within_five_percent(tables):
    estimate = approx_distinct(tables.person, "DRVR_ZIP").first()[0]
    exact = tables.person.agg(F.count_distinct("DRVR_ZIP")).first()[0]
    assert abs(estimate - exact) <= 0.05 * exact


def _exact_shares(df, col):
    total = df.count()
    return {r[0]: r[1] / total for r in df.groupBy(col).count().collect()}


def test_heavy_hitters_find_every_make_over_one_percent(tables):
    found = {r[0]: r[1] for r in heavy_hitters(tables.units, "VEH_MAKE_ID", 0.01).collect()}
    exact = _exact_shares(tables.units, "VEH_MAKE_ID")
    assert {k for k, v in exact.items() if v >= 0.01} <= set(found)
    assert all(exact[k] >= 0.009 for k in found)
    assert all(abs(found[k] - exact[k]) <= 0.1 * exact[k] for k in found)


def test_heavy_hitters_count_null_as_a_value(spark):
    # Made-up column: null holds 30 %, "a" 50 %, and 200 rare values 20 %.
    values = [None] * 300 + ["a"] * 500 + [f"rare{i}" for i in range(200)]
    random.Random(7).shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "m string").repartition(5)
    found = {r[0]: round(r[1], 3) for r in heavy_hitters(df, "m", 0.01).collect()}
    assert found == {None: 0.3, "a": 0.5}


def _brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


@pytest.mark.parametrize(("seed", "task_links"), [(1, TASK_LINKS), (2, 64), (3, 8)])
def test_components_match_union_find(spark, seed, task_links):
    rng = random.Random(seed)
    chain = [(i, i + 1) for i in range(40)]
    noise = [(rng.randrange(100, 400), rng.randrange(100, 400)) for _ in range(300)]
    edges = chain + noise
    rng.shuffle(edges)
    df = spark.createDataFrame(edges, "src bigint, dst bigint").repartition(5)
    got = {r["node"]: r["component"] for r in connected_components(df, task_links=task_links).collect()}
    expected = {k: v for k, v in _brute_components([(a, b) for a, b in edges if a != b]).items()}
    assert got == expected


def test_components_of_odd_edges(spark):
    """Made-up edges: a null end, a loop, a repeated edge, and none at all."""
    edges = spark.createDataFrame([(1, None), (2, 2), (4, -3), (-3, 4)], "src bigint, dst bigint")
    assert sorted(tuple(r) for r in connected_components(edges).collect()) == [(-3, -3), (4, -3)]
    assert connected_components(edges.limit(0)).collect() == []


def test_repeat_vehicle_groups_ignore_repeats_and_lone_crashes(spark):
    # Made-up VINs: V1 links crashes 1-2, V2 links 2-3, V3 is in crash 4 only.
    units = spark.createDataFrame(
        [(1, "V1"), (1, "V1"), (2, "V1"), (2, "V2"), (3, "V2"), (4, "V3"), (4, "V3"), (5, None), (6, None)],
        "CRASH_ID bigint, VIN string",
    )
    got = sorted(tuple(r) for r in repeat_vehicle_crash_groups(units).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3)]
