"""Randomised checks of the operators against brute-force definitions."""

from __future__ import annotations

from collections import Counter
from itertools import product

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crashlens.operators import Side, combination_counts, competition_rank, rank_band, top_k, top_per_group

LABELS = st.sampled_from(["a", "b", "c", None])
KEYS = st.integers(min_value=1, max_value=4)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(
    left=st.lists(st.tuples(KEYS, LABELS), max_size=12),
    right=st.lists(st.tuples(KEYS, LABELS), max_size=12),
)
def test_combination_counts_equal_the_join(spark, left, right):
    l_df = spark.createDataFrame(left, "k bigint, x string")
    r_df = spark.createDataFrame(right, "k bigint, y string")
    got = {
        (r["x"], r["y"]): r["n"]
        for r in combination_counts([Side(l_df, ("x",), weight=F.col("x")), Side(r_df, ("y",))], "k").collect()
    }
    expected = Counter()
    groups = set()
    for (lk, x), (rk, y) in product(left, right):
        if lk == rk:
            groups.add((x, y))
            expected[(x, y)] += 1 if x is not None else 0
    assert got == {g: expected[g] for g in groups}


@SLOW
@given(counts=st.dictionaries(st.sampled_from(list("abcdefgh") + [None]), st.integers(1, 5), max_size=8))
def test_rankings_follow_count_then_label(spark, counts):
    df = spark.createDataFrame(list(counts.items()), "key string, n bigint")
    order = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    assert [tuple(r) for r in top_k(df, 3, "n", "key").collect()] == order[:3]
    band = [(r["place"], r["key"]) for r in rank_band(df, 2, 4, "n", "key").orderBy("place").collect()]
    assert band == [(i + 2, kv[0]) for i, kv in enumerate(order[1:4])]
    places = {r["key"]: r["place"] for r in competition_rank(df, "n", "key").collect()}
    assert places == {k: 1 + sum(1 for v in counts.values() if v > n) for k, n in counts.items()}


@SLOW
@given(rows=st.lists(st.tuples(st.sampled_from(["g1", "g2", None]), LABELS, st.integers(0, 3)), max_size=10))
def test_top_per_group_keeps_all_ties(spark, rows):
    df = spark.createDataFrame(rows, "g string, key string, n bigint")
    got = sorted((tuple(r) for r in top_per_group(df, "g", "n").collect()), key=str)
    best = {}
    for g, _, n in rows:
        best[g] = max(best.get(g, n), n)
    expected = sorted((r for r in rows if r[2] == best[r[0]]), key=str)
    assert got == expected


KEY = st.one_of(st.none(), st.integers(min_value=1, max_value=3))


@SLOW
@given(
    rows=st.lists(st.tuples(KEY, st.integers(0, 9)), max_size=40),
    keys=st.lists(KEY, max_size=6),
    tasks=st.sampled_from([1, 2, 5]),
)
def test_salted_key_filters_equal_plain_set_membership(spark, rows, keys, tasks):
    from crashlens.operators import drop_matching, keep_matching

    df = spark.createDataFrame(rows, "k bigint, v int")
    key_df = spark.createDataFrame([(k,) for k in keys], "k bigint")
    wanted = {k for k in keys if k is not None}
    kept = sorted((tuple(r) for r in keep_matching(df, key_df, "k", tasks).collect()), key=str)
    dropped = sorted((tuple(r) for r in drop_matching(df, key_df, "k", tasks).collect()), key=str)
    assert kept == sorted((r for r in rows if r[0] is not None and r[0] in wanted), key=str)
    assert dropped == sorted((r for r in rows if r[0] is None or r[0] not in wanted), key=str)


@SLOW
@given(
    left=st.lists(st.tuples(KEY, st.integers(0, 9)), max_size=40),
    right=st.lists(st.tuples(KEY, st.integers(100, 103)), max_size=6),
)
def test_join_spreading_hot_keys_equals_the_plain_join(spark, left, right):
    from crashlens.operators import join_spreading_hot_keys

    l_df = spark.createDataFrame(left, "k bigint, v int")
    r_df = spark.createDataFrame(right, "k bigint, w int")
    got = sorted((tuple(r) for r in join_spreading_hot_keys(l_df, r_df, "k", tasks=4).collect()), key=str)
    expected = sorted(((lk, v, w) for lk, v in left for rk, w in right if lk is not None and lk == rk), key=str)
    assert got == expected


def test_hot_keys_find_a_dominant_key_only(spark):
    from crashlens.operators import hot_keys, keep_matching

    # Made-up keys: 7 holds 3,000 of 6,000 rows, the others 1 or 2 rows each.
    rows = [(7,)] * 3000 + [(k,) for k in range(100, 3100)]
    df = spark.createDataFrame(rows, "k int").repartition(6)
    found = [tuple(r) for r in hot_keys(df, "k", tasks=16).collect()]
    expected = spark.createDataFrame([(7,)], "k int").select(F.xxhash64("k")).first()[0]
    assert found == [(expected, 8)]
    # The key side holds bigint keys while the filtered side holds int keys.
    keys = spark.createDataFrame([(7,), (100,)], "k bigint")
    kept = keep_matching(df, keys, "k", tasks=16)
    assert kept.count() == 3001


def test_no_task_holds_most_rows_of_a_hot_key(spark):
    """A third of the made-up rows have one key; the join deals them over all tasks."""
    from crashlens.operators import join_spreading_hot_keys

    rows = spark.range(30000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("k"), "id")
    labels = rows.select("k").distinct().withColumn("label", F.col("k") + 1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = join_spreading_hot_keys(rows, labels, "k").groupBy(F.spark_partition_id()).count()
        loads = [r["count"] for r in joined.collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(loads) == 30000 and max(loads) < 2.5 * 30000 / 8
