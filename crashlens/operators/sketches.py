"""Bounded-memory estimates: distinct counts and heavy hitters.

Distinct counts use Spark's HyperLogLog++ aggregate (``approx_count_distinct``),
whose state per group is a fixed register array set by the relative standard
deviation asked for, whatever the number of rows or distinct values.

Heavy hitters use Spark's frequent-items aggregate (``DataFrame.freqItems``,
after Karp, Shenker and Papadimitriou, TODS 2003): every task keeps at most
``1 / support`` counters, the per-task summaries are merged, and every value
more frequent than ``support`` is guaranteed to be among the survivors.  The
candidates, at most ``1 / support`` of them and so bounded by the caller's
share threshold, are then counted exactly in one more pass, which makes the
reported shares exact and drops the false positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01, out: str = "estimate") -> DataFrame:
    """One row: estimated number of distinct non-null values of ``col``."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))


def approx_distinct_per_group(
    df: DataFrame, group: str, col: str, rsd: float = 0.02, out: str = "estimate"
) -> DataFrame:
    """Per non-null ``group`` value: estimated distinct non-null values of ``col``."""
    return (
        df.filter(F.col(group).isNotNull())
        .groupBy(group)
        .agg(F.approx_count_distinct(col, rsd).cast("double").alias(out))
    )


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.01, out: str = "share") -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of all rows, with exact shares.

    Null is a value of its own; it is counted exactly alongside the candidates.
    The frequent-items pass runs with half the threshold as its support, so
    it keeps at most ``2 / min_share`` counters per task and misses no value
    at the threshold.
    """
    found = df.select(col).filter(F.col(col).isNotNull()).freqItems([col], min_share / 2)
    candidates = found.select(F.explode(f"{col}_freqItems").alias(col)).distinct()
    flagged = F.broadcast(candidates.withColumn("_candidate", F.lit(True)))
    tagged = df.select(col).join(flagged, on=col, how="left")
    grouped = tagged.groupBy(
        F.when(F.col("_candidate"), F.col(col)).alias(col),
        F.col(col).isNull().alias("_is_null"),
    ).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    shares = grouped.withColumn(out, F.col("_n") / total)
    named = F.col(col).isNotNull() | F.col("_is_null")
    return shares.filter(named & (F.col(out) >= min_share)).select(col, out)
