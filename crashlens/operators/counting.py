"""Counting operators: frequency tables, totals, group sums and distinct counts.

Every aggregate here is split by Spark into a partial aggregate before the
shuffle and a final one after it, so a key that holds a large share of the
rows is collapsed in each map task and never reaches one reducer as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequency(df: DataFrame, keys: str | Sequence[str], count_col: str = "n") -> DataFrame:
    """Rows per key value; null is a group of its own."""
    cols = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def count_rows(df: DataFrame, count_col: str = "n") -> DataFrame:
    """One row holding the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(count_col))


def count_where(predicate: Column) -> Column:
    """Aggregate: number of rows where ``predicate`` is true (null counts as false)."""
    return F.count(F.when(predicate, F.lit(1)))


def group_sum(df: DataFrame, key: str, value: str, total_col: str) -> DataFrame:
    """Sum of ``value`` per ``key`` as bigint; null when every value is null."""
    return df.groupBy(key).agg(
        F.sum(F.col(value).cast("bigint")).alias(total_col),
        F.count(F.lit(1)).alias("rows"),
    )


def groups_above(sums: DataFrame, total_col: str, threshold: int) -> DataFrame:
    """Groups whose total is strictly greater than ``threshold`` (null never is)."""
    return sums.filter(F.col(total_col) > threshold)


def distinct_count_with_null(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """Number of distinct values of ``col``, a null counting as one more value."""
    return count_rows(df.select(col).distinct(), count_col)
