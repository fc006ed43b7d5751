"""Ordering operators over counted groups: top-k, rank bands, per-group winners.

All orderings use the count descending and break ties by the label ascending
with nulls last, so repeated runs return the same rows.  The operators are
meant for frequency tables, whose size is the number of distinct labels, not
the number of input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_list(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def count_order(count_col: str, keys: str | Sequence[str]) -> list[Column]:
    """Count descending, then each key ascending with nulls last."""
    return [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in _as_list(keys)]


def top_k(df: DataFrame, k: int, count_col: str, keys: str | Sequence[str]) -> DataFrame:
    """The ``k`` rows with the largest counts (fewer when fewer exist).

    Planned as ``TakeOrderedAndProject``: every task keeps its own k best rows
    and only those reach the final single-partition merge.
    """
    return df.orderBy(*count_order(count_col, keys)).limit(k)


def rank_band(
    df: DataFrame, lo: int, hi: int, count_col: str, keys: str | Sequence[str], place_col: str = "place"
) -> DataFrame:
    """Rows placed ``lo`` to ``hi`` (1-based, inclusive) by count, with their place.

    The top ``hi`` rows are taken first, so the numbering window only ever sees
    ``hi`` rows.
    """
    order = count_order(count_col, keys)
    best = df.orderBy(*order).limit(hi)
    numbered = best.withColumn(place_col, F.row_number().over(Window.orderBy(*order)))
    return numbered.filter(F.col(place_col) >= lo)


def competition_rank(
    df: DataFrame, count_col: str, keys: str | Sequence[str], place_col: str = "place"
) -> DataFrame:
    """Add ``place`` = 1 + number of rows with a strictly larger count.

    Tied rows share a place and the next place is skipped.  The window has no
    partition, so it runs in one task; the input is a frequency table of labels.
    """
    w = Window.orderBy(F.col(count_col).desc())
    return df.withColumn(place_col, F.rank().over(w))


def position(
    df: DataFrame, order: Sequence[Column], place_col: str = "place"
) -> DataFrame:
    """Number bounded answer rows 1, 2, ... in the given order."""
    return df.withColumn(place_col, F.row_number().over(Window.orderBy(*order)))


def top_per_group(
    df: DataFrame, group: str | Sequence[str], count_col: str
) -> DataFrame:
    """Rows holding the largest count within their group, all ties kept.

    Catalyst pushes a partial ``WindowGroupLimit`` below the shuffle, so each
    task forwards only its per-group leaders.
    """
    w = Window.partitionBy(*_as_list(group)).orderBy(F.col(count_col).desc())
    return df.withColumn("_rank", F.rank().over(w)).filter(F.col("_rank") == 1).drop("_rank")
