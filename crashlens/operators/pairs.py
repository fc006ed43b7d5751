"""Counting pairs and triples of rows that share a key, without forming them.

Several analyses count combinations of rows from different tables that share a
``CRASH_ID``: every person with every unit of the crash, or every unit with
every speeding charge and every licensed person.  Forming those combinations
with a join multiplies rows: a pile-up crash with a thousand units and a few
thousand persons alone yields millions of pairs and, with charges, billions of
triples, all landing in the one task that owns that crash.

Counts of combinations only need the number of rows per key on each side
(eager aggregation, Yan and Larson, VLDB 1995): first aggregate each side to
one row per (key, grouping labels), then join those small relations on the
key and add up the products of the counts.  The pre-aggregation is split into
partial and final aggregates, so a hot key is collapsed in each map task before
any shuffle, and after it each crash contributes at most one row per distinct
label combination to the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Side:
    """One relation taking part in the combinations.

    ``by`` are the labels kept for the final grouping.  ``weight`` is counted
    instead of whole rows when given, e.g. ``F.col('PRSN_ETHNICITY_ID')`` counts
    only rows where that label is not null, yet still keeps the null group.
    """

    df: DataFrame
    by: Sequence[str] = field(default_factory=tuple)
    weight: Column | None = None


def per_key_counts(side: Side, on: str, count_col: str) -> DataFrame:
    """One row per (key, labels) of a side with its row (or weight) count."""
    measure = F.count(F.lit(1)) if side.weight is None else F.count(side.weight)
    return side.df.groupBy(on, *side.by).agg(measure.alias(count_col))


def combination_counts(
    sides: Sequence[Side], on: str, count_col: str = "n", keep_key: bool = False
) -> DataFrame:
    """Number of combinations (one row per side, all sharing ``on``) per label group.

    Returns one row per distinct combination of the sides' ``by`` labels that
    occurs (and, with ``keep_key``, per key as well) with ``count_col`` = the
    sum over keys of the product of the per-side counts.  Null keys never
    pair, as in an inner equi-join.  Sides are joined in the order given; put
    the sides aggregated by the key alone first, since they share the key's
    hash partitioning and join without another shuffle.
    """
    counts = [F.col(f"_c{i}") for i in range(len(sides))]
    joined = None
    for i, side in enumerate(sides):
        aggregated = per_key_counts(side, on, f"_c{i}")
        joined = aggregated if joined is None else joined.join(aggregated, on)
    product = counts[0]
    for c in counts[1:]:
        product = product * c
    labels = [label for side in sides for label in side.by]
    group = ([on] if keep_key else []) + labels
    return joined.groupBy(*group).agg(F.sum(product).alias(count_col))
