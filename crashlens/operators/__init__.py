"""Domain-free relational operators built from Spark DataFrame primitives."""

from crashlens.operators.counting import (
    count_rows,
    count_where,
    distinct_count_with_null,
    frequency,
    group_sum,
    groups_above,
)
from crashlens.operators.matching import drop_matching, hot_keys, join_spreading_hot_keys, keep_matching, key_set
from crashlens.operators.pairs import Side, combination_counts, per_key_counts
from crashlens.operators.ranking import (
    competition_rank,
    count_order,
    position,
    rank_band,
    top_k,
    top_per_group,
)

__all__ = [
    "Side",
    "combination_counts",
    "competition_rank",
    "count_order",
    "count_rows",
    "count_where",
    "distinct_count_with_null",
    "drop_matching",
    "frequency",
    "group_sum",
    "groups_above",
    "hot_keys",
    "join_spreading_hot_keys",
    "keep_matching",
    "key_set",
    "per_key_counts",
    "position",
    "rank_band",
    "top_k",
    "top_per_group",
]
