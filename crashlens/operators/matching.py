"""Key-set filters: keep or drop rows whose key is in another relation.

Both are existence tests, so a matching row is never multiplied by the number
of matches.  The key set is deduplicated first: its partial (map-side)
aggregate collapses a hot key before the shuffle.

The rows being filtered may hold a hot key: one crash can own a third of all
rows.  A sort-merge join would send all of them to one task, and adaptive
skew handling cannot be relied on.  It measures partitions in compressed bytes,
and rows of one key compress very well.  So the filters split hot keys
themselves, by one plan at every size:

1. A key is hot if it holds more rows than a task's fair load, which is the
   number of rows divided by the number of tasks.  Spark's top-k sketch finds
   such keys and their shares in one pass with bounded memory.  There are fewer
   of them than tasks, so the list is broadcast.
2. Rows of a hot key are dealt over as many parts as fair loads fit into it;
   all other keys have one part.  On the other side, each hot key is repeated
   once per part.  All hot keys together have at most twice as many parts as
   there are tasks.
3. The join runs on (key, part).

A filter's key set grows with its table, while Spark's estimate of it, made from
compressed file sizes, may be hundreds of times too small.  So filters ask for a
merge join: a broadcast would gather all keys in the driver's memory.

Keys are matched by a 64-bit hash only to decide which rows to spread; the join
itself compares the keys.  A row's part is a hash of the row, so a retried task
puts every row where its first attempt did.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most keys that are split, and sketch counters kept for each of them.
MOST_HOT_KEYS = 10_000
COUNTERS_PER_KEY = 8

_PART = "_key_part"
_PARTS = "_key_parts"
_HASH = "_key_hash"


def _cols(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def key_set(df: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Distinct keys of ``df``."""
    return df.select(*_cols(on)).distinct()


def _key_hash(cols: list[str], types: DataFrame) -> Column:
    """64-bit hash of the key columns, cast to ``types``' column types so equal keys hash alike."""
    return F.xxhash64(*[F.col(c).cast(types.schema[c].dataType) for c in cols])


def hot_keys(df: DataFrame, on: str | Sequence[str], tasks: int | None = None) -> DataFrame:
    """Hashes of the keys of ``df`` that hold more than one task's fair load, and how many loads: ``_key_hash, _key_parts``.

    ``tasks`` defaults to the session's number of shuffle partitions.  The
    sketch may overstate a count a little; then a key is split finer than needed.
    """
    tasks = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = min(tasks, MOST_HOT_KEYS)
    top = F.expr(f"approx_top_k({_HASH}, {most}, {COUNTERS_PER_KEY * most})")
    found = df.select(_key_hash(_cols(on), df).alias(_HASH)).agg(top.alias("top"), F.count(F.lit(1)).alias("all"))
    shares = found.select(F.explode("top").alias("key"), "all")
    parts = F.ceil(F.col("key.count") * tasks / F.col("all")).cast("int")
    return shares.select(F.col("key.item").alias(_HASH), parts.alias(_PARTS)).filter(F.col(_PARTS) > 1)


def _spread_hot(df: DataFrame, right: DataFrame, cols: list[str], how: str, tasks: int | None) -> DataFrame:
    """Join ``df`` with ``right`` on ``cols``, dealing the hot keys of ``df`` over several tasks."""
    hot = F.broadcast(hot_keys(df, cols, tasks))
    parts = F.coalesce(F.col(_PARTS), F.lit(1))
    left = df.withColumn(_HASH, _key_hash(cols, df)).join(hot, _HASH, "left")
    left = left.withColumn(_PART, F.pmod(F.xxhash64(*df.columns), parts).cast("int")).drop(_HASH, _PARTS)
    repeated = right.withColumn(_HASH, _key_hash(cols, df)).join(hot, _HASH, "left")
    repeated = repeated.withColumn(_PART, F.explode(F.sequence(F.lit(0), parts - 1))).drop(_HASH, _PARTS)
    if how in ("left_semi", "left_anti"):
        repeated = repeated.hint("merge")
    return left.join(repeated, on=[*cols, _PART], how=how).drop(_PART)


def join_spreading_hot_keys(left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner", tasks: int | None = None) -> DataFrame:
    """Equi-join (``inner`` or ``left``) whose hot left keys are dealt over several tasks.

    Meant for a right side with few rows per key (one anchor, one label):
    those rows are repeated for hot keys only, so a key holding a large share of
    the left rows does not land in one task.  Returns the join columns, then the
    other left columns, then the other right columns, as ``DataFrame.join`` with
    ``on`` does.
    """
    cols = _cols(on)
    others = [c for c in left.columns if c not in cols] + [c for c in right.columns if c not in cols]
    return _spread_hot(left, right, cols, how, tasks).select(*cols, *others)


def _filtered(df: DataFrame, keys: DataFrame, on: str | Sequence[str], how: str, tasks: int | None, split_hot: bool) -> DataFrame:
    cols = _cols(on)
    wanted = key_set(keys, cols)
    joined = _spread_hot(df, wanted, cols, how, tasks) if split_hot else df.join(wanted.hint("merge"), on=cols, how=how)
    return joined.select(*df.columns)


def keep_matching(df: DataFrame, keys: DataFrame, on: str | Sequence[str], tasks: int | None = None, split_hot: bool = True) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys`` (a left semi join); null keys never match.

    ``split_hot=False`` skips the hot-key split, for inputs that already hold
    at most a few rows per key (per-crash counts, distinct keys).
    """
    return _filtered(df, keys, on, "left_semi", tasks, split_hot)


def drop_matching(df: DataFrame, keys: DataFrame, on: str | Sequence[str], tasks: int | None = None, split_hot: bool = True) -> DataFrame:
    """Rows of ``df`` whose key does not occur in ``keys`` (a left anti join).

    As with ``NOT EXISTS``, a row with a null key has no match and is kept.
    ``split_hot`` is as for ``keep_matching``.
    """
    return _filtered(df, keys, on, "left_anti", tasks, split_hot)
