"""A profile of every column of an extract, to look at a delivery before it is analysed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.sources.tables import TABLE_NAMES, CrashTables

_UTC = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def _as_text(df: DataFrame, column: str) -> Column:
    """The column's values as text; times in UTC, whatever the session's time zone."""
    if df.schema[column].dataType.typeName() == "timestamp":
        return F.when(F.col(column).isNotNull(), F.to_csv(F.struct(column), _UTC))
    return F.col(column).cast("string")


def profile_columns(tables: CrashTables) -> DataFrame:
    """Per table and column: rows, nulls, different values, and the commonest value with its rows.

    All counts are exact.  Of equally common values, the one that comes first by
    code points is shown.  Each table is read once.  Equal values of a column are
    counted within tasks before anything is shuffled.
    """
    found = []
    for name in TABLE_NAMES:
        df = tables.get(name)
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in df.columns]))
        values = df.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
        first = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("rank"), "value"))).alias("top")
        counted = values.groupBy("column_name").agg(
            F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_count"), first
        )
        # An empty table has columns, too.
        names = F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name")
        listed = df.sparkSession.range(1).select(F.lit(name).alias("table_name"), names)
        found.append(listed.join(counted, "column_name", "left"))
    zero = F.lit(0).cast("bigint")
    return reduce(DataFrame.unionByName, found).select(
        "table_name",
        "column_name",
        F.coalesce("row_count", zero).alias("row_count"),
        F.coalesce("nulls", zero).alias("null_count"),
        F.coalesce("distinct_count", zero).alias("distinct_count"),
        F.col("top.value").alias("top_value"),
        F.coalesce(-F.col("top.rank"), zero).alias("top_count"),
    )


_PROFILE_SQL = """
SELECT '{name}' AS table_name, column_name, CAST(sum(n) AS BIGINT) AS row_count, CAST(coalesce(sum(n) FILTER (v IS NULL), 0) AS BIGINT) AS null_count,
count(v) AS distinct_count, arg_min(v, (-n, v)) AS top_value, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM (SELECT column_name, v, count(*) AS n FROM (
SELECT column_name, v FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM (SELECT * {replaced} FROM {name}))
UNPIVOT INCLUDE NULLS (v FOR column_name IN (*))) GROUP BY ALL)
GROUP BY column_name
"""
_TIME_TEXT = "REPLACE (strftime(PRSN_DEATH_TIME AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') AS PRSN_DEATH_TIME)"
COLUMN_PROFILE_SQL = "UNION ALL".join(_PROFILE_SQL.format(name=name, replaced=_TIME_TEXT if name == "person" else "") for name in TABLE_NAMES)
