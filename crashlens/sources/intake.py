"""Taking in a delivered CSV extract: typed tables from files of any name, unreadable lines set aside."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources.tables import COLUMN_TYPES, TABLE_NAMES, check_columns

#: Quotes inside quoted fields are doubled, and spaces belong to the value.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_LINE = "_unreadable_line"
#: Stands for an empty field while reading, so that two quotes stay an empty text.
_EMPTY_FIELD = "\u0001"


def read_delivered(spark: SparkSession, name: str, path: str) -> DataFrame:
    """The rows of a delivered file, typed by column name, with the text of unreadable lines in ``_unreadable_line``.

    Columns are found by the file's header, in any order; only empty fields are
    null.  A column that an analysis needs and the header lacks raises an error.
    """
    columns = check_columns(name, spark.read.options(**CSV_OPTIONS).csv(path)).columns
    schema = ", ".join(f"`{c}` {COLUMN_TYPES.get(c, 'string')}" for c in columns)
    reader = spark.read.options(**CSV_OPTIONS, mode="PERMISSIVE", nullValue=_EMPTY_FIELD, columnNameOfCorruptRecord=_LINE)
    return reader.schema(f"{schema}, {_LINE} string").csv(path)


def take_in(spark: SparkSession, files: Mapping[str, str], out: str) -> DataFrame:
    """Store the delivered ``files`` (table name to path) as an extract in ``out``.

    Lines without a crash id or with a field that its column's type cannot hold
    go to ``<out>/rejected`` with their file name.  Returns a row per table:
    ``table_name, file_name, row_count, crashes, rejected_lines``.
    """
    found = []
    for name in (n for n in TABLE_NAMES if n in files):
        file_name = files[name].rstrip("/").rsplit("/", 1)[-1]
        rows = read_delivered(spark, name, files[name])
        columns = [c for c in rows.columns if c != _LINE]
        readable = F.col(_LINE).isNull() & F.col("CRASH_ID").isNotNull()
        rows.filter(readable).select(*columns).write.parquet(f"{out}/{name}.parquet")
        line = F.coalesce(F.col(_LINE), F.to_csv(F.struct(*columns)))
        rows.filter(~readable).select(F.lit(file_name).alias("file_name"), line.alias("line")).write.parquet(f"{out}/rejected/{name}")
        stored = spark.read.parquet(f"{out}/{name}.parquet").agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("CRASH_ID").alias("crashes"))
        rejected = spark.read.parquet(f"{out}/rejected/{name}").agg(F.count(F.lit(1)).alias("rejected_lines"))
        named = [F.lit(name).alias("table_name"), F.lit(file_name).alias("file_name")]
        found.append(stored.select(*named, "*").join(rejected.select(named[0], "*"), "table_name"))
    return reduce(DataFrame.unionByName, found)
