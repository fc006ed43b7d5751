"""Loading the six crash tables of an extract.

An extract is one folder holding ``person``, ``units``, ``charges``,
``damages``, ``endorsements`` and ``restrictions``, as Parquet
(``<name>.parquet``) or as CSV with a header (``<name>.csv``).  Every column
of every table is kept: the complete-units test looks at columns no analysis
names.  Loading checks the columns the analyses need and fails naming the
table and column that is missing.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = ("person", "units", "charges", "damages", "endorsements", "restrictions")

# Columns each analysis reads, per table.
REQUIRED_COLUMNS = {
    "person": (
        "CRASH_ID",
        "PRSN_TYPE_ID",
        "PRSN_GNDR_ID",
        "PRSN_ETHNICITY_ID",
        "PRSN_INJRY_SEV_ID",
        "DEATH_CNT",
        "PRSN_AIRBAG_ID",
        "PRSN_ALC_RSLT_ID",
        "DRVR_LIC_TYPE_ID",
        "DRVR_LIC_CLS_ID",
        "DRVR_LIC_STATE_ID",
        "DRVR_ZIP",
    ),
    "units": (
        "CRASH_ID",
        "VEH_BODY_STYL_ID",
        "VEH_MAKE_ID",
        "VEH_COLOR_ID",
        "VEH_HNR_FL",
        "FIN_RESP_TYPE_ID",
        "VEH_DMAG_SCL_1_ID",
        "VEH_DMAG_SCL_2_ID",
    ),
    "charges": ("CRASH_ID", "CHARGE"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY"),
    "endorsements": ("CRASH_ID",),
    "restrictions": ("CRASH_ID",),
}

# Types of the numeric and time columns; every other column is text, so ZIP
# codes keep their leading zeros.
COLUMN_TYPES = {
    "CRASH_ID": "bigint",
    "UNIT_NBR": "int",
    "PRSN_NBR": "int",
    "DEATH_CNT": "int",
    "PRSN_AGE": "int",
    "VEH_MOD_YEAR": "int",
    "PRSN_DEATH_TIME": "timestamp",
}


class MissingColumnError(ValueError):
    """A table lacks a column the analyses need."""

    def __init__(self, table: str, column: str):
        super().__init__(f"table '{table}' has no column '{column}'")
        self.table = table
        self.column = column


@dataclass(frozen=True)
class CrashTables:
    """The tables of one extract, as lazy DataFrames."""

    person: DataFrame
    units: DataFrame
    charges: DataFrame
    damages: DataFrame
    endorsements: DataFrame
    restrictions: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def check_columns(table: str, df: DataFrame) -> DataFrame:
    """Fail with ``MissingColumnError`` when a needed column is absent."""
    present = set(df.columns)
    for column in REQUIRED_COLUMNS.get(table, ()):
        if column not in present:
            raise MissingColumnError(table, column)
    return df


def conform_types(df: DataFrame) -> DataFrame:
    """Give the known numeric columns their types, leaving every other column as is.

    Text that is not a number becomes null rather than failing the load.
    """
    casts = {
        name: F.col(name).try_cast(kind)
        for name, kind in COLUMN_TYPES.items()
        if name in df.columns and df.schema[name].dataType.simpleString() != kind
    }
    return df.withColumns(casts) if casts else df


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table of an extract with its needed columns checked.

    CSV is read with every column as text (no inference pass over the data)
    and then typed by ``conform_types``.  Only empty fields are null.
    """
    folder = folder.rstrip("/")
    if fmt == "parquet":
        df = spark.read.parquet(f"{folder}/{name}.parquet")
    elif fmt == "csv":
        df = spark.read.option("header", True).csv(f"{folder}/{name}.csv")
    else:
        raise ValueError(f"unsupported table format: {fmt}")
    return conform_types(check_columns(name, df))


def load_crash_tables(
    spark: SparkSession, folder: str, fmt: str = "parquet", names: Iterable[str] = TABLE_NAMES
) -> CrashTables:
    """Load the extract in ``folder``; tables not in ``names`` are not read.

    Tables that are not read are empty DataFrames, so a job that needs only
    ``person`` does not touch the other files.
    """
    wanted = set(names)
    loaded = {}
    for name in TABLE_NAMES:
        if name in wanted:
            loaded[name] = read_table(spark, folder, name, fmt)
        else:
            loaded[name] = spark.createDataFrame([], "CRASH_ID bigint")
    return CrashTables(**loaded)


def table_summary(tables: CrashTables) -> DataFrame:
    """One row per table: table_name, row_count (bigint), column_count (int).

    The six counts run as one Spark job over a union of one-row aggregates.
    """
    rows = [
        tables.get(name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(tables.get(name).columns)).cast("int").alias("column_count"),
        )
        for name in TABLE_NAMES
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


TABLE_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS row_count, "
    f"(SELECT CAST(count(*) AS INTEGER) FROM information_schema.columns WHERE table_name = '{name}') "
    "AS column_count"
    for name in TABLE_NAMES
)
