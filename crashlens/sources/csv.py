"""CSV scans and the CSV answer sinks.

The report stores ranked answers as CSV folders with a header and single
values as one bare line without header.  Answers are bounded (a top-k, a band
or one row per body style), so each is written as one part file.  Every write
replaces the older output of its folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Writer options that keep values exactly: Spark's CSV writer trims outer
# spaces unless told not to.
_EXACT_WRITE = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def scan_csv(spark: SparkSession, path: str, key: str = "CRASH_ID") -> DataFrame:
    """Read a CSV table with a header; columns that hold only whole numbers are numbers, all others text.

    Column types are inferred from the whole file.  Columns come in header order
    with header names.  Only empty fields are null ('NA' and 'UNKNOWN' stay text)
    and text is kept as stored, decimals, dates and spaces included.  The crash
    key is widened to bigint, the library's key type.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE")
    inferred = reader.option("inferSchema", True).csv(path).dtypes
    kinds = {c: kind if kind in ("int", "bigint") else "string" for c, kind in inferred}
    if kinds.get(key) == "int":
        kinds[key] = "bigint"
    return reader.schema(", ".join(f"`{c}` {kind}" for c, kind in kinds.items())).csv(path)


def write_answer_table(df: DataFrame, path: str) -> None:
    """Store a bounded answer as one CSV file with a header, replacing older output.

    Every field is quoted.  Without quotes Spark writes no line at all for a
    one-column row whose value is null, so a null label (a null make among
    the top five, say) would vanish from a stored ranking; quoted, it is
    written as ``""`` and read back as null.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .options(header=True, quoteAll=True, **_EXACT_WRITE)
        .csv(path)
    )


def read_answer_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored answer table back, every column as text."""
    return spark.read.options(header=True, **_EXACT_WRITE).csv(path)


def write_answer_value(df: DataFrame, path: str) -> None:
    """Store a one-row, one-column answer as a bare value line without header."""
    if len(df.columns) != 1:
        raise ValueError("a value answer has exactly one column")
    df.coalesce(1).write.mode("overwrite").options(header=False, **_EXACT_WRITE).csv(path)


def read_answer_value(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored value back as one text column named ``value``."""
    return spark.read.schema("value string").options(header=False).csv(path)
