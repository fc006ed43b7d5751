"""Checks on the raw extract: repeated rows and broken references.

They report on the data without changing what the analyses read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators import drop_matching


def _row_hash(df: DataFrame) -> Column:
    """A 64-bit hash of all columns; it skips nulls, so flags tell which column a value stands in."""
    return F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])


def _repeated_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Keys and number of ``copies`` of rows that occur more than once.

    Rows of one key are told apart by a hash of all columns, so that a task
    groups a few numbers for each row and not its texts.
    """
    grouped = df.groupBy(*keys, _row_hash(df).alias("_row")).agg(F.count(F.lit(1)).alias("copies"))
    return grouped.filter(F.col("copies") >= 2).select(*keys, "copies")


def repeated_unit_rows(units: DataFrame) -> DataFrame:
    """Units rows delivered more than once: their key and number of copies.

    Rows are compared on every column, a null equal to a null (grouping
    semantics).  The partial aggregate collapses copies map-side.
    """
    return _repeated_rows(units, ["CRASH_ID", "UNIT_NBR"])


REPEATED_UNIT_ROWS_SQL = """
SELECT CRASH_ID, UNIT_NBR, copies FROM (SELECT *, count(*) AS copies FROM units GROUP BY ALL)
WHERE copies >= 2
"""


def orphan_person_rows(person: DataFrame, units: DataFrame) -> DataFrame:
    """Person rows (repeats kept) whose (CRASH_ID, UNIT_NBR) names no units row."""
    return drop_matching(person, units, ["CRASH_ID", "UNIT_NBR"]).select("CRASH_ID", "UNIT_NBR", "PRSN_NBR")


ORPHAN_PERSON_ROWS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR FROM person p
WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR)
"""


def repeated_person_rows(person: DataFrame) -> DataFrame:
    """Person rows delivered more than once: their key and number of copies."""
    return _repeated_rows(person, ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"])


REPEATED_PERSON_ROWS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, copies FROM (SELECT *, count(*) AS copies FROM person GROUP BY ALL)
WHERE copies >= 2
"""


def orphan_charge_rows(charges: DataFrame, person: DataFrame) -> DataFrame:
    """Charges rows (repeats kept) whose (CRASH_ID, UNIT_NBR, PRSN_NBR) names no person row."""
    return drop_matching(charges, person, ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]).select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE"
    )


ORPHAN_CHARGE_ROWS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE FROM charges c
WHERE NOT EXISTS (SELECT 1 FROM person p WHERE p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR
                  AND p.PRSN_NBR = c.PRSN_NBR)
"""
