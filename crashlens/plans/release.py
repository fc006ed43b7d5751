"""Person records fit for publishing: coarse traits, no identifiers and nobody in a small group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TRAITS = ["age_band", "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", "zip3"]
#: Equal records that are written out from one counted row at a time.
_COPIES = 10_000


def release_persons(person: DataFrame, out: str, k: int = 5) -> DataFrame:
    """Store and return one row per publishable person: four traits and the severity of the injury.

    Ages become bands of ten years and ZIP codes their first three characters.
    Where fewer than ``k`` persons share all four traits, the ZIP code is left
    out; who is still in a group of fewer than ``k`` then is withheld.

    Persons with equal records are counted, not listed, until the end.  So
    groups are compared on small counted rows, no group gathers in one task, and
    the order of the output tells nothing about the order of the input.
    """
    people = person.dropDuplicates(["CRASH_ID", "UNIT_NBR", "PRSN_NBR"])
    age_band = (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int").alias("age_band")
    shown = people.select(age_band, "PRSN_GNDR_ID", "PRSN_ETHNICITY_ID", F.substring("DRVR_ZIP", 1, 3).alias("zip3"), "PRSN_INJRY_SEV_ID")
    # A window over a group holds one row per severity.
    size = F.sum("n").over(Window.partitionBy(*TRAITS))
    records = shown.groupBy(*shown.columns).agg(F.count(F.lit(1)).alias("n"))
    coarser = records.withColumn("_size", size).withColumn("zip3", F.when(F.col("_size") >= k, F.col("zip3")))
    released = coarser.groupBy(*shown.columns).agg(F.sum("n").alias("n")).withColumn("_size", size).filter(F.col("_size") >= k)
    parts = F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / _COPIES))).alias("_part")
    parted = released.select(*shown.columns, "n", parts).repartition(*shown.columns, "_part")
    copies = F.explode(F.sequence(F.lit(1), F.least(F.lit(_COPIES), F.col("n") - F.col("_part") * _COPIES)))
    parted.select(*shown.columns, copies).select(*shown.columns).write.parquet(out)
    return person.sparkSession.read.parquet(out)


RELEASED_PERSONS_SQL = """
WITH p AS (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR, PRSN_NBR) CAST(floor(PRSN_AGE / 10) * 10 AS INTEGER) AS age_band,
           PRSN_GNDR_ID, PRSN_ETHNICITY_ID, left(DRVR_ZIP, 3) AS zip3, PRSN_INJRY_SEV_ID FROM person),
c AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3) >= 5 THEN zip3 END AS zip3) FROM p)
SELECT * FROM c QUALIFY count(*) OVER (PARTITION BY age_band, PRSN_GNDR_ID, PRSN_ETHNICITY_ID, zip3) >= 5
"""
