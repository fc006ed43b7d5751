"""Handling deliveries of the extract: cleaning one, and comparing it with the one before."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.operators import join_spreading_hot_keys
from crashlens.sources.storage import ensure_checkpoint_dir
from crashlens.sources.tables import TABLE_NAMES, CrashTables

#: The table and columns that a row's reference must be found in; ``units`` refers to nothing.
REFERENCES = {
    "units": None,
    "person": ("units", ["CRASH_ID", "UNIT_NBR"]),
    "endorsements": ("units", ["CRASH_ID", "UNIT_NBR"]),
    "restrictions": ("units", ["CRASH_ID", "UNIT_NBR"]),
    "damages": ("units", ["CRASH_ID"]),
    "charges": ("person", ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]),
}


def clean_tables(tables: CrashTables, out: str) -> DataFrame:
    """Store the extract without repeated rows and without rows whose reference is missing; account for every row.

    The cleaned tables go to ``<out>/kept``, as an extract of their own, and rows
    set aside to ``<out>/set_aside``.  References are looked up among the rows
    kept, so charges against a person that was set aside go too.  Returns a row
    per table: ``table_name, input_rows, copies_removed, orphan_rows, kept_rows``.
    """
    spark = tables.units.sparkSession
    ensure_checkpoint_dir(spark)
    counts = {}
    for name, reference in REFERENCES.items():
        given = tables.get(name)
        distinct = given.distinct()
        if reference is None:
            checked = distinct.withColumn("_found", F.lit(True))
        else:
            source, key = reference
            known = spark.read.parquet(f"{out}/kept/{source}.parquet").select(*key).distinct().withColumn("_found", F.lit(True))
            checked = join_spreading_hot_keys(distinct, known, key, "left").select(*given.columns, "_found")
        checked = checked.checkpoint()
        checked.filter("_found").drop("_found").write.parquet(f"{out}/kept/{name}.parquet")
        checked.filter("_found is null").drop("_found").write.parquet(f"{out}/set_aside/{name}.parquet")
        rows = given.agg(F.count(F.lit(1)).alias("input_rows"))
        left = checked.agg(F.count(F.lit(1)).alias("_left"), F.count("_found").alias("kept_rows"))
        counts[name] = rows.withColumn("table_name", F.lit(name)).join(left.withColumn("table_name", F.lit(name)), "table_name")
    return reduce(DataFrame.unionByName, (counts[name] for name in TABLE_NAMES)).select(
        "table_name",
        "input_rows",
        (F.col("input_rows") - F.col("_left")).alias("copies_removed"),
        (F.col("_left") - F.col("kept_rows")).alias("orphan_rows"),
        "kept_rows",
    )


CLEAN_TABLES_SQL = """
WITH u AS (SELECT DISTINCT * FROM units), p AS (SELECT DISTINCT * FROM person), c AS (SELECT DISTINCT * FROM charges),
d AS (SELECT DISTINCT * FROM damages), e AS (SELECT DISTINCT * FROM endorsements), r AS (SELECT DISTINCT * FROM restrictions),
pk AS (SELECT * FROM p WHERE (CRASH_ID, UNIT_NBR) IN (SELECT (CRASH_ID, UNIT_NBR) FROM u)),
n AS (SELECT 'units' AS t, (SELECT count(*) FROM units) AS i, (SELECT count(*) FROM u) AS l, (SELECT count(*) FROM u) AS k
UNION ALL SELECT 'person', (SELECT count(*) FROM person), (SELECT count(*) FROM p), (SELECT count(*) FROM pk)
UNION ALL SELECT 'charges', (SELECT count(*) FROM charges), (SELECT count(*) FROM c),
  (SELECT count(*) FROM c WHERE (CRASH_ID, UNIT_NBR, PRSN_NBR) IN (SELECT (CRASH_ID, UNIT_NBR, PRSN_NBR) FROM pk))
UNION ALL SELECT 'damages', (SELECT count(*) FROM damages), (SELECT count(*) FROM d), (SELECT count(*) FROM d WHERE CRASH_ID IN (SELECT CRASH_ID FROM u))
UNION ALL SELECT 'endorsements', (SELECT count(*) FROM endorsements), (SELECT count(*) FROM e),
  (SELECT count(*) FROM e WHERE (CRASH_ID, UNIT_NBR) IN (SELECT (CRASH_ID, UNIT_NBR) FROM u))
UNION ALL SELECT 'restrictions', (SELECT count(*) FROM restrictions), (SELECT count(*) FROM r),
  (SELECT count(*) FROM r WHERE (CRASH_ID, UNIT_NBR) IN (SELECT (CRASH_ID, UNIT_NBR) FROM u)))
SELECT t AS table_name, i AS input_rows, i - l AS copies_removed, l - k AS orphan_rows, k AS kept_rows FROM n
"""


def _row_digest(df: DataFrame) -> Column:
    """Digest of a row's values by column name; a null differs from every text, and column order does not matter."""
    return F.sha2(F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in sorted(df.columns)])), 256)


def changed_crashes(old: CrashTables, new: CrashTables) -> DataFrame:
    """Crashes that two deliveries hold differently: ``table_name, CRASH_ID, added_rows, removed_rows``.

    Distinct rows count, so copies and row order do not matter.  Only the crash
    and a digest of each row are shuffled, not its columns.  A column that one
    delivery lacks counts as null there.
    """
    found = []
    for name in TABLE_NAMES:
        sides = [
            df.select("CRASH_ID", _row_digest(df).alias("digest"), F.lit(side).alias("side"))
            for side, df in ((-1, old.get(name)), (1, new.get(name)))
        ]
        rows = sides[0].unionByName(sides[1]).groupBy("CRASH_ID", "digest").agg(F.min("side").alias("low"), F.max("side").alias("high"))
        counts = rows.filter("low = high").groupBy("CRASH_ID").agg(
            F.count_if(F.col("low") == 1).alias("added_rows"), F.count_if(F.col("low") == -1).alias("removed_rows")
        )
        found.append(counts.select(F.lit(name).alias("table_name"), "CRASH_ID", "added_rows", "removed_rows"))
    return reduce(DataFrame.unionByName, found)
