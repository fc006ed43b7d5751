"""A store of the six crash tables that deliveries of new and corrected crashes are merged into.

Crashes are stored in parts, by ranges of their ids.  A delivery rewrites only
the parts that its crashes belong to, as a new version beside the old one.  At
the end one small file lists the version of every part that counts.  So a merge
that stops anywhere leaves the old store, and there is never a mixture.

Merges into a store must run one after another.  Nothing is deleted; versions
that no part uses any more may be removed by hand.
"""

from __future__ import annotations

import json
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from crashlens.operators import drop_matching
from crashlens.operators.bloom import BloomFilter, build_filter, maybe_in, surely_not_in
from crashlens.sources.storage import ensure_checkpoint_dir
from crashlens.sources.tables import TABLE_NAMES, CrashTables

#: Crash ids that a part spans, in a store that a first delivery creates.
CRASHES_PER_PART = 1_000_000
_LIST_SCHEMA = "number long, crashes_per_part long, versions map<long, string>, schemas map<string, string>"
_PART = "_crash_part"
#: Blocks of the largest filter of delivered crashes: 16 MB, for eight million crashes.
_MOST_BLOCKS = 1 << 18


def _current(spark: SparkSession, store: str) -> Row | None:
    """The list of part versions that counts, or None before the first delivery."""
    try:
        lists = spark.read.schema(_LIST_SCHEMA).parquet(f"{store}/_current")
    except AnalysisException:
        return None
    return lists.orderBy(F.desc("number")).first()


def _stored(spark: SparkSession, store: str, listed: Row, name: str, parts: set[int] | None = None) -> DataFrame:
    """Rows of a table as a list of versions has it, or only those in ``parts``."""
    schema = StructType.fromJson(json.loads(listed.schemas[name]))
    used = {}
    for part, version in listed.versions.items():
        if parts is None or part in parts:
            used.setdefault(version, []).append(part)
    reader = spark.read.schema(StructType([*schema.fields, StructField(_PART, LongType())]))
    found = [reader.parquet(f"{store}/{version}/{name}").filter(F.col(_PART).isin(held)) for version, held in used.items()]
    return reduce(DataFrame.unionByName, found).drop(_PART) if found else spark.createDataFrame([], schema)


def stored_tables(spark: SparkSession, store: str) -> CrashTables:
    """The tables of a store, as the last whole delivery left them."""
    listed = _current(spark, store.rstrip("/"))
    if listed is None:
        raise ValueError(f"no crash tables in {store}")
    return CrashTables(**{name: _stored(spark, store.rstrip("/"), listed, name) for name in TABLE_NAMES})


def _row_counts(tables: dict[str, DataFrame], label: str) -> DataFrame:
    return reduce(DataFrame.unionByName, [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias(label)) for name, df in tables.items()])


def _without_crashes(rows: DataFrame, crashes: DataFrame, delivered: BloomFilter) -> DataFrame:
    """Rows of other crashes than ``crashes``; only those that the filter cannot tell apart are joined with the crash ids."""
    hashed = rows.withColumn("_hash", F.xxhash64("CRASH_ID"))
    unsure = drop_matching(maybe_in(hashed, "_hash", delivered), crashes, "CRASH_ID")
    return surely_not_in(hashed, "_hash", delivered).unionByName(unsure).drop("_hash")


def merge_delivery(spark: SparkSession, store: str, delivery: CrashTables, crashes_per_part: int = CRASHES_PER_PART) -> DataFrame:
    """Replace all stored rows of the delivered crashes by the delivered rows, in all six tables.

    A crash is delivered if any table of the delivery has a row of it; its stored
    rows that are not delivered again go.  Rows without a crash id belong to no
    crash and are left out.  A column that one side lacks is null there.  The
    first delivery creates the store, in parts of ``crashes_per_part`` ids.
    Returns per table: ``table_name, rows_before, rows_removed, rows_added, rows_after``.
    """
    ensure_checkpoint_dir(spark)
    store, version = store.rstrip("/"), uuid.uuid4().hex
    given = {name: delivery.get(name).filter("CRASH_ID is not null") for name in TABLE_NAMES}
    before = _current(spark, store)
    if before is None:
        before = Row(number=-1, crashes_per_part=crashes_per_part, versions={}, schemas={n: df.schema.json() for n, df in given.items()})

    def part() -> Column:
        return F.floor(F.col("CRASH_ID") / before.crashes_per_part)

    crashes = reduce(DataFrame.union, [df.select("CRASH_ID").distinct() for df in given.values()]).distinct().checkpoint()
    touched = {row[0] for row in crashes.select(part()).distinct().collect()}
    delivered = build_filter(crashes.select(F.xxhash64("CRASH_ID").alias("_hash")), "_hash", _MOST_BLOCKS) if touched & set(before.versions) else None
    schemas = {}
    for name, rows in given.items():
        stored = _stored(spark, store, before, name, touched)
        schemas[name] = stored.filter("false").unionByName(rows, allowMissingColumns=True).schema.json()
        folder = f"{store}/{version}/{name}"
        # Ranges give each task few parts; the hash divides a crash with very many rows.
        added = stored.filter("false").unionByName(rows, allowMissingColumns=True).withColumn(_PART, part())
        added.repartitionByRange("CRASH_ID", F.xxhash64(*added.columns)).write.partitionBy(_PART).parquet(folder)
        if touched & set(before.versions):
            # Stored rows lie in their parts already, so they stay with the task that reads them.
            kept = _without_crashes(stored, crashes, delivered).unionByName(rows.filter("false"), allowMissingColumns=True)
            kept.withColumn(_PART, part()).write.mode("append").partitionBy(_PART).parquet(folder)
    after = Row(
        number=before.number + 1, crashes_per_part=before.crashes_per_part, versions={**before.versions, **dict.fromkeys(touched, version)}, schemas=schemas
    )
    spark.createDataFrame([tuple(after)], _LIST_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store}/_current")

    counts = _row_counts({name: _stored(spark, store, before, name) for name in TABLE_NAMES}, "rows_before")
    counts = counts.join(_row_counts(given, "rows_added"), "table_name")
    counts = counts.join(_row_counts({name: _stored(spark, store, after, name) for name in TABLE_NAMES}, "rows_after"), "table_name")
    removed = F.col("rows_before") + F.col("rows_added") - F.col("rows_after")
    return counts.select("table_name", "rows_before", removed.alias("rows_removed"), "rows_added", "rows_after")
