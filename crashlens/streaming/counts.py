"""Running counts over rows arriving as streams.

Each counter is a Structured Streaming aggregation whose state lives in the
query's checkpoint, so a restarted query continues from the last committed
epoch without losing or recounting rows.  Results go to an epoch store
(``crashlens.streaming.store``), whose folders make replayed epochs
idempotent.

* Two-wheelers and makes have a bounded result (one row, one row per make):
  complete mode, one snapshot per epoch.
* Male deaths per crash have one state row per crash, with no lateness bound
  (a crash's rows may arrive at any time): update mode, a change log of the
  crashes each epoch touched.  For many crashes, run the session with the
  RocksDB state store provider so state spills to local disk and checkpoints
  incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens.functions import predicates as P
from crashlens.streaming.store import epoch_writer, latest_per_key, latest_snapshot


def _start(
    result: DataFrame, mode: str, store: str, checkpoint: str, available_now: bool, name: str | None
) -> StreamingQuery:
    writer = (
        result.writeStream.outputMode(mode)
        .foreachBatch(epoch_writer(store))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ------------------------------------------------------------ two-wheelers

TWO_WHEELER_SCHEMA = "n bigint"


def start_two_wheeler_count(
    units: DataFrame, store: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Count units rows whose body style names a motorcycle as they arrive."""
    counted = units.filter(P.names_motorcycle()).agg(F.count(F.lit(1)).alias("n"))
    return _start(counted, "complete", store, checkpoint, available_now, None)


def two_wheeler_count(spark: SparkSession, store: str) -> DataFrame:
    """The current count (0 before any row arrived)."""
    snapshot = latest_snapshot(spark, store, TWO_WHEELER_SCHEMA)
    return snapshot.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))


# ------------------------------------------------------------------ makes

MAKE_COUNT_SCHEMA = "VEH_MAKE_ID string, n bigint"


def start_make_counts(units: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count units rows per make (null a group) as they arrive."""
    counted = units.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n"))
    return _start(counted, "complete", store, checkpoint, available_now, None)


def make_counts(spark: SparkSession, store: str) -> DataFrame:
    return latest_snapshot(spark, store, MAKE_COUNT_SCHEMA)


# ------------------------------------------------------------- male deaths

MALE_DEATHS_SCHEMA = "CRASH_ID bigint, deaths bigint"


def start_male_deaths(person: DataFrame, store: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain deaths of killed males per crash; late rows of a crash update it."""
    sums = (
        person.filter(P.is_killed_male())
        .groupBy("CRASH_ID")
        .agg(F.sum(F.col("DEATH_CNT").cast("bigint")).alias("deaths"))
    )
    return _start(sums, "update", store, checkpoint, available_now, None)


def male_fatality_crash_count(spark: SparkSession, store: str, threshold: int = 2) -> DataFrame:
    """Crashes whose current male deaths exceed ``threshold``."""
    current = latest_per_key(spark, store, MALE_DEATHS_SCHEMA, ["CRASH_ID"])
    return current.agg(F.count(F.when(F.col("deaths") > threshold, F.lit(1))).alias("n"))
