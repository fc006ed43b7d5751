"""Stores that make micro-batch output exactly-once under restarts.

Structured Streaming replays a micro-batch after a failure with the same
epoch id and the same input.  Writing each epoch's output to its own folder,
``<store>/epoch=<id>``, with overwrite makes the replay replace the earlier
attempt instead of adding to it.  Three read views are provided:

* snapshots: a complete-mode result per epoch; the answer is the latest epoch;
* change logs: update-mode rows per epoch; the answer holds, per key, the row
  of the latest epoch that changed that key;
* every row: append-mode rows, each written by one epoch only.

A change log grows with every epoch that touches a key.  ``compact`` writes
the latest row per key up to an epoch as a snapshot beside the log
(``<store>_compacted/upto=<epoch>``); readers then take the newest snapshot
plus only the epochs after it, pruning older epoch folders by partition.
Nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

EPOCH = "epoch"
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def epoch_writer(store: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each epoch's rows to its own folder."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{store.rstrip('/')}/{EPOCH}={epoch_id}")

    return write


def start_with_state_on_disk(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query whose state may outgrow memory, keeping it in RocksDB on the executors' disks.

    A restarted query goes on with the kind of state that its checkpoint began with.
    The session's own setting is the same afterwards.
    """
    before = spark.conf.get(_STATE_PROVIDER)
    spark.conf.set(_STATE_PROVIDER, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_PROVIDER, before)


def _read(spark: SparkSession, store: str, schema: str | StructType) -> DataFrame:
    try:
        return spark.read.parquet(store)
    except AnalysisException:
        if isinstance(schema, StructType):
            return spark.createDataFrame([], StructType([*schema.fields, StructField(EPOCH, LongType())]))
        return spark.createDataFrame([], f"{schema}, {EPOCH} bigint")


def latest_epoch(spark: SparkSession, store: str) -> int | None:
    """The most recent epoch written to the store (None before the first)."""
    try:
        return spark.read.parquet(store).agg(F.max(EPOCH)).first()[0]
    except AnalysisException:
        return None


def latest_snapshot(spark: SparkSession, store: str, schema: str | StructType) -> DataFrame:
    """Rows of the most recent epoch (empty, with ``schema``, before any epoch)."""
    df = _read(spark, store, schema)
    last = df.agg(F.max(EPOCH).alias("last")).first()["last"]
    if last is None:
        return df.drop(EPOCH)
    return df.filter(F.col(EPOCH) == last).drop(EPOCH)


def every_row(spark: SparkSession, store: str, schema: str | StructType) -> DataFrame:
    """Rows of all epochs together, for append-mode results."""
    return _read(spark, store, schema).drop(EPOCH)


UPTO = "upto"


def _compacted(store: str) -> str:
    return f"{store.rstrip('/')}_compacted"


def _latest_compaction(spark: SparkSession, store: str) -> int | None:
    try:
        return spark.read.parquet(_compacted(store)).agg(F.max(UPTO)).first()[0]
    except AnalysisException:
        return None


def latest_per_key(
    spark: SparkSession, store: str, schema: str | StructType, keys: Sequence[str]
) -> DataFrame:
    """Per key, the row written by the latest epoch that changed it."""
    df = _read(spark, store, schema)
    upto = _latest_compaction(spark, store)
    if upto is not None:
        snapshot = (
            spark.read.parquet(_compacted(store))
            .filter(F.col(UPTO) == upto)
            .drop(UPTO)
            .withColumn(EPOCH, F.lit(upto).cast(df.schema[EPOCH].dataType))
        )
        df = snapshot.unionByName(df.filter(F.col(EPOCH) > upto))
    values = [c for c in df.columns if c not in keys and c != EPOCH]
    latest = F.max_by(F.struct(*values), F.col(EPOCH)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def compact(spark: SparkSession, store: str, schema: str | StructType, keys: Sequence[str]) -> int | None:
    """Snapshot the latest row per key up to the newest epoch; return that epoch.

    Idempotent: compacting again at the same epoch rewrites the same snapshot.
    """
    upto = latest_epoch(spark, store)
    if upto is None:
        return None
    current = latest_per_key(spark, store, schema, keys)
    current.write.mode("overwrite").parquet(f"{_compacted(store)}/{UPTO}={upto}")
    return upto
