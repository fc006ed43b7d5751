"""Keep the crash report current while crash rows keep arriving.

The report's answers are functions of additive per-crash summaries
(``crashlens.plans.summaries``): counts per (crash, label) of units, persons,
charges and damages.  Each summary is maintained by a Structured Streaming
aggregation over its table's stream.  The aggregation's state holds the
running count per key, so each micro-batch touches only the keys its rows
belong to, and every epoch writes the keys it changed to a change log
(``crashlens.streaming.store``).  A refresh then reads the current count per
key and derives the ten answers from them, storing each answer whole with
the same stored form as the batch report.

No watermark is set: a crash's rows may arrive in any order and at any time,
so no row may be dropped as late, and the state holds one entry per (crash,
label) key.  For many crashes run the session with the RocksDB state store
provider.  Restarts continue from the query checkpoints; a replayed epoch
overwrites its own change-log folder, so no row counts twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crashlens.plans.report import REPORT_TABLES, store_answers
from crashlens.plans.summaries import SUMMARIES, answers_from_summaries
from crashlens.sources.storage import ensure_checkpoint_dir
from crashlens.streaming.store import compact, epoch_writer, latest_epoch, latest_per_key


def _summary_store(state: str, name: str) -> str:
    return f"{state}/summaries/{name}"


def start_summary_streams(
    streams: Mapping[str, DataFrame], state: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start one streaming aggregation per summary over its table's stream."""
    queries = []
    for summary in SUMMARIES:
        writer = (
            summary.build(streams[summary.table])
            .writeStream.outputMode("update")
            .foreachBatch(epoch_writer(_summary_store(state, summary.name)))
            .option("checkpointLocation", f"{state}/checkpoints/{summary.name}")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(writer.start())
    return queries


def current_summaries(spark: SparkSession, streams: Mapping[str, DataFrame], state: str) -> dict[str, DataFrame]:
    """The current count per key of every summary."""
    current = {}
    for summary in SUMMARIES:
        empty = spark.createDataFrame([], streams[summary.table].schema)
        schema = summary.build(empty).schema
        current[summary.name] = latest_per_key(spark, _summary_store(state, summary.name), schema, summary.keys)
    return current


def compact_summaries(spark: SparkSession, streams: Mapping[str, DataFrame], state: str) -> None:
    """Snapshot every summary's current counts so later reads skip older epochs."""
    for summary in SUMMARIES:
        schema = summary.build(spark.createDataFrame([], streams[summary.table].schema)).schema
        compact(spark, _summary_store(state.rstrip("/"), summary.name), schema, summary.keys)


def refresh_report(
    spark: SparkSession, streams: Mapping[str, DataFrame], state: str, out: str, parallel: int = 8
) -> DataFrame:
    """Run one cycle: fold the rows that arrived into the summaries, then update the answers.

    ``streams`` maps the report's tables (person, units, charges, damages) to
    streaming DataFrames; ``state`` holds the summaries and checkpoints.
    Answers are stored again only when a summary changed since they were
    stored.  Returns the answer rows as stored.
    """
    state = state.rstrip("/")
    missing = [t for t in REPORT_TABLES if t not in streams]
    if missing:
        raise ValueError(f"no stream for tables: {', '.join(missing)}")
    for query in start_summary_streams(streams, state):
        query.awaitTermination()
    epochs = ";".join(f"{s.name}:{latest_epoch(spark, _summary_store(state, s.name))}" for s in SUMMARIES)
    ensure_checkpoint_dir(spark)
    # Several answers read each summary, so its change log is read once and the counts are kept.
    current = {name: df.checkpoint() for name, df in current_summaries(spark, streams, state).items()}
    answers = answers_from_summaries(current, summed=True)
    signatures = {name: epochs for name in answers}
    return store_answers(spark, out, lambda name: answers[name], signatures, resume=True, parallel=parallel)
