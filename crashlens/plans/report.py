"""The crash report: ten answers stored under one output folder.

Layout of an output folder::

    Analysis1 ... Analysis10   stored answers, one folder for each version: a
                               bare value line for counts, a CSV file with a
                               header and label columns for ranked answers (in
                               place order)
    _answers/AnalysisN         the rows of each version (analysis, place, label,
                               label2, n), as Parquet
    _current/AnalysisN         which version counts, and the signature of the
                               inputs it was computed from

Nothing stored is ever changed.  A new answer goes beside the old one, and only
when it is complete does one small file added to ``_current`` make it count.  So
whenever a run stops, readers find either the old answer or the new one, whole:
``answer_path`` says where.  A resumed run keeps the answers whose signature
matches the current inputs and computes the others, so any number of stops and
restarts ends with the same answers as one clean run.  Folders of older versions
stay, for readers that have begun; their owner may delete them at any time.

An answer's input signature is the row count and an order-independent sum of
64-bit row hashes of each table that answer reads (over the columns the
answers use), computed by one Spark job over the four tables of the report.  An answer whose tables did not change
keeps its stored result on resume, which is what lets a refresh after new
rows arrive recompute only the answers those rows can change.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from crashlens.operators import count_order, position
from crashlens.plans import analyses as A
from crashlens.sources.csv import write_answer_table, write_answer_value
from crashlens.sources.tables import REQUIRED_COLUMNS, CrashTables

ANSWER_COLUMNS = ("analysis", "place", "label", "label2", "n")
ANSWER_SCHEMA = "analysis string, place int, label string, label2 string, n bigint"
_SWITCH_SCHEMA = "analysis string, number bigint, version string, inputs string"
REPORT_TABLES = ("person", "units", "charges", "damages")


def _value_rows(name: str, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(name).alias("analysis"),
        F.lit(1).cast("int").alias("place"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("string").alias("label2"),
        F.col("n").cast("bigint").alias("n"),
    )


def _ranked_rows(name: str, df: DataFrame, key: str) -> DataFrame:
    placed = position(df, count_order("n", key))
    return placed.select(
        F.lit(name).alias("analysis"),
        F.col("place").cast("int").alias("place"),
        F.col(key).alias("label"),
        F.lit(None).cast("string").alias("label2"),
        F.col("n").cast("bigint").alias("n"),
    )


def _band_rows(name: str, df: DataFrame) -> DataFrame:
    return df.select(
        F.lit(name).alias("analysis"),
        F.col("place").cast("int").alias("place"),
        F.col("VEH_MAKE_ID").alias("label"),
        F.lit(None).cast("string").alias("label2"),
        F.col("n").cast("bigint").alias("n"),
    )


def _style_rows(name: str, df: DataFrame) -> DataFrame:
    order: list[Column] = [
        F.col("VEH_BODY_STYL_ID").asc_nulls_last(),
        F.col("PRSN_ETHNICITY_ID").asc_nulls_last(),
    ]
    placed = position(df, order)
    return placed.select(
        F.lit(name).alias("analysis"),
        F.col("place").cast("int").alias("place"),
        F.col("VEH_BODY_STYL_ID").alias("label"),
        F.col("PRSN_ETHNICITY_ID").alias("label2"),
        F.col("n").cast("bigint").alias("n"),
    )


# How each answer is computed and which header its stored labels carry
# (None for single values).
_ANSWERS: dict[str, tuple[Callable[[CrashTables], DataFrame], tuple[str, ...] | None]] = {
    "Analysis1": (lambda t: A.male_fatality_crash_count(t.person), None),
    "Analysis2": (lambda t: A.two_wheeler_count(t.units), None),
    "Analysis3": (lambda t: A.top_makes_fatal_no_airbag(t.person, t.units), ("VEH_MAKE_ID",)),
    "Analysis4": (lambda t: A.licensed_hit_and_run_count(t.person, t.units), None),
    "Analysis5": (lambda t: A.top_state_non_female(t.person), None),
    "Analysis6": (lambda t: A.injury_makes_rank_band(t.person, t.units), ("VEH_MAKE_ID",)),
    "Analysis7": (
        lambda t: A.top_ethnicity_per_body_style(t.person, t.units),
        ("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"),
    ),
    "Analysis8": (lambda t: A.top_zips_alcohol(t.person, t.units), ("DRVR_ZIP",)),
    "Analysis9": (lambda t: A.insured_severe_no_property_count(t.units, t.damages), None),
    "Analysis10": (lambda t: A.top_makes_speeding(t.person, t.units, t.charges), ("VEH_MAKE_ID",)),
}

ANSWER_NAMES = tuple(_ANSWERS)

# Label column of each ranked answer.
_RANKED_KEYS = {
    "Analysis3": "VEH_MAKE_ID",
    "Analysis5": "DRVR_LIC_STATE_ID",
    "Analysis8": "DRVR_ZIP",
    "Analysis10": "VEH_MAKE_ID",
}


def as_answer_rows(name: str, answer: DataFrame) -> DataFrame:
    """An analysis result as report rows: analysis, place, label, label2, n."""
    if name == "Analysis6":
        return _band_rows(name, answer)
    if name == "Analysis7":
        return _style_rows(name, answer)
    if name in _RANKED_KEYS:
        return _ranked_rows(name, answer, _RANKED_KEYS[name])
    return _value_rows(name, answer)


def compute_answer(name: str, tables: CrashTables) -> DataFrame:
    return as_answer_rows(name, _ANSWERS[name][0](tables))


def answer_rows(tables: CrashTables, names: Iterable[str] = ANSWER_NAMES) -> DataFrame:
    """The rows of the named answers as one lazy DataFrame (nothing stored)."""
    parts = [compute_answer(name, tables) for name in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Tables each answer reads.
ANSWER_INPUTS = {
    "Analysis1": ("person",),
    "Analysis2": ("units",),
    "Analysis3": ("person", "units"),
    "Analysis4": ("person", "units"),
    "Analysis5": ("person",),
    "Analysis6": ("person", "units"),
    "Analysis7": ("person", "units"),
    "Analysis8": ("person", "units"),
    "Analysis9": ("units", "damages"),
    "Analysis10": ("person", "units", "charges"),
}


# Columns whose content the answers depend on: every units column (the
# complete-rows test looks at all of them) and the needed columns elsewhere.
def _signed_columns(name: str, df: DataFrame) -> list[str]:
    if name == "units":
        return list(df.columns)
    return [c for c in REQUIRED_COLUMNS[name] if c in df.columns]


def table_signatures(tables: CrashTables, names: Iterable[str] = REPORT_TABLES) -> dict[str, str]:
    """Per table: row count and order-independent sum of 64-bit hashes of the answers' columns.

    One Spark job over the four tables; only the columns the answers read are
    scanned, so a change elsewhere (a citation number, a seat position) keeps
    the stored answers.
    """
    parts = []
    for name in names:
        df = tables.get(name)
        signed = _signed_columns(name, df)
        # The hash skips nulls; the flags tell which column a value stands in.
        row_hash = F.xxhash64(*signed, *[F.col(c).isNull() for c in signed]).cast("decimal(38,0)")
        parts.append(
            df.agg(
                F.lit(name).alias("t"),
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum(row_hash), F.lit(0).cast("decimal(38,0)")).alias("h"),
            )
        )
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r["t"]: f"{r['t']}:{r['rows']}:{r['h']}" for r in union.collect()}


def answer_signature(name: str, signatures: dict[str, str]) -> str:
    return ";".join(signatures[t] for t in ANSWER_INPUTS[name])


def current_answers(spark: SparkSession, out: str) -> dict[str, Row]:
    """By name of each answer stored under ``out``: ``number, version, inputs`` of the version that counts."""
    switches = spark.read.schema(_SWITCH_SCHEMA)
    try:
        newest = switches.parquet(f"{out.rstrip('/')}/_current/*").groupBy("analysis").agg(F.max(F.struct("number", "version", "inputs")))
    except AnalysisException:  # nothing stored yet
        return {}
    return dict(tuple(r) for r in newest.collect())


def answer_path(spark: SparkSession, out: str, name: str) -> str:
    """Folder of the stored answer ``name`` that counts now."""
    return f"{out.rstrip('/')}/{name}/{current_answers(spark, out)[name].version}"


def _store(spark: SparkSession, name: str, rows: DataFrame, out: str, number: int, signature: str) -> str:
    """Store an answer as a new version and make it count; returns the version."""
    version = uuid.uuid4().hex
    state = f"{out}/_answers/{name}/{version}"
    rows.coalesce(1).write.parquet(state)
    ordered = spark.read.schema(ANSWER_SCHEMA).parquet(state).coalesce(1).sortWithinPartitions("place")
    header = _ANSWERS[name][1]
    if header is None:
        value = F.coalesce("label", F.lit("")) if name in _RANKED_KEYS else F.col("n")
        write_answer_value(ordered.select(value.alias("value")), f"{out}/{name}/{version}")
    else:
        labels = [F.col(c).alias(h) for c, h in zip(("label", "label2"), header)]
        write_answer_table(ordered.select(*labels), f"{out}/{name}/{version}")
    switch = spark.createDataFrame([(name, number, version, signature)], _SWITCH_SCHEMA)
    switch.coalesce(1).write.mode("append").parquet(f"{out}/_current/{name}")
    return version


def store_answers(
    spark: SparkSession,
    out: str,
    compute: Callable[[str], DataFrame],
    signatures: dict[str, str],
    resume: bool = False,
    after_store: Callable[[str], None] | None = None,
    parallel: int = 8,
) -> DataFrame:
    """Store the answers named in ``signatures`` under ``out``; return their rows.

    ``compute`` gives an answer's rows; ``signatures`` identify the inputs
    each answer is computed from.  With ``resume`` a stored answer with the same
    signature is kept.  Up to ``parallel`` answers run
    at once: each is its own Spark job, so their stages share the cluster
    instead of queueing behind one another.  ``after_store`` is called with
    each answer's name once it is stored; an exception from it (or from any
    answer) stops the run after the answers already in flight.
    """
    out = out.rstrip("/")
    current = current_answers(spark, out)
    versions = {name: current[name].version for name in signatures if resume and name in current and current[name].inputs == signatures[name]}
    pending = [name for name in signatures if name not in versions]

    def run(name: str) -> str:
        number = current[name].number + 1 if name in current else 0
        versions[name] = _store(spark, name, compute(name), out, number, signatures[name])
        return name

    if parallel <= 1:
        for name in pending:
            run(name)
            if after_store is not None:
                after_store(name)
    else:
        pool = ThreadPoolExecutor(max_workers=parallel)
        try:
            for done in pool.map(run, pending):
                if after_store is not None:
                    after_store(done)
        finally:
            pool.shutdown(wait=True, cancel_futures=True)
    return spark.read.schema(ANSWER_SCHEMA).parquet(*[f"{out}/_answers/{name}/{versions[name]}" for name in signatures])


def run_report(
    tables: CrashTables,
    out: str,
    resume: bool = False,
    names: Iterable[str] = ANSWER_NAMES,
    after_store: Callable[[str], None] | None = None,
    parallel: int = 8,
) -> DataFrame:
    """Compute and store the named answers under ``out``; return their rows.

    With ``resume`` an answer whose stored signature matches the current
    content of the tables it reads is kept and not computed again.
    """
    spark = tables.person.sparkSession
    signatures = table_signatures(tables)
    current = {name: answer_signature(name, signatures) for name in names}
    return store_answers(
        spark,
        out,
        lambda name: compute_answer(name, tables),
        current,
        resume=resume,
        after_store=after_store,
        parallel=parallel,
    )


def resume_report(tables: CrashTables, out: str, **kwargs) -> DataFrame:
    """Finish the report in ``out`` after a stop, computing only what is missing or stale."""
    return run_report(tables, out, resume=True, **kwargs)


def _value_sql(name: str, sql: str) -> str:
    return (
        f"SELECT '{name}' AS analysis, CAST(1 AS INTEGER) AS place, CAST(NULL AS VARCHAR) AS label, "
        f"CAST(NULL AS VARCHAR) AS label2, CAST(n AS BIGINT) AS n FROM ({sql})"
    )


def _ranked_sql(name: str, sql: str, key: str) -> str:
    return (
        f"SELECT '{name}', CAST(row_number() OVER (ORDER BY n DESC, {key} ASC NULLS LAST) AS INTEGER), "
        f"{key}, CAST(NULL AS VARCHAR), CAST(n AS BIGINT) FROM ({sql})"
    )


REPORT_ROWS_SQL = "\nUNION ALL\n".join(
    [
        _value_sql("Analysis1", A.MALE_FATALITY_CRASH_COUNT_SQL),
        _value_sql("Analysis2", A.TWO_WHEELER_COUNT_SQL),
        _ranked_sql("Analysis3", A.TOP_MAKES_FATAL_NO_AIRBAG_SQL, "VEH_MAKE_ID"),
        _value_sql("Analysis4", A.LICENSED_HIT_AND_RUN_COUNT_SQL),
        _ranked_sql("Analysis5", A.TOP_STATE_NON_FEMALE_SQL, "DRVR_LIC_STATE_ID"),
        f"SELECT 'Analysis6', place, VEH_MAKE_ID, CAST(NULL AS VARCHAR), n FROM ({A.INJURY_MAKES_RANK_BAND_SQL})",
        "SELECT 'Analysis7', CAST(row_number() OVER (ORDER BY VEH_BODY_STYL_ID ASC NULLS LAST, "
        "PRSN_ETHNICITY_ID ASC NULLS LAST) AS INTEGER), VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, n "
        f"FROM ({A.TOP_ETHNICITY_PER_BODY_STYLE_SQL})",
        _ranked_sql("Analysis8", A.TOP_ZIPS_ALCOHOL_SQL, "DRVR_ZIP"),
        _value_sql("Analysis9", A.INSURED_SEVERE_NO_PROPERTY_COUNT_SQL),
        _ranked_sql("Analysis10", A.TOP_MAKES_SPEEDING_SQL, "VEH_MAKE_ID"),
    ]
)
