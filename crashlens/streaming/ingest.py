"""Ingest units CSV files as they land in a folder.

Each arriving file is read once by the file stream source (the query's
checkpoint records which files were taken), with the fixed units column
order and every field as text.  A line is well formed when it has as many
fields as the header, CRASH_ID and UNIT_NBR are integers, and VEH_MOD_YEAR is
empty or an integer.  Well-formed lines are typed and written to the units
table; the others are set aside, with the file they came from, in a
quarantine table.  Both writes go to the epoch's own folder with overwrite,
so a replayed epoch replaces its earlier attempt: every line is stored once
however often the job stops and restarts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

# The units columns in file order.
UNITS_COLUMNS = (
    "CRASH_ID",
    "UNIT_NBR",
    "UNIT_DESC_ID",
    "VEH_PARKED_FL",
    "VEH_HNR_FL",
    "VEH_LIC_STATE_ID",
    "VIN",
    "VEH_MOD_YEAR",
    "VEH_COLOR_ID",
    "VEH_MAKE_ID",
    "VEH_MOD_ID",
    "VEH_BODY_STYL_ID",
    "OWNR_ZIP",
    "FIN_RESP_PROOF_ID",
    "FIN_RESP_TYPE_ID",
    "VEH_DMAG_AREA_1_ID",
    "VEH_DMAG_SCL_1_ID",
    "FORCE_DIR_1_ID",
    "VEH_DMAG_AREA_2_ID",
    "VEH_DMAG_SCL_2_ID",
    "FORCE_DIR_2_ID",
    "VEH_TRANSP_NAME",
    "VEH_TRANSP_DEST",
    "CONTRIB_FACTR_1_ID",
    "CONTRIB_FACTR_2_ID",
    "CONTRIB_FACTR_P1_ID",
    "FIRST_HARM_EVT_INV_ID",
)

# Integer columns of units and their types.
UNITS_INTEGERS = {"CRASH_ID": "bigint", "UNIT_NBR": "int", "VEH_MOD_YEAR": "int"}

CORRUPT = "_corrupt_record"
INTEGER_TEXT = "^[+-]?[0-9]+$"


def text_schema(columns: Sequence[str]) -> StructType:
    """Every column as text, plus the parser's column for malformed lines."""
    fields = [StructField(c, StringType(), True) for c in columns]
    return StructType(fields + [StructField(CORRUPT, StringType(), True)])


def _integer(col: str, kind: str) -> Column:
    text = F.col(col)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(kind))


def well_formed() -> Column:
    """A line with the right field count and readable integer columns."""
    crash = _integer("CRASH_ID", "bigint")
    unit = _integer("UNIT_NBR", "int")
    year_ok = F.col("VEH_MOD_YEAR").isNull() | _integer("VEH_MOD_YEAR", "int").isNotNull()
    return F.col(CORRUPT).isNull() & crash.isNotNull() & unit.isNotNull() & year_ok


def typed_units(df: DataFrame) -> DataFrame:
    """Well-formed lines with CRASH_ID, UNIT_NBR and VEH_MOD_YEAR as integers."""
    return df.select(
        *[_integer(c, UNITS_INTEGERS[c]).alias(c) if c in UNITS_INTEGERS else F.col(c) for c in UNITS_COLUMNS]
    )


def read_landing(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of text-typed lines with their source file."""
    reader = (
        spark.readStream.schema(text_schema(UNITS_COLUMNS))
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.csv(landing).withColumn("source_file", F.col("_metadata.file_path"))


def _ingest_batch(table: str, quarantine: str):
    def ingest(batch: DataFrame, epoch_id: int) -> None:
        flagged = batch.withColumn("_ok", F.coalesce(well_formed(), F.lit(False))).persist()
        try:
            typed_units(flagged.filter("_ok")).write.mode("overwrite").parquet(f"{table}/epoch={epoch_id}")
            rejected = flagged.filter(~F.col("_ok")).select(
                "source_file",
                F.coalesce(F.col(CORRUPT), F.concat_ws(",", *[F.col(c) for c in UNITS_COLUMNS])).alias("line"),
            )
            rejected.write.mode("overwrite").parquet(f"{quarantine}/epoch={epoch_id}")
        finally:
            flagged.unpersist()

    return ingest


def start_units_ingest(
    spark: SparkSession,
    landing: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start ingesting the landing folder into ``table`` and ``quarantine``."""
    writer = (
        read_landing(spark, landing, files_per_trigger)
        .writeStream.foreachBatch(_ingest_batch(table.rstrip("/"), quarantine.rstrip("/")))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingested_units(spark: SparkSession, table: str) -> DataFrame:
    """The units table as ingested so far (empty before the first epoch)."""
    try:
        return spark.read.parquet(table).drop("epoch")
    except AnalysisException:
        empty = StructType(
            [StructField(c, StringType(), True) for c in UNITS_COLUMNS]
        )
        return typed_units(spark.createDataFrame([], empty))


def quarantined_lines(spark: SparkSession, quarantine: str) -> DataFrame:
    try:
        return spark.read.parquet(quarantine).drop("epoch")
    except AnalysisException:
        return spark.createDataFrame([], "source_file string, line string")
