"""From raw documents to packed training sequences, in five stages.

Each stage works on what its predecessor kept.  ``run`` stores every
intermediate result as Parquet in the session's shared folder, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontaminate import drop_contaminated
from crashlens.llm.lines import drop_repeated_lines
from crashlens.llm.near_duplicates import drop_near_duplicates
from crashlens.llm.quality import fit_quality, score_quality
from crashlens.llm.queries import pack_documents
from crashlens.sources.storage import fresh_dir

#: Documents with a lower quality score are left out.
LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from the labelled ones, accepts."""
    model = fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_quality(docs, model, "_score").filter(F.col("_score") >= LEAST_QUALITY).drop("_score")


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that occur earlier; those left without any text go."""
    cleaned = drop_repeated_lines(docs)
    left = (F.col("dropped_lines") == 0) | F.col("text").rlike(r"\S")
    return cleaned.filter(left).drop("dropped_lines").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near-copies."""
    return drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document's token pieces, with their ids and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicates", keep_first_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), fresh_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, data_dir)
