"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, text, label`` of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows without a label and labels without a document do not count.  The
    chosen labels are few by definition, so they are broadcast.
    """
    known = labels.filter(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("label_id"), F.col(label_col).cast("double").alias("label")
    )
    chosen = known.orderBy(F.xxhash64("label_id"), "label_id", "label").limit(max_rows)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), F.col("id") == F.col("label_id")
    ).select("id", "text", "label")
