"""Queries over the text tables: each applies one operator to its whole table.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds one
Parquet table per name, and returns one row per document, piece or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontaminate import find_contamination
from crashlens.llm.divergence import judge_quality
from crashlens.llm.lines import drop_repeated_lines
from crashlens.llm.mixing import mix_sources
from crashlens.llm.near_duplicates import link_near_duplicates
from crashlens.llm.packing import pack_pieces, token_pieces
from crashlens.llm.phrases import mine_phrases
from crashlens.llm.quality import fit_quality, score_quality
from crashlens.llm.token_files import read_token_files, write_token_files
from crashlens.llm.tokens import tokenizer_path
from crashlens.llm.toxicity import fit_toxicity, score_toxicity
from crashlens.sources.storage import fresh_dir

#: Tokens of one training sequence.
SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_pieces(docs: DataFrame) -> DataFrame:
    """Token pieces of ``docs``, none longer than a training sequence.  Documents are closed with token 0."""
    return token_pieces(docs, tokenizer_path("byte_bpe_50k.json"), SEQUENCE_TOKENS, end_id=0)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Token pieces of ``docs`` with their ``ids`` and their places in sequences of 2048 tokens."""
    return pack_pieces(document_pieces(docs), SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed, with a checksum for their ids: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    pieces = document_pieces(table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token files, read them back and describe each: ``doc_id, start, n_tokens, ids_crc32``."""
    folder = fresh_dir(spark, "token_files")
    write_token_files(table(spark, data_dir, "documents"), folder, tokenizer_path("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def prose_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word, symbol and repetition counts, its distances from prose and the verdict ``kept``."""
    return judge_quality(table(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's words, words inside benchmark passages and the items they come from.

    ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``; the digest
    is over the item ids sorted as strings and joined by commas.
    """
    found = find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    names = F.array_join(F.sort_array(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def _held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, whose labels are never learnt from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learnt from labels of documents that are not held out.

    ``doc_id, held_out, score, predicted``; ``predicted`` is 1 from a score of 0.3.
    """
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = fit_quality(docs, labels.filter(~_held_out()))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from labels of documents that are not held out.

    ``doc_id, held_out, score, predicted``; ``predicted`` is 1 from a score of 0.5.
    """
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~_held_out())))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's component of near-copies: at least 80 % of all two-word shingles in common.

    ``doc_id, n_shingles, component_id, kept``.
    """
    return link_near_duplicates(table(spark, data_dir, "documents"), similarity=0.8, shingle_words=2)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with lines that occur earlier, exactly or nearly, taken out: ``doc_id, text, dropped_lines``."""
    return drop_repeated_lines(table(spark, data_dir, "documents").select("doc_id", "text"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's part in a mix of half as many words again, in which sources weigh 5, 2 and 1 in turn.

    ``doc_id, size, source_size, target, copies, taken``.
    """
    return mix_sources(table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.5, most_copies=2)


def best_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language: ``lang, rank, phrase, a, l, r, n, score``."""
    return mine_phrases(table(spark, data_dir, "documents"))
