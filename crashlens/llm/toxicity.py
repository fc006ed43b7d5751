"""Toxicity classifier: boosted trees over dense text measures, with calibrated scores.

The lexicon is learnt from the labelled sample: words, and beginnings of words,
that are far more frequent in toxic texts.  A text is then described by how
dense lexicon words are, how close they stand to "you", and by its shares of
capitals, punctuation and words with signs or digits inside (``st*pid``).
Spark ML's gradient-boosted trees score these measures, and isotonic regression
on texts kept back from the trees turns scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm import text as T
from crashlens.llm.labelled import labelled_sample
from crashlens.sources.storage import ensure_checkpoint_dir

#: Labelled texts used for fitting, at most.
TRAINING_ROWS = 12_000
#: Lexicon entries kept, at most.
LEXICON_SIZE = 2000
#: Bytes of a word's beginning that count as a stem of the lexicon.
STEM_BYTES = 5
#: Words between a lexicon word and a second-person word that still count as address.
NEAR_WORDS = 4

#: "You" and "your" in English, German, French and Spanish.
SECOND_PERSON = ["you", "your", "yours", "du", "dich", "dir", "dein", "deine", "tu", "toi", "ton", "ta", "vous", "votre", "te", "tus", "usted"]


class Model(NamedTuple):
    """Lexicon (sorted hashes and their log-odds), trees and calibration; without the last two, a constant score."""

    terms: np.ndarray
    odds: np.ndarray
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float


def _terms(data: np.ndarray, words: T.Words) -> np.ndarray:
    """Hashes of each word and of its stem; a short word is its own stem."""
    stem_end = np.minimum(words.start + STEM_BYTES, words.end)
    stems = T.range_hashes(data, words.start, stem_end, T.PLAIN_WORDS.value) ^ np.uint64(1)
    return np.column_stack([words.hash, stems])


def _second_person() -> np.ndarray:
    data, offsets = T.text_buffer(pa.array(SECOND_PERSON))
    return np.sort(T.find_words(data, offsets, T.PLAIN_WORDS).hash)


def text_measures(data: np.ndarray, offsets: np.ndarray, terms: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """One row of measures per text; an empty text has zeros."""
    rows = len(offsets) - 1
    words = T.find_words(data, offsets, T.PLAIN_WORDS)
    count = np.maximum(T.word_counts(words, rows), 1)
    weight = np.zeros((len(words.row), 2))
    if len(terms):
        found = _terms(data, words)
        at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
        weight = np.where(terms[at] == found, odds[at], 0.0)
    best = weight.max(axis=1, initial=0.0)
    hits = np.flatnonzero(best)
    address = np.flatnonzero(np.isin(words.hash, _second_person()))
    after = np.searchsorted(address, hits)
    near = np.zeros(len(hits), bool)
    for side in (after - 1, after):
        inside = (side >= 0) & (side < len(address))
        other = address[side[inside]]
        near[inside] |= (np.abs(other - hits[inside]) <= NEAR_WORDS) & (words.row[other] == words.row[hits[inside]])
    strongest = np.zeros(rows)
    np.maximum.at(strongest, words.row[hits], best[hits])

    spaced = T.find_words(data, offsets, T.SPACED_WORDS)
    letter, odd = np.zeros(256, np.int64), np.zeros(256, np.int64)
    letter[[b for b in range(256) if b > 127 or chr(b).isalpha()]] = 1
    odd[list(b"0123456789@*$!#%")] = 1
    letters, odds_inside = (np.concatenate([[0], np.cumsum(mask[data])]) for mask in (letter, odd))
    mixed = (odds_inside[np.maximum(spaced.end - 1, spaced.start)] > odds_inside[spaced.start]) & (letters[spaced.end] > letters[spaced.start])
    size = np.maximum(np.diff(offsets), 1)
    return np.column_stack(
        [
            np.bincount(words.row[hits], minlength=rows),
            np.bincount(words.row[hits], minlength=rows) / count,
            np.bincount(words.row[hits], weights=best[hits], minlength=rows),
            strongest,
            np.bincount(words.row[hits], weights=near, minlength=rows) / count,
            T.count_bytes(data, offsets, bytes(range(65, 91))) / size,
            T.count_bytes(data, offsets, b"!?") / size,
            T.count_bytes(data, offsets, b".,;:'\"()-") / size,
            np.bincount(spaced.row, weights=mixed, minlength=rows) / count,
            np.log1p(count),
        ]
    ).astype(float)


def _measured(docs: DataFrame, text_col: str, terms: np.ndarray, odds: np.ndarray) -> DataFrame:
    """``docs`` without the text, with its measures as the vector ``features``."""
    columns = [c for c in docs.columns if c != text_col]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.text_buffer(batch.column(len(columns)))
            values = [np.zeros((0, 10))]
            for a, b in T.blocks(offsets):
                values.append(text_measures(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], terms, odds))
            flat = np.concatenate(values)
            ends = np.arange(len(flat) + 1, dtype=np.int32) * flat.shape[1]
            measures = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], measures], [*columns, "measures"])

    fields = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    measured = docs.select(*[F.col(f"`{c}`") for c in columns], text_col).mapInArrow(measure, f"{fields}measures array<double>")
    return measured.withColumn("features", array_to_vector("measures")).drop("measures")


def learn_lexicon(sample: DataFrame, size: int = LEXICON_SIZE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and log-odds of the terms most typical of label 1, from ``text, label`` rows.

    A term must occur in at least three texts with label 1 and be five times as
    frequent there as elsewhere.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.text_buffer(batch.column(0))
            words = T.find_words(data, offsets, T.PLAIN_WORDS)
            pairs = np.unique(np.column_stack([np.repeat(words.row, 2).astype(np.uint64), _terms(data, words).ravel()]), axis=0)
            label = batch.column(1).take(pa.array(pairs[:, 0].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 1].view(np.int64)), label], ["term", "label"])

    totals = sample.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    toxic, other = totals["toxic"] or 0.0, totals["n"] - (totals["toxic"] or 0.0)
    counts = sample.select("text", "label").mapInArrow(terms, "term long, label double").groupBy("term")
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("n") - F.col("toxic") + 0.5) / (other + 1))
    found = (
        counts.agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n"))
        .withColumn("odds", odds)
        .filter((F.col("toxic") >= 3) & (F.col("odds") > float(np.log(5))))
        .orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term")
        .limit(size)
        .toArrow()
    )
    hashes = np.array(found["term"].to_numpy(), np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["odds"].to_numpy()[order]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training_rows: int = TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Model:
    """Fit lexicon, trees and calibration on at most ``training_rows`` labelled documents.

    While fitting, the lexicon comes from half of the sample, so the trees, from
    a quarter, and the calibration, from another, see lexicon densities as
    they are on unseen texts.  The final lexicon is learnt from the whole
    sample.  A sample with one label only gives a constant score.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sample = labelled_sample(docs, labels, label_col, training_rows, id_col, text_col)
    sample = sample.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(8))).checkpoint()
    counted = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    share = counted.get(1.0, 0) / max(1, sum(counted.values()))
    terms, odds = learn_lexicon(sample)
    if len(counted) < 2:
        return Model(terms, odds, None, None, share)
    inner = learn_lexicon(sample.filter("part < 4"))
    held = _measured(sample.filter("part >= 4").select("part", "label", "text"), "text", *inner).checkpoint()
    trees = GBTClassifier(labelCol="label", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(held.filter("part > 5"))
    raw = _raw(trees.transform(held.filter("part <= 5")))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="label").fit(raw)
    return Model(terms, odds, trees, calibration, share)


def _raw(scored: DataFrame) -> DataFrame:
    return scored.withColumn("raw", vector_to_array("rawPrediction")[1]).drop("rawPrediction", "probability", "prediction", "features")


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>, score`` for every row, from 0 to 1; null and empty texts are scored too."""
    if model.trees is None:
        return docs.select(id_col, F.lit(model.share).alias("score"))
    measured = _measured(docs.select(id_col, text_col), text_col, model.terms, model.odds)
    calibrated = model.calibration.setPredictionCol("step").transform(_raw(model.trees.transform(measured)))
    # Steps of the calibration hold many texts; the trees' own score orders them within a step.
    within = 1 / (1 + F.exp(-2 * F.col("raw")))
    return calibrated.select(id_col, (0.9 * F.col("step") + 0.1 * within).alias("score"))
