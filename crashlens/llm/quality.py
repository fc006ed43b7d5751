"""Quality classifier: a factorisation machine over hashed words and the text's structure.

The score of a text is a linear term plus all pairwise interactions of its
features, with each feature described by a short vector.  By the identity
``sum_{i<j} <v_i, v_j> x_i x_j = (|sum_i v_i x_i|^2 - sum_i |v_i x_i|^2) / 2`` the
pairs cost no more than one pass over the features.

Features are the text's words (lower case) hashed into ``BUCKETS``, weighted by
the root of their share, and standardised measures of length and make-up.  The
model is fitted in one task on a bounded sample of labelled texts and is small,
so it travels with the scoring tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm import text as T
from crashlens.llm.labelled import labelled_sample

BUCKETS = 4096
RANK = 8
#: Labelled texts used for fitting, at most.
TRAINING_ROWS = 8000

_MARKS, _SYMBOLS = b".,;:!?'\"()-", b"#*$%&|<>@^~=+_/\\{}[]`"


class Features(NamedTuple):
    """Sparse word features (row, bucket, value; sorted by row) and a dense row of structure measures each."""

    row: np.ndarray
    bucket: np.ndarray
    value: np.ndarray
    structure: np.ndarray


class Model(NamedTuple):
    """Bias, weight and vector per feature (buckets, then structure), and the structure measures' mean and spread."""

    bias: float
    weight: np.ndarray
    vector: np.ndarray
    mean: np.ndarray
    spread: np.ndarray


def text_features(data: np.ndarray, offsets: np.ndarray) -> Features:
    """Features of every row; an empty text has no words and zero measures."""
    rows = len(offsets) - 1
    words = T.find_words(data, offsets, T.PLAIN_WORDS)
    count = T.word_counts(words, rows)
    key, times = np.unique(words.row * BUCKETS + (words.hash % np.uint64(BUCKETS)).astype(np.int64), return_counts=True)
    row = key // BUCKETS
    size = np.maximum(np.diff(offsets), 1)

    def share(characters: bytes) -> np.ndarray:
        return T.count_bytes(data, offsets, characters) / size

    structure = np.column_stack(
        [
            np.log1p(np.diff(offsets)),
            np.log1p(count),
            np.bincount(words.row, weights=words.end - words.start, minlength=rows) / np.maximum(count, 1),
            np.bincount(row, minlength=rows) / np.sqrt(np.maximum(count, 1)),
            share(b"\n"),
            share(bytes(range(65, 91))),
            share(b"0123456789"),
            share(_MARKS),
            share(_SYMBOLS),
            share(b" \t"),
        ]
    )
    return Features(row, key % BUCKETS, np.sqrt(times / count[row]), structure)


def _inputs(features: Features, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All features as one sparse list sorted by row, and where each row begins."""
    rows, measures = features.structure.shape
    dense = np.clip((features.structure - model.mean) / model.spread, -4, 4)
    row = np.concatenate([features.row, np.repeat(np.arange(rows), measures)])
    order = np.argsort(row, kind="stable")
    column = np.concatenate([features.bucket, np.tile(np.arange(measures) + BUCKETS, rows)])[order]
    value = np.concatenate([features.value, dense.ravel() / np.sqrt(measures)])[order]
    return row[order], column, value, np.searchsorted(row[order], np.arange(rows))


def _margin(column, value, begin, model: Model) -> tuple[np.ndarray, np.ndarray]:
    scaled = model.vector[column] * value[:, None]
    total = np.add.reduceat(scaled, begin)
    pairs = (total**2).sum(axis=1) - np.add.reduceat((scaled**2).sum(axis=1), begin)
    return model.bias + np.add.reduceat(model.weight[column] * value, begin) + pairs / 2, total


def score_features(features: Features, model: Model) -> np.ndarray:
    """Probability of label 1 for every row."""
    if not len(features.structure):
        return np.zeros(0)
    _, column, value, begin = _inputs(features, model)
    return 1 / (1 + np.exp(-np.clip(_margin(column, value, begin, model)[0], -30, 30)))


def fit(features: Features, label: np.ndarray, epochs: int = 12, batch: int = 128, rate: float = 0.02, penalty: float = 1e-3) -> Model:
    """Fit by Adam on the logistic loss.  Without labels the model scores 0.5 everywhere."""
    draw = np.random.default_rng(7)
    size = BUCKETS + features.structure.shape[1]
    spread = features.structure.std(axis=0) if len(label) else np.ones(features.structure.shape[1])
    mean = features.structure.mean(axis=0) if len(label) else np.zeros(features.structure.shape[1])
    model = Model(0.0, np.zeros(size), draw.normal(0, 0.05, (size, RANK)), mean, np.where(spread > 1e-9, spread, 1.0))
    if not len(label):
        return model._replace(vector=np.zeros((size, RANK)))
    _, column, value, begin = _inputs(features, model)
    ends = np.append(begin[1:], len(column))
    state = np.column_stack([model.weight, model.vector])
    bias, first, second = np.array([0.0, 0.0, 0.0]), np.zeros_like(state), np.zeros_like(state)
    step = 0
    for _ in range(epochs):
        for rows in np.array_split(draw.permutation(len(label)), -(-len(label) // batch)):
            step += 1
            length = ends[rows] - begin[rows]
            starts = np.cumsum(length) - length
            at = np.repeat(begin[rows] - starts, length) + np.arange(length.sum())
            col, val = column[at], value[at]
            now = model._replace(bias=bias[0], weight=state[:, 0], vector=state[:, 1:])
            margin, total = _margin(col, val, starts, now)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - label[rows]) / len(rows)
            each = np.repeat(error, length) * val
            slope = np.column_stack([each, each[:, None] * (np.repeat(total, length, axis=0) - now.vector[col] * val[:, None])])
            gradient = np.column_stack([np.bincount(col, weights=slope[:, k], minlength=size) for k in range(1 + RANK)]) + penalty * state
            first = 0.9 * first + 0.1 * gradient
            second = 0.999 * second + 0.001 * gradient**2
            state -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            bias[0] -= rate * error.sum() * len(rows) ** 0.5
    return model._replace(bias=float(bias[0]), weight=state[:, 0], vector=state[:, 1:])


def _stack(parts: list[Features]) -> Features:
    before = np.cumsum([0, *[len(p.structure) for p in parts]])
    row = np.concatenate([p.row + n for p, n in zip(parts, before)])
    return Features(row, *[np.concatenate([p[k] for p in parts]) for k in (1, 2, 3)])


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    training_rows: int = TRAINING_ROWS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Model:
    """Fit the classifier on at most ``training_rows`` labelled documents, in one task."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, label = [text_features(np.zeros(0, np.uint8), np.zeros(1, np.int64))], [np.zeros(0)]
        for batch in batches:
            data, offsets = T.text_buffer(batch.column(0))
            label.append(batch.column(1).to_numpy())
            parts += [text_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in T.blocks(offsets)]
        model = fit(_stack(parts), np.concatenate(label))
        arrays = [np.atleast_1d(part).astype(np.float64).tobytes() for part in model]
        yield pa.RecordBatch.from_arrays([pa.array([a], pa.binary()) for a in arrays], list(Model._fields))

    sample = labelled_sample(docs, labels, label_col, training_rows, id_col, text_col)
    ordered = sample.repartition(1).sortWithinPartitions("id", "label").select("text", "label")
    row = ordered.mapInArrow(learn, ", ".join(f"{f} binary" for f in Model._fields)).first()
    if row is None:  # no labelled document
        return fit(text_features(np.zeros(0, np.uint8), np.zeros(1, np.int64)), np.zeros(0))
    bias, weight, vector, mean, spread = (np.frombuffer(v) for v in row)
    return Model(float(bias[0]), weight, vector.reshape(-1, RANK), mean, spread)


def score_quality(docs: DataFrame, model: Model, score_col: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with a quality score from 0 to 1 for every row; null and empty texts are scored too."""
    columns = [c for c in docs.columns if c != score_col]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.text_buffer(batch.column(columns.index(text_col)))
            scores = [
                score_features(text_features(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]), model)
                for a, b in T.blocks(offsets)
            ]
            yield batch.append_column(score_col, pa.array(np.concatenate([np.zeros(0), *scores])))

    fields = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*[F.col(f"`{c}`") for c in columns]).mapInArrow(score, f"{fields}, `{score_col}` double")
