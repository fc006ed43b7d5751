"""Find benchmark passages inside documents by winnowed fingerprints.

A document word is contaminated if it lies in ``WINDOW`` consecutive words that
also occur in a benchmark item; an item with fewer words counts as one passage.

Comparing every passage of every document would move the whole corpus.
Instead both sides are winnowed: of each ``WINNOW`` consecutive
``GRAM``-word runs only the one with the least hash is kept as a fingerprint.
Any shared passage of ``GRAM + WINNOW - 1 = WINDOW`` words holds such a group, so
both sides keep the same fingerprint in it and no passage is missed.  Documents
test their fingerprints against a bitmap of the benchmark's, whose size is
fixed.  Around each hit the passages are extended to full windows, and only
those reach the exact join with the benchmark's windows.

Items shorter than a window are looked for at their own length, in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm import text as T
from crashlens.llm.bitmap import build_bitmap, may_hold
from crashlens.sources.storage import ensure_checkpoint_dir

GRAM, WINNOW = 5, 6
WINDOW = GRAM + WINNOW - 1


def fingerprints(words: T.Words) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed ``GRAM``-word hashes and the index of each one's first word."""
    hashes, first = T.ngrams(words, GRAM)
    if len(hashes) < WINNOW:
        return hashes[:0], first[:0]
    groups = np.flatnonzero(words.row[first[: 1 - WINNOW]] == words.row[first[WINNOW - 1 :]])
    least = groups + np.lib.stride_tricks.sliding_window_view(hashes, WINNOW)[groups].argmin(axis=1)
    kept = np.unique(least)
    return hashes[kept], first[kept]


def _windows_at(words: T.Words, first: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each index on."""
    total = words.hash[first].copy()
    for k in range(1, size):
        total *= np.uint64(T.MULTIPLIER)
        total += words.hash[first + k]
    return T.mix(total + np.uint64(size))


def _benchmark_hashes(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Fingerprints (``size`` 0) and windows (``size`` in words) of all items: ``item, size, hash``."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.text_buffer(batch.column(1))
            words = T.find_words(data, offsets, T.PLAIN_WORDS)
            count = T.word_counts(words, len(batch))
            begin = np.cumsum(count) - count
            found, first = fingerprints(words)
            parts = [(words.row[first], 0, found)]
            for size in range(1, WINDOW + 1):
                items = np.flatnonzero(count >= size if size == WINDOW else count == size)
                windows = count[items] - size + 1
                first = np.repeat(begin[items] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
                parts.append((np.repeat(items, windows), size, _windows_at(words, first, size)))
            rows = np.concatenate([p[0] for p in parts])
            sizes = np.repeat([p[1] for p in parts], [len(p[0]) for p in parts]).astype(np.int32)
            values = np.concatenate([p[2] for p in parts]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), pa.array(sizes), pa.array(values)], ["item", "size", "hash"]
            )

    kind = benchmark.schema[id_col].dataType.simpleString()
    return benchmark.select(id_col, text_col).mapInArrow(hashes, f"item {kind}, size int, hash long")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document row: ``<id_col>, text_hash, n_words, n_hit, items``.

    Words are runs of letters and digits with A-Z in lower case.  ``n_hit``
    counts words inside any occurrence of a benchmark passage, ``items`` lists
    the items with such passages, and ``text_hash`` is ``xxhash64`` of the text.
    Null and empty texts have no words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = _benchmark_hashes(benchmark, item_col, item_text_col).distinct().checkpoint()
    windows = hashed.filter("size > 0")
    marks, passages = build_bitmap(hashed.filter("size = 0")), build_bitmap(windows)
    short = [r["size"] for r in windows.filter(F.col("size") < WINDOW).select("size").distinct().collect()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.text_buffer(batch.column(3))
            for a, b in T.blocks(offsets):
                part = offsets[a : b + 1]
                words = T.find_words(data[part[0] : part[-1]], part - part[0], T.PLAIN_WORDS)
                found, first = fingerprints(words)
                first = first[may_hold(marks, found)]
                around = np.unique((first[:, None] - np.arange(WINNOW)).ravel())
                candidates = [(around, WINDOW)] + [(np.arange(len(words.row)), size) for size in short]
                rows, starts, sizes, hashes = [], [], [], []
                for first, size in candidates:
                    first = first[(first >= 0) & (first + size <= len(words.row))]
                    first = first[words.row[first] == words.row[first + size - 1]]
                    values = _windows_at(words, first, size)
                    likely = may_hold(passages, values)
                    rows.append(words.row[first[likely]])
                    starts.append(first[likely])
                    sizes.append(np.full(likely.sum(), size, np.int32))
                    hashes.append(values[likely])
                row = np.concatenate(rows)
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(b - a + 1)).astype(np.int32)
                passage = pa.StructArray.from_arrays(
                    [
                        pa.array(np.concatenate(hashes)[order].view(np.int64)),
                        pa.array(np.concatenate(starts)[order].astype(np.int64)),
                        pa.array(np.concatenate(sizes)[order]),
                    ],
                    ["hash", "start", "size"],
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        *[batch.column(k).slice(a, b - a) for k in range(3)],
                        pa.array(T.word_counts(words, b - a)),
                        pa.ListArray.from_arrays(pa.array(ends), passage),
                    ],
                    ["row", id_col, "text_hash", "n_words", "passages"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"row long, `{id_col}` {kind}, text_hash long, n_words long, passages array<struct<hash:long,start:long,size:int>>"
    )
    # The row number is stored by the checkpoint, so both uses below see the same one.
    numbered = docs.select(F.monotonically_increasing_id().alias("row"), id_col, F.xxhash64(text_col).alias("text_hash"), text_col)
    scanned = numbered.mapInArrow(scan, schema).checkpoint()

    items = windows.groupBy("hash", "size").agg(F.collect_set("item").alias("items"))
    hits = scanned.select("row", F.explode("passages").alias("p")).select("row", "p.*").join(items, ["hash", "size"])
    covered = F.aggregate(
        F.sort_array(F.collect_list(F.struct("start", "size"))),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end")),
        lambda s, p: F.struct(
            (s["words"] + F.greatest(p["start"] + p["size"] - F.greatest(s["end"], p["start"]), F.lit(0))).alias("words"),
            F.greatest(s["end"], p["start"] + p["size"]).alias("end"),
        ),
        lambda s: s["words"],
    )
    per_row = hits.groupBy("row").agg(
        covered.alias("n_hit"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )
    return scanned.join(per_row, "row", "left").select(
        id_col,
        "text_hash",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast(per_row.schema["items"].dataType)).alias("items"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents without any benchmark passage, with all their columns."""
    found = find_contamination(docs, benchmark, id_col, text_col).filter("n_hit > 0")
    keys = found.select(F.col(id_col).alias("_found_id"), F.col("text_hash").alias("_found_hash")).distinct()
    same = F.col(id_col).eqNullSafe(F.col("_found_id")) & (F.xxhash64(text_col) == F.col("_found_hash"))
    return docs.join(keys, same, "left_anti")
