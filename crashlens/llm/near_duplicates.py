"""Near-duplicate documents by HyperMinHash sketches of word shingles.

A document is the set of its word shingles.  Its sketch has ``REGISTERS``
buckets; each keeps the least hash that fell into it, stored in 16 bits as the
number of leading zeros and the ten bits after them.  An empty bucket borrows
from the first filled one in an order of its own, so short texts have full
sketches too.  Bands of ``BAND`` registers put similar documents into common
buckets: at a similarity of 0.8, all bands differ with a chance of 3 in a
million.

Documents with the same set are merged first.  Candidate pairs are sifted by
size and by the similarity that their sketches suggest, corrected for registers
that agree by chance.  What is left is confirmed on the full shingle sets.
Confirmed links join documents into components.  Within large buckets, parity
bits tell which members are close at all: every shingle flips one of
``PARITY_BITS`` bits, so two sets differ in at least as many shingles as bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm import text as T
from crashlens.operators.bloom import build_filter, maybe_in
from crashlens.llm.candidates import link_items, shared_buckets, star_pairs
from crashlens.operators.matching import join_spreading_hot_keys
from crashlens.sources.storage import ensure_checkpoint_dir

BAND = 5
REGISTERS = 32 * BAND
PARITY_BITS = 1024
_MANTISSA = 10
#: Chance that unrelated registers agree: equal zeros (1/3) and equal mantissas.
_CHANCE = 2.0**-_MANTISSA / 3
_BORROW = np.argsort(np.random.default_rng(11).random((REGISTERS, REGISTERS)), axis=1).argsort(axis=1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 48-bit shingle hashes of every row (in the upper bits), ascending within the row, and how many each row has.

    A row with fewer words than ``size`` has one shingle of all its words; a row
    without words has none.
    """
    rows = len(offsets) - 1
    words = T.find_words(data, offsets, T.SPACED_WORDS)
    count = T.word_counts(words, rows)
    hashes, first = T.ngrams(words, size)
    row = words.row[first]
    begin = np.cumsum(count) - count
    for short in range(1, size):
        few = np.flatnonzero(count == short)
        whole = np.zeros(len(few), np.uint64)
        for k in range(short):
            whole = whole * np.uint64(T.MULTIPLIER) + words.hash[begin[few] + k]
        hashes, row = np.concatenate([hashes, T.mix(whole + np.uint64(short))]), np.concatenate([row, few])
    # Sort by row and hash at once: the row takes the top 16 bits, the hash keeps 48.
    keys = np.sort((row.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    return keys << np.uint64(16), np.bincount((keys >> np.uint64(48)).astype(np.int64), minlength=rows)


def sketches(shingles: np.ndarray, count: np.ndarray) -> np.ndarray:
    """A row of ``REGISTERS`` 16-bit registers per set; 0 throughout for an empty set."""
    row = np.repeat(np.arange(len(count)), count)
    cell = row * REGISTERS + ((shingles >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]])) if len(cell) else cell
    rest = T.mix(shingles)
    least = np.minimum.reduceat(rest, first) if len(first) else rest
    exponent = np.frexp(least.astype(np.float64))[1]
    shift = np.maximum(exponent - 1 - _MANTISSA, 0).astype(np.uint64)
    mantissa = (least >> shift).astype(np.int64) & ((1 << _MANTISSA) - 1)
    registers = np.zeros(len(count) * REGISTERS, np.uint16)
    registers[cell[first]] = ((64 - exponent).clip(0, 62) + 1 << _MANTISSA | mantissa).astype(np.uint16)
    registers = registers.reshape(-1, REGISTERS)
    for k in np.flatnonzero((registers == 0).any(axis=1) & (count > 0)):
        filled = np.flatnonzero(registers[k])
        empty = np.flatnonzero(registers[k] == 0)
        registers[k, empty] = registers[k, filled[_BORROW[empty][:, filled].argmin(axis=1)]]
    return registers


def parities(shingles: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``PARITY_BITS`` bits per set, in 64-bit words: whether an odd number of its shingles falls on each."""
    words = np.zeros(len(count) * PARITY_BITS // 64, np.uint64)
    bit = (shingles >> np.uint64(16)) % np.uint64(PARITY_BITS)
    word = np.repeat(np.arange(len(count)) * (PARITY_BITS // 64), count) + (bit >> np.uint64(6)).astype(np.int64)
    np.bitwise_xor.at(words, word, np.uint64(1) << (bit & np.uint64(63)))
    return words


def _reach(n: Column, similarity: float) -> Column:
    """Sets as similar as asked differ in at most as many shingles as their reaches add up to."""
    return n * ((1 - similarity) / (1 + similarity)) + 1e-6


def _sketched(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id, text_hash, n, node, sketch, parity`` per row; ``node`` is a hash of the shingle set, null if it is empty."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.text_buffer(batch.column(2))
            for a, b in T.blocks(offsets):
                shingles, count = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], shingle_words)
                registers = sketches(shingles, count)
                ends = pa.array(np.arange(len(count) + 1, dtype=np.int32) * (PARITY_BITS // 64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(a, b - a),
                        batch.column(1).slice(a, b - a),
                        pa.array(count.astype(np.int64)),
                        pa.array(_set_hash(shingles, count).view(np.int64), mask=count == 0),
                        pa.array([r.tobytes() for r in registers], pa.binary()),
                        pa.ListArray.from_arrays(ends, pa.array(parities(shingles, count).view(np.int64))),
                    ],
                    ["id", "text_hash", "n", "node", "sketch", "parity"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    keyed = docs.select(id_col, F.xxhash64(text_col).alias("text_hash"), text_col)
    return keyed.mapInArrow(sketch, f"id {kind}, text_hash long, n long, node long, sketch binary, parity array<long>")


def _set_hash(shingles: np.ndarray, count: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(T.mix(shingles), dtype=np.uint64)])
    ends = np.cumsum(count)
    return T.mix(sums[ends] - sums[ends - count] + count.astype(np.uint64))


def _banded(sets: DataFrame) -> DataFrame:
    """``bucket, item``: one bucket for each band of each set's sketch."""

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, REGISTERS // BAND, BAND)
            bucket = np.broadcast_to(np.arange(REGISTERS // BAND, dtype=np.uint64), registers.shape[:2]).copy()
            for k in range(BAND):
                bucket = bucket * np.uint64(T.MULTIPLIER) + registers[:, :, k]
            item = np.repeat(batch.column(0).to_numpy(), REGISTERS // BAND)
            yield pa.RecordBatch.from_arrays([pa.array(T.mix(bucket).ravel().view(np.int64)), pa.array(item)], ["bucket", "item"])

    return sets.select("node", "sketch").mapInArrow(band, "bucket long, item long")


def _full_sets(sets: DataFrame, wanted: DataFrame, docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``node, sketch, shingles`` of the ``wanted`` sets (``node``), read from the texts again."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = T.text_buffer(batch.column(2))
            node = batch.column(0).to_numpy()
            for a, b in T.blocks(offsets):
                shingles, count = shingle_sets(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], shingle_words)
                same = _set_hash(shingles, count).view(np.int64) == node[a:b]  # another text may have the same id
                parts = np.split(shingles, np.cumsum(count)[:-1])
                kept = [p.tobytes() for p, ok in zip(parts, same) if ok]
                sketch = batch.column(1).slice(a, b - a).filter(pa.array(same))
                yield pa.RecordBatch.from_arrays([pa.array(node[a:b][same]), sketch, pa.array(kept, pa.binary())], ["node", "sketch", "shingles"])

    named = sets.join(wanted, "node", "left_semi").select("node", "first_id", "sketch").checkpoint()
    # A Bloom filter keeps the texts of all other documents out of the join's shuffle.
    key = F.xxhash64("first_id").alias("_key")
    listed = docs.select(F.col(id_col).alias("first_id"), text_col).select("*", key)
    listed = maybe_in(listed, "_key", build_filter(named.select(key), "_key"))
    texts = listed.join(named, "first_id").select("node", "sketch", text_col)
    return texts.mapInArrow(shingle, "node long, sketch binary, shingles binary").dropDuplicates(["node"])


def _confirmed(pairs: DataFrame, full: DataFrame, similarity: float) -> DataFrame:
    """Groups ``one, other`` of the pairs that are similar: first as their sketches suggest, then on full sets."""
    percent = round(100 * similarity)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            left, right = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, REGISTERS) for k in (2, 3))
            agree = ((left == right).mean(axis=1) - _CHANCE) / (1 - _CHANCE)
            close = np.zeros(len(batch), bool)
            for k, (one, other) in enumerate(zip(batch.column(4), batch.column(5))):
                a, b = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                small, large = sorted((len(a), len(b)))
                # Five standard errors below; short texts fill fewer registers of their own.
                error = np.sqrt(similarity * (1 - similarity) / min(small, REGISTERS))
                if 100 * small >= percent * large and agree[k] >= similarity - 5 * error:
                    both = np.concatenate([a, b])
                    both.sort(kind="stable")
                    common = int((both[1:] == both[:-1]).sum())
                    close[k] = 100 * common >= percent * (len(both) - common)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["one", "other"]).filter(pa.array(close))

    def side(name: str) -> DataFrame:
        return full.select(F.col("node").alias(name), F.col("sketch").alias(f"sketch_{name}"), F.col("shingles").alias(f"set_{name}"))

    # Many pairs of a large group have one end in common, its hub.
    both = join_spreading_hot_keys(pairs, side("b"), "b").join(side("a"), "a")
    return both.select("one", "other", "sketch_a", "sketch_b", "set_a", "set_b").mapInArrow(confirm, "one long, other long")


def _linked(docs: DataFrame, similarity: float, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """``id, text_hash, n, component_id`` per document row."""
    ensure_checkpoint_dir(docs.sparkSession)
    sketched = _sketched(docs, shingle_words, id_col, text_col).checkpoint()
    sets = (
        sketched.filter(F.col("node").isNotNull() & F.col("id").isNotNull())
        .groupBy("node")
        .agg(F.min("id").alias("first_id"), F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.first("parity").alias("parity"))
        .checkpoint()
    )
    shared = shared_buckets(_banded(sets)).checkpoint()
    full = _full_sets(sets, shared.select(F.col("item").alias("node")).distinct(), docs, shingle_words, id_col, text_col).checkpoint()
    traits = sets.select(F.col("node").alias("item"), F.col("parity").alias("bits"), _reach(F.col("n"), similarity).alias("reach"))
    groups = link_items(shared, star_pairs(shared), traits, lambda pairs: _confirmed(pairs, full, similarity)).withColumnRenamed("item", "node")

    firsts = sets.select("node", "first_id")
    least = groups.join(firsts, "node").groupBy("group").agg(F.min("first_id").alias("least"))
    grouped = join_spreading_hot_keys(groups, least, "group").select("node", "least")
    named = firsts.join(grouped, "node", "left").select("node", F.coalesce("least", "first_id").alias("least"))
    found = join_spreading_hot_keys(sketched.select("node", "id", "text_hash", "n"), named, "node", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("least", "id"))
    return found.select("id", "text_hash", "n", component.alias("component_id"))


def link_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document row: ``<id_col>, n_shingles, component_id, kept``.

    Words are separated by white space and A-Z count as a-z.  Documents are
    linked if their shingle sets have at least ``similarity`` (Jaccard).
    ``component_id`` is the least id that links reach, and ``kept`` marks that
    document.  A text without words is linked with nothing; so is a document
    without an id, which has no component and is kept.
    """
    return _linked(docs, similarity, shingle_words, id_col, text_col).select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        "component_id",
        F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with only the first document of each component of near-copies.

    Rows that are equal in id and text count as one document and stay together.
    """
    linked = _linked(docs, similarity, shingle_words, id_col, text_col)
    surplus = linked.filter(F.col("id") != F.col("component_id")).select(F.col("id").alias("_surplus"), F.col("text_hash").alias("_hash"))
    same = (F.col(id_col) == F.col("_surplus")) & (F.xxhash64(text_col) == F.col("_hash"))
    return docs.join(surplus.distinct(), same, "left_anti")
