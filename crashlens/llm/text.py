"""Vectorised words and hashes over Arrow text columns, shared by the Python-side operators.

A text column arrives as one UTF-8 buffer with row offsets.  Words are found
with byte tables, which is exact because every byte of a non-ASCII character
is 0x80 or more.  A word's hash is a polynomial over its bytes, read off a
running sum, so the cost does not depend on the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

#: Bytes of text handled at once; a longer row is handled alone.
BLOCK_BYTES = 1 << 18
BLOCK_ROWS = (1 << 16) - 1
#: Spark's limit for the rows it hands to Python at once, and the one set for long texts.
BATCH_LIMIT, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(MULTIPLIER, -1, 1 << 64)
#: A random odd number for each byte, the letters of hashed text.
CASED_BYTES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {MULTIPLIER: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def use_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python a few megabytes at a time, unless the session sets its own limit.

    Spark and Python each hold whole batches, which at Spark's default of 64 MB
    adds up to much of a small executor.
    """
    if spark.conf.get(BATCH_LIMIT, None) is None:
        spark.conf.set(BATCH_LIMIT, BATCH_BYTES)


class Words(NamedTuple):
    """Words of some rows: byte range in the buffer, row number and 64-bit hash, in text order."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


class ByteTable(NamedTuple):
    """Which bytes belong to words, and the hash value of each byte."""

    inside: np.ndarray
    value: np.ndarray


def byte_table(separators: bytes) -> ByteTable:
    """Words are runs of bytes outside ``separators``; A-Z count as a-z."""
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    folded = np.arange(256)
    folded[65:91] += 32
    return ByteTable(inside, CASED_BYTES[folded])


#: Words between white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACED_WORDS = byte_table(b" \t\n\x0b\x0c\r")
#: Runs of letters and digits; every non-ASCII character counts as a letter.
PLAIN_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its row offsets (one more than rows); null counts as empty text."""
    column = pc.fill_null(column, "")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about ``limit`` bytes, at most ``BLOCK_ROWS`` rows, that together cover all rows."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, rows, first + BLOCK_ROWS)
        yield first, last
        first = last


def _power(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        grown = np.full(max(n, 2 * len(_powers[base])), base, np.uint64)
        grown[0] = 1
        _powers[base] = np.multiply.accumulate(grown)
    return _powers[base][:n]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Hash of each byte range of ``data``; equal ranges have equal hashes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(value[data] * _power(MULTIPLIER, len(data)), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power(_INVERSE, len(data) + 1)[start])


def find_words(data: np.ndarray, offsets: np.ndarray, table: ByteTable) -> Words:
    """Every word of the rows that ``offsets`` cuts from ``data``."""
    inside = table.inside[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Words(start, end, row, range_hashes(data, start, end, table.value))


def ngrams(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a row, and the index of each run's first word."""
    count = len(words.hash) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = words.hash[:count].copy()
    for k in range(1, size):
        total *= np.uint64(MULTIPLIER)
        total += words.hash[k : k + count]
    whole = np.flatnonzero(words.row[:count] == words.row[size - 1 :])
    return mix(total[whole]), whole


def run_hashes(hashes: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One hash for all ``hashes`` from ``first`` up to before ``end``, for runs of any length; equal runs have equal hashes."""
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes) * _power(MULTIPLIER, len(hashes)), out=sums[1:])
    return mix((sums[end] - sums[first]) * _power(_INVERSE, len(hashes) + 1)[first])


def word_counts(words: Words, rows: int) -> np.ndarray:
    """Number of words of each row."""
    return np.bincount(words.row, minlength=rows).astype(np.int64)


def count_bytes(data: np.ndarray, offsets: np.ndarray, wanted: bytes) -> np.ndarray:
    """How many bytes of each row are among ``wanted``."""
    chosen = np.zeros(256, np.int64)
    chosen[list(wanted)] = 1
    sums = np.concatenate([[0], np.cumsum(chosen[data])])
    return sums[offsets[1:]] - sums[offsets[:-1]]
