"""Blocked Bloom filter as a small Spark table, for sifting large tables before an exact join.

A key's hash picks one block of 512 bits and one bit in each of the block's
eight words.  The filter is a table with a row per block, at most ``max_blocks``
rows whatever the number of keys, so broadcasting it is safe.  It never loses a
key; an overfull filter only lets more strangers through.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 8
KEYS_PER_BLOCK = 32
#: Blocks of the largest filter; 64 bytes each, 8 MB in all.
MAX_BLOCKS = 1 << 17


class BloomFilter(NamedTuple):
    """Rows of the filter that hold any key, and the number of blocks that keys are dealt over."""

    rows: DataFrame
    blocks: int


def _word_bits(key_hash: str) -> list[Column]:
    """The key's bit in each word of its block, six bits of a second hash for each."""
    return [F.expr(f"shiftleft(1L, cast(shiftright(xxhash64(`{key_hash}`), {6 * k}) & 63 as int))") for k in range(WORDS)]


def build_filter(keys: DataFrame, hash_col: str, max_blocks: int = MAX_BLOCKS) -> BloomFilter:
    """Filter over the 64-bit hashes in ``hash_col``, sized by their number up to ``max_blocks``."""
    blocks = min(max_blocks, keys.count() // KEYS_PER_BLOCK + 1)
    rows = keys.select(F.pmod(hash_col, F.lit(blocks)).alias("_block"), *[b.alias(f"_word{k}") for k, b in enumerate(_word_bits(hash_col))])
    return BloomFilter(rows.groupBy("_block").agg(*[F.bit_or(f"_word{k}").alias(f"_word{k}") for k in range(WORDS)]), blocks)


def _held(hash_col: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"_word{k}").bitwiseAND(bit) != 0 for k, bit in enumerate(_word_bits(hash_col))])


def maybe_in(rows: DataFrame, hash_col: str, bloom: BloomFilter) -> DataFrame:
    """Rows whose ``hash_col`` may be a key of the filter; rows of other keys pass rarely."""
    joined = rows.withColumn("_block", F.pmod(hash_col, F.lit(bloom.blocks))).join(F.broadcast(bloom.rows), "_block")
    return joined.filter(_held(hash_col)).select(*rows.columns)


def surely_not_in(rows: DataFrame, hash_col: str, bloom: BloomFilter) -> DataFrame:
    """All rows that ``maybe_in`` leaves out."""
    joined = rows.withColumn("_block", F.pmod(hash_col, F.lit(bloom.blocks))).join(F.broadcast(bloom.rows), "_block", "left")
    return joined.filter(~F.coalesce(_held(hash_col), F.lit(False))).select(*rows.columns)
