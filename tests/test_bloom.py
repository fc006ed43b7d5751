"""Bloom filters divide a table without losing a row."""

from __future__ import annotations

from pyspark.sql import functions as F

from crashlens.operators.bloom import build_filter, maybe_in, surely_not_in


def test_a_filter_divides_all_rows_and_keeps_its_keys(spark):
    hashed = spark.range(2000).select("id", F.xxhash64("id").alias("hash"))
    bloom = build_filter(hashed.filter("id < 300"), "hash")
    maybe, other = ({r.id for r in found.collect()} for found in (part(hashed, "hash", bloom) for part in (maybe_in, surely_not_in)))
    assert maybe | other == set(range(2000)) and not maybe & other
    assert set(range(300)) <= maybe and len(maybe) < 500
