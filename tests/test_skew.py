"""Answers stay right when one crash holds a third of every table.

The test moves about a third of the rows of each table into one pile-up
crash, writes the result as an extract and compares every analysis with its
SQL in DuckDB, which forms the pairs and triples the library only counts.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans.report import answer_rows
from crashlens.plans.summaries import answers_from_summaries, summarise, union_answers
from crashlens.sources.tables import TABLE_NAMES, load_crash_tables
from tests.helpers import duck, duck_rows, normalise, sorted_rows

PILE_UP = 7000001


@pytest.fixture(scope="module")
def skewed(spark, sf0001, scratch):
    folder = f"{scratch}/skewed_extract"
    for name in TABLE_NAMES:
        df = spark.read.parquet(f"{sf0001}/{name}.parquet")
        third = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(3)) == 0
        moved = df.withColumn("CRASH_ID", F.when(third, F.lit(PILE_UP).cast("bigint")).otherwise(F.col("CRASH_ID")))
        moved.write.parquet(f"{folder}/{name}.parquet")
    return folder


CASES = {
    "male_fatality_crash_count": (lambda t: A.male_fatality_crash_count(t.person), A.MALE_FATALITY_CRASH_COUNT_SQL),
    "two_wheeler_count": (lambda t: A.two_wheeler_count(t.units), A.TWO_WHEELER_COUNT_SQL),
    "top_makes_fatal_no_airbag": (
        lambda t: A.top_makes_fatal_no_airbag(t.person, t.units),
        A.TOP_MAKES_FATAL_NO_AIRBAG_SQL,
    ),
    "licensed_hit_and_run_count": (
        lambda t: A.licensed_hit_and_run_count(t.person, t.units),
        A.LICENSED_HIT_AND_RUN_COUNT_SQL,
    ),
    "top_state_non_female": (lambda t: A.top_state_non_female(t.person), A.TOP_STATE_NON_FEMALE_SQL),
    "injury_makes_rank_band": (lambda t: A.injury_makes_rank_band(t.person, t.units), A.INJURY_MAKES_RANK_BAND_SQL),
    "top_ethnicity_per_body_style": (
        lambda t: A.top_ethnicity_per_body_style(t.person, t.units),
        A.TOP_ETHNICITY_PER_BODY_STYLE_SQL,
    ),
    "top_zips_alcohol": (lambda t: A.top_zips_alcohol(t.person, t.units), A.TOP_ZIPS_ALCOHOL_SQL),
    "insured_severe_no_property_count": (
        lambda t: A.insured_severe_no_property_count(t.units, t.damages),
        A.INSURED_SEVERE_NO_PROPERTY_COUNT_SQL,
    ),
    "top_makes_speeding": (lambda t: A.top_makes_speeding(t.person, t.units, t.charges), A.TOP_MAKES_SPEEDING_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_analysis_with_a_pile_up_crash(spark, skewed, name):
    tables = load_crash_tables(spark, skewed)
    assert tables.units.filter(F.col("CRASH_ID") == PILE_UP).count() * 4 > tables.units.count()
    build, sql = CASES[name]
    cols, expected = duck_rows(duck(skewed), sql)
    df = build(tables)
    assert df.columns == cols
    assert normalise([tuple(r) for r in df.collect()]) == normalise(expected)


def test_summaries_with_a_pile_up_crash(spark, skewed):
    tables = load_crash_tables(spark, skewed)
    assert sorted_rows(union_answers(answers_from_summaries(summarise(tables)))) == sorted_rows(answer_rows(tables))
