"""Answers from additive summaries equal the report over whole tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from crashlens.plans.report import answer_rows
from crashlens.plans.summaries import SUMMARIES, answers_from_summaries, summarise, union_answers
from crashlens.sources.tables import CrashTables, load_crash_tables
from tests.helpers import sorted_rows


@pytest.mark.parametrize("extract", ["sf0.001", "odd"])
def test_summaries_give_the_report(spark, data_root: Path, extract):
    folder = data_root / extract
    if not folder.exists():
        pytest.skip(f"no {extract} extract")
    tables = load_crash_tables(spark, str(folder))
    assert sorted_rows(union_answers(answers_from_summaries(summarise(tables)))) == sorted_rows(answer_rows(tables))


def test_summaries_of_slices_add_up(spark, sf0001):
    tables = load_crash_tables(spark, sf0001)

    def part(df, i):
        return df.filter(F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(2)) == i)

    halves = [
        summarise(CrashTables(**{n: part(tables.get(n), i) for n in tables.__dataclass_fields__})) for i in (0, 1)
    ]
    stacked = {s.name: halves[0][s.name].unionByName(halves[1][s.name]) for s in SUMMARIES}
    assert sorted_rows(union_answers(answers_from_summaries(stacked))) == sorted_rows(answer_rows(tables))


def test_counts_that_are_summed_already_are_not_shuffled_again(spark, sf0001):
    tables = load_crash_tables(spark, sf0001)
    summaries = {name: df.localCheckpoint() for name, df in summarise(tables).items()}
    answers = answers_from_summaries(summaries, summed=True)
    assert sorted_rows(union_answers(answers)) == sorted_rows(answer_rows(tables))
