"""The stored report, its resume after stops and its answer rows."""

from __future__ import annotations

from dataclasses import replace
from functools import partialmethod

import pytest
from pyspark.sql import DataFrameWriter

from crashlens.plans.report import ANSWER_NAMES, answer_path, answer_rows, resume_report, run_report
from crashlens.sources.csv import read_answer_table, read_answer_value
from crashlens.sources.tables import load_crash_tables
from tests.helpers import sorted_rows


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return load_crash_tables(spark, sf0001)


@pytest.fixture(scope="module")
def clean(spark, tables, scratch):
    out = f"{scratch}/report_clean"
    return out, sorted_rows(run_report(tables, out))


def test_report_rows_equal_the_analyses(clean, tables):
    _, stored = clean
    assert stored == sorted_rows(answer_rows(tables))
    assert {r[0] for r in stored} == set(ANSWER_NAMES)


def test_stored_forms(spark, clean):
    out, stored = clean
    by_name = {}
    for row in stored:
        by_name.setdefault(row[0], []).append(row)
    for name in ("Analysis1", "Analysis2", "Analysis4", "Analysis9"):
        value = [r["value"] for r in read_answer_value(spark, answer_path(spark, out, name)).collect()]
        assert value == [str(by_name[name][0][4])]
    ranked = read_answer_table(spark, answer_path(spark, out, "Analysis3"))
    assert ranked.columns == ["VEH_MAKE_ID"]
    in_place_order = [r[2] for r in sorted(by_name["Analysis3"], key=lambda r: r[1])]
    assert [r["VEH_MAKE_ID"] for r in ranked.collect()] == in_place_order
    styles = read_answer_table(spark, answer_path(spark, out, "Analysis7"))
    assert styles.columns == ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"]
    assert styles.count() == len(by_name["Analysis7"])


class _Stop(Exception):
    pass


def test_resume_after_stops_and_older_inputs_equals_clean_run(spark, tables, clean, scratch):
    out = f"{scratch}/report_resumed"
    older = replace(tables, units=tables.units.unionByName(tables.units))
    run_report(older, out, names=ANSWER_NAMES[:5])

    def stop_after(name):
        if name == "Analysis4":
            raise _Stop

    with pytest.raises(_Stop):
        run_report(tables, out, after_store=stop_after, parallel=1)
    computed = []
    rows = resume_report(tables, out, after_store=computed.append, parallel=1)
    assert sorted_rows(rows) == clean[1]
    # Analysis5 reads only person, which the older run did not change, so its
    # stored answer is still current; the rest after the stop are recomputed.
    assert computed == [name for name in ANSWER_NAMES[4:] if name != "Analysis5"]
    again = []
    assert sorted_rows(resume_report(tables, out, after_store=again.append)) == clean[1]
    assert again == []


def test_resume_recomputes_only_answers_whose_tables_changed(spark, tables, scratch):
    out = f"{scratch}/report_changed"
    run_report(tables, out)
    changed = replace(tables, damages=tables.damages.unionByName(tables.damages.limit(1)))
    computed = []
    resume_report(changed, out, after_store=computed.append)
    assert computed == ["Analysis9"]


def test_parallel_and_sequential_runs_store_the_same_answers(spark, tables, clean, scratch):
    rows = run_report(tables, f"{scratch}/report_sequential", parallel=1)
    assert sorted_rows(rows) == clean[1]


def test_command_line_stores_the_report(spark, sf0001, fresh, capsys):
    from crashlens.cli import main

    out = fresh("cli_report")
    assert main(["--input", sf0001, "--output", out, "--parallel", "2"]) == 0
    printed = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    assert {line[0] for line in printed} == set(ANSWER_NAMES)
    assert read_answer_value(spark, answer_path(spark, out, "Analysis2")).count() == 1


def test_answers_do_not_depend_on_partitioning_or_row_order(spark, tables):
    from pyspark.sql import functions as F

    from crashlens.sources.tables import CrashTables

    shuffled = CrashTables(
        **{
            name: tables.get(name).repartition(7).orderBy(F.xxhash64(*tables.get(name).columns))
            for name in tables.__dataclass_fields__
        }
    )
    assert sorted_rows(answer_rows(shuffled)) == sorted_rows(answer_rows(tables))


def test_csv_extract_gives_the_same_report(spark, tables, fresh):
    folder = fresh("csv_extract")
    exact = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    for name in tables.__dataclass_fields__:
        tables.get(name).write.options(**exact).csv(f"{folder}/{name}.csv")
    from_csv = load_crash_tables(spark, folder, fmt="csv")
    assert from_csv.units.columns == tables.units.columns
    assert dict(from_csv.person.dtypes)["CRASH_ID"] == "bigint"
    assert sorted_rows(answer_rows(from_csv)) == sorted_rows(answer_rows(tables))


def test_changes_outside_the_answers_columns_keep_stored_answers(spark, tables, scratch):
    from pyspark.sql import functions as F

    out = f"{scratch}/report_unrelated_change"
    run_report(tables, out)
    # A made-up citation number on every charge: no answer reads it.
    changed = replace(tables, charges=tables.charges.withColumn("CITATION_NBR", F.lit("C0000000000")))
    computed = []
    resume_report(changed, out, after_store=computed.append)
    assert computed == []


def only_women(tables):
    """Other inputs, which change the answers' signatures."""
    return replace(tables, person=tables.person.filter("PRSN_GNDR_ID = 'FEMALE'"))


@pytest.mark.parametrize("name", ["Analysis3", "Analysis5"])
def test_a_stop_at_any_write_keeps_the_old_answer(spark, tables, scratch, monkeypatch, name):
    out = f"{scratch}/stopped_{name}"
    run_report(tables, out, names=[name])

    def stored():
        return [tuple(r) for r in spark.read.text(answer_path(spark, out, name)).collect()]

    old = stored()
    assert old
    for step in ("/_answers/", f"/{name}/", "/_current/"):

        def stop_at(writer, path, *args, _write=None, **kwargs):
            if step in path:
                raise _Stop(path)
            return _write(writer, path, *args, **kwargs)

        with monkeypatch.context() as patched:
            for kind in ("parquet", "csv"):
                if (kind == "csv") == (step == f"/{name}/"):
                    patched.setattr(DataFrameWriter, kind, partialmethod(stop_at, _write=getattr(DataFrameWriter, kind)))
            with pytest.raises(_Stop):
                run_report(only_women(tables), out, names=[name], parallel=1)
        assert stored() == old
    computed = []
    resume_report(tables, out, names=[name], after_store=computed.append)
    assert computed == []  # the old answer is still that of the old inputs
    rows = resume_report(only_women(tables), out, names=[name], after_store=computed.append)
    assert computed == [name]
    assert sorted_rows(rows) == sorted_rows(answer_rows(only_women(tables), [name]))
