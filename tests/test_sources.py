"""Loading, CSV scans and the answer sinks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crashlens.sources.csv import (
    read_answer_table,
    read_answer_value,
    scan_csv,
    write_answer_table,
    write_answer_value,
)
from crashlens.sources.tables import (
    TABLE_NAMES,
    MissingColumnError,
    check_columns,
    load_crash_tables,
    read_table,
    table_summary,
)
from tests.helpers import sorted_rows


def test_load_keeps_every_column_and_counts_every_row(spark, sf001):
    tables = load_crash_tables(spark, sf001)
    summary = {r["table_name"]: (r["row_count"], r["column_count"]) for r in table_summary(tables).collect()}
    assert set(summary) == set(TABLE_NAMES)
    for name in TABLE_NAMES:
        raw = spark.read.parquet(f"{sf001}/{name}.parquet")
        assert summary[name] == (raw.count(), len(raw.columns))


def test_missing_needed_column_names_table_and_column(spark):
    df = spark.createDataFrame([(1, "x")], "CRASH_ID bigint, VEH_MAKE_ID string")
    with pytest.raises(MissingColumnError, match="units.*VEH_BODY_STYL_ID"):
        check_columns("units", df)


def test_csv_extract_is_typed_and_keeps_zip_zeros(spark, fresh):
    folder = fresh("csv_extract")
    # Made-up person rows with a ZIP that starts with zero.
    person = spark.createDataFrame(
        [("7", "1", "1", "DRIVER", "MALE", "E1", "KILLED", "2", "NOT DEPLOYED", "NA", "ID CARD", "NA", "S1", "01234")],
        "CRASH_ID string, UNIT_NBR string, PRSN_NBR string, PRSN_TYPE_ID string, PRSN_GNDR_ID string, "
        "PRSN_ETHNICITY_ID string, PRSN_INJRY_SEV_ID string, DEATH_CNT string, PRSN_AIRBAG_ID string, "
        "PRSN_ALC_RSLT_ID string, DRVR_LIC_TYPE_ID string, DRVR_LIC_CLS_ID string, DRVR_LIC_STATE_ID string, "
        "DRVR_ZIP string",
    )
    person.write.option("header", True).csv(f"{folder}/person.csv")
    df = read_table(spark, folder, "person", fmt="csv")
    types = dict(df.dtypes)
    assert types["CRASH_ID"] == "bigint" and types["DEATH_CNT"] == "int" and types["DRVR_ZIP"] == "string"
    assert df.first()["DRVR_ZIP"] == "01234"


def test_scan_csv_infers_types_and_keeps_text_as_written(spark, fresh):
    folder = fresh("scan")
    lines = [
        "CRASH_ID,UNIT_NBR,VEH_MOD_YEAR,VEH_MAKE_ID,OWNR_ZIP,NOTE",
        '10000001,1,2015,FORD,01234,"PASSENGER CAR, 4-DOOR"',
        "10000002,2,,NA,99999,  padded  ",
        "10000002,2,,NA,99999,  padded  ",
        "10000003,1,9999,,ABCDE,UNKNOWN",
    ]
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    df = scan_csv(spark, folder)
    assert df.columns == ["CRASH_ID", "UNIT_NBR", "VEH_MOD_YEAR", "VEH_MAKE_ID", "OWNR_ZIP", "NOTE"]
    assert dict(df.dtypes) == {
        "CRASH_ID": "bigint",
        "UNIT_NBR": "int",
        "VEH_MOD_YEAR": "int",
        "VEH_MAKE_ID": "string",
        "OWNR_ZIP": "string",
        "NOTE": "string",
    }
    assert sorted_rows(df) == [
        (10000001, 1, 2015, "FORD", "01234", "PASSENGER CAR, 4-DOOR"),
        (10000002, 2, None, "NA", "99999", "  padded  "),
        (10000002, 2, None, "NA", "99999", "  padded  "),
        (10000003, 1, 9999, None, "ABCDE", "UNKNOWN"),
    ]


def test_csv_scan_keeps_other_values_as_text(spark, fresh):
    folder = fresh("scan_text")
    lines = ["CRASH_ID,SHARE,DAY,FLAG", "1,0.50,2021-01-02,true", "2,1.0,2021-01-03,false"]  # made-up rows
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(folder)
    assert sorted_rows(scan_csv(spark, folder)) == [(1, "0.50", "2021-01-02", "true"), (2, "1.0", "2021-01-03", "false")]


def test_answer_table_round_trip_replaces_older_output(spark, fresh):
    out = fresh("answer_table")
    # Made-up labels with a comma, inner double spaces, outer spaces and a null.
    answer = spark.createDataFrame(
        [("PASSENGER CAR, 4-DOOR", "E1"), ("OTHER  (EXPLAIN)", None), ("  PADDED ", "E2")],
        "VEH_BODY_STYL_ID string, PRSN_ETHNICITY_ID string",
    )
    write_answer_table(answer.limit(1), out)
    write_answer_table(answer, out)
    back = read_answer_table(spark, out)
    assert back.columns == ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"]
    assert sorted_rows(back) == sorted_rows(answer)


def test_answer_value_is_one_bare_line(spark, fresh):
    out = fresh("answer_value")
    write_answer_value(spark.createDataFrame([(7,)], "n bigint"), out)
    write_answer_value(spark.createDataFrame([(784,)], "n bigint"), out)
    assert [r["value"] for r in read_answer_value(spark, out).collect()] == ["784"]
    text = spark.read.text(out).collect()
    assert [r["value"] for r in text] == ["784"]


def test_answer_value_needs_one_column(spark, fresh):
    with pytest.raises(ValueError):
        write_answer_value(spark.range(1).withColumn("x", F.lit(1)), fresh("bad_value"))


def test_one_column_answer_keeps_a_null_label(spark, fresh):
    out = fresh("null_label")
    answer = spark.createDataFrame([("A",), (None,), ("B, C",)], "VEH_MAKE_ID string")
    write_answer_table(answer, out)
    assert [r["VEH_MAKE_ID"] for r in read_answer_table(spark, out).collect()] == ["A", None, "B, C"]
