"""Small helpers for building test tables and comparing results."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

import duckdb
from pyspark.sql import DataFrame, SparkSession

from crashlens.sources.tables import TABLE_NAMES

# Default rows: each test row replaces only the fields it names.  All values
# are made up for the tests.
PERSON_DEFAULT = {
    "CRASH_ID": 1,
    "UNIT_NBR": 1,
    "PRSN_NBR": 1,
    "PRSN_TYPE_ID": "DRIVER",
    "PRSN_GNDR_ID": "MALE",
    "PRSN_ETHNICITY_ID": "G1",
    "PRSN_INJRY_SEV_ID": "KILLED",
    "DEATH_CNT": 1,
    "PRSN_AIRBAG_ID": "NOT DEPLOYED",
    "PRSN_ALC_RSLT_ID": "Positive",
    "DRVR_LIC_TYPE_ID": "DRIVER LICENSE",
    "DRVR_LIC_CLS_ID": "CLASS C",
    "DRVR_LIC_STATE_ID": "S1",
    "DRVR_ZIP": "75001",
}
PERSON_SCHEMA = (
    "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, PRSN_TYPE_ID string, PRSN_GNDR_ID string, "
    "PRSN_ETHNICITY_ID string, PRSN_INJRY_SEV_ID string, DEATH_CNT int, PRSN_AIRBAG_ID string, "
    "PRSN_ALC_RSLT_ID string, DRVR_LIC_TYPE_ID string, DRVR_LIC_CLS_ID string, "
    "DRVR_LIC_STATE_ID string, DRVR_ZIP string"
)
UNITS_DEFAULT = {
    "CRASH_ID": 1,
    "UNIT_NBR": 1,
    "VEH_BODY_STYL_ID": "VAN",
    "VEH_MAKE_ID": "A",
    "VEH_COLOR_ID": "C1",
    "VEH_HNR_FL": "Y",
    "FIN_RESP_TYPE_ID": "LIABILITY INSURANCE",
    "VEH_DMAG_SCL_1_ID": "DAMAGED 5",
    "VEH_DMAG_SCL_2_ID": "NA",
    "EXTRA": "x",
}
UNITS_SCHEMA = (
    "CRASH_ID bigint, UNIT_NBR int, VEH_BODY_STYL_ID string, VEH_MAKE_ID string, VEH_COLOR_ID string, "
    "VEH_HNR_FL string, FIN_RESP_TYPE_ID string, VEH_DMAG_SCL_1_ID string, VEH_DMAG_SCL_2_ID string, "
    "EXTRA string"
)
CHARGES_DEFAULT = {"CRASH_ID": 1, "UNIT_NBR": 1, "PRSN_NBR": 1, "CHARGE": "SPEEDING"}
CHARGES_SCHEMA = "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, CHARGE string"
DAMAGES_DEFAULT = {"CRASH_ID": 1, "DAMAGED_PROPERTY": "FENCE"}
DAMAGES_SCHEMA = "CRASH_ID bigint, DAMAGED_PROPERTY string"

_DEFAULTS = {
    "person": (PERSON_DEFAULT, PERSON_SCHEMA),
    "units": (UNITS_DEFAULT, UNITS_SCHEMA),
    "charges": (CHARGES_DEFAULT, CHARGES_SCHEMA),
    "damages": (DAMAGES_DEFAULT, DAMAGES_SCHEMA),
}


def rows(spark: SparkSession, table: str, changes: Iterable[Mapping]) -> DataFrame:
    """A table of default rows, each with the given fields replaced."""
    default, schema = _DEFAULTS[table]
    names = [f.split()[0] for f in schema.split(", ")]
    data = []
    for change in changes:
        row = dict(default)
        row.update(change)
        data.append(tuple(row[n] for n in names))
    return spark.createDataFrame(data, schema)


def sorted_rows(df: DataFrame) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=_key)


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(v)) for v in row)


def duck(data_dir: str, names: Iterable[str] = TABLE_NAMES) -> duckdb.DuckDBPyConnection:
    """DuckDB with the extract's tables as views under their names."""
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(r) for r in rel.fetchall()), key=_key)


def normalise(values: list[tuple]) -> list[tuple]:
    """Compare timestamps and numbers by their text, sorted."""
    out = [tuple(None if v is None else str(v) for v in r) for r in values]
    return sorted(out, key=_key)
