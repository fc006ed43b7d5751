"""Everyday views of the extract: row sets, counts and rankings a team looks at.

Each view is one building block of the analyses applied to the whole tables:
a projection, a filter, a key-set join, a grouping, a ranking.  They are
useful on their own when exploring an extract, and each has reference SQL
(DuckDB dialect) that states what it returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.functions.labels import VALID_LICENCE_TYPES
from crashlens.functions.levels import first_integer
from crashlens.operators import count_rows, frequency, keep_matching, key_set, top_k, top_per_group
from crashlens.plans import relations as R

# ---------------------------------------------------------------- row sets


def unit_makes(units: DataFrame) -> DataFrame:
    """Crash and make of every units row."""
    return units.select("CRASH_ID", "VEH_MAKE_ID")


UNIT_MAKES_SQL = "SELECT CRASH_ID, VEH_MAKE_ID FROM units"

# Free-text towing columns, left out of the structured view of units.
TOWING_TEXT_COLUMNS = ("VEH_TRANSP_NAME", "VEH_TRANSP_DEST")


def units_without_towing_text(units: DataFrame) -> DataFrame:
    """Units with the free-text towing columns dropped; a column already absent is ignored."""
    return units.drop(*TOWING_TEXT_COLUMNS)


UNITS_WITHOUT_TOWING_TEXT_SQL = "SELECT * EXCLUDE (VEH_TRANSP_NAME, VEH_TRANSP_DEST) FROM units"


def killed_persons(person: DataFrame) -> DataFrame:
    """Person rows whose severity is exactly 'KILLED'."""
    return person.filter(F.col("PRSN_INJRY_SEV_ID") == "KILLED").select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_GNDR_ID", "DEATH_CNT"
    )


KILLED_PERSONS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_GNDR_ID, DEATH_CNT FROM person WHERE PRSN_INJRY_SEV_ID = 'KILLED'
"""


def non_female_persons(person: DataFrame) -> DataFrame:
    """Person rows with a recorded gender other than 'FEMALE' (null gender left out)."""
    return person.filter(P.is_not_female()).select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_GNDR_ID")


NON_FEMALE_PERSONS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_GNDR_ID FROM person WHERE PRSN_GNDR_ID <> 'FEMALE'
"""


def ordinary_or_commercial_licence_persons(person: DataFrame) -> DataFrame:
    """Person rows whose licence type is ordinary or commercial, whatever the class."""
    return person.filter(F.col("DRVR_LIC_TYPE_ID").isin(*VALID_LICENCE_TYPES)).select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "DRVR_LIC_TYPE_ID"
    )


ORDINARY_OR_COMMERCIAL_LICENCE_PERSONS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_TYPE_ID FROM person
WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
"""


def injured_persons(person: DataFrame) -> DataFrame:
    """Person rows injured or killed: any severity but 'NOT INJURED' and 'UNKNOWN'."""
    return person.filter(P.is_injury()).select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_INJRY_SEV_ID")


INJURED_PERSONS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_INJRY_SEV_ID FROM person
WHERE PRSN_INJRY_SEV_ID NOT IN ('NOT INJURED', 'UNKNOWN')
"""


def recorded_property_damages(damages: DataFrame) -> DataFrame:
    """Damages rows with any property text."""
    return damages.filter(P.has_property_recorded())


RECORDED_PROPERTY_DAMAGES_SQL = "SELECT * FROM damages WHERE DAMAGED_PROPERTY IS NOT NULL"


def multiple_death_persons(person: DataFrame, more_than: int = 1) -> DataFrame:
    """Person rows recording more than ``more_than`` deaths."""
    return person.filter(F.col("DEATH_CNT") > more_than).select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "DEATH_CNT")


MULTIPLE_DEATH_PERSONS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DEATH_CNT FROM person WHERE DEATH_CNT > 1
"""


def units_with_damage_level(units: DataFrame, lo: int = 3, hi: int = 5) -> DataFrame:
    """Units rows whose first damage level lies from ``lo`` to ``hi``, both included."""
    level = first_integer(F.col("VEH_DMAG_SCL_1_ID"))
    return units.filter(level.between(lo, hi)).select(
        "CRASH_ID", "UNIT_NBR", "VEH_DMAG_SCL_1_ID", level.alias("level_1")
    )


UNITS_WITH_DAMAGE_LEVEL_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID, level_1 FROM (
  SELECT *, TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS INTEGER) AS level_1 FROM units)
WHERE level_1 BETWEEN 3 AND 5
"""


def insured_severe_units(units: DataFrame, level_above: int = 4) -> DataFrame:
    """Insured units rows damaged above ``level_above`` on either scale."""
    return units.filter(P.is_insured_and_severe(level_above)).select(
        "CRASH_ID", "UNIT_NBR", "FIN_RESP_TYPE_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"
    )


INSURED_SEVERE_UNITS_SQL = """
SELECT CRASH_ID, UNIT_NBR, FIN_RESP_TYPE_ID, VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID FROM units
WHERE FIN_RESP_TYPE_ID LIKE '%INSURANCE%'
  AND (TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS INTEGER) > 4
    OR TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0) AS INTEGER) > 4)
"""


def units_in_fatal_crashes(person: DataFrame, units: DataFrame) -> DataFrame:
    """Units rows of crashes where a driver died with the airbag not deployed."""
    return keep_matching(units, R.fatal_no_airbag_crashes(person), "CRASH_ID").select(
        "CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", "VEH_MAKE_ID"
    )


UNITS_IN_FATAL_CRASHES_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID, VEH_MAKE_ID FROM units
WHERE CRASH_ID IN ({R.FATAL_NO_AIRBAG_CRASHES_SQL})
"""


def damage_crashes(damages: DataFrame) -> DataFrame:
    """Distinct crashes with any damages row."""
    return key_set(damages, "CRASH_ID")


DAMAGE_CRASHES_SQL = "SELECT DISTINCT CRASH_ID FROM damages"

# ------------------------------------------------------------------ counts


def unit_row_count(units: DataFrame) -> DataFrame:
    return count_rows(units)


UNIT_ROW_COUNT_SQL = "SELECT count(*) AS n FROM units"


def make_frequency(units: DataFrame) -> DataFrame:
    """Units rows per make, null a group, as ``n``."""
    return frequency(units, "VEH_MAKE_ID")


MAKE_FREQUENCY_SQL = "SELECT VEH_MAKE_ID, count(*) AS n FROM units GROUP BY VEH_MAKE_ID"


def colour_frequency(units: DataFrame) -> DataFrame:
    """Units rows per colour, null a group."""
    return frequency(units, "VEH_COLOR_ID")


COLOUR_FREQUENCY_SQL = "SELECT VEH_COLOR_ID, count(*) AS n FROM units GROUP BY VEH_COLOR_ID"


def deaths_per_crash(person: DataFrame) -> DataFrame:
    """Recorded deaths summed per crash over all persons (null when all are null)."""
    return person.groupBy("CRASH_ID").agg(F.sum(F.col("DEATH_CNT").cast("bigint")).alias("deaths"))


DEATHS_PER_CRASH_SQL = """
SELECT CRASH_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS deaths FROM person GROUP BY CRASH_ID
"""


def crashes_over_deaths(person: DataFrame, threshold: int = 2) -> DataFrame:
    """Crashes whose recorded deaths, over all persons, exceed ``threshold``."""
    return deaths_per_crash(person).filter(F.col("deaths") > threshold)


CRASHES_OVER_DEATHS_SQL = f"SELECT * FROM ({DEATHS_PER_CRASH_SQL}) WHERE deaths > 2"


def driver_zips_per_state(person: DataFrame) -> DataFrame:
    """Person rows with a driver ZIP (non-null) per licence state."""
    return person.groupBy("DRVR_LIC_STATE_ID").agg(F.count("DRVR_ZIP").alias("n"))


DRIVER_ZIPS_PER_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(DRVR_ZIP) AS n FROM person GROUP BY DRVR_LIC_STATE_ID
"""

# ---------------------------------------------------------------- rankings


def top_makes(units: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` makes with most units rows."""
    return top_k(make_frequency(units), k, "n", "VEH_MAKE_ID")


TOP_MAKES_SQL = f"""
SELECT * FROM ({MAKE_FREQUENCY_SQL}) ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""


def commonest_make_per_crash(units: DataFrame) -> DataFrame:
    """Per crash, the makes with most units rows, all ties kept."""
    counts = units.groupBy("CRASH_ID", "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n"))
    return top_per_group(counts, "CRASH_ID", "n")


COMMONEST_MAKE_PER_CRASH_SQL = """
SELECT CRASH_ID, VEH_MAKE_ID, n FROM (
  SELECT *, rank() OVER (PARTITION BY CRASH_ID ORDER BY n DESC) AS place FROM (
    SELECT CRASH_ID, VEH_MAKE_ID, count(*) AS n FROM units GROUP BY CRASH_ID, VEH_MAKE_ID))
WHERE place = 1
"""
