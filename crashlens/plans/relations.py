"""Named relations shared by several analyses.

Each function is a lazy DataFrame over the raw tables.  Crash key sets are
distinct ``CRASH_ID`` relations meant as the right side of a key-set filter.
Each relation has reference SQL (DuckDB dialect, tables as views under their
names) that states what it returns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.functions.levels import first_integer
from crashlens.operators import drop_matching, frequency, keep_matching, key_set, top_k

# ---------------------------------------------------------------- units sets


def car_units(units: DataFrame) -> DataFrame:
    """Units rows that are cars by body style, repeated rows kept."""
    return units.filter(P.is_car()).select("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID", "VEH_MAKE_ID")


CAR_UNITS_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID, VEH_MAKE_ID FROM units
WHERE VEH_BODY_STYL_ID IN ('PASSENGER CAR, 4-DOOR', 'PASSENGER CAR, 2-DOOR', 'SPORT UTILITY VEHICLE',
                           'VAN', 'POLICE CAR/TRUCK', 'NEV-NEIGHBORHOOD ELECTRIC VEHICLE')
"""


def has_no_nulls(df: DataFrame) -> Column:
    """True for rows with a value in every column (NaN counts as missing, as in ``dropna``)."""
    checks = []
    for field in df.schema.fields:
        value = F.col(f"`{field.name}`")
        check = value.isNotNull()
        if field.dataType.simpleString() in ("float", "double"):
            check = check & ~F.isnan(value)
        checks.append(check)
    return reduce(lambda a, b: a & b, checks, F.lit(True))


def complete_rows(units: DataFrame) -> DataFrame:
    """Units rows with a value in every column of the table (all columns read)."""
    return units.dropna(how="any")


def complete_units(units: DataFrame) -> DataFrame:
    return complete_rows(units).select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_BODY_STYL_ID")


COMPLETE_UNITS_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID, VEH_BODY_STYL_ID FROM units WHERE COLUMNS(*) IS NOT NULL
"""


def unit_damage_levels(units: DataFrame) -> DataFrame:
    """Both damage-scale texts with the first number each holds (null if none)."""
    return units.select(
        "CRASH_ID",
        "UNIT_NBR",
        "VEH_DMAG_SCL_1_ID",
        "VEH_DMAG_SCL_2_ID",
        first_integer(F.col("VEH_DMAG_SCL_1_ID")).alias("level_1"),
        first_integer(F.col("VEH_DMAG_SCL_2_ID")).alias("level_2"),
    )


UNIT_DAMAGE_LEVELS_SQL = """
SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID,
       TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS INTEGER) AS level_1,
       TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0) AS INTEGER) AS level_2
FROM units
"""

# --------------------------------------------------------------- person sets


def licensed_persons(person: DataFrame) -> DataFrame:
    """Person rows with a valid ordinary or commercial licence, repeated rows kept."""
    return person.filter(P.holds_valid_licence()).select(
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "DRVR_LIC_TYPE_ID", "DRVR_LIC_CLS_ID", "DRVR_LIC_STATE_ID"
    )


LICENSED_PERSONS_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_TYPE_ID, DRVR_LIC_CLS_ID, DRVR_LIC_STATE_ID FROM person
WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.')
  AND DRVR_LIC_CLS_ID NOT IN ('UNKNOWN', 'UNLICENSED')
"""


def speeding_charges(charges: DataFrame) -> DataFrame:
    """Charges whose text contains 'SPEED' (case-sensitive), repeated rows kept."""
    return charges.filter(P.is_speeding_charge()).select("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE")


SPEEDING_CHARGES_SQL = """
SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE FROM charges WHERE CHARGE LIKE '%SPEED%'
"""

# ------------------------------------------------------------ crash key sets


def fatal_no_airbag_crashes(person: DataFrame) -> DataFrame:
    """Crashes where a driver was killed and that driver's airbag did not deploy."""
    return key_set(person.filter(P.is_killed_driver_without_airbag()), "CRASH_ID")


FATAL_NO_AIRBAG_CRASHES_SQL = """
SELECT DISTINCT CRASH_ID FROM person
WHERE PRSN_TYPE_ID = 'DRIVER' AND PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_AIRBAG_ID = 'NOT DEPLOYED'
"""


def injury_crashes(person: DataFrame) -> DataFrame:
    """Crashes with a person injured or killed (any severity but the two non-injuries)."""
    return key_set(person.filter(P.is_injury()), "CRASH_ID")


INJURY_CRASHES_SQL = """
SELECT DISTINCT CRASH_ID FROM person WHERE PRSN_INJRY_SEV_ID NOT IN ('NOT INJURED', 'UNKNOWN')
"""


def property_damage_crashes(damages: DataFrame) -> DataFrame:
    """Crashes with any damaged property text recorded, 'NONE' included."""
    return key_set(damages.filter(P.has_property_recorded()), "CRASH_ID")


PROPERTY_DAMAGE_CRASHES_SQL = """
SELECT DISTINCT CRASH_ID FROM damages WHERE DAMAGED_PROPERTY IS NOT NULL
"""


def licensed_crashes(person: DataFrame) -> DataFrame:
    return key_set(person.filter(P.holds_valid_licence()), "CRASH_ID")


# ------------------------------------------------------- filtered unit sets


def units_in_injury_crashes(person: DataFrame, units: DataFrame) -> DataFrame:
    """Units rows of injury crashes, each kept as often as it occurs in units."""
    return keep_matching(units, injury_crashes(person), "CRASH_ID").select(
        "CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID"
    )


UNITS_IN_INJURY_CRASHES_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM units WHERE CRASH_ID IN ({INJURY_CRASHES_SQL})
"""


def units_without_property_damage(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Units rows of crashes with no damaged property recorded."""
    return drop_matching(units, property_damage_crashes(damages), "CRASH_ID").select(
        "CRASH_ID", "UNIT_NBR"
    )


UNITS_WITHOUT_PROPERTY_DAMAGE_SQL = """
SELECT CRASH_ID, UNIT_NBR FROM units u
WHERE NOT EXISTS (SELECT 1 FROM damages d
                  WHERE d.CRASH_ID = u.CRASH_ID AND d.DAMAGED_PROPERTY IS NOT NULL)
"""

# ---------------------------------------------------- top colours and states


def top_vehicle_colours(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest colours over all units rows; null competes for a place."""
    return top_k(frequency(units, "VEH_COLOR_ID"), k, "n", "VEH_COLOR_ID")


TOP_VEHICLE_COLOURS_SQL = """
SELECT VEH_COLOR_ID, count(*) AS n FROM units GROUP BY VEH_COLOR_ID
ORDER BY n DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10
"""


def top_licence_states(person: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` licence states with most person rows; null competes for a place."""
    return top_k(frequency(person, "DRVR_LIC_STATE_ID"), k, "n", "DRVR_LIC_STATE_ID")


TOP_LICENCE_STATES_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*) AS n FROM person GROUP BY DRVR_LIC_STATE_ID
ORDER BY n DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 25
"""


def keep_top_values(df: DataFrame, top: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is one of the values of a top-k list.

    The list holds at most k rows, a size fixed by the caller, so it is
    broadcast and the filter runs map-side without a shuffle.  A null value in
    the list takes its place but matches nothing.
    """
    return df.join(F.broadcast(top.select(col)), on=col, how="left_semi")


def units_in_top_colours(units: DataFrame, k: int = 10) -> DataFrame:
    return keep_top_values(units, top_vehicle_colours(units, k), "VEH_COLOR_ID").select(
        "CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID"
    )


UNITS_IN_TOP_COLOURS_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, VEH_COLOR_ID FROM units
WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM ({TOP_VEHICLE_COLOURS_SQL}))
"""
