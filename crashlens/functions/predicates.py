"""Row predicates over the crash tables, each defined once.

Every predicate is a built-in Column expression, so it stays inside whole-stage
code generation and can be pushed into the Parquet scan.  Spark's three-valued
logic applies: a null input gives a null predicate, and ``filter`` drops it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.functions.levels import first_integer


def is_car() -> Column:
    """Units row whose body style is one of the six car styles."""
    return F.col("VEH_BODY_STYL_ID").isin(*L.CAR_BODY_STYLES)


def names_motorcycle() -> Column:
    """Units row whose body style contains 'MOTORCYCLE' (case-sensitive)."""
    return F.col("VEH_BODY_STYL_ID").contains(L.MOTORCYCLE_TEXT)


def holds_valid_licence() -> Column:
    """Person row with an ordinary or commercial licence of a known, licensed class.

    A null class gives null, so the row is not licensed; the class 'NA' passes.
    """
    return F.col("DRVR_LIC_TYPE_ID").isin(*L.VALID_LICENCE_TYPES) & ~F.col(
        "DRVR_LIC_CLS_ID"
    ).isin(*L.INVALID_LICENCE_CLASSES)


def is_killed_male() -> Column:
    return (F.col("PRSN_GNDR_ID") == L.MALE) & (F.col("PRSN_INJRY_SEV_ID") == L.KILLED)


def is_killed_driver_without_airbag() -> Column:
    """Driver killed with the airbag not deployed, all three on one row."""
    return (
        (F.col("PRSN_TYPE_ID") == L.DRIVER)
        & (F.col("PRSN_INJRY_SEV_ID") == L.KILLED)
        & (F.col("PRSN_AIRBAG_ID") == L.AIRBAG_NOT_DEPLOYED)
    )


def is_injury() -> Column:
    """Any non-null severity except 'NOT INJURED' and 'UNKNOWN' ('NA' counts)."""
    return ~F.col("PRSN_INJRY_SEV_ID").isin(*L.NON_INJURY_SEVERITIES)


def is_not_female() -> Column:
    """Gender recorded and not 'FEMALE'; a null gender gives null."""
    return F.col("PRSN_GNDR_ID") != L.FEMALE


def is_alcohol_positive_with_zip() -> Column:
    return (F.col("PRSN_ALC_RSLT_ID") == L.ALCOHOL_POSITIVE) & F.col("DRVR_ZIP").isNotNull()


def is_hit_and_run() -> Column:
    return F.col("VEH_HNR_FL") == L.HIT_AND_RUN


def is_speeding_charge() -> Column:
    """Charge text containing 'SPEED' (case-sensitive, anywhere)."""
    return F.col("CHARGE").contains(L.SPEED_TEXT)


def is_insured_and_severe(level_above: int = 4) -> Column:
    """Insured unit whose first or second damage level is above ``level_above``.

    Both tests hold on the same row.  A text without digits has no level, so its
    comparison is null and never qualifies.
    """
    insured = F.col("FIN_RESP_TYPE_ID").contains(L.INSURANCE_TEXT)
    severe = (first_integer(F.col("VEH_DMAG_SCL_1_ID")) > level_above) | (
        first_integer(F.col("VEH_DMAG_SCL_2_ID")) > level_above
    )
    return insured & severe


def has_property_recorded() -> Column:
    """Damages row with any property text, 'NONE' included."""
    return F.col("DAMAGED_PROPERTY").isNotNull()


def is_true(predicate: Column) -> Column:
    """Turn a three-valued predicate into a two-valued one (null is false)."""
    return F.coalesce(predicate, F.lit(False))
