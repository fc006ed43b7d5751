"""Frequency tables, full rankings and per-crash summaries behind the report.

These expose what the report's top places are cut from: every state and make
with its count and place, and per-crash counts of rows and of the pairs and
triples the pairing analyses count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators import (
    competition_rank,
    count_where,
    distinct_count_with_null,
    frequency,
    top_k,
)
from crashlens.plans import analyses as A
from crashlens.plans import relations as R
from crashlens.sources.tables import TABLE_NAMES, CrashTables

# -------------------------------------------------------------- frequencies


def body_style_frequency(units: DataFrame) -> DataFrame:
    return frequency(units, "VEH_BODY_STYL_ID")


BODY_STYLE_FREQUENCY_SQL = """
SELECT VEH_BODY_STYL_ID, count(*) AS n FROM units GROUP BY VEH_BODY_STYL_ID
"""


def commonest_vehicle_colour(units: DataFrame) -> DataFrame:
    """The single most frequent colour (null may win); no row for empty units."""
    return top_k(frequency(units, "VEH_COLOR_ID"), 1, "n", "VEH_COLOR_ID")


COMMONEST_VEHICLE_COLOUR_SQL = """
SELECT VEH_COLOR_ID, count(*) AS n FROM units GROUP BY VEH_COLOR_ID
ORDER BY n DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 1
"""


def licence_state_ranking(person: DataFrame) -> DataFrame:
    """Every licence state with its person rows and competition place."""
    return competition_rank(frequency(person, "DRVR_LIC_STATE_ID"), "n", "DRVR_LIC_STATE_ID").select(
        "DRVR_LIC_STATE_ID", "n", F.col("place").cast("int").alias("place")
    )


LICENCE_STATE_RANKING_SQL = """
SELECT DRVR_LIC_STATE_ID, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS place FROM (
  SELECT DRVR_LIC_STATE_ID, count(*) AS n FROM person GROUP BY DRVR_LIC_STATE_ID)
"""


def injury_make_ranking(person: DataFrame, units: DataFrame) -> DataFrame:
    """Every make of complete units rows in injury crashes, with count and place."""
    return competition_rank(A.injury_make_counts(person, units), "n", "VEH_MAKE_ID").select(
        "VEH_MAKE_ID", "n", F.col("place").cast("int").alias("place")
    )


INJURY_MAKE_RANKING_SQL = f"""
SELECT VEH_MAKE_ID, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS place
FROM ({A.INJURY_MAKE_COUNTS_SQL})
"""


def distinct_driver_zip_count(person: DataFrame) -> DataFrame:
    """Distinct driver ZIP texts, a missing ZIP counting as one more value."""
    return distinct_count_with_null(person, "DRVR_ZIP")


DISTINCT_DRIVER_ZIP_COUNT_SQL = """
SELECT count(*) AS n FROM (SELECT DISTINCT DRVR_ZIP FROM person)
"""

# ------------------------------------------------------ per-crash summaries


def person_unit_pairs_per_crash(person: DataFrame, units: DataFrame) -> DataFrame:
    """Per crash in both tables: person rows, units rows and their product."""
    persons = person.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("persons"))
    vehicles = units.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("units"))
    return persons.join(vehicles, "CRASH_ID").withColumn("pairs", F.col("persons") * F.col("units"))


PERSON_UNIT_PAIRS_PER_CRASH_SQL = """
SELECT CRASH_ID, persons, units, persons * units AS pairs
FROM (SELECT CRASH_ID, count(*) AS persons FROM person GROUP BY CRASH_ID)
JOIN (SELECT CRASH_ID, count(*) AS units FROM units GROUP BY CRASH_ID) USING (CRASH_ID)
"""


def speeding_triples_per_crash(person: DataFrame, units: DataFrame, charges: DataFrame) -> DataFrame:
    """Per crash: units rows, speeding charges, licensed persons and their product.

    No colour or state cut is applied; crashes missing any of the three have no row.
    """
    speeding = charges.filter(P.is_speeding_charge()).groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("speeding_charges")
    )
    licensed = person.filter(P.holds_valid_licence()).groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("licensed_persons")
    )
    vehicles = units.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("unit_rows"))
    joined = speeding.join(licensed, "CRASH_ID").join(vehicles, "CRASH_ID")
    return joined.select(
        "CRASH_ID",
        "unit_rows",
        "speeding_charges",
        "licensed_persons",
        (F.col("unit_rows") * F.col("speeding_charges") * F.col("licensed_persons")).alias("triples"),
    )


SPEEDING_TRIPLES_PER_CRASH_SQL = f"""
SELECT CRASH_ID, unit_rows, speeding_charges, licensed_persons,
       unit_rows * speeding_charges * licensed_persons AS triples
FROM (SELECT CRASH_ID, count(*) AS unit_rows FROM units GROUP BY CRASH_ID)
JOIN (SELECT CRASH_ID, count(*) AS speeding_charges FROM charges WHERE CHARGE LIKE '%SPEED%'
      GROUP BY CRASH_ID) USING (CRASH_ID)
JOIN (SELECT CRASH_ID, count(*) AS licensed_persons FROM ({R.LICENSED_PERSONS_SQL}) GROUP BY CRASH_ID)
USING (CRASH_ID)
"""

_COUNT_COLUMNS = {
    "person": "person_rows",
    "units": "unit_rows",
    "charges": "charge_rows",
    "damages": "damage_rows",
    "endorsements": "endorsement_rows",
    "restrictions": "restriction_rows",
}


def crash_table_counts(tables: CrashTables) -> DataFrame:
    """One row per crash in any table with its row count in each of the six.

    The six key columns are unioned with a table tag and counted in one
    aggregate, so there is one shuffle and a hot crash is collapsed map-side.
    """
    tagged = None
    for i, name in enumerate(TABLE_NAMES):
        part = tables.get(name).select("CRASH_ID", F.lit(i).alias("_table"))
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = [
        count_where(F.col("_table") == i).alias(_COUNT_COLUMNS[name]) for i, name in enumerate(TABLE_NAMES)
    ]
    return tagged.groupBy("CRASH_ID").agg(*counts)


CRASH_TABLE_COUNTS_SQL = """
SELECT CRASH_ID,
       count(*) FILTER (WHERE t = 0) AS person_rows,
       count(*) FILTER (WHERE t = 1) AS unit_rows,
       count(*) FILTER (WHERE t = 2) AS charge_rows,
       count(*) FILTER (WHERE t = 3) AS damage_rows,
       count(*) FILTER (WHERE t = 4) AS endorsement_rows,
       count(*) FILTER (WHERE t = 5) AS restriction_rows
FROM (SELECT CRASH_ID, 0 AS t FROM person UNION ALL SELECT CRASH_ID, 1 FROM units
      UNION ALL SELECT CRASH_ID, 2 FROM charges UNION ALL SELECT CRASH_ID, 3 FROM damages
      UNION ALL SELECT CRASH_ID, 4 FROM endorsements UNION ALL SELECT CRASH_ID, 5 FROM restrictions)
GROUP BY CRASH_ID
"""

# -------------------------------------------------------------- make measures


def make_measures(
    person: DataFrame, units: DataFrame, charges: DataFrame, states: int = 25, colours: int = 10
) -> DataFrame:
    """Per make of units: the three make counts of the report, before any top-k cut.

    One pass per table.  Units are counted per (crash, make) as cars, as
    complete rows and as rows of a top colour; persons per crash as killed
    drivers without airbag, injured persons and licensed persons of a top
    state; charges per crash as speeding charges.  A make's measures are then
    sums over its crashes: cars of fatal crashes, complete rows of injury
    crashes and coloured rows x speeding charges x licensed persons.  The
    top-k colour and state lists are bounded by k and broadcast; the null make
    is a group of its own.
    """
    top_colours = R.top_vehicle_colours(units, colours).select("VEH_COLOR_ID", F.lit(True).alias("_top_colour"))
    top_states = R.top_licence_states(person, states).select("DRVR_LIC_STATE_ID", F.lit(True).alias("_top_state"))
    unit_counts = (
        units.join(F.broadcast(top_colours), "VEH_COLOR_ID", "left")
        .groupBy("CRASH_ID", "VEH_MAKE_ID")
        .agg(
            count_where(P.is_car()).alias("cars"),
            count_where(R.has_no_nulls(units)).alias("complete"),
            count_where(F.col("_top_colour")).alias("coloured"),
        )
    )
    person_counts = (
        person.join(F.broadcast(top_states), "DRVR_LIC_STATE_ID", "left")
        .groupBy("CRASH_ID")
        .agg(
            count_where(P.is_killed_driver_without_airbag()).alias("fatal"),
            count_where(P.is_injury()).alias("injured"),
            count_where(P.holds_valid_licence() & F.col("_top_state")).alias("licensed"),
        )
    )
    speeding = charges.filter(P.is_speeding_charge()).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("speeding"))
    crash_counts = person_counts.join(speeding, "CRASH_ID", "full")
    joined = unit_counts.join(crash_counts, "CRASH_ID", "left")
    zero = F.lit(0).cast("bigint")
    return joined.groupBy("VEH_MAKE_ID").agg(
        F.sum(F.when(F.col("fatal") > 0, F.col("cars")).otherwise(zero)).alias("fatal_no_airbag_cars"),
        F.sum(F.when(F.col("injured") > 0, F.col("complete")).otherwise(zero)).alias("injury_units"),
        F.sum(
            F.col("coloured") * F.coalesce(F.col("speeding"), zero) * F.coalesce(F.col("licensed"), zero)
        ).alias("speeding_triples"),
    )


MAKE_MEASURES_SQL = f"""
SELECT m.VEH_MAKE_ID,
       coalesce(f.n, 0) AS fatal_no_airbag_cars,
       coalesce(i.n, 0) AS injury_units,
       coalesce(s.n, 0) AS speeding_triples
FROM (SELECT DISTINCT VEH_MAKE_ID FROM units) m
LEFT JOIN (SELECT VEH_MAKE_ID, count(*) AS n FROM ({R.CAR_UNITS_SQL})
           WHERE CRASH_ID IN ({R.FATAL_NO_AIRBAG_CRASHES_SQL}) GROUP BY VEH_MAKE_ID) f
       ON m.VEH_MAKE_ID IS NOT DISTINCT FROM f.VEH_MAKE_ID
LEFT JOIN ({A.INJURY_MAKE_COUNTS_SQL}) i ON m.VEH_MAKE_ID IS NOT DISTINCT FROM i.VEH_MAKE_ID
LEFT JOIN ({A.SPEEDING_TRIPLES_PER_MAKE_SQL}) s ON m.VEH_MAKE_ID IS NOT DISTINCT FROM s.VEH_MAKE_ID
"""
