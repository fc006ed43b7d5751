"""Vehicles seen in several crashes: one record for each, and the clusters of crashes they link.

Two crashes are linked when one VIN appears in units rows of both.  Instead of
pairing all crashes of a VIN (quadratic in the number of crashes a VIN has),
each crash of a VIN is linked to that VIN's smallest crash, a star with the
same connectivity.  A vehicle seen in very many crashes is a hot key of that
link join; its rows are spread over many tasks.  Connected components then
group crashes linked through chains of vehicles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.operators.matching import join_spreading_hot_keys


def vehicle_links(units: DataFrame) -> DataFrame:
    """Edges (src, dst) between each crash of a VIN and that VIN's smallest crash."""
    seen = units.filter(F.col("VIN").isNotNull()).select("VIN", "CRASH_ID").distinct()
    anchors = seen.groupBy("VIN").agg(F.min("CRASH_ID").alias("anchor"))
    linked = join_spreading_hot_keys(seen, anchors, "VIN")
    return linked.filter(F.col("CRASH_ID") != F.col("anchor")).select(
        F.col("CRASH_ID").alias("src"), F.col("anchor").alias("dst")
    )


def repeat_vehicle_crash_groups(units: DataFrame) -> DataFrame:
    """Crashes linked to at least one other crash: group_id (smallest crash) and group_size."""
    members = connected_components(vehicle_links(units)).select(
        F.col("node").alias("CRASH_ID"), F.col("component").alias("group_id")
    )
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes, "group_id").select("CRASH_ID", "group_id", "group_size")


REPEAT_VEHICLE_CRASH_GROUPS_SQL = """
WITH RECURSIVE
seen AS (SELECT DISTINCT VIN, CRASH_ID FROM units WHERE VIN IS NOT NULL),
edges AS (SELECT a.CRASH_ID AS x, b.CRASH_ID AS y FROM seen a JOIN seen b USING (VIN)
          WHERE a.CRASH_ID <> b.CRASH_ID),
reach(x, y) AS (SELECT x, y FROM edges
                UNION SELECT r.x, e.y FROM reach r JOIN edges e ON r.y = e.x),
grp AS (SELECT x AS CRASH_ID, least(x, min(y)) AS group_id FROM reach GROUP BY x)
SELECT CRASH_ID, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM grp
"""


SETTLED_COLUMNS = ("VEH_MAKE_ID", "VEH_MOD_ID", "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_BODY_STYL_ID")
#: Entries that stand for a missing value.
NOT_RECORDED = ("NA", "UNKNOWN", "Unknown", "NOT STATED")
NO_YEAR = 9999


def vehicle_register(units: DataFrame) -> DataFrame:
    """One row per VIN: its units and crashes, its commonest recorded make, model, year, colour and body style, and how many of these conflict.

    Ties go to the smallest value.  A column conflicts if the vehicle's units
    record more than one value.  Repeated rows count once.  Counts per VIN are
    summed within tasks first, so a VIN that stands for very many units does not
    gather in one.
    """
    seen = units.filter("VIN is not null").dropDuplicates(["VIN", "CRASH_ID", "UNIT_NBR"])
    known = {c: F.when(F.col(c) != NO_YEAR if c == "VEH_MOD_YEAR" else ~F.col(c).isin(*NOT_RECORDED), F.col(c)) for c in SETTLED_COLUMNS}
    settled = [F.mode(c, True).alias(c) for c in SETTLED_COLUMNS]
    conflicts = sum(F.coalesce((F.min(c) != F.max(c)).cast("int"), F.lit(0)) for c in SETTLED_COLUMNS)
    return (
        seen.select("VIN", "CRASH_ID", *[value.alias(c) for c, value in known.items()])
        .groupBy("VIN")
        .agg(F.count(F.lit(1)).alias("units"), F.count_distinct("CRASH_ID").alias("crashes"), *settled, conflicts.alias("conflicts"))
    )


_SETTLED_SQL = """(SELECT VIN, arg_min({c}, (-n, {c})) AS {c}, CAST(count(*) > 1 AS INTEGER) AS more_{c} FROM (
SELECT VIN, {c}, count(*) AS n FROM v WHERE CAST({c} AS VARCHAR) NOT IN ('NA', 'UNKNOWN', 'Unknown', 'NOT STATED', '9999') GROUP BY ALL) GROUP BY VIN)"""
VEHICLE_REGISTER_SQL = f"""
WITH v AS (SELECT DISTINCT ON (VIN, CRASH_ID, UNIT_NBR) * FROM units WHERE VIN IS NOT NULL)
SELECT VIN, units, crashes, {", ".join(SETTLED_COLUMNS)}, {" + ".join(f"coalesce(more_{c}, 0)" for c in SETTLED_COLUMNS)} AS conflicts
FROM (SELECT VIN, count(*) AS units, count(DISTINCT CRASH_ID) AS crashes FROM v GROUP BY VIN)
{" ".join(f"LEFT JOIN {_SETTLED_SQL.format(c=c)} USING (VIN)" for c in SETTLED_COLUMNS)}
"""
