"""Descriptive tables: which vehicles flee, which causes kill, and how restraint and licence relate to harm."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.functions.predicates import holds_valid_licence, is_hit_and_run

FACTOR_COLUMNS = ("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID", "CONTRIB_FACTR_P1_ID")
#: Restriction and endorsement labels that record none.
NOTHING_RECORDED = ("NONE", "NA", "UNKNOWN")


def hit_and_run_by_body_style(units: DataFrame) -> DataFrame:
    """Units rows per body style, those of them that fled, and their share."""
    fled = F.count(F.when(is_hit_and_run(), 1))
    return units.groupBy("VEH_BODY_STYL_ID").agg(
        F.count(F.lit(1)).alias("units"), fled.alias("hit_and_run_units"), (fled / F.count(F.lit(1))).alias("share")
    )


HIT_AND_RUN_BY_BODY_STYLE_SQL = """
SELECT VEH_BODY_STYL_ID, count(*) AS units, count(*) FILTER (VEH_HNR_FL = 'Y') AS hit_and_run_units,
       count(*) FILTER (VEH_HNR_FL = 'Y') / count(*) AS share
FROM units GROUP BY VEH_BODY_STYL_ID
"""


def injury_severity_by_restraint(person: DataFrame) -> DataFrame:
    """Person rows per restraint and severity, with the killed share of each restraint's rows of known severity."""
    counted = person.groupBy("PRSN_REST_ID", "PRSN_INJRY_SEV_ID").agg(F.count(F.lit(1)).alias("n"))
    restraint = Window.partitionBy("PRSN_REST_ID")  # holds one row per severity
    killed = F.sum(F.when(F.col("PRSN_INJRY_SEV_ID") == L.KILLED, F.col("n")).otherwise(0)).over(restraint)
    known = F.sum(F.when(F.col("PRSN_INJRY_SEV_ID").isNotNull(), F.col("n"))).over(restraint)
    return counted.withColumn("killed_share", killed / known)


INJURY_SEVERITY_BY_RESTRAINT_SQL = """
SELECT PRSN_REST_ID, PRSN_INJRY_SEV_ID, n, killed_share
FROM (SELECT PRSN_REST_ID, PRSN_INJRY_SEV_ID, count(*) AS n FROM person GROUP BY ALL) c
JOIN (SELECT PRSN_REST_ID AS r, avg(CAST(PRSN_INJRY_SEV_ID = 'KILLED' AS INTEGER)) AS killed_share
      FROM person GROUP BY ALL) s ON r IS NOT DISTINCT FROM PRSN_REST_ID
"""


def contributing_factor_outcomes(units: DataFrame, person: DataFrame) -> DataFrame:
    """Per contributing factor, its crashes, the fatal ones among them and the persons killed in these.

    Each crash is reduced to its distinct factors, and each crash's killed
    persons to one number, before the two meet.  So a pile-up crash brings a few
    rows to the join, and a repeated row changes nothing.
    """
    factors = units.select("CRASH_ID", F.explode(F.array(*FACTOR_COLUMNS)).alias("factor"))
    factors = factors.filter("factor is not null").distinct()
    killed = person.filter(F.col("PRSN_INJRY_SEV_ID") == L.KILLED).select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct()
    deaths = killed.groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("deaths"))
    return factors.join(deaths, "CRASH_ID", "left").groupBy("factor").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count("deaths").alias("fatal_crashes"),
        F.coalesce(F.sum("deaths"), F.lit(0)).alias("killed_persons"),
        (F.count("deaths") / F.count(F.lit(1))).alias("fatal_share"),
    )


CONTRIBUTING_FACTOR_OUTCOMES_SQL = """
WITH f AS (SELECT DISTINCT CRASH_ID, unnest([CONTRIB_FACTR_1_ID, CONTRIB_FACTR_2_ID, CONTRIB_FACTR_P1_ID]) AS factor FROM units),
k AS (SELECT CRASH_ID, count(DISTINCT (UNIT_NBR, PRSN_NBR)) AS d FROM person WHERE PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY 1)
SELECT factor, count(*) AS crashes, count(d) AS fatal_crashes, CAST(coalesce(sum(d), 0) AS BIGINT) AS killed_persons,
       count(d) / count(*) AS fatal_share
FROM f LEFT JOIN k USING (CRASH_ID) WHERE factor IS NOT NULL GROUP BY factor
"""


def licence_restriction_profile(person: DataFrame, endorsements: DataFrame, restrictions: DataFrame) -> DataFrame:
    """Per licence class and type, the licensed drivers' units with a recorded restriction or endorsement, and their share."""
    unit = ["CRASH_ID", "UNIT_NBR"]
    drivers = person.filter(holds_valid_licence()).select("DRVR_LIC_CLS_ID", "DRVR_LIC_TYPE_ID", *unit).distinct()

    def recorded(rows: DataFrame, column: str, flag: str) -> DataFrame:
        return rows.filter(~F.col(column).isin(*NOTHING_RECORDED)).select(*unit).distinct().withColumn(flag, F.lit(1))

    joined = drivers.join(recorded(restrictions, "DRVR_LIC_RESTRIC_ID", "restricted"), unit, "left").join(
        recorded(endorsements, "DRVR_LIC_ENDORS_ID", "endorsed"), unit, "left"
    )
    return joined.groupBy("DRVR_LIC_CLS_ID", "DRVR_LIC_TYPE_ID").agg(
        F.count(F.lit(1)).alias("units"),
        F.count("restricted").alias("restricted_units"),
        F.count("endorsed").alias("endorsed_units"),
        (F.count(F.coalesce("restricted", "endorsed")) / F.count(F.lit(1))).alias("share"),
    )


LICENCE_RESTRICTION_PROFILE_SQL = """
WITH d AS (SELECT DISTINCT DRVR_LIC_CLS_ID, DRVR_LIC_TYPE_ID, CRASH_ID, UNIT_NBR FROM person
           WHERE DRVR_LIC_TYPE_ID IN ('DRIVER LICENSE', 'COMMERCIAL DRIVER LIC.') AND DRVR_LIC_CLS_ID NOT IN ('UNKNOWN', 'UNLICENSED')),
m AS (SELECT d.*, EXISTS (SELECT 1 FROM restrictions r WHERE r.CRASH_ID = d.CRASH_ID AND r.UNIT_NBR = d.UNIT_NBR
                          AND DRVR_LIC_RESTRIC_ID NOT IN ('NONE', 'NA', 'UNKNOWN')) AS r,
             EXISTS (SELECT 1 FROM endorsements e WHERE e.CRASH_ID = d.CRASH_ID AND e.UNIT_NBR = d.UNIT_NBR
                     AND DRVR_LIC_ENDORS_ID NOT IN ('NONE', 'NA', 'UNKNOWN')) AS e FROM d)
SELECT DRVR_LIC_CLS_ID, DRVR_LIC_TYPE_ID, count(*) AS units, count(*) FILTER (r) AS restricted_units,
       count(*) FILTER (e) AS endorsed_units, count(*) FILTER (r OR e) / count(*) AS share
FROM m GROUP BY ALL
"""
