"""Which circumstances go with deaths: over combinations of a person's own, and between vehicles that collide."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import labels as L
from crashlens.sources.storage import ensure_checkpoint_dir

PERSON_CIRCUMSTANCES = (
    "PRSN_TYPE_ID",
    "PRSN_REST_ID",
    "PRSN_AIRBAG_ID",
    "PRSN_EJCT_ID",
    "PRSN_HELMET_ID",
    "PRSN_ALC_RSLT_ID",
)
CIRCUMSTANCES = (*PERSON_CIRCUMSTANCES, "VEH_BODY_STYL_ID")


def death_circumstances(person: DataFrame, units: DataFrame, least_percent: int = 1) -> DataFrame:
    """Combinations of one to seven circumstances that cover at least ``least_percent`` % of all killed persons.

    A circumstance that a combination leaves open is null.  ``persons`` and
    ``killed`` count who has all its fixed values, ``killed_share`` is their
    ratio, and ``lift`` compares it with the share among all persons.  Persons
    of unknown severity do not count, nor do repeated rows.

    Persons are first counted per full set of circumstances.  A value that too
    few killed persons have cannot be part of any result, so it is left open
    before the sets are summed over all combinations.  At most 100 /
    ``least_percent`` values of each circumstance remain, whatever the input.
    """
    ensure_checkpoint_dir(person.sparkSession)
    key = ["CRASH_ID", "UNIT_NBR"]
    people = person.filter("PRSN_INJRY_SEV_ID is not null").dropDuplicates([*key, "PRSN_NBR"])
    one, died = F.count(F.lit(1)), F.count_if(F.col("PRSN_INJRY_SEV_ID") == L.KILLED)
    per_unit = people.groupBy(*key, *PERSON_CIRCUMSTANCES).agg(one.alias("persons"), died.alias("killed"))
    styles = units.select(*key, "VEH_BODY_STYL_ID").dropDuplicates(key)
    totals = [F.sum("persons").alias("persons"), F.sum("killed").alias("killed")]
    sets = per_unit.join(styles, key, "left").groupBy(*CIRCUMSTANCES).agg(*totals).checkpoint()

    everyone = sets.agg(*totals).first()
    if not everyone.killed:
        least = 1
        share = F.lit(None).cast("double")
    else:
        least = max(1, -(-least_percent * everyone.killed // 100))
        share = F.lit(everyone.killed / everyone.persons)
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in CIRCUMSTANCES])).alias("at")
    frequent = sets.select(values, "killed").groupBy("at").agg(F.sum("killed").alias("killed")).filter(F.col("killed") >= least)
    common = {c: [] for c in CIRCUMSTANCES}
    for row in frequent.filter("at.value is not null").collect():
        common[row["at"].name].append(row["at"].value)

    shown = sets.select(*[F.when(F.col(c).isin(common[c]), F.col(c)).alias(c) for c in CIRCUMSTANCES], "persons", "killed")
    left_open = [F.grouping(c).alias(f"_{c}") for c in CIRCUMSTANCES]
    summed = shown.groupBy(*CIRCUMSTANCES).agg(*totals).cube(*CIRCUMSTANCES).agg(*totals, *left_open)
    # A null that was not opened by the sum stands for persons without a (frequent) value.
    fixed = [F.col(c).isNotNull() | (F.col(f"_{c}") == 1) for c in CIRCUMSTANCES]
    some = F.coalesce(*CIRCUMSTANCES).isNotNull()
    found = summed.filter(reduce(lambda a, b: a & b, fixed) & some & (F.col("killed") >= least))
    killed_share = F.col("killed") / F.col("persons")
    return found.select(*CIRCUMSTANCES, "persons", "killed", killed_share.alias("killed_share"), (killed_share / share).alias("lift"))


_COLUMNS = ", ".join(CIRCUMSTANCES)
DEATH_CIRCUMSTANCES_SQL = f"""
WITH p AS (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR, PRSN_NBR) * FROM person WHERE PRSN_INJRY_SEV_ID IS NOT NULL),
u AS (SELECT DISTINCT ON (CRASH_ID, UNIT_NBR) CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM units),
a AS (SELECT {_COLUMNS}, CAST(PRSN_INJRY_SEV_ID = 'KILLED' AS INTEGER) AS k FROM p LEFT JOIN u USING (CRASH_ID, UNIT_NBR)),
c AS (SELECT {_COLUMNS}, count(*) AS persons, CAST(sum(k) AS BIGINT) AS killed,
      {", ".join(f"grouping({c}) AS g{i}" for i, c in enumerate(CIRCUMSTANCES))} FROM a GROUP BY CUBE ({_COLUMNS}))
SELECT {_COLUMNS}, persons, killed, killed / persons AS killed_share,
       killed / persons / (SELECT sum(k) / count(*) FROM a) AS lift
FROM c WHERE {" AND ".join(f"(g{i} = 1 OR {c} IS NOT NULL)" for i, c in enumerate(CIRCUMSTANCES))}
AND coalesce({_COLUMNS}) IS NOT NULL AND killed > 0 AND 100 * killed >= (SELECT sum(k) FROM a)
"""


def collision_partner_deaths(units: DataFrame, person: DataFrame) -> DataFrame:
    """Per body style and body style of the other unit, over crashes of exactly two units: units, killed persons and their ratio.

    Each crash is reduced to its first and last unit and their number, so a
    pile-up is never held as a list.  A missing style is a style of its own.
    """
    key = ["CRASH_ID", "UNIT_NBR"]
    unit = F.struct("UNIT_NBR", F.col("VEH_BODY_STYL_ID").alias("style"))
    crashes = units.dropDuplicates(key).groupBy("CRASH_ID").agg(F.count(F.lit(1)).alias("n"), F.min(unit).alias("a"), F.max(unit).alias("b"))
    sides = F.explode(F.array(F.struct(F.col("a").alias("own"), F.col("b").alias("partner")), F.struct(F.col("b").alias("own"), F.col("a").alias("partner"))))
    met = crashes.filter("n = 2").select("CRASH_ID", sides.alias("side"))
    met = met.select("CRASH_ID", F.col("side.own.UNIT_NBR").alias("UNIT_NBR"), F.col("side.own.style").alias("own_style"), F.col("side.partner.style").alias("partner_style"))
    dead = person.filter(F.col("PRSN_INJRY_SEV_ID") == L.KILLED).select(*key, "PRSN_NBR").distinct()
    deaths = dead.groupBy(*key).agg(F.count(F.lit(1)).alias("deaths"))
    counted = met.join(deaths, key, "left").groupBy("own_style", "partner_style").agg(
        F.count(F.lit(1)).alias("units"), F.coalesce(F.sum("deaths"), F.lit(0)).alias("killed")
    )
    return counted.withColumn("killed_per_unit", F.col("killed") / F.col("units"))


COLLISION_PARTNER_DEATHS_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID AS style FROM units
           WHERE CRASH_ID IN (SELECT CRASH_ID FROM units GROUP BY CRASH_ID HAVING count(DISTINCT UNIT_NBR) = 2)),
k AS (SELECT CRASH_ID, UNIT_NBR, count(DISTINCT PRSN_NBR) AS deaths FROM person WHERE PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY ALL)
SELECT a.style AS own_style, b.style AS partner_style, count(*) AS units, CAST(coalesce(sum(deaths), 0) AS BIGINT) AS killed,
       coalesce(sum(deaths), 0) / count(*) AS killed_per_unit
FROM u a JOIN u b ON a.CRASH_ID = b.CRASH_ID AND a.UNIT_NBR <> b.UNIT_NBR
LEFT JOIN k ON k.CRASH_ID = a.CRASH_ID AND k.UNIT_NBR = a.UNIT_NBR GROUP BY ALL
"""
