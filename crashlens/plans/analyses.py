"""The ten analyses of the crash report.

Each analysis is a lazy DataFrame built from built-in expressions only, so a
call starts no Spark job.  Single values are one-row DataFrames with column
``n``; ranked answers carry their label and count ``n``.  Ties in a ranking are
broken by the label ascending with nulls last.

Thresholds and list sizes are keyword arguments whose defaults are the
report's own values.  Every analysis has reference SQL (DuckDB dialect, the
tables as views under their names) that states its answer.

Joins that pair rows of one crash (analyses 7, 8 and 10) count combinations by
eager aggregation (see ``crashlens.operators.pairs``), never by forming them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators import (
    Side,
    combination_counts,
    count_rows,
    drop_matching,
    frequency,
    group_sum,
    groups_above,
    keep_matching,
    key_set,
    rank_band,
    top_k,
    top_per_group,
)
from crashlens.plans import relations as R

# ------------------------------------------------------------- 1: male deaths


def male_deaths_per_crash(person: DataFrame) -> DataFrame:
    """Per crash with a killed male: deaths (sum of DEATH_CNT) and rows."""
    return group_sum(person.filter(P.is_killed_male()), "CRASH_ID", "DEATH_CNT", "deaths")


MALE_DEATHS_PER_CRASH_SQL = """
SELECT CRASH_ID, CAST(sum(DEATH_CNT) AS BIGINT) AS deaths, count(*) AS rows FROM person
WHERE PRSN_GNDR_ID = 'MALE' AND PRSN_INJRY_SEV_ID = 'KILLED' GROUP BY CRASH_ID
"""


def crashes_over_male_death_threshold(person: DataFrame, threshold: int = 2) -> DataFrame:
    """Crashes whose killed males' deaths sum to more than ``threshold``."""
    return groups_above(male_deaths_per_crash(person), "deaths", threshold).select("CRASH_ID", "deaths")


CRASHES_OVER_MALE_DEATH_THRESHOLD_SQL = f"""
SELECT CRASH_ID, deaths FROM ({MALE_DEATHS_PER_CRASH_SQL}) WHERE deaths > 2
"""


def male_fatality_crash_count(person: DataFrame, threshold: int = 2) -> DataFrame:
    """Analysis 1: number of crashes whose killed males' deaths exceed ``threshold``."""
    return count_rows(crashes_over_male_death_threshold(person, threshold))


MALE_FATALITY_CRASH_COUNT_SQL = f"""
SELECT count(*) AS n FROM ({CRASHES_OVER_MALE_DEATH_THRESHOLD_SQL})
"""

# ------------------------------------------------------------ 2: two-wheelers


def two_wheeler_count(units: DataFrame) -> DataFrame:
    """Analysis 2: units rows whose body style names a motorcycle."""
    return count_rows(units.filter(P.names_motorcycle()))


TWO_WHEELER_COUNT_SQL = """
SELECT count(*) AS n FROM units WHERE VEH_BODY_STYL_ID LIKE '%MOTORCYCLE%'
"""

# ------------------------------------------------------- 3: fatal, no airbag


def per_crash_counts(df: DataFrame, labels: tuple[str, ...] = ()) -> DataFrame:
    """Rows per crash (and labels) as ``n``.

    Counting before a key-set filter means the filter sees one row per crash
    and label instead of every row: a pile-up crash is collapsed by the
    partial aggregate before any shuffle.
    """
    return df.groupBy("CRASH_ID", *labels).agg(F.count(F.lit(1)).alias("n"))


def fatal_no_airbag_car_counts(person: DataFrame, units: DataFrame) -> DataFrame:
    """Car rows per make in crashes with a killed driver whose airbag did not deploy.

    Every car of such a crash counts once, however many drivers died.
    """
    cars = per_crash_counts(units.filter(P.is_car()), ("VEH_MAKE_ID",))
    kept = keep_matching(cars, R.fatal_no_airbag_crashes(person), "CRASH_ID", split_hot=False)
    return kept.groupBy("VEH_MAKE_ID").agg(F.sum("n").alias("n"))


def top_makes_fatal_no_airbag(person: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Analysis 3: the ``k`` makes with most such car rows (null make is a group)."""
    return top_k(fatal_no_airbag_car_counts(person, units), k, "n", "VEH_MAKE_ID")


TOP_MAKES_FATAL_NO_AIRBAG_SQL = f"""
SELECT VEH_MAKE_ID, count(*) AS n FROM ({R.CAR_UNITS_SQL})
WHERE CRASH_ID IN ({R.FATAL_NO_AIRBAG_CRASHES_SQL})
GROUP BY VEH_MAKE_ID ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""

# ------------------------------------------------------- 4: licensed hit-and-run


def licensed_hit_and_run_count(person: DataFrame, units: DataFrame) -> DataFrame:
    """Analysis 4: hit-and-run units rows in crashes where someone holds a valid licence."""
    hit_and_run = per_crash_counts(units.filter(P.is_hit_and_run()))
    kept = keep_matching(hit_and_run, R.licensed_crashes(person), "CRASH_ID", split_hot=False)
    return kept.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))


LICENSED_HIT_AND_RUN_COUNT_SQL = f"""
SELECT count(*) AS n FROM units
WHERE VEH_HNR_FL = 'Y' AND CRASH_ID IN (SELECT CRASH_ID FROM ({R.LICENSED_PERSONS_SQL}))
"""

# ------------------------------------------------------ 5: non-female states


def non_female_persons_per_state(person: DataFrame) -> DataFrame:
    """Person rows of people recorded as not female, per licence state."""
    return frequency(person.filter(P.is_not_female()), "DRVR_LIC_STATE_ID")


NON_FEMALE_PERSONS_PER_STATE_SQL = """
SELECT DRVR_LIC_STATE_ID, count(*) AS n FROM person WHERE PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
"""


def top_state_non_female(person: DataFrame) -> DataFrame:
    """Analysis 5: the licence state with most non-female person rows (none if no row)."""
    return top_k(non_female_persons_per_state(person), 1, "n", "DRVR_LIC_STATE_ID")


TOP_STATE_NON_FEMALE_SQL = f"""
SELECT * FROM ({NON_FEMALE_PERSONS_PER_STATE_SQL})
ORDER BY n DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 1
"""

# ------------------------------------------------------------ 6: injury makes


def injury_make_counts(person: DataFrame, units: DataFrame) -> DataFrame:
    """Complete units rows per make in injury crashes, each once however many were injured."""
    complete = per_crash_counts(R.complete_rows(units), ("VEH_MAKE_ID",))
    kept = keep_matching(complete, R.injury_crashes(person), "CRASH_ID", split_hot=False)
    return kept.groupBy("VEH_MAKE_ID").agg(F.sum("n").alias("n"))


def injury_makes_rank_band(
    person: DataFrame, units: DataFrame, lo: int = 3, hi: int = 5
) -> DataFrame:
    """Analysis 6: makes placed ``lo`` to ``hi`` by complete units rows in injury crashes."""
    band = rank_band(injury_make_counts(person, units), lo, hi, "n", "VEH_MAKE_ID")
    return band.select(F.col("place").cast("int").alias("place"), "VEH_MAKE_ID", "n")


INJURY_MAKE_COUNTS_SQL = f"""
SELECT VEH_MAKE_ID, count(*) AS n
FROM (SELECT * FROM units WHERE COLUMNS(*) IS NOT NULL) u
WHERE CRASH_ID IN ({R.INJURY_CRASHES_SQL})
GROUP BY VEH_MAKE_ID
"""

INJURY_MAKES_RANK_BAND_SQL = f"""
SELECT CAST(place AS INTEGER) AS place, VEH_MAKE_ID, n FROM (
  SELECT VEH_MAKE_ID, n,
         row_number() OVER (ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST) AS place
  FROM ({INJURY_MAKE_COUNTS_SQL}))
WHERE place BETWEEN 3 AND 5
"""

# ----------------------------------------------------- 7: ethnicity per style


def body_style_ethnicity_counts(person: DataFrame, units: DataFrame) -> DataFrame:
    """Person-unit pairs of one crash per body style and ethnicity.

    ``n`` counts the pairs whose ethnicity is not null, so the null-ethnicity
    group exists with ``n = 0``.  Computed from per-crash counts.
    """
    sides = [
        Side(units, ("VEH_BODY_STYL_ID",)),
        Side(person, ("PRSN_ETHNICITY_ID",), weight=F.col("PRSN_ETHNICITY_ID")),
    ]
    return combination_counts(sides, "CRASH_ID").select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "n")


BODY_STYLE_ETHNICITY_COUNTS_SQL = """
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(PRSN_ETHNICITY_ID) AS n
FROM person p JOIN units u ON p.CRASH_ID = u.CRASH_ID
GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID
"""


def top_ethnicity_per_body_style(person: DataFrame, units: DataFrame) -> DataFrame:
    """Analysis 7: per body style, the ethnicities with the most pairs, ties kept."""
    return top_per_group(body_style_ethnicity_counts(person, units), "VEH_BODY_STYL_ID", "n")


TOP_ETHNICITY_PER_BODY_STYLE_SQL = f"""
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, n FROM (
  SELECT *, rank() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY n DESC) AS place
  FROM ({BODY_STYLE_ETHNICITY_COUNTS_SQL}))
WHERE place = 1
"""

# -------------------------------------------------------------- 8: alcohol ZIPs


def alcohol_zip_pairs(person: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs of an alcohol-positive person with a ZIP and a car of the same crash, per ZIP."""
    sides = [
        Side(units.filter(P.is_car())),
        Side(person.filter(P.is_alcohol_positive_with_zip()), ("DRVR_ZIP",)),
    ]
    return combination_counts(sides, "CRASH_ID")


def top_zips_alcohol(person: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Analysis 8: the ``k`` driver ZIPs with most such pairs."""
    return top_k(alcohol_zip_pairs(person, units), k, "n", "DRVR_ZIP")


TOP_ZIPS_ALCOHOL_SQL = f"""
SELECT DRVR_ZIP, count(*) AS n
FROM person p JOIN ({R.CAR_UNITS_SQL}) c ON p.CRASH_ID = c.CRASH_ID
WHERE PRSN_ALC_RSLT_ID = 'Positive' AND DRVR_ZIP IS NOT NULL
GROUP BY DRVR_ZIP ORDER BY n DESC, DRVR_ZIP ASC NULLS LAST LIMIT 5
"""

# ---------------------------------------------------- 9: insured, no property


def insured_severe_crashes(units: DataFrame, level_above: int = 4) -> DataFrame:
    return key_set(units.filter(P.is_insured_and_severe(level_above)), "CRASH_ID")


def insured_severe_no_property_count(
    units: DataFrame, damages: DataFrame, level_above: int = 4
) -> DataFrame:
    """Analysis 9: distinct crashes with an insured unit damaged above the level and
    no damaged property recorded."""
    kept = drop_matching(
        insured_severe_crashes(units, level_above), R.property_damage_crashes(damages), "CRASH_ID", split_hot=False
    )
    return count_rows(kept)


INSURED_SEVERE_NO_PROPERTY_COUNT_SQL = """
SELECT count(*) AS n FROM (
  SELECT DISTINCT CRASH_ID FROM units u
  WHERE FIN_RESP_TYPE_ID LIKE '%INSURANCE%'
    AND (TRY_CAST(regexp_extract(VEH_DMAG_SCL_1_ID, '[0-9]+', 0) AS INTEGER) > 4
      OR TRY_CAST(regexp_extract(VEH_DMAG_SCL_2_ID, '[0-9]+', 0) AS INTEGER) > 4)
    AND NOT EXISTS (SELECT 1 FROM damages d
                    WHERE d.CRASH_ID = u.CRASH_ID AND d.DAMAGED_PROPERTY IS NOT NULL))
"""

# ---------------------------------------------------------------- 10: speeding


def speeding_triples_per_make(
    person: DataFrame, units: DataFrame, charges: DataFrame, states: int = 25, colours: int = 10
) -> DataFrame:
    """Unit x speeding charge x licensed person triples of one crash, per make.

    Only units of a top-``colours`` colour and persons licensed in a
    top-``states`` state take part; the two lists are bounded by their sizes
    and broadcast.  Counted from per-crash counts, never by forming triples.
    """
    top_states = R.top_licence_states(person, states)
    top_colours = R.top_vehicle_colours(units, colours)
    licensed = R.keep_top_values(person.filter(P.holds_valid_licence()), top_states, "DRVR_LIC_STATE_ID")
    coloured = R.keep_top_values(units, top_colours, "VEH_COLOR_ID")
    sides = [
        Side(charges.filter(P.is_speeding_charge())),
        Side(licensed),
        Side(coloured, ("VEH_MAKE_ID",)),
    ]
    return combination_counts(sides, "CRASH_ID")


def top_makes_speeding(
    person: DataFrame,
    units: DataFrame,
    charges: DataFrame,
    k: int = 5,
    states: int = 25,
    colours: int = 10,
) -> DataFrame:
    """Analysis 10: the ``k`` makes with most speeding triples."""
    return top_k(speeding_triples_per_make(person, units, charges, states, colours), k, "n", "VEH_MAKE_ID")


SPEEDING_TRIPLES_PER_MAKE_SQL = f"""
SELECT VEH_MAKE_ID, count(*) AS n
FROM units u
JOIN charges c ON u.CRASH_ID = c.CRASH_ID
JOIN ({R.LICENSED_PERSONS_SQL}) l ON u.CRASH_ID = l.CRASH_ID
WHERE c.CHARGE LIKE '%SPEED%'
  AND l.DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM ({R.TOP_LICENCE_STATES_SQL}))
  AND u.VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM ({R.TOP_VEHICLE_COLOURS_SQL}))
GROUP BY VEH_MAKE_ID
"""

TOP_MAKES_SPEEDING_SQL = f"""
SELECT * FROM ({SPEEDING_TRIPLES_PER_MAKE_SQL}) ORDER BY n DESC, VEH_MAKE_ID ASC NULLS LAST LIMIT 5
"""

BODY_STYLE_ETHNICITY_LABELS_SQL = f"""
SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID FROM ({TOP_ETHNICITY_PER_BODY_STYLE_SQL})
"""

TWO_WHEELER_COUNT_TEXT_SQL = f"""
SELECT CAST(n AS VARCHAR) AS value FROM ({TWO_WHEELER_COUNT_SQL})
"""
