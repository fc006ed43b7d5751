"""Additive crash summaries and the report answers derived from them.

Every report answer is a function of counts that add up over any split of
the rows: per (crash, label) counts of units, persons, charges and damages.
A summary computed over a slice of rows (a micro-batch, a file, a whole
table) can therefore be summed with the summaries of the other slices, and
the answers computed from the sums equal the answers over all rows.  This is
what lets a stream maintain the report from per-crash state instead of
re-reading every row: a Structured Streaming aggregation keeps each summary's
running sums, and ``answers_from_summaries`` turns the current sums into the
ten answers.

The summaries hold one row per (crash, label) combination, never per pair of
rows, so a pile-up crash adds a handful of rows however many units and
persons it has.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions import predicates as P
from crashlens.operators import (
    count_rows,
    count_where,
    rank_band,
    top_k,
    top_per_group,
)
from crashlens.plans import report as REPORT
from crashlens.plans.relations import has_no_nulls
from crashlens.sources.tables import CrashTables


@dataclass(frozen=True)
class Summary:
    """One additive summary: the table it reads, its keys and how it is built."""

    name: str
    table: str
    keys: tuple[str, ...]
    build: Callable[[DataFrame], DataFrame]


def _count(predicate: Column | None = None) -> Column:
    return F.count(F.lit(1)) if predicate is None else count_where(predicate)


def _person_by_crash_state(person: DataFrame) -> DataFrame:
    killed_male = P.is_killed_male()
    deaths = F.when(killed_male, F.col("DEATH_CNT").cast("bigint"))
    return person.groupBy("CRASH_ID", "DRVR_LIC_STATE_ID").agg(
        _count().alias("rows"),
        _count(P.is_not_female()).alias("non_female"),
        _count(P.holds_valid_licence()).alias("licensed"),
        _count(P.is_killed_driver_without_airbag()).alias("fatal_drivers"),
        _count(P.is_injury()).alias("injured"),
        F.coalesce(F.sum(deaths), F.lit(0).cast("bigint")).alias("male_deaths"),
        F.count(deaths).alias("male_deaths_known"),
    )


def _person_by_crash_ethnicity(person: DataFrame) -> DataFrame:
    return person.groupBy("CRASH_ID", "PRSN_ETHNICITY_ID").agg(_count().alias("rows"))


def _alcohol_person_by_crash_zip(person: DataFrame) -> DataFrame:
    return (
        person.filter(P.is_alcohol_positive_with_zip())
        .groupBy("CRASH_ID", "DRVR_ZIP")
        .agg(_count().alias("rows"))
    )


def _units_by_crash_make_colour(units: DataFrame) -> DataFrame:
    return units.groupBy("CRASH_ID", "VEH_MAKE_ID", "VEH_COLOR_ID").agg(
        _count().alias("rows"),
        _count(P.is_car()).alias("cars"),
        _count(has_no_nulls(units)).alias("complete"),
        _count(P.is_hit_and_run()).alias("hit_and_run"),
        _count(P.is_insured_and_severe()).alias("insured_severe"),
        _count(P.names_motorcycle()).alias("motorcycles"),
    )


def _units_by_crash_style(units: DataFrame) -> DataFrame:
    return units.groupBy("CRASH_ID", "VEH_BODY_STYL_ID").agg(_count().alias("rows"))


def _charges_by_crash(charges: DataFrame) -> DataFrame:
    return charges.groupBy("CRASH_ID").agg(_count(P.is_speeding_charge()).alias("speeding"))


def _damages_by_crash(damages: DataFrame) -> DataFrame:
    return damages.groupBy("CRASH_ID").agg(_count(P.has_property_recorded()).alias("property"))


SUMMARIES = (
    Summary("person_by_crash_state", "person", ("CRASH_ID", "DRVR_LIC_STATE_ID"), _person_by_crash_state),
    Summary("person_by_crash_ethnicity", "person", ("CRASH_ID", "PRSN_ETHNICITY_ID"), _person_by_crash_ethnicity),
    Summary("alcohol_person_by_crash_zip", "person", ("CRASH_ID", "DRVR_ZIP"), _alcohol_person_by_crash_zip),
    Summary(
        "units_by_crash_make_colour", "units", ("CRASH_ID", "VEH_MAKE_ID", "VEH_COLOR_ID"), _units_by_crash_make_colour
    ),
    Summary("units_by_crash_style", "units", ("CRASH_ID", "VEH_BODY_STYL_ID"), _units_by_crash_style),
    Summary("charges_by_crash", "charges", ("CRASH_ID",), _charges_by_crash),
    Summary("damages_by_crash", "damages", ("CRASH_ID",), _damages_by_crash),
)


def summarise(tables: CrashTables) -> dict[str, DataFrame]:
    """Every summary over whole tables (batch)."""
    return {s.name: s.build(tables.get(s.table)) for s in SUMMARIES}


def _sum_by(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures])


def answers_from_summaries(
    summaries: Mapping[str, DataFrame], states: int = 25, colours: int = 10, summed: bool = False
) -> dict[str, DataFrame]:
    """Each answer's rows (analysis, place, label, label2, n) from the summaries.

    Summaries may hold several rows per key (one per slice they were built
    from); they are summed per key before use, unless they are ``summed``.
    """
    if not summed:
        keyed = {s.name: s for s in SUMMARIES}
        summaries = {
            name: _sum_by(df, list(keyed[name].keys), [c for c in df.columns if c not in keyed[name].keys])
            for name, df in summaries.items()
        }
    person = summaries["person_by_crash_state"]
    units = summaries["units_by_crash_make_colour"]
    per_crash = _sum_by(
        person,
        ["CRASH_ID"],
        ["licensed", "fatal_drivers", "injured", "male_deaths", "male_deaths_known"],
    )
    unit_crash = _sum_by(units, ["CRASH_ID"], ["cars", "hit_and_run", "insured_severe"])
    unit_make = _sum_by(units, ["CRASH_ID", "VEH_MAKE_ID"], ["cars", "complete"])

    male = per_crash.filter((F.col("male_deaths_known") > 0) & (F.col("male_deaths") > 2))
    a1 = count_rows(male)

    a2 = units.agg(F.coalesce(F.sum("motorcycles"), F.lit(0)).cast("bigint").alias("n"))

    fatal = per_crash.filter(F.col("fatal_drivers") > 0).select("CRASH_ID")
    fatal_cars = unit_make.filter(F.col("cars") > 0).join(fatal, "CRASH_ID", "left_semi")
    a3 = top_k(fatal_cars.groupBy("VEH_MAKE_ID").agg(F.sum("cars").alias("n")), 5, "n", "VEH_MAKE_ID")

    licensed = per_crash.filter(F.col("licensed") > 0).select("CRASH_ID")
    a4 = unit_crash.join(licensed, "CRASH_ID", "left_semi").agg(
        F.coalesce(F.sum("hit_and_run"), F.lit(0)).cast("bigint").alias("n")
    )

    by_state = _sum_by(person, ["DRVR_LIC_STATE_ID"], ["rows", "non_female"])
    non_female = by_state.filter(F.col("non_female") > 0).select("DRVR_LIC_STATE_ID", F.col("non_female").alias("n"))
    a5 = top_k(non_female, 1, "n", "DRVR_LIC_STATE_ID")

    injured = per_crash.filter(F.col("injured") > 0).select("CRASH_ID")
    complete = unit_make.filter(F.col("complete") > 0).join(injured, "CRASH_ID", "left_semi")
    injury_makes = complete.groupBy("VEH_MAKE_ID").agg(F.sum("complete").alias("n"))
    a6 = rank_band(injury_makes, 3, 5, "n", "VEH_MAKE_ID").select(
        F.col("place").cast("int").alias("place"), "VEH_MAKE_ID", "n"
    )

    styles = summaries["units_by_crash_style"]
    ethnicities = summaries["person_by_crash_ethnicity"]
    paired = styles.withColumnRenamed("rows", "u").join(ethnicities.withColumnRenamed("rows", "p"), "CRASH_ID")
    weight = F.when(F.col("PRSN_ETHNICITY_ID").isNotNull(), F.col("u") * F.col("p")).otherwise(F.lit(0))
    style_counts = paired.groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID").agg(F.sum(weight).cast("bigint").alias("n"))
    a7 = top_per_group(style_counts, "VEH_BODY_STYL_ID", "n").select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "n")

    zips = summaries["alcohol_person_by_crash_zip"]
    cars = unit_crash.filter(F.col("cars") > 0).select("CRASH_ID", "cars")
    zip_pairs = zips.join(cars, "CRASH_ID").groupBy("DRVR_ZIP").agg(F.sum(F.col("rows") * F.col("cars")).alias("n"))
    a8 = top_k(zip_pairs, 5, "n", "DRVR_ZIP")

    damaged = summaries["damages_by_crash"].filter(F.col("property") > 0).select("CRASH_ID")
    severe = unit_crash.filter(F.col("insured_severe") > 0).select("CRASH_ID")
    a9 = count_rows(severe.join(damaged, "CRASH_ID", "left_anti"))

    colour_counts = _sum_by(units, ["VEH_COLOR_ID"], ["rows"]).withColumnRenamed("rows", "n")
    top_colours = top_k(colour_counts, colours, "n", "VEH_COLOR_ID").select("VEH_COLOR_ID")
    top_states = top_k(by_state.withColumnRenamed("rows", "n"), states, "n", "DRVR_LIC_STATE_ID").select(
        "DRVR_LIC_STATE_ID"
    )
    coloured = (
        units.join(F.broadcast(top_colours), "VEH_COLOR_ID", "left_semi")
        .groupBy("CRASH_ID", "VEH_MAKE_ID")
        .agg(F.sum("rows").alias("u"))
    )
    licensed_top = (
        person.join(F.broadcast(top_states), "DRVR_LIC_STATE_ID", "left_semi")
        .groupBy("CRASH_ID")
        .agg(F.sum("licensed").alias("l"))
        .filter(F.col("l") > 0)
    )
    speeding = summaries["charges_by_crash"].filter(F.col("speeding") > 0).select("CRASH_ID", "speeding")
    triples = speeding.join(licensed_top, "CRASH_ID").join(coloured, "CRASH_ID")
    per_make = triples.groupBy("VEH_MAKE_ID").agg(F.sum(F.col("u") * F.col("speeding") * F.col("l")).alias("n"))
    a10 = top_k(per_make, 5, "n", "VEH_MAKE_ID")

    answers = {
        "Analysis1": a1,
        "Analysis2": a2,
        "Analysis3": a3,
        "Analysis4": a4,
        "Analysis5": a5,
        "Analysis6": a6,
        "Analysis7": a7,
        "Analysis8": a8,
        "Analysis9": a9,
        "Analysis10": a10,
    }
    return {name: REPORT.as_answer_rows(name, df) for name, df in answers.items()}


def union_answers(answers: Mapping[str, DataFrame]) -> DataFrame:
    parts = list(answers.values())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

