"""Jobs: each runs one analysis over the extract stored in a folder.

Every job takes ``(spark, data_dir)``, loads only the tables it needs from the
Parquet extract in ``data_dir`` and returns the lazy result DataFrame.  The
caller decides what to do with it (collect, write, explain).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.sketches import approx_distinct, approx_distinct_per_group, heavy_hitters
from crashlens.plans import analyses as A
from crashlens.plans import checks as C
from crashlens.plans import circumstances as CI
from crashlens.plans import outcomes as O
from crashlens.plans import profiles as PR
from crashlens.plans import relations as R
from crashlens.plans import vehicles as V
from crashlens.plans import views as VW
from crashlens.plans.columns import profile_columns
from crashlens.plans.deliveries import clean_tables
from crashlens.plans.release import release_persons
from crashlens.plans.report import run_report
from crashlens.plans.risk import fatality_risk
from crashlens.sources.csv import (
    read_answer_table,
    read_answer_value,
    write_answer_table,
    write_answer_value,
)
from crashlens.sources.storage import fresh_dir
from crashlens.sources.tables import CrashTables, load_crash_tables, table_summary


def _tables(spark: SparkSession, data_dir: str, *names: str) -> CrashTables:
    return load_crash_tables(spark, data_dir, names=names)


# ------------------------------------------------------------ the ten answers


def male_fatality_crash_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.male_fatality_crash_count(_tables(spark, data_dir, "person").person)


def two_wheeler_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.two_wheeler_count(_tables(spark, data_dir, "units").units)


def top_makes_fatal_no_airbag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units")
    return A.top_makes_fatal_no_airbag(t.person, t.units)


def licensed_hit_and_run_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units")
    return A.licensed_hit_and_run_count(t.person, t.units)


def top_state_non_female(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_state_non_female(_tables(spark, data_dir, "person").person)


def injury_makes_rank_band(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units")
    return A.injury_makes_rank_band(t.person, t.units)


def top_ethnicity_per_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units")
    return A.top_ethnicity_per_body_style(t.person, t.units)


def top_zips_alcohol(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units")
    return A.top_zips_alcohol(t.person, t.units)


def insured_severe_no_property_count(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "units", "damages")
    return A.insured_severe_no_property_count(t.units, t.damages)


def top_makes_speeding(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units", "charges")
    return A.top_makes_speeding(t.person, t.units, t.charges)


# ------------------------------------------------------- shared relations


def car_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.car_units(_tables(spark, data_dir, "units").units)


def licensed_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.licensed_persons(_tables(spark, data_dir, "person").person)


def fatal_no_airbag_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.fatal_no_airbag_crashes(_tables(spark, data_dir, "person").person)


def injury_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.injury_crashes(_tables(spark, data_dir, "person").person)


def property_damage_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.property_damage_crashes(_tables(spark, data_dir, "damages").damages)


def units_in_injury_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units")
    return R.units_in_injury_crashes(t.person, t.units)


def units_without_property_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "units", "damages")
    return R.units_without_property_damage(t.units, t.damages)


def unit_damage_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.unit_damage_levels(_tables(spark, data_dir, "units").units)


def complete_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.complete_units(_tables(spark, data_dir, "units").units)


def speeding_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.speeding_charges(_tables(spark, data_dir, "charges").charges)


def top_vehicle_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_vehicle_colours(_tables(spark, data_dir, "units").units)


def top_licence_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.top_licence_states(_tables(spark, data_dir, "person").person)


def units_in_top_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.units_in_top_colours(_tables(spark, data_dir, "units").units)


# ------------------------------------------------ intermediate answers


def male_deaths_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.male_deaths_per_crash(_tables(spark, data_dir, "person").person)


def crashes_over_male_death_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.crashes_over_male_death_threshold(_tables(spark, data_dir, "person").person)


def non_female_persons_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.non_female_persons_per_state(_tables(spark, data_dir, "person").person)


def body_style_ethnicity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units")
    return A.body_style_ethnicity_counts(t.person, t.units)


# ------------------------------------------------------------- profiles


def body_style_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.body_style_frequency(_tables(spark, data_dir, "units").units)


def commonest_vehicle_colour(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.commonest_vehicle_colour(_tables(spark, data_dir, "units").units)


def licence_state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.licence_state_ranking(_tables(spark, data_dir, "person").person)


def injury_make_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units")
    return PR.injury_make_ranking(t.person, t.units)


def distinct_driver_zip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.distinct_driver_zip_count(_tables(spark, data_dir, "person").person)


def person_unit_pairs_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units")
    return PR.person_unit_pairs_per_crash(t.person, t.units)


def speeding_triples_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units", "charges")
    return PR.speeding_triples_per_crash(t.person, t.units, t.charges)


def crash_table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return PR.crash_table_counts(load_crash_tables(spark, data_dir))


def make_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units", "charges")
    return PR.make_measures(t.person, t.units, t.charges)


# ---------------------------------------------------------------- checks


def repeated_unit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.repeated_unit_rows(_tables(spark, data_dir, "units").units)


def orphan_person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units")
    return C.orphan_person_rows(t.person, t.units)


def repeated_person_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.repeated_person_rows(_tables(spark, data_dir, "person").person)


def orphan_charge_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "charges", "person")
    return C.orphan_charge_rows(t.charges, t.person)


def crash_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_summary(load_crash_tables(spark, data_dir))


# ----------------------------------------------------- report and sinks


def crash_report_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ten answers under a new folder of the shared folder; return their rows."""
    out = fresh_dir(spark, "crash_report")
    return run_report(load_crash_tables(spark, data_dir), out)


def answer_table_csv_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the body-style answer (labels only) twice in one folder and read it back."""
    t = _tables(spark, data_dir, "person", "units")
    labels = A.top_ethnicity_per_body_style(t.person, t.units).select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")
    out = fresh_dir(spark, "answer_table")
    write_answer_table(labels, out)
    write_answer_table(labels, out)
    return read_answer_table(spark, out)


def answer_value_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the two-wheeler count twice as a bare value and read it back."""
    count = A.two_wheeler_count(_tables(spark, data_dir, "units").units)
    out = fresh_dir(spark, "answer_value")
    write_answer_value(count, out)
    write_answer_value(count, out)
    return read_answer_value(spark, out)


# --------------------------------------------------- estimates and models


def approx_distinct_crashes_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    units = _tables(spark, data_dir, "units").units
    return approx_distinct_per_group(units, "VEH_MAKE_ID", "CRASH_ID", rsd=0.005, out="crashes")


def approx_distinct_driver_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    person = _tables(spark, data_dir, "person").person
    return approx_distinct(person, "DRVR_ZIP", rsd=0.01, out="zips")


def approx_make_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    units = _tables(spark, data_dir, "units").units
    return heavy_hitters(units, "VEH_MAKE_ID", min_share=0.01, out="share")


def repeat_vehicle_crash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.repeat_vehicle_crash_groups(_tables(spark, data_dir, "units").units)


def fatality_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fatality model, store it under the shared folder and score held-out persons."""
    t = _tables(spark, data_dir, "person", "units")
    return fatality_risk(t.person, t.units, fresh_dir(spark, "fatality_model"))


# ---------------------------------------------------------- everyday views


def unit_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.unit_makes(_tables(spark, data_dir, "units").units)


def units_without_towing_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.units_without_towing_text(_tables(spark, data_dir, "units").units)


def killed_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.killed_persons(_tables(spark, data_dir, "person").person)


def non_female_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.non_female_persons(_tables(spark, data_dir, "person").person)


def ordinary_or_commercial_licence_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.ordinary_or_commercial_licence_persons(_tables(spark, data_dir, "person").person)


def injured_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.injured_persons(_tables(spark, data_dir, "person").person)


def recorded_property_damages(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.recorded_property_damages(_tables(spark, data_dir, "damages").damages)


def multiple_death_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.multiple_death_persons(_tables(spark, data_dir, "person").person)


def units_with_damage_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.units_with_damage_level(_tables(spark, data_dir, "units").units)


def insured_severe_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.insured_severe_units(_tables(spark, data_dir, "units").units)


def units_in_fatal_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units")
    return VW.units_in_fatal_crashes(t.person, t.units)


def damage_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.damage_crashes(_tables(spark, data_dir, "damages").damages)


def unit_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.unit_row_count(_tables(spark, data_dir, "units").units)


def make_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.make_frequency(_tables(spark, data_dir, "units").units)


def colour_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.colour_frequency(_tables(spark, data_dir, "units").units)


def deaths_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.deaths_per_crash(_tables(spark, data_dir, "person").person)


def crashes_over_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.crashes_over_deaths(_tables(spark, data_dir, "person").person)


def driver_zips_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.driver_zips_per_state(_tables(spark, data_dir, "person").person)


def top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.top_makes(_tables(spark, data_dir, "units").units)


def commonest_make_per_crash(spark: SparkSession, data_dir: str) -> DataFrame:
    return VW.commonest_make_per_crash(_tables(spark, data_dir, "units").units)


def speeding_triples_per_make(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units", "charges")
    return A.speeding_triples_per_make(t.person, t.units, t.charges)


# ------------------------------------------------- outcomes and cleaning


def hit_and_run_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.hit_and_run_by_body_style(_tables(spark, data_dir, "units").units)


def injury_severity_by_restraint(spark: SparkSession, data_dir: str) -> DataFrame:
    return O.injury_severity_by_restraint(_tables(spark, data_dir, "person").person)


def contributing_factor_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units")
    return O.contributing_factor_outcomes(t.units, t.person)


def licence_restriction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "endorsements", "restrictions")
    return O.licence_restriction_profile(t.person, t.endorsements, t.restrictions)


def clean_crash_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned extract in a new folder and account for every row."""
    return clean_tables(load_crash_tables(spark, data_dir), fresh_dir(spark, "clean_extract"))


def death_circumstances(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units")
    return CI.death_circumstances(t.person, t.units)


def collision_partner_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir, "person", "units")
    return CI.collision_partner_deaths(t.units, t.person)


def vehicle_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.vehicle_register(_tables(spark, data_dir, "units").units)


def public_person_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the publishable person records in a new folder and return them."""
    return release_persons(_tables(spark, data_dir, "person").person, fresh_dir(spark, "public_persons"))


def crash_extract_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_columns(load_crash_tables(spark, data_dir))
