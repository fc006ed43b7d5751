"""Every library query with reference SQL agrees with DuckDB on the extracts.

Runs at sf0.01 and on the small extract with nulls, repeated rows and
repeated keys (``odd``) when present.  Both sides are compared as sorted rows
with the same column names.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from crashlens.plans import analyses as A
from crashlens.plans import checks as C
from crashlens.plans import circumstances as CI
from crashlens.plans import outcomes as O
from crashlens.plans import profiles as PR
from crashlens.plans import relations as R
from crashlens.plans import views as VW
from crashlens.plans.columns import COLUMN_PROFILE_SQL, profile_columns
from crashlens.plans.vehicles import (
    REPEAT_VEHICLE_CRASH_GROUPS_SQL,
    VEHICLE_REGISTER_SQL,
    repeat_vehicle_crash_groups,
    vehicle_register,
)
from crashlens.sources.tables import TABLE_SUMMARY_SQL, load_crash_tables, table_summary
from tests.helpers import duck, duck_rows, normalise

CASES = {
    "death_circumstances": (lambda t: CI.death_circumstances(t.person, t.units), CI.DEATH_CIRCUMSTANCES_SQL),
    "collision_partner_deaths": (lambda t: CI.collision_partner_deaths(t.units, t.person), CI.COLLISION_PARTNER_DEATHS_SQL),
    "vehicle_register": (lambda t: vehicle_register(t.units), VEHICLE_REGISTER_SQL),
    "column_profile": (profile_columns, COLUMN_PROFILE_SQL),
    "hit_and_run_by_body_style": (lambda t: O.hit_and_run_by_body_style(t.units), O.HIT_AND_RUN_BY_BODY_STYLE_SQL),
    "injury_severity_by_restraint": (lambda t: O.injury_severity_by_restraint(t.person), O.INJURY_SEVERITY_BY_RESTRAINT_SQL),
    "contributing_factor_outcomes": (
        lambda t: O.contributing_factor_outcomes(t.units, t.person),
        O.CONTRIBUTING_FACTOR_OUTCOMES_SQL,
    ),
    "licence_restriction_profile": (
        lambda t: O.licence_restriction_profile(t.person, t.endorsements, t.restrictions),
        O.LICENCE_RESTRICTION_PROFILE_SQL,
    ),
    "male_fatality_crash_count": (lambda t: A.male_fatality_crash_count(t.person), A.MALE_FATALITY_CRASH_COUNT_SQL),
    "two_wheeler_count": (lambda t: A.two_wheeler_count(t.units), A.TWO_WHEELER_COUNT_SQL),
    "top_makes_fatal_no_airbag": (
        lambda t: A.top_makes_fatal_no_airbag(t.person, t.units),
        A.TOP_MAKES_FATAL_NO_AIRBAG_SQL,
    ),
    "licensed_hit_and_run_count": (
        lambda t: A.licensed_hit_and_run_count(t.person, t.units),
        A.LICENSED_HIT_AND_RUN_COUNT_SQL,
    ),
    "top_state_non_female": (lambda t: A.top_state_non_female(t.person), A.TOP_STATE_NON_FEMALE_SQL),
    "injury_makes_rank_band": (lambda t: A.injury_makes_rank_band(t.person, t.units), A.INJURY_MAKES_RANK_BAND_SQL),
    "top_ethnicity_per_body_style": (
        lambda t: A.top_ethnicity_per_body_style(t.person, t.units),
        A.TOP_ETHNICITY_PER_BODY_STYLE_SQL,
    ),
    "top_zips_alcohol": (lambda t: A.top_zips_alcohol(t.person, t.units), A.TOP_ZIPS_ALCOHOL_SQL),
    "insured_severe_no_property_count": (
        lambda t: A.insured_severe_no_property_count(t.units, t.damages),
        A.INSURED_SEVERE_NO_PROPERTY_COUNT_SQL,
    ),
    "top_makes_speeding": (lambda t: A.top_makes_speeding(t.person, t.units, t.charges), A.TOP_MAKES_SPEEDING_SQL),
    "male_deaths_per_crash": (lambda t: A.male_deaths_per_crash(t.person), A.MALE_DEATHS_PER_CRASH_SQL),
    "crashes_over_male_death_threshold": (
        lambda t: A.crashes_over_male_death_threshold(t.person),
        A.CRASHES_OVER_MALE_DEATH_THRESHOLD_SQL,
    ),
    "non_female_persons_per_state": (
        lambda t: A.non_female_persons_per_state(t.person),
        A.NON_FEMALE_PERSONS_PER_STATE_SQL,
    ),
    "body_style_ethnicity_counts": (
        lambda t: A.body_style_ethnicity_counts(t.person, t.units),
        A.BODY_STYLE_ETHNICITY_COUNTS_SQL,
    ),
    "car_units": (lambda t: R.car_units(t.units), R.CAR_UNITS_SQL),
    "complete_units": (lambda t: R.complete_units(t.units), R.COMPLETE_UNITS_SQL),
    "unit_damage_levels": (lambda t: R.unit_damage_levels(t.units), R.UNIT_DAMAGE_LEVELS_SQL),
    "licensed_persons": (lambda t: R.licensed_persons(t.person), R.LICENSED_PERSONS_SQL),
    "speeding_charges": (lambda t: R.speeding_charges(t.charges), R.SPEEDING_CHARGES_SQL),
    "fatal_no_airbag_crashes": (lambda t: R.fatal_no_airbag_crashes(t.person), R.FATAL_NO_AIRBAG_CRASHES_SQL),
    "injury_crashes": (lambda t: R.injury_crashes(t.person), R.INJURY_CRASHES_SQL),
    "property_damage_crashes": (lambda t: R.property_damage_crashes(t.damages), R.PROPERTY_DAMAGE_CRASHES_SQL),
    "units_in_injury_crashes": (
        lambda t: R.units_in_injury_crashes(t.person, t.units),
        R.UNITS_IN_INJURY_CRASHES_SQL,
    ),
    "units_without_property_damage": (
        lambda t: R.units_without_property_damage(t.units, t.damages),
        R.UNITS_WITHOUT_PROPERTY_DAMAGE_SQL,
    ),
    "top_vehicle_colours": (lambda t: R.top_vehicle_colours(t.units), R.TOP_VEHICLE_COLOURS_SQL),
    "top_licence_states": (lambda t: R.top_licence_states(t.person), R.TOP_LICENCE_STATES_SQL),
    "units_in_top_colours": (lambda t: R.units_in_top_colours(t.units), R.UNITS_IN_TOP_COLOURS_SQL),
    "body_style_frequency": (lambda t: PR.body_style_frequency(t.units), PR.BODY_STYLE_FREQUENCY_SQL),
    "commonest_vehicle_colour": (lambda t: PR.commonest_vehicle_colour(t.units), PR.COMMONEST_VEHICLE_COLOUR_SQL),
    "licence_state_ranking": (lambda t: PR.licence_state_ranking(t.person), PR.LICENCE_STATE_RANKING_SQL),
    "injury_make_ranking": (lambda t: PR.injury_make_ranking(t.person, t.units), PR.INJURY_MAKE_RANKING_SQL),
    "distinct_driver_zip_count": (lambda t: PR.distinct_driver_zip_count(t.person), PR.DISTINCT_DRIVER_ZIP_COUNT_SQL),
    "person_unit_pairs_per_crash": (
        lambda t: PR.person_unit_pairs_per_crash(t.person, t.units),
        PR.PERSON_UNIT_PAIRS_PER_CRASH_SQL,
    ),
    "speeding_triples_per_crash": (
        lambda t: PR.speeding_triples_per_crash(t.person, t.units, t.charges),
        PR.SPEEDING_TRIPLES_PER_CRASH_SQL,
    ),
    "crash_table_counts": (PR.crash_table_counts, PR.CRASH_TABLE_COUNTS_SQL),
    "make_measures": (lambda t: PR.make_measures(t.person, t.units, t.charges), PR.MAKE_MEASURES_SQL),
    "repeated_unit_rows": (lambda t: C.repeated_unit_rows(t.units), C.REPEATED_UNIT_ROWS_SQL),
    "orphan_person_rows": (lambda t: C.orphan_person_rows(t.person, t.units), C.ORPHAN_PERSON_ROWS_SQL),
    "repeated_person_rows": (lambda t: C.repeated_person_rows(t.person), C.REPEATED_PERSON_ROWS_SQL),
    "orphan_charge_rows": (lambda t: C.orphan_charge_rows(t.charges, t.person), C.ORPHAN_CHARGE_ROWS_SQL),
    "crash_dataset_load": (table_summary, TABLE_SUMMARY_SQL),
    "repeat_vehicle_crash_groups": (lambda t: repeat_vehicle_crash_groups(t.units), REPEAT_VEHICLE_CRASH_GROUPS_SQL),
    "speeding_triples_per_make": (
        lambda t: A.speeding_triples_per_make(t.person, t.units, t.charges),
        A.SPEEDING_TRIPLES_PER_MAKE_SQL,
    ),
    "unit_makes": (lambda t: VW.unit_makes(t.units), VW.UNIT_MAKES_SQL),
    "units_without_towing_text": (lambda t: VW.units_without_towing_text(t.units), VW.UNITS_WITHOUT_TOWING_TEXT_SQL),
    "killed_persons": (lambda t: VW.killed_persons(t.person), VW.KILLED_PERSONS_SQL),
    "non_female_persons": (lambda t: VW.non_female_persons(t.person), VW.NON_FEMALE_PERSONS_SQL),
    "ordinary_or_commercial_licence_persons": (
        lambda t: VW.ordinary_or_commercial_licence_persons(t.person),
        VW.ORDINARY_OR_COMMERCIAL_LICENCE_PERSONS_SQL,
    ),
    "injured_persons": (lambda t: VW.injured_persons(t.person), VW.INJURED_PERSONS_SQL),
    "recorded_property_damages": (lambda t: VW.recorded_property_damages(t.damages), VW.RECORDED_PROPERTY_DAMAGES_SQL),
    "multiple_death_persons": (lambda t: VW.multiple_death_persons(t.person), VW.MULTIPLE_DEATH_PERSONS_SQL),
    "units_with_damage_level": (lambda t: VW.units_with_damage_level(t.units), VW.UNITS_WITH_DAMAGE_LEVEL_SQL),
    "insured_severe_units": (lambda t: VW.insured_severe_units(t.units), VW.INSURED_SEVERE_UNITS_SQL),
    "units_in_fatal_crashes": (lambda t: VW.units_in_fatal_crashes(t.person, t.units), VW.UNITS_IN_FATAL_CRASHES_SQL),
    "damage_crashes": (lambda t: VW.damage_crashes(t.damages), VW.DAMAGE_CRASHES_SQL),
    "unit_row_count": (lambda t: VW.unit_row_count(t.units), VW.UNIT_ROW_COUNT_SQL),
    "make_frequency": (lambda t: VW.make_frequency(t.units), VW.MAKE_FREQUENCY_SQL),
    "colour_frequency": (lambda t: VW.colour_frequency(t.units), VW.COLOUR_FREQUENCY_SQL),
    "deaths_per_crash": (lambda t: VW.deaths_per_crash(t.person), VW.DEATHS_PER_CRASH_SQL),
    "crashes_over_deaths": (lambda t: VW.crashes_over_deaths(t.person), VW.CRASHES_OVER_DEATHS_SQL),
    "driver_zips_per_state": (lambda t: VW.driver_zips_per_state(t.person), VW.DRIVER_ZIPS_PER_STATE_SQL),
    "top_makes": (lambda t: VW.top_makes(t.units), VW.TOP_MAKES_SQL),
    "commonest_make_per_crash": (lambda t: VW.commonest_make_per_crash(t.units), VW.COMMONEST_MAKE_PER_CRASH_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def extract(request, data_root: Path, spark):
    folder = data_root / request.param
    if not folder.exists():
        pytest.skip(f"no {request.param} extract")
    return load_crash_tables(spark, str(folder)), duck(str(folder))


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(name, extract):
    tables, con = extract
    build, sql = CASES[name]
    df = build(tables)
    cols, expected = duck_rows(con, sql)
    assert df.columns == cols
    assert normalise([tuple(r) for r in df.collect()]) == normalise(expected)
