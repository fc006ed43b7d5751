"""Hand-built cases pinning the semantics of the ten analyses.

Every table is built from a default row with a few fields changed; the rows
are made up for the tests.  Ranked answers are compared in order.
"""

from __future__ import annotations

import pytest

from crashlens.plans import analyses as A
from tests.helpers import rows, sorted_rows


def ordered(df):
    return [tuple(r) for r in df.collect()]


def test_male_deaths_are_summed_and_threshold_is_strict(spark):
    person = rows(
        spark,
        "person",
        [{"DEATH_CNT": 3}, {"CRASH_ID": 2}, {"CRASH_ID": 2}, {"CRASH_ID": 2, "PRSN_GNDR_ID": "FEMALE"}],
    )
    assert ordered(A.male_fatality_crash_count(person)) == [(1,)]


def test_male_deaths_null_counts_nothing_and_all_null_has_no_sum(spark):
    person = rows(
        spark,
        "person",
        [
            {"DEATH_CNT": None},
            {"DEATH_CNT": 3},
            {"CRASH_ID": 2, "DEATH_CNT": None},
            {"CRASH_ID": 3, "PRSN_GNDR_ID": "male", "DEATH_CNT": 5},
        ],
    )
    assert sorted_rows(A.male_deaths_per_crash(person)) == [(1, 3, 2), (2, None, 1)]
    assert ordered(A.male_fatality_crash_count(person)) == [(1,)]
    assert ordered(A.male_fatality_crash_count(person, threshold=3)) == [(0,)]


def test_two_wheelers_are_case_sensitive_and_repeats_count(spark):
    units = rows(
        spark,
        "units",
        [
            {"VEH_BODY_STYL_ID": "MOTORCYCLE"},
            {"VEH_BODY_STYL_ID": "MOTORCYCLE"},
            {"VEH_BODY_STYL_ID": "POLICE MOTORCYCLE"},
            {"VEH_BODY_STYL_ID": "motorcycle"},
            {"VEH_BODY_STYL_ID": None},
        ],
    )
    assert ordered(A.two_wheeler_count(units)) == [(3,)]


def test_fatal_no_airbag_counts_each_car_once_and_null_make_ranks(spark):
    person = rows(spark, "person", [{}, {}])
    units = rows(
        spark,
        "units",
        [{"VEH_MAKE_ID": None}, {"VEH_MAKE_ID": "B"}, {}, {"VEH_BODY_STYL_ID": "PICKUP"}],
    )
    assert ordered(A.top_makes_fatal_no_airbag(person, units)) == [("A", 1), ("B", 1), (None, 1)]


def test_fatal_no_airbag_needs_all_three_on_one_row(spark):
    person = rows(
        spark,
        "person",
        [
            {"PRSN_AIRBAG_ID": "DEPLOYED, FRONT"},
            {"PRSN_TYPE_ID": "DRIVER OF MOTORCYCLE TYPE VEHICLE", "PRSN_INJRY_SEV_ID": "KILLED"},
            {"PRSN_INJRY_SEV_ID": "NOT INJURED"},
        ],
    )
    units = rows(spark, "units", [{}])
    assert ordered(A.top_makes_fatal_no_airbag(person, units)) == []


def test_licensed_hit_and_run_any_person_licence_qualifies(spark):
    person = rows(
        spark,
        "person",
        [
            {"DRVR_LIC_CLS_ID": "UNLICENSED"},
            {"PRSN_TYPE_ID": "PEDESTRIAN", "DRVR_LIC_CLS_ID": "NA"},
            {"CRASH_ID": 2, "DRVR_LIC_CLS_ID": None},
        ],
    )
    units = rows(spark, "units", [{}, {}, {"CRASH_ID": 2}])
    assert ordered(A.licensed_hit_and_run_count(person, units)) == [(2,)]


def test_non_female_state_counts_people_not_crashes(spark):
    person = rows(
        spark,
        "person",
        [{}, {"PRSN_GNDR_ID": "UNKNOWN"}, {"PRSN_GNDR_ID": "FEMALE"}, {"PRSN_GNDR_ID": None}],
    )
    assert ordered(A.top_state_non_female(person)) == [("S1", 2)]


def test_non_female_state_null_state_can_win(spark):
    person = rows(spark, "person", [{}, {"DRVR_LIC_STATE_ID": None}, {"DRVR_LIC_STATE_ID": None}])
    assert ordered(A.top_state_non_female(person)) == [(None, 2)]


def test_non_female_state_without_rows_is_empty(spark):
    person = rows(spark, "person", [{"PRSN_GNDR_ID": "FEMALE"}])
    assert ordered(A.top_state_non_female(person)) == []


def test_injury_band_checks_every_units_column(spark):
    person = rows(spark, "person", [{"PRSN_INJRY_SEV_ID": "NA"}])
    units = rows(
        spark,
        "units",
        [{"EXTRA": None}] + [{"VEH_MAKE_ID": m} for m in "BCDEFG"],
    )
    assert ordered(A.injury_makes_rank_band(person, units)) == [(3, "D", 1), (4, "E", 1), (5, "F", 1)]


def test_injury_band_with_fewer_than_three_makes_is_empty(spark):
    person = rows(spark, "person", [{}])
    units = rows(spark, "units", [{}, {"VEH_MAKE_ID": "B"}])
    assert ordered(A.injury_makes_rank_band(person, units)) == []


def test_injury_band_counts_units_once_per_crash_however_many_injured(spark):
    person = rows(spark, "person", [{}, {}, {}, {"CRASH_ID": 2, "PRSN_INJRY_SEV_ID": "NOT INJURED"}])
    units = rows(
        spark,
        "units",
        [{"VEH_MAKE_ID": "A"}, {"VEH_MAKE_ID": "B"}, {"VEH_MAKE_ID": "B"}, {"VEH_MAKE_ID": "C"}]
        + [{"CRASH_ID": 2, "VEH_MAKE_ID": "Z"}] * 5,
    )
    assert ordered(A.injury_makes_rank_band(person, units, lo=1, hi=5)) == [
        (1, "B", 2),
        (2, "A", 1),
        (3, "C", 1),
    ]


def test_ethnicity_pairs_multiply_and_ties_are_kept(spark):
    person = rows(spark, "person", [{}, {"PRSN_ETHNICITY_ID": "G2"}])
    units = rows(spark, "units", [{}, {}, {"VEH_BODY_STYL_ID": "BUS"}])
    assert sorted_rows(A.top_ethnicity_per_body_style(person, units)) == [
        ("BUS", "G1", 1),
        ("BUS", "G2", 1),
        ("VAN", "G1", 2),
        ("VAN", "G2", 2),
    ]


def test_null_ethnicity_scores_zero_and_wins_only_alone(spark):
    person = rows(
        spark,
        "person",
        [
            {},
            {"PRSN_ETHNICITY_ID": None},
            {"PRSN_ETHNICITY_ID": None},
            {"CRASH_ID": 2, "PRSN_ETHNICITY_ID": None},
        ],
    )
    units = rows(spark, "units", [{}, {"CRASH_ID": 2, "VEH_BODY_STYL_ID": "BUS"}])
    assert sorted_rows(A.top_ethnicity_per_body_style(person, units)) == [("BUS", None, 0), ("VAN", "G1", 1)]


def test_alcohol_zips_pair_with_each_car(spark):
    person = rows(spark, "person", [{}, {"DRVR_ZIP": None}, {"PRSN_ALC_RSLT_ID": "POSITIVE"}])
    units = rows(spark, "units", [{}, {}, {"VEH_BODY_STYL_ID": "TRUCK"}])
    assert ordered(A.top_zips_alcohol(person, units)) == [("75001", 2)]


def test_insured_severe_reads_first_number_of_either_scale(spark):
    units = rows(
        spark,
        "units",
        [
            {},
            {},
            {"CRASH_ID": 2, "VEH_DMAG_SCL_1_ID": "DAMAGED 4 OF 7"},
            {"CRASH_ID": 3, "VEH_DMAG_SCL_1_ID": "NO DAMAGE"},
            {"CRASH_ID": 4, "VEH_DMAG_SCL_1_ID": None, "VEH_DMAG_SCL_2_ID": "DAMAGED 10"},
            {"CRASH_ID": 5, "VEH_DMAG_SCL_1_ID": "DAMAGED 99999999999"},
            {"CRASH_ID": 6, "FIN_RESP_TYPE_ID": "liability insurance"},
        ],
    )
    damages = rows(spark, "damages", [{"CRASH_ID": 99}])
    assert ordered(A.insured_severe_no_property_count(units, damages)) == [(2,)]


def test_insured_severe_any_property_text_excludes_the_crash(spark):
    units = rows(spark, "units", [{}, {"CRASH_ID": 2}, {"CRASH_ID": None}, {"CRASH_ID": None}])
    damages = rows(
        spark,
        "damages",
        [{"DAMAGED_PROPERTY": "NONE"}, {"CRASH_ID": 2, "DAMAGED_PROPERTY": None}, {"CRASH_ID": None}],
    )
    assert ordered(A.insured_severe_no_property_count(units, damages)) == [(2,)]


def test_speeding_triples_multiply_without_car_filter(spark):
    person = rows(spark, "person", [{}, {}, {}, {"DRVR_LIC_STATE_ID": None}])
    units = rows(spark, "units", [{}, {"VEH_BODY_STYL_ID": "TRUCK"}, {"VEH_COLOR_ID": None}])
    charges = rows(spark, "charges", [{}, {"CHARGE": "FAIL TO CONTROL SPEED"}, {"CHARGE": "unsafe speed"}])
    assert ordered(A.top_makes_speeding(person, units, charges)) == [("A", 12)]


def test_speeding_colour_cut_lets_null_take_a_place(spark):
    # Eleven colours with falling counts; null holds the most rows, so only
    # nine real colours pass and the tenth-ranked real colour is cut.
    colours = [None] * 12 + [f"C{i:02d}" for i in range(1, 11) for _ in range(12 - i)]
    units = rows(spark, "units", [{"VEH_COLOR_ID": c, "VEH_MAKE_ID": c or "NULL"} for c in colours])
    person = rows(spark, "person", [{}])
    charges = rows(spark, "charges", [{}])
    top = A.speeding_triples_per_make(person, units, charges)
    makes = {r["VEH_MAKE_ID"] for r in top.collect()}
    assert makes == {f"C{i:02d}" for i in range(1, 10)}


@pytest.mark.parametrize("copies", [1, 2])
def test_doubling_person_doubles_pair_counts_but_not_key_set_filters(spark, copies):
    person = rows(spark, "person", [{}, {"CRASH_ID": 2, "PRSN_ETHNICITY_ID": "G2"}])
    units = rows(spark, "units", [{}, {"CRASH_ID": 2, "VEH_MAKE_ID": "B"}])
    charges = rows(spark, "charges", [{}, {"CRASH_ID": 2}])
    many = person
    for _ in range(copies - 1):
        many = many.unionByName(person)
    assert ordered(A.top_makes_fatal_no_airbag(many, units)) == [("A", 1), ("B", 1)]
    assert ordered(A.licensed_hit_and_run_count(many, units)) == [(2,)]
    assert sorted_rows(A.top_ethnicity_per_body_style(many, units)) == [("VAN", "G1", copies), ("VAN", "G2", copies)]
    assert ordered(A.top_zips_alcohol(many, units)) == [("75001", 2 * copies)]
    assert ordered(A.top_makes_speeding(many, units, charges)) == [("A", copies), ("B", copies)]
