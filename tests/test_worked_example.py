"""Tests for job outputs and parameters, using hand-calculated results for fifteen contract actions."""

from datetime import date

import pytest

from spendreach import Period, Profile, SetAside
from spendreach.functions.dates import TESTING_PERIOD, TRAINING_PERIOD
from spendreach.operators import addressability, footprints, pool, prepare, set_asides
from spendreach.plans import addressable, keys, shares, strategy, vehicles
from spendreach.schema import AMOUNT, REPORTED_ACTIONS, EIGHT_A, PROFILE, SIZE
from spendreach.sources.tables import Extract
from tests.support import assert_rows_equal, read_output_table

R425 = ("R425", "541611")
D302 = ("D302", "541512")
SOFTWARE = ("7030", "511210")


@pytest.fixture(scope="module")
def training(spark, worked_dir):
    return Extract(spark, worked_dir, REPORTED_ACTIONS).signed_in(TRAINING_PERIOD)


@pytest.fixture(scope="module")
def market(spark, worked_dir):
    return Extract(spark, worked_dir, REPORTED_ACTIONS).signed_in(TESTING_PERIOD)


def ids(df):
    return sorted(row.action_id for row in df.collect())


def test_missing_flags_are_defaulted_by_fill_flags_but_not_recode_size(market):
    missing_flags_df = market.filter("action_id = 7")
    assert_rows_equal(
        prepare.fill_flags(missing_flags_df).select(*PROFILE, EIGHT_A),
        [("O", "NO", "NO", "NO")],
    )
    assert_rows_equal(
        prepare.recode_size(market).select(SIZE).distinct(), [("YES",), ("NO",), ("",)]
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [("A", 2, 305), ("B", 1, 65)]),
        ({"contracts": ["B", "unknown"]}, [("B", 1, 65)]),
        ({"contracts": []}, []),
        ({"profile": Profile()}, [("A", 2, 140), ("B", 1, 60)]),
        ({"training": Period.fiscal(2014)}, [("A", 1, 320)]),
        (
            {"testing": Period(date(2016, 2, 29), date(2016, 2, 29))},
            [("A", 2, 40), ("B", 1, 40)],
        ),
        ({"testing": Period.fiscal(2020)}, [("A", 2, 0), ("B", 1, 0)]),
    ],
)
def test_addressable_spend(spark, worked_dir, options, expected):
    assert_rows_equal(
        addressable.addressable_spend(spark, worked_dir, **options), expected
    )


def test_duplicate_join_keys_do_not_inflate_spend(training, market):
    footprints_df = footprints.build_contract_footprints(training)
    result_df = addressability.addressable_by_pair(
        footprints_df.union(footprints_df), market
    )
    assert_rows_equal(result_df, [("A", 2, 305), ("B", 1, 65)])


def test_profile_matches_exactly_but_disabled_set_aside_flags_do_not_filter(
    spark, worked_dir
):
    exact_match_df = addressable.addressable_spend_by_profile(
        spark, worked_dir, contracts=["A"], profile=Profile()
    )
    assert_rows_equal(exact_match_df, [("A", "O", "NO", "NO", 2, 140)])
    unfiltered_df = addressable.addressable_by_set_aside(
        spark, worked_dir, setting=SetAside()
    )
    assert_rows_equal(
        unfiltered_df.select("contract", "addressable_obligations"),
        [("A", 305), ("B", 65)],
    )
    small_business_df = addressable.addressable_by_set_aside(
        spark, worked_dir, setting=SetAside(sb=True)
    )
    assert_rows_equal(
        small_business_df.select("contract", "addressable_obligations"),
        [("A", 165), ("B", 5)],
    )


def test_each_set_aside_option_filters_on_corresponding_flag(training):
    veteran = SetAside(sb=True, wo=True, vo=True)
    eight_a = SetAside(eighta=True)
    result_df = set_asides.set_aside_breakdown(training, [veteran, eight_a], AMOUNT)
    assert_rows_equal(
        result_df,
        [
            ("A", True, True, True, False, *R425, -30),
            ("B", False, False, False, True, *R425, 50),
        ],
    )


def test_contract_totals_include_undated_actions(spark, worked_dir):
    expected = [("A", 5519, 270, 410), ("B", 45, 50, -5)]
    assert_rows_equal(vehicles.contract_totals(spark, worked_dir), expected)


@pytest.mark.parametrize(("contract", "dollars"), [("A", 305), ("unknown", 0)])
def test_notebook_report(spark, worked_dir, contract, dollars):
    assert_rows_equal(
        addressable.notebook_report(spark, worked_dir, contract=contract),
        [
            ("category", "Services", 70),
            ("category", "IT", 200),
            ("addressable", contract, dollars),
        ],
    )


def test_reconciliation_is_sorted_and_self_matches_equal_vehicle_totals(
    spark, worked_dir
):
    rows = addressable.reconcile_by_contract(spark, worked_dir).collect()
    assert rows == [("A", "A", 270), ("A", "B", 50), ("B", "A", 70), ("B", "B", 50)]


def test_capture_rates(spark, worked_dir):
    expected = [("A", 90, -5, 220, 90 / 305), ("B", -5, 10, 60, -5 / 65)]
    assert_rows_equal(strategy.capture_rates(spark, worked_dir), expected)


def test_pull_keys_reads_stored_pool(spark, worked_dir, empty_dir, output_dir):
    pool_df = keys.addressability_pool(spark, worked_dir, output_dir=output_dir)
    assert pool_df.count() == 24
    assert pool.pull_keys(pool_df, "A", size="S").count() == 8

    selected_keys_df = keys.pull_keys(
        spark, empty_dir, contract="B", profile=Profile("S"), pool_dir=output_dir
    )
    assert_rows_equal(selected_keys_df, [("B", *R425, "R425_541611_S_NO_NO")])

    keys.addressability_pool(
        spark, worked_dir, training=Period.fiscal(2014), output_dir=output_dir
    )
    assert read_output_table(spark, output_dir, "key_pool").count() == 8


def test_unmatched_keys_have_zero_value(spark, worked_dir, output_dir):
    keys.key_values(spark, worked_dir, output_dir=output_dir)
    values = [
        row.key_value
        for row in read_output_table(spark, output_dir, "key_values").collect()
    ]
    assert sorted(values) == [-5, -5, *[0] * 16, 10, 10, 60, 60, 80, 160]


def test_proportions_use_market_totals_as_denominator(spark, worked_dir):
    assert_rows_equal(
        shares.pair_proportions(spark, worked_dir).filter("contract = 'A'"),
        [
            ("A", *R425, 10, 1, 4, 10 / 1265, 0.25),
            ("A", *D302, 80, 1, 2, 80 / 1265, 0.5),
            ("A", *SOFTWARE, 320, 1, 1, 320 / 1265, 1.0),
        ],
    )


def test_percentiles_are_interpolated(spark, worked_dir):
    expected = [("A", 3, 0.275, 0.95), ("B", 1, 0.25, 0.25)]
    assert_rows_equal(shares.frequency_quantiles(spark, worked_dir), expected)


def test_small_business_report_is_stored_with_its_thresholds(
    spark, worked_dir, output_dir
):
    shares.small_business_report(spark, worked_dir, output_dir=output_dir)
    assert_rows_equal(
        read_output_table(spark, output_dir, "small_business_report"),
        [
            ("A", *D302, 160, 1, 80, 1),
            ("A", *SOFTWARE, 320, 1, 0, 0),
            ("B", *R425, 5, 2, 40, 1),
        ],
    )
    thresholds_df = read_output_table(spark, output_dir, "trim_thresholds").select(
        "contract", "threshold"
    )
    assert_rows_equal(thresholds_df, [("A", 0.275), ("B", 0.25)])

    shares.small_business_report(
        spark, worked_dir, percent=0, agency=None, output_dir=output_dir
    )
    assert read_output_table(spark, output_dir, "small_business_report").count() == 4


def test_vehicles_are_filtered_by_agency_and_tier(spark, worked_dir):
    assert vehicles.select_vehicles(spark, worked_dir).count() == 4
    assert vehicles.select_vehicles(spark, worked_dir, agency="other").isEmpty()
    assert vehicles.select_vehicles(spark, worked_dir, tier="TIER 1").isEmpty()
