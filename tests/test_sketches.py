"""Tests that approximate aggregates stay within their documented error bounds."""

import pytest

from spendreach.plans import profiles
from spendreach.plans.inputs_sql import ACTIONS, HAS_PAIR, LEGACY_FOOTPRINTS, PAIR
from tests.support import connect_duckdb


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(result, exact_rows):
    """Assert that the last two columns match within 5% or 2, whichever is larger, and the rest exactly."""
    exact = {row[:-2]: row[-2:] for row in exact_rows}
    estimated = {row[:-2]: row[-2:] for row in map(tuple, result.collect())}
    assert estimated.keys() == exact.keys()
    for key, expected in exact.items():
        assert estimated[key] == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_footprint_sizes_are_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).execute(
        f"""WITH {ACTIONS}
        SELECT contract_name, fiscal_year, count(*), count(DISTINCT ({PAIR})) FILTER ({HAS_PAIR}),
            count(DISTINCT reference_piid)
        FROM actions WHERE contract_name IS NOT NULL AND fiscal_year IS NOT NULL GROUP BY ALL"""
    )
    assert_close_counts(
        profiles.approx_footprint_sizes(spark, folder), exact.fetchall()
    )


def test_approx_addressable_suppliers_are_within_tolerance(spark, folder):
    exact = connect_duckdb(folder).execute(f"""WITH {LEGACY_FOOTPRINTS}
        SELECT contract, count(DISTINCT ({PAIR})), count(DISTINCT vend_dunsnumber),
            count(DISTINCT vend_dunsnumber) FILTER (co_bus_size_determination_code = 'S')
        FROM footprints LEFT JOIN testing USING ({PAIR}) GROUP BY contract""")
    assert_close_counts(
        profiles.approx_addressable_suppliers(spark, folder), exact.fetchall()
    )


def test_approx_quantiles_are_observed_values_within_rank_error(spark, folder):
    exact = connect_duckdb(folder).execute(f"""WITH {ACTIONS}
        SELECT fiscal_year, level_1_category, list(dollars_obligated ORDER BY dollars_obligated)
        FROM actions WHERE fiscal_year IS NOT NULL AND level_1_category IS NOT NULL
            AND dollars_obligated IS NOT NULL GROUP BY ALL""")
    amounts_by_group = {
        (year, category): amounts for year, category, amounts in exact.fetchall()
    }
    result = profiles.approx_amount_quantiles(spark, folder).collect()
    assert len(result) == len(amounts_by_group)
    for year, category, count, *quantiles in result:
        amounts = amounts_by_group[year, category]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            rank_errors = [
                abs(rank - probability * count)
                for rank, a in enumerate(amounts, 1)
                if a == quantile
            ]
            assert rank_errors and min(rank_errors) <= 0.005 * count + 1
