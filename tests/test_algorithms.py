"""Tests comparing the distributed algorithms with pure Python reference implementations."""

from collections import Counter
from decimal import Decimal
from fractions import Fraction
from pathlib import Path
from random import Random

import numpy as np
import pytest

from spendreach.functions.suppliers import PROFILES
from spendreach.operators import graphs, matrices, tiles, trimming
from spendreach.plans import (
    addressable,
    addressable_sql,
    keys,
    strategy,
    strategy_sql,
    vehicles,
)
from spendreach.plans.inputs_sql import ACTIONS, PAIR, sum_dollars_sql
from spendreach.schema import CONTRACT, NAICS, PSC, build_schema
from spendreach.sources.tables import create_local_dataframe
from tests.support import (
    make_action,
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    read_output_table,
    write_tables,
)


@pytest.mark.parametrize("percent", [0, 2.5, 5, 28, 100])
def test_quantile_trim_matches_exact_arithmetic(spark, percent):
    rng = Random(percent)
    # With 21, 26 or 41 pairs, some of these percentiles fall exactly on a data point.
    shares_by_vehicle = {
        f"of {size}": [
            Fraction(rng.randint(1, 6), rng.randint(6, 60)) for _ in range(size)
        ]
        for size in (1, 2, 21, 26, 41, 300)
    }
    expected = []
    for contract, shares in shares_by_vehicle.items():
        sorted_shares = sorted(shares)
        position = Fraction(percent) * (len(shares) - 1) / 100
        low = sorted_shares[position.__floor__()]
        high = sorted_shares[position.__ceil__()]
        threshold = low + (position % 1) * (high - low)
        assert float(threshold) == pytest.approx(
            np.percentile(np.array(shares, float), percent)
        )
        expected += [
            (contract, float(s), float(threshold)) for s in shares if s >= threshold
        ]

    rows = [
        (name, float(share))
        for name, shares in shares_by_vehicle.items()
        for share in shares
    ]
    shares_df = create_local_dataframe(spark, rows, "contract string, frequency double")
    trimmed_df = trimming.quantile_trim(shares_df, percent)
    assert_rows_equal(trimmed_df.select(CONTRACT, "frequency", "threshold"), expected)


def test_rejects_out_of_range_percentile(spark):
    with pytest.raises(ValueError, match="between 0 and 100"):
        trimming.quantile_trim(
            create_local_dataframe(spark, [], "contract string, frequency double"), 101
        )


def test_overlaps_are_independent_of_tile_size(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(tiles, "VEHICLES_PER_BLOCK", 2)
    monkeypatch.setattr(tiles, "PAIRS_PER_SLICE", 9)
    sql_by_job = {
        strategy.vehicle_overlap: strategy_sql.VEHICLE_OVERLAP,
        addressable.reconcile_by_contract: addressable_sql.RECONCILE_BY_CONTRACT,
    }
    for job, sql in sql_by_job.items():
        assert_matches_sql(job(spark, awkward_dir), awkward_dir, sql)


def test_vehicle_families_span_long_nearest_neighbour_chains(spark):
    # Overlap increases along the chain, so each vehicle's nearest neighbour is the next one.
    chain_rows = [
        (f"V{edge + offset:02d}", f"link {edge}", str(n))
        for edge in range(12)
        for n in range(1 + edge**2)
        for offset in (0, 1)
    ]
    pair_counts = Counter(contract for contract, *_ in chain_rows)
    padding_rows = [
        (name, name, str(n))
        for name, count in pair_counts.items()
        for n in range(250 - count)
    ]
    rows = [*chain_rows, *padding_rows, ("alone", "x", "y")]
    footprints_df = create_local_dataframe(
        spark, rows, build_schema([CONTRACT, PSC, NAICS])
    )
    expected_family = [
        (f"V{n:02d}", f"V{n + 1 if n < 12 else 11:02d}", "V00", 13) for n in range(13)
    ]
    assert_rows_equal(
        graphs.vehicle_families(footprints_df),
        [*expected_family, ("alone", None, "alone", 1)],
    )


def test_award_traversal_handles_deep_chains_and_cycles(spark, tmp_path):
    edges = [(f"W{depth}", f"W{depth + 1}") for depth in range(20)]
    edges += [("W20", "W3"), ("W0", "W2"), ("elsewhere", "W1")]
    data_dir = write_tables(
        tmp_path,
        legacy_actions=[
            {
                "refidvid_piid": parent,
                "a_aid_acontid_piid": award,
                "obligatedamount": Decimal(1),
            }
            for parent, award in edges
        ],
        contract_inventory=[{"unique_contract_id": "W0", "contract_name": "A"}],
    )
    counts_by_depth = {0: 2, 1: 2} | dict.fromkeys(range(2, 20), 1)
    expected = [("A", depth, count, count) for depth, count in counts_by_depth.items()]
    assert_rows_equal(vehicles.indirect_vehicle_spend(spark, data_dir), expected)


def reference_greedy_selection(data_dir):
    connection = connect_duckdb(data_dir)
    footprints = {}
    for contract, *pair in connection.execute(
        f"WITH {ACTIONS} FROM footprints"
    ).fetchall():
        footprints.setdefault(contract, set()).add(tuple(pair))
    market_sql = (
        f"WITH {ACTIONS} SELECT {PAIR}, {sum_dollars_sql()} FROM testing GROUP BY ALL"
    )
    spend_by_pair = Counter(
        {row[:2]: row[2] for row in connection.execute(market_sql).fetchall()}
    )
    selections, covered_pairs, cumulative_gain = [], set(), 0
    while footprints and len(selections) < 10:
        gains = {
            c: sum(spend_by_pair[p] for p in pairs - covered_pairs)
            for c, pairs in footprints.items()
        }
        best = min(gains, key=lambda contract: (-gains[contract], contract))
        if gains[best] <= 0:
            break
        cumulative_gain += gains[best]
        selections.append(
            (
                len(selections) + 1,
                best,
                len(footprints[best] - covered_pairs),
                gains[best],
                cumulative_gain,
            )
        )
        covered_pairs |= footprints[best]
    return selections


def test_portfolio_matches_reference_greedy_selection(spark, any_dir):
    assert_rows_equal(
        strategy.greedy_vehicle_portfolio(spark, any_dir),
        reference_greedy_selection(any_dir),
    )


def test_marginal_gain_increases_once_negative_spend_pair_is_covered(spark, tmp_path):
    contract_pairs = [
        ("A", "good_1"),
        ("A", "loss_1"),
        ("B", "loss_1"),
        ("B", "fair_1"),
        ("C", "loss_1"),
    ]
    market_spend = [("good_1", 100), ("loss_1", -50), ("fair_1", 20)]
    actions = [
        make_action(0, "2015-01-05", contract, pair)
        for contract, pair in contract_pairs
    ]
    actions += [
        make_action(0, "2016-01-05", None, pair, amount)
        for pair, amount in market_spend
    ]
    data_dir = write_tables(tmp_path, contract_actions=actions)
    portfolio_df = strategy.greedy_vehicle_portfolio(spark, data_dir)
    assert_rows_equal(portfolio_df, [(1, "A", 2, 50, 50), (2, "B", 1, 20, 70)])


def collect_cells(df):
    return {
        (row.pos, name): row[name] for row in df.collect() for name in df.columns[1:]
    }


@pytest.mark.parametrize(
    ("job", "name"),
    [(keys.key_matrix_wide, "key_matrix"), (keys.value_matrix_wide, "value_matrix")],
)
def test_fully_pivoted_matrix_preserves_all_cells(
    spark, awkward_dir, output_dir, job, name
):
    matrix_rows = job(spark, awkward_dir, output_dir=output_dir).collect()
    column_prefixes = {"oasis": "oasis~2"}
    assert {"OASIS", "oasis"} <= {row.contract for row in matrix_rows}
    assert collect_cells(read_output_table(spark, output_dir, name)) == {
        (row.pos, f"{column_prefixes.get(row.contract, row.contract)}_{profile}"): row[
            str(profile).lower()
        ]
        for row in matrix_rows
        for profile in PROFILES
    }


def test_writes_single_table_with_exact_vehicle_labels_in_metadata(
    spark, tmp_path, output_dir
):
    labels = ["OASIS", "oasis", "oasis~2", *(f"V{n}" for n in range(117))]
    actions = [make_action(0, "2015-01-05", label) for label in labels]
    data_dir = write_tables(tmp_path / "input", contract_actions=actions)
    keys.key_matrix_wide(spark, data_dir, output_dir=output_dir)
    output_schema = read_output_table(spark, output_dir, "key_matrix").schema
    assert len(output_schema) == 961
    assert {
        (field.metadata[CONTRACT], field.metadata["profile"])
        for field in output_schema[1:]
    } == {(label, str(profile)) for label in labels for profile in PROFILES}

    keys.key_matrix_wide(spark, data_dir, contracts=["V1"], output_dir=output_dir)
    assert [path.name for path in Path(output_dir).glob("*.parquet")] == [
        "key_matrix.parquet"
    ]
    assert len(read_output_table(spark, output_dir, "key_matrix").columns) == 9


def test_chunked_padding_preserves_all_rows(spark, awkward_dir, monkeypatch):
    expected_df = keys.key_matrix_wide(spark, awkward_dir)
    monkeypatch.setattr(matrices, "_PADDING_RUN", 2)
    assert_rows_equal(matrices.pad_to_longest(expected_df.dropna()), expected_df)
