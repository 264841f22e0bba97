"""Job tests with hand-computed results on small inputs covering ties, nulls and duplicates."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from spendreach import Profile, schema
from spendreach.plans import (
    addressable,
    archive,
    corrections,
    keys,
    predictions,
    profiles,
    shares,
    strategy,
    supplier_types,
    vehicles,
)
from spendreach.schema import AMOUNT, BIC_LABEL, CATEGORY, SIZE
from tests.support import (
    make_action,
    assert_rows_equal,
    make_change,
    read_output_table,
    write_tables,
)

FY15, FY16 = "2015-01-05", "2016-01-05"


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that appends the given tables and runs a job on all data the test has written."""

    def run_job(job, options=None, **tables):
        for row_index, record in enumerate(tables.get("legacy_actions", [])):
            tables["legacy_actions"][row_index] = {
                **record,
                schema.ROW_INDEX: row_index,
            }
        return job(spark, write_tables(tmp_path, **tables), **options or {})

    return run_job


def make_legacy_action(
    dollars, supplier=None, size=None, signed=FY16, pair="R_1", parent=None, **columns
):
    psc, naics = pair.split("_")
    return {
        schema.LEGACY_AMOUNT: None if dollars is None else Decimal(dollars),
        schema.SUPPLIER: supplier,
        schema.LEGACY_SIZE: size,
        schema.LEGACY_DATE_SIGNED: signed,
        schema.LEGACY_PSC: psc,
        schema.NAICS: naics,
        schema.LEGACY_PARENT_ID: parent,
        **columns,
    }


def make_funded_legacy_action(agency, *args, **columns):
    return make_legacy_action(*args, funding_agency_name=agency, **columns)


def make_inventory_record(contract_id, contract, tier="BIC"):
    return dict(
        zip(schema.INVENTORY.schema.names, (contract_id, contract, "GSA", tier))
    )


def make_order_action(parent, *args, **columns):
    return make_action(0, *args, reference_piid=parent, **columns)


def make_key_list(*texts, list_id=1):
    return [{"list_id": list_id, "key_text": text} for text in texts]


MARKET_ACTIONS = [
    *[make_action(1, FY16, None, "R_1", 5)] * 2,
    make_action(2, FY16, None, "R_1", 7, **{SIZE: "S"}),
    make_action(3, FY16, None, "D_2", None),
    make_action(4, FY16, None, ("R", None), 100),
    make_action(5, FY15, None, "R_1", 100),
]


def test_match_keys(run):
    entries = make_key_list(
        "R_1_O_NO_NO", "R_1_O_NO_NO", "D_2", "D_2_O_NO_NO", "R_", None
    )
    matched_df = run(
        keys.match_keys, contract_actions=MARKET_ACTIONS, key_lists=entries
    )
    assert_rows_equal(
        matched_df,
        [*[(1, "R", "1", 5, False, True)] * 2, (3, "D", "2", None, True, True)],
    )


def test_key_list_audit(run):
    entries = make_key_list(
        "R_1", " r-1", " r-1", "r_1_s_no_no", "d_2", "X_9", "", None
    )
    audit_df = run(
        keys.key_list_audit, contract_actions=MARKET_ACTIONS, key_lists=entries
    )
    repaired_rows = [
        (" r-1", "R_1", 17),
        ("r_1_s_no_no", "R_1_S_NO_NO", 7),
        ("d_2", "D_2", 0),
    ]
    assert_rows_equal(audit_df.drop("list_id"), [*repaired_rows, ("X_9", None, 0)])


def test_price_supplied_pool(run):
    entries = make_key_list(
        "R_1_O_NO_NO", "R_1_O_NO_NO", "R_1", "D_2_O_NO_NO", "", None
    )
    assert_rows_equal(
        run(
            keys.price_supplied_pool, contract_actions=MARKET_ACTIONS, key_lists=entries
        ).drop("list_id"),
        [*[("R_1_O_NO_NO", 10), (None, None)] * 2, ("R_1", 0), ("D_2_O_NO_NO", 0)],
    )


def test_pull_keys_by_suffix(run):
    entries = make_key_list(
        "R_YES_NO_NO", "R_YES_NO_NO", "O_NO_YES", "O_NO_YES\n", "s_no_no", None
    )
    matched_df = run(
        keys.pull_keys_by_suffix,
        key_lists=entries + make_key_list("S_NO_NO", list_id=2),
    )
    small_business_rows = [(1, "S_NO_NO", "R_YES_NO_NO")] * 2
    assert_rows_equal(
        matched_df,
        [*small_business_rows, (1, "O_NO_YES", "O_NO_YES"), (2, "S_NO_NO", "S_NO_NO")],
    )
    assert_rows_equal(
        run(keys.pull_keys_by_suffix, {"list_id": 1, "profile": Profile("S")}),
        small_business_rows,
    )


INVENTORY = [
    *[make_inventory_record("a", "A")] * 2,
    make_inventory_record("b", "B", "TIER 1"),
    make_inventory_record(None, "C", "TIER 0"),
]


def test_unlisted_contract_ids(run):
    amounts_by_parent = {"a": 1, "b": 2, "x": None, "": 4, None: 8}
    actions = [
        make_order_action(parent, None, "A", dollars=amount)
        for parent, amount in amounts_by_parent.items()
    ] * 2
    actions.append(make_order_action("y", FY16))
    assert_rows_equal(
        run(
            vehicles.unlisted_contract_ids,
            contract_actions=actions,
            contract_inventory=INVENTORY,
        ),
        [("A", "b", 2, 4, True), ("A", "x", 2, 0, False)],
    )


def test_vehicle_label_agreement(run):
    actions = [
        *[make_order_action("a", None, "A", dollars=3)] * 2,
        make_order_action(None, FY16),
    ]
    actions.append(make_order_action("b", FY16, "A", dollars=None, **{BIC_LABEL: ""}))
    tables = {"contract_actions": actions, "contract_inventory": INVENTORY}
    single_source_rows = [
        ("A", True, False, False, 1, 0),
        ("B", False, False, True, 1, 0),
    ]
    expected = [("A", True, True, True, 2, 6), *single_source_rows]
    assert_rows_equal(run(vehicles.vehicle_label_agreement, **tables), expected)


def test_tier_coverage(run):
    orders = [("a", "R_1"), ("a", "R_1"), ("a", "E_3"), ("b", "R_1"), (None, "D_2")]
    actions = [make_order_action(parent, FY15, None, pair) for parent, pair in orders]
    actions += [*MARKET_ACTIONS, make_action(6, FY16, None, "E_3", 3)]
    assert_rows_equal(
        run(
            strategy.tier_coverage,
            contract_actions=actions,
            contract_inventory=INVENTORY,
        ),
        [
            ("BIC", 2, 20, 3, 20 / 120),
            ("TIER 1", 1, 17, 0, 17 / 120),
            ("TIER 0", 0, 0, 0, 0.0),
        ],
    )


def test_trim_order_comparison(run):
    # A's shares of R_1, R_2 and R_3: 1/2, 1/2 and 1/3 of all actions; 1/2, 1 and 1 of small-business actions.
    sizes_by_pair = {"R_1": ["S", "YES"], "R_2": ["S", None], "R_3": ["S", "O", "O"]}
    actions = [
        make_order_action(
            None if i else "a", FY16, None, pair, 10 ** int(pair[-1]), **{SIZE: size}
        )
        for pair in sizes_by_pair
        for i, size in enumerate(sizes_by_pair[pair])
    ]
    assert_rows_equal(
        run(
            shares.trim_order_comparison,
            contract_actions=actions,
            contract_inventory=INVENTORY,
        ),
        [("A", "trim_first", 2, 120), ("A", "filter_first", 2, 1100)],
    )


def test_reporting_lag(run):
    arrivals = [(12, 5), (12, 5), (13, None), (31, 7)]
    actions = [
        make_action(0, FY16, dollars=amount, reported_at=datetime(2016, 1, day, 23, 59))
        for day, amount in arrivals
    ]
    actions.append(make_action(0, None))
    lag_df = run(profiles.reporting_lag, {"waits": [6, 7, 8]}, contract_actions=actions)
    assert_rows_equal(
        lag_df, [(2016, 6, 0, 0, 0.0), (2016, 7, 2, 10, 0.5), (2016, 8, 3, 10, 0.75)]
    )


def test_addressable_spend_as_of(run):
    def make_reported(day, *args):
        return make_action(0, *args, reported_at=datetime(2016, 3, day, 23, 59))

    actions = [
        make_reported(2, FY15, "A", "R_1"),
        make_reported(3, FY15, "A", "D_2"),
        make_reported(1, FY15, None, "R_1"),
    ]
    actions += [
        *[make_reported(2, FY16, "B", "R_1", 5)] * 2,
        make_reported(1, FY16, None, "D_2", 7),
    ]
    as_of_dates = [date(2016, 3, day) for day in (1, 2, 3)]
    result_df = run(
        addressable.addressable_spend_as_of,
        {"days": as_of_dates},
        contract_actions=actions,
    )
    assert_rows_equal(
        result_df, [(as_of_dates[1], "A", 1, 10), (as_of_dates[2], "A", 2, 17)]
    )


def test_extract_quality_profile(run):
    valid_fields = dict.fromkeys(schema.FLAGS, "NO") | {SIZE: "S", CATEGORY: "IT"}
    actions = [
        *[make_action(1, "2017-09-30", dollars=2, **valid_fields)] * 2,
        make_action(
            2,
            "2017-10-01",
            None,
            ("", "1"),
            8,
            **valid_fields | {SIZE: "s", schema.WOMEN: ""}
        ),
        make_action(
            3, None, dollars=None, **valid_fields | {SIZE: None, schema.EIGHT_A: "Y"}
        ),
    ]
    action_2_issues = ["date_out_of_range", "missing_code", "odd_size", "missing_flag"]
    action_3_issues = ["missing_date", "missing_amount", "missing_size", "odd_flag"]
    expected = [
        (name, 1, 8 if name in action_2_issues else 0, 0.25)
        for name in action_2_issues + action_3_issues
    ]
    expected += [("repeated_id", 2, 4, 0.5), ("missing_category", 0, 0, 0.0)]
    assert_rows_equal(
        run(profiles.extract_quality_profile, contract_actions=actions), expected
    )


def test_assemble_columns(run):
    award_col = schema.AWARD_ID
    amount_col = schema.LEGACY_AMOUNT
    cells = [
        (1, award_col, "W"),
        (1, award_col, "W"),
        (1, amount_col, " -7.125"),
        (1, "ag_name", ""),
    ]
    cells += [
        (2, award_col, None),
        (2, amount_col, "$5"),
        (2, "AG_NAME", "x"),
        (3, amount_col, "1"),
    ]
    records = [dict(zip(schema.LEGACY_CELLS.schema.names, cell)) for cell in cells]
    assembled_df = run(archive.assemble_columns, legacy_cells=records)
    expected = [(1, "W", Decimal("-7.13"), None), (2, None, None, None)]
    assert_rows_equal(
        assembled_df.select("row_index", award_col, amount_col, "ag_name"), expected
    )


def test_small_business_scorecard(run):
    records = [
        make_funded_legacy_action("X", 23, None, "S"),
        make_funded_legacy_action("X", 77),
        make_funded_legacy_action("X", 5, signed="junk"),
    ]
    records += [
        *[make_funded_legacy_action("", 5, None, "S")] * 2,
        make_funded_legacy_action(None, 190, None, "O"),
        make_funded_legacy_action(None, None),
    ]
    assert_rows_equal(
        run(supplier_types.small_business_scorecard, legacy_actions=records),
        [("X", 2016, 100, 23, 0.23, 0), (None, 2016, 200, 10, 0.05, 36)],
    )


def test_set_aside_candidates(run):
    small_suppliers = {
        "ripe_1": ["1", "1", "2"],
        "even_1": ["1", "2", "3", "4"],
        "few_1": ["1", "1", None],
    }
    records = [
        make_legacy_action(1, supplier, "S", pair=pair)
        for pair in small_suppliers
        for supplier in small_suppliers[pair]
    ]
    records += [make_legacy_action(4, "9", None, pair=pair) for pair in small_suppliers]
    candidates_df = run(supplier_types.set_aside_candidates, legacy_actions=records)
    assert_rows_equal(candidates_df, [("ripe", "1", 2, 3, 4)])


def test_supplier_concentration(run):
    sales = [
        (20, "2"),
        (20, "2"),
        (40, "1"),
        (20, "3"),
        (-5, "4"),
        (None, "5"),
        (99, None),
    ]
    tables = {
        "legacy_actions": [make_legacy_action(*sale, parent="a") for sale in sales]
    }
    result_df = run(
        supplier_types.supplier_concentration, contract_inventory=INVENTORY, **tables
    )
    assert_rows_equal(result_df, [("A", 3, 100, "1", 0.4, 0.36)])


def test_agency_addressable_spend(run):
    records = [
        make_legacy_action(1, signed="2015/09/30", parent="a"),
        *[make_funded_legacy_action("X", 5, parent="a")] * 2,
    ]
    records += [
        make_funded_legacy_action("X", 7, parent="b"),
        make_funded_legacy_action("", None),
        make_funded_legacy_action("Y", 9, pair="D_2"),
    ]
    tables = {"legacy_actions": records, "contract_inventory": INVENTORY}
    expected = [("A", "X", 17, 10), ("A", None, 0, 0)]
    assert_rows_equal(run(strategy.agency_addressable_spend, **tables), expected)


def test_spend_under_management(run):
    inventory = [
        *INVENTORY,
        make_inventory_record("a", None, "TIER 2"),
        make_inventory_record("c", "C", "bic"),
    ]
    records = [
        *[make_funded_legacy_action("X", 3, parent="a")] * 2,
        make_funded_legacy_action("X", 2, parent="c"),
        make_funded_legacy_action("X", None),
    ]
    records += [
        make_funded_legacy_action("", amount, signed="junk", parent="b")
        for amount in (5, -5)
    ]
    dated_rows = [(2016, "X", "BIC", 2, 6, 0.75), (2016, "X", "NONE", 2, 2, 0.25)]
    assert_rows_equal(
        run(
            strategy.spend_under_management,
            legacy_actions=records,
            contract_inventory=inventory,
        ),
        [*dated_rows, (None, None, "TIER 1", 2, 0, None)],
    )


def test_off_vehicle_purchases(run):
    signed_dates = ["2015-01-04", "2015-01-05", "2016-01-05", "2016-01-06"]
    records = [make_legacy_action(1, "7", signed=day) for day in signed_dates] + [
        make_legacy_action(1, "7", parent="unlisted")
    ]
    records += [
        make_legacy_action(1, "7", signed=FY15, parent=parent)
        for parent in ("z", "a", "a")
    ]
    records += [
        make_legacy_action(1, "7", parent="b"),
        make_legacy_action(1, None),
        make_legacy_action(1, "7", pair="R_2"),
    ]
    tables = {
        "legacy_actions": records,
        "contract_inventory": [*INVENTORY, make_inventory_record("z", "Z")],
    }
    result_df = run(strategy.off_vehicle_purchases, **tables)
    expected = [(row_index, "A", date(2015, 1, 5)) for row_index in (1, 2, 4)]
    assert_rows_equal(
        result_df.select("row_index", "contract", "last_sale_date"), expected
    )


def test_build_award_table(run, spark, output_dir):
    duplicate_record = make_legacy_action(10, "1", "S", FY16)
    award_key = {schema.AWARD_ID: "W"}
    records = [
        duplicate_record,
        make_legacy_action(-3, "2", "", FY16),
        make_legacy_action(None, "3", "O", "junk", parent="p"),
        duplicate_record,
    ]
    records = [
        record | award_key
        for record in (*records, make_legacy_action(1, "4", "O", FY15))
    ] + [make_legacy_action(9)]
    awards_df = run(
        archive.build_award_table, {"output_dir": output_dir}, legacy_actions=records
    )
    date_range = date(2015, 1, 5), date(2016, 1, 5)
    assert_rows_equal(
        awards_df, [("W", 4, *date_range, 8, -3, "2", "S", None, "p", "R", "1")]
    )
    assert_rows_equal(
        read_output_table(spark, output_dir, "quarantined_records").select("row_index"),
        [(5,)],
    )


def test_categorize_legacy_actions(run, spark, output_dir):
    def make_record(description, pair, signed):
        return make_legacy_action(
            1, pair=pair, signed=signed, cd_descofcontreq=description
        )

    labelled_pairs = [
        ("R_1", "IT"),
        ("R_1", "IT"),
        ("R_1", "Fuel"),
        ("D_1", "Fuel"),
        ("D_1", "IT"),
    ]
    actions = [
        make_action(0, None, None, pair, **{CATEGORY: category})
        for pair, category in labelled_pairs
    ]
    records = [
        *[make_record("new laptops", "R_1", FY15)] * 2,
        make_record("new diesel", "D_1", FY15),
    ]
    records += [make_record("DIESEL, 5 t", "X_1", FY15), make_record(None, "_1", FY16)]
    records += [
        make_record("diesel", pair, "junk") for pair in ("R_1", "R_1", "R_1", "D_1")
    ]
    tables = {"legacy_actions": records, "contract_actions": actions}
    result_df = run(
        predictions.categorize_legacy_actions, {"output_dir": output_dir}, **tables
    )
    expected = [
        (3, None, "Fuel", "Fuel"),
        (4, None, "IT", "IT"),
        (5, "IT", "Fuel", "IT"),
    ]
    assert_rows_equal(result_df.filter("row_index IN (3, 4, 5)"), expected)
    assert_rows_equal(
        read_output_table(spark, output_dir, "category_model_quality"), [(4, 0.25)]
    )


def test_addressable_spend_after_corrections(run):
    redelivered_action = make_action(
        2, FY16, "", dollars=5, reported_at=datetime(2017, 1, 1)
    )
    actions = [
        make_action(1, FY15, "A"),
        make_action(2, FY16, dollars=5),
        redelivered_action,
        make_action(3, FY16, dollars=2),
    ]
    changes = [
        make_change(change_id, 1, make_action(3, FY16, dollars=10 * change_id))
        for change_id in (1, 2, 2)
    ]
    tables = {"contract_actions": actions, "action_changes": changes}
    expected = [
        ("delivered", "A", 1, 12),
        ("distinct", "A", 1, 7),
        ("corrected", "A", 1, 25),
    ]
    assert_rows_equal(
        run(corrections.addressable_spend_after_corrections, **tables), expected
    )


def test_action_version_history(run):
    jan_2, jan_3, jan_4 = (datetime(2017, 1, day) for day in (2, 3, 4))
    actions = [make_action(1, FY16), make_action(1, FY16, reported_at=jan_4)]
    actions.append(make_action(1, FY16, dollars=9, reported_at=jan_2))
    changes = [
        make_change(change_id, 2, make_action(1, FY16, dollars=change_id))
        for change_id in (5, 6, 6)
    ]
    changes += [
        make_change(7, 3, make_action(1, None), deleted=True),
        make_change(4, 4, make_action(1, None)),
    ]
    job = corrections.action_version_history
    columns = ["change_id", "valid_from", "valid_to", AMOUNT]
    original = (None, datetime(2016, 1, 1), jan_2, 1)
    corrected = (6, jan_2, jan_3, 6)
    history_df = run(job, contract_actions=actions, action_changes=changes)
    assert_rows_equal(
        history_df.select(columns), [original, corrected, (4, jan_4, None, 1)]
    )
    assert_rows_equal(run(job, {"as_of": jan_2}).select(columns), [corrected])
    assert run(job, {"as_of": jan_3}).isEmpty()
