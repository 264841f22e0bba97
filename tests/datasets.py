"""Small input tables for the tests. All vehicles, IDs and amounts are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from random import Random

from spendreach import schema
from tests.support import make_action

# id, signed, vehicle, parent id, pair, size, women, veteran, 8(a), category, dollars
_EXAMPLE_ACTIONS = [
    (
        1,
        "2014-10-01",
        "A",
        "PA1",
        "R425_541611",
        "S",
        "YES",
        "NO",
        "NO",
        "Services",
        100,
    ),
    (2, "2015-09-30", "A", "PA2", "D302_541512", "O", "NO", "NO", "NO", "IT", 200),
    (
        3,
        "2015-03-15",
        "A",
        "PA1",
        "R425_541611",
        "S",
        "YES",
        "YES",
        "NO",
        "Services",
        -30,
    ),
    (4, "2015-05-01", "B", "PB1", "R425_541611", "S", "YES", "NO", "YES", None, 50),
    (5, "2014-09-30", "A", "PA1", "7030_511210", "O", "NO", "NO", "NO", "IT", 999),
    (
        6,
        "2015-10-01",
        "A",
        "PA1",
        "R425_541611",
        "S",
        "YES",
        "NO",
        "NO",
        "Services",
        10,
    ),
    (7, "2016-09-30", "", "X1", "R425_541611", "", "", None, "NO", "Services", 20),
    (8, "2016-02-29", None, "X2", "R425_541611", "O", "NO", "NO", "NO", "Services", 40),
    (9, "2016-01-10", "A", "PA2", "D302_541512", "O", "NO", "NO", "NO", "IT", 80),
    (10, "2016-03-01", "", "X1", "D302_541512", "S", "NO", "YES", "YES", "IT", 160),
    (11, "2016-04-01", "A", "PA1", "7030_511210", "S", "NO", "NO", "NO", "IT", 320),
    (
        12,
        "2016-05-01",
        "B",
        "PB1",
        "R425_541611",
        "S",
        "NO",
        "NO",
        "NO",
        "Services",
        -5,
    ),
    (
        13,
        "2016-06-01",
        None,
        "X2",
        ("R425", None),
        "O",
        "NO",
        "NO",
        "NO",
        "Services",
        640,
    ),
    (
        14,
        "2016-10-01",
        "A",
        "PA1",
        "R425_541611",
        "O",
        "NO",
        "NO",
        "NO",
        "Services",
        1280,
    ),
    (15, None, "A", "PA1", "R425_541611", "O", "NO", "NO", "NO", "Services", 2560),
]


def build_example_tables() -> dict[str, list[dict]]:
    """Build a dataset of 15 actions, small enough to compute expected results by hand."""
    attribute_columns = [schema.PARENT_ID, *schema.FLAGS, schema.CATEGORY]
    inventory_entries = [
        ("PA1", "A"),
        ("PA1", "A"),
        ("PA2", "A"),
        ("PB1", "B"),
        ("PC1", "C"),
    ]
    return {
        "contract_actions": [
            make_action(
                action_id,
                date_signed,
                vehicle,
                pair,
                amount,
                **dict(zip(attribute_columns, [parent_id, *attributes])),
            )
            for action_id, date_signed, vehicle, parent_id, pair, *attributes, amount in _EXAMPLE_ACTIONS
        ],
        "contract_inventory": [
            dict(zip(schema.INVENTORY.schema.names, (*entry, "GSA", "BIC")))
            for entry in inventory_entries
        ],
    }


_MISSING = [None, ""]
_LABELS = [
    "OASIS",
    "OASIS",
    "oasis",
    "OASIS ",
    "a.b, `c`",
    "O'Neil\\",
    "Ｚ",
    "𝒜",
    *_MISSING,
]
_IDS = [f"P{number}" for number in range(14)] + ["p1", "P1 ", *_MISSING]
# Underscores in codes cause key collisions between pairs and make sort order vary by profile.
_PRODUCTS = [
    "R961",
    "R961",
    "R961",
    "0742",
    "742",
    "R9",
    "R9_1",
    "r961",
    "NA",
    "7E12",
    *_MISSING,
]
_INDUSTRIES = [
    "549817",
    "549817",
    "1",
    "1_P",
    "P",
    "10",
    "2",
    "3",
    "4",
    "NA",
    *_MISSING,
]
_SIZES = ["S", "S", "O", "O", "YES", "NO", "s", "S ", *_MISSING]
_FLAG_VALUES = ["YES", "YES", "NO", "NO", "Y", "S", *_MISSING]
_AMOUNTS = [
    None,
    *map(Decimal, "0 0.01 -0.01 12.34 500 -500 7777.77 9999999999999999.99".split()),
]
_DATE_STRINGS = (
    "1970-01-01 2011-09-30 2011-10-01 2013-06-15 2014-09-30 2014-10-01 2015-02-28 2015-09-30"
    " 2015-10-01 2016-02-29 2016-03-01 2016-09-30 2016-10-01 2017-09-30 2017-10-01 2099-12-31"
).split()
_EDGE_CASE_DATE_STRINGS = (
    "2015/01/05 2015/11/05 2015-02-30 2015-11/05 2016-09-30T23:00Z 2016-1-5 x".split()
)
_KEYS = [
    "R961_549817",
    "r961_549817",
    "R9_1_P",
    "R961_549817_O_NO_NO",
    "R961_1_S_YES_NO",
]
_VALUES_BY_COLUMN = {
    schema.ACTION_ID: range(400),
    schema.DATE_SIGNED: [None, *map(date.fromisoformat, _DATE_STRINGS)],
    schema.REPORTED_AT: [
        datetime(2016, 3, 31, 23, 59),
        datetime(2016, 4, 1),
        datetime(2017, 9, 13),
    ],
    schema.AGENCY: ["GSA", "GSA", "GSA", "GSA", "gsa", *_MISSING],
    schema.TIER: ["BIC", "BIC", "BIC", "BIC", "TIER 1", *_MISSING],
    schema.LEGACY_DATE_SIGNED: [*_DATE_STRINGS, *_EDGE_CASE_DATE_STRINGS, *_MISSING],
    schema.SUPPLIER: [f"{number:04d}" for number in range(40)] + _MISSING,
    "changed_at": [datetime(2017, 1, 1), datetime(2017, 1, 2)],
    "is_deleted": [False, False, True],
    "list_id": range(9),
    "key_text": [*_KEYS, "R961_", "r961-549817 ", *_MISSING],
    "cell_text": ["7.125", " -1.2e3 ", "$5", "NA", " x ", *_MISSING],
    **dict.fromkeys([schema.LABEL, schema.BIC_LABEL], _LABELS),
    **dict.fromkeys([schema.PARENT_ID, schema.CONTRACT_ID], _IDS),
    **dict.fromkeys(
        [schema.AWARD_ID, schema.LEGACY_PARENT_ID], [*_IDS * 4, *map(str, range(150))]
    ),
    **dict.fromkeys([schema.PSC, schema.LEGACY_PSC], _PRODUCTS),
    schema.NAICS: _INDUSTRIES,
    **dict.fromkeys([schema.SIZE, schema.LEGACY_SIZE], _SIZES),
    **dict.fromkeys([schema.WOMEN, schema.VETERAN, schema.EIGHT_A], _FLAG_VALUES),
    **dict.fromkeys([schema.AMOUNT, schema.LEGACY_AMOUNT, "obligations"], _AMOUNTS),
}
_DEFAULT_TEXT_VALUES = ["IT", "it", "Café", *_MISSING]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate tables from a few edge-case values, with many nulls, duplicates, ties and cycles."""
    rng = Random(seed)

    def generate_row(table: schema.Table, **overrides) -> dict:
        columns = table.schema.names
        return {
            name: rng.choice(_VALUES_BY_COLUMN.get(name, _DEFAULT_TEXT_VALUES))
            for name in columns
        } | overrides

    def add_duplicates(records: list[dict]) -> list[dict]:
        records = records + rng.choices(records, k=len(records) // 5)
        return rng.sample(records, len(records))

    fields = [*schema.LEGACY_COLUMNS[1:], "unknown_field"]
    cells = [
        generate_row(schema.LEGACY_CELLS, row_index=index, field_name=field)
        for index in range(20)
        for field in rng.sample(fields, 10)
    ]
    changes = [
        generate_row(
            schema.CHANGES, change_id=change_id, action_id=rng.randrange(350, 420)
        )
        for change_id in range(120)
    ]
    return {
        "contract_actions": add_duplicates(
            [generate_row(schema.REPORTED_ACTIONS) for _ in range(900)]
        ),
        "action_changes": add_duplicates(changes),
        "contract_inventory": add_duplicates(
            [generate_row(schema.INVENTORY) for _ in range(70)]
        ),
        "legacy_actions": [
            generate_row(schema.LEGACY_ACTIONS, row_index=index) for index in range(400)
        ],
        "legacy_cells": add_duplicates(cells),
        "vehicle_obligations": add_duplicates(
            [generate_row(schema.VEHICLE_OBLIGATIONS) for _ in range(200)]
        ),
        "key_lists": add_duplicates([generate_row(schema.KEY_LISTS) for _ in range(25)])
        + [{"list_id": 99}],
    }
