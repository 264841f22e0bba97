"""Column names and declared schemas of the input tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Use decimals for monetary values so that sums do not depend on partitioning.
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)

ACTION_ID = "action_id"
DATE_SIGNED = "date_signed"
PARENT_ID = "reference_piid"
LABEL = "contract_name"
BIC_LABEL = "official_bic_contract"
AGENCY = "managing_agency"
PSC = "product_or_service_code"
NAICS = "naics_code"
SIZE = "co_bus_size_determination_code"
WOMEN = "women_owned_flag"
VETERAN = "veteran_owned_flag"
EIGHT_A = "eight_a_flag"
CATEGORY = "level_1_category"
AMOUNT = "dollars_obligated"
REPORTED_AT = "reported_at"
IS_DELETED = "is_deleted"

CONTRACT_ID = "unique_contract_id"
TIER = "tier"

ROW_INDEX = "row_index"
AWARD_ID = "a_aid_acontid_piid"
DESCRIPTION = "cd_descofcontreq"
FUNDING_AGENCY = "funding_agency_name"
SUPPLIER = "vend_dunsnumber"
LEGACY_AMOUNT = "obligatedamount"
LEGACY_PSC = "prod_or_serv_code"
LEGACY_PARENT_ID = "refidvid_piid"
LEGACY_DATE_SIGNED = "signeddate"
LEGACY_SIZE = "vend_contoffbussizedeterm"

# Derived columns. ``contract`` holds the vehicle name, regardless of the attribution method.
CONTRACT = "contract"
FISCAL_YEAR = "fiscal_year"
ADD_KEY = "add_key"

PAIR = [PSC, NAICS]
PROFILE = [SIZE, WOMEN, VETERAN]
FLAGS = [*PROFILE, EIGHT_A]
KEY = [*PAIR, *PROFILE]
ANALYSIS_COLUMNS = [LABEL, *KEY, AMOUNT]
ACTION_COLUMNS = [
    DATE_SIGNED,
    PARENT_ID,
    LABEL,
    BIC_LABEL,
    AGENCY,
    *PAIR,
    *FLAGS,
    CATEGORY,
    AMOUNT,
]
LEGACY_COLUMNS = [
    ROW_INDEX,
    AWARD_ID,
    "ag_name",
    "bureau_name",
    "cd_contactiontype",
    DESCRIPTION,
    FUNDING_AGENCY,
    NAICS,
    LEGACY_AMOUNT,
    LEGACY_PSC,
    LEGACY_PARENT_ID,
    LEGACY_DATE_SIGNED,
    LEGACY_SIZE,
    SUPPLIER,
]


def build_schema(columns: list[str], **types: DataType) -> StructType:
    """Build a schema of nullable columns, defaulting to string to preserve leading zeros."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


class Table(NamedTuple):
    """A stored table's name and expected schema.

    An ``optional`` column may be missing if those after it are too, and is then read as null.
    """

    name: str
    schema: StructType
    optional: tuple[str, ...] = ()


ACTIONS = Table(
    "contract_actions",
    build_schema(ACTION_COLUMNS, date_signed=DateType(), dollars_obligated=MONEY),
)
# The same table with action IDs and reporting timestamps, which converted text extracts lack.
REPORTED_ACTIONS = Table(
    ACTIONS.name,
    StructType(
        [
            StructField(ACTION_ID, LongType()),
            *ACTIONS.schema,
            StructField(REPORTED_AT, TimestampNTZType()),
        ]
    ),
)
# For jobs that only pass action IDs through and do not require them.
ACTION_RECORDS = REPORTED_ACTIONS._replace(optional=(ACTION_ID, REPORTED_AT))
CHANGES = Table(
    "action_changes",
    StructType(
        [
            StructField(ACTION_ID, LongType()),
            StructField("change_id", LongType()),
            StructField("changed_at", TimestampNTZType()),
            StructField(IS_DELETED, BooleanType()),
            *ACTIONS.schema,
        ]
    ),
)
INVENTORY = Table(
    "contract_inventory", build_schema([CONTRACT_ID, LABEL, AGENCY, TIER])
)
LEGACY_ACTIONS = Table(
    "legacy_actions",
    build_schema(LEGACY_COLUMNS, row_index=LongType(), obligatedamount=MONEY),
)
LEGACY_CELLS = Table(
    "legacy_cells",
    build_schema([ROW_INDEX, "field_name", "cell_text"], row_index=LongType()),
)
VEHICLE_OBLIGATIONS = Table(
    "vehicle_obligations",
    build_schema([BIC_LABEL, *PAIR, *FLAGS, "obligations"], obligations=MONEY_TOTAL),
)
KEY_LISTS = Table(
    "key_lists", build_schema(["list_id", "key_text"], list_id=LongType())
)
