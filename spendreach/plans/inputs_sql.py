"""Common table expressions and SQL fragments shared by the DuckDB reference queries.

Each reference query defines a job's expected output for its default parameters, favouring
simplicity over performance. Tests compare the jobs' results against these queries.
"""

PAIR = "product_or_service_code, naics_code"
PROFILE = "co_bus_size_determination_code, women_owned_flag, veteran_owned_flag"
TEXT_COLUMNS = (
    f"reference_piid, contract_name, official_bic_contract, managing_agency, {PAIR}, {PROFILE},"
    " eight_a_flag, level_1_category"
)
ACTION_COLUMNS = f"date_signed, {TEXT_COLUMNS}, dollars_obligated"

HAS_PAIR = "product_or_service_code IS NOT NULL AND naics_code IS NOT NULL"
PAIR_KEY = "product_or_service_code || '_' || naics_code"
ADD_KEY = (
    f"{PAIR_KEY} || '_' || co_bus_size_determination_code"
    " || '_' || women_owned_flag || '_' || veteran_owned_flag"
)
FISCAL_YEAR = "CAST(year(date_signed) + CAST(month(date_signed) >= 10 AS INT) AS INT)"
FILL_FLAGS = """REPLACE (
    coalesce(co_bus_size_determination_code, 'O') AS co_bus_size_determination_code,
    coalesce(women_owned_flag, 'NO') AS women_owned_flag,
    coalesce(veteran_owned_flag, 'NO') AS veteran_owned_flag)"""
MEETS_SETTING = """(NOT sb OR co_bus_size_determination_code = 'S')
    AND (NOT wo OR women_owned_flag = 'YES')
    AND (NOT vo OR veteran_owned_flag = 'YES')
    AND (NOT eighta OR eight_a_flag = 'YES')"""


def sum_dollars_sql(condition: str = "true", amount: str = "dollars_obligated") -> str:
    """Return SQL that sums ``amount`` over rows matching ``condition``, defaulting to 0."""
    return f"CAST(coalesce(sum({amount}) FILTER ({condition}), 0) AS DECIMAL(28, 2))"


def parse_date_sql(column: str) -> str:
    """Return SQL that parses the date prefix of a string column."""
    return rf"""CASE WHEN regexp_matches({column}, '^\d{{4}}(-\d\d-|/\d\d/)\d\d')
        AND {column} NOT LIKE '0000%' THEN TRY_CAST(left({column}, 10) AS DATE) END"""


def parse_amount_sql(column: str) -> str:
    """Return SQL that parses a string column as a dollar amount with two decimal places."""
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        THEN TRY_CAST(TRY_CAST(trim({column}) AS DECIMAL(38, 12)) AS DECIMAL(18, 2)) END"""


def blanks_to_null_sql(columns: str) -> str:
    """Return a select list that replaces empty strings with null in the given columns."""
    return ", ".join(f"nullif({name}, '') AS {name}" for name in columns.split(", "))


ACTIONS = f"""
actions AS (
    SELECT action_id, date_signed, {blanks_to_null_sql(TEXT_COLUMNS)}, dollars_obligated, reported_at,
        {FISCAL_YEAR} AS fiscal_year
    FROM contract_actions),
training AS (FROM actions WHERE fiscal_year = 2015),
testing AS (FROM actions WHERE fiscal_year = 2016),
filled_testing AS (SELECT * {FILL_FLAGS} FROM testing),
footprints AS (
    SELECT DISTINCT contract_name AS contract, {PAIR} FROM training
    WHERE contract_name IS NOT NULL AND {HAS_PAIR})"""

INVENTORY = """
listed AS (
    SELECT DISTINCT contract_name AS contract, unique_contract_id AS reference_piid
    FROM contract_inventory WHERE contract_name <> '' AND unique_contract_id <> ''),
best_in_class AS (
    SELECT DISTINCT contract_name AS contract, unique_contract_id AS reference_piid
    FROM contract_inventory WHERE contract_name <> '' AND unique_contract_id <> ''
        AND managing_agency = 'GSA' AND tier = 'BIC')"""

LEGACY_ACTIONS = f"""
older AS (
    SELECT row_index, {parse_date_sql("signeddate")} AS date_signed, {FISCAL_YEAR} AS fiscal_year,
        nullif(refidvid_piid, '') AS reference_piid,
        nullif(prod_or_serv_code, '') AS product_or_service_code,
        nullif(vend_contoffbussizedeterm, '') AS co_bus_size_determination_code,
        obligatedamount AS dollars_obligated,
        {blanks_to_null_sql("naics_code, a_aid_acontid_piid, funding_agency_name, vend_dunsnumber")}
    FROM legacy_actions)"""

LEGACY_FOOTPRINTS = f"""{INVENTORY}, {LEGACY_ACTIONS},
footprints AS (
    SELECT DISTINCT contract, {PAIR} FROM older JOIN listed USING (reference_piid)
    WHERE fiscal_year = 2015 AND {HAS_PAIR}),
testing AS (FROM older WHERE fiscal_year = 2016)"""

PROFILES = """
profiles AS (
    FROM (VALUES ('O'), ('S')) sizes (co_bus_size_determination_code),
        (VALUES ('YES'), ('NO')) women (women_owned_flag),
        (VALUES ('YES'), ('NO')) veterans (veteran_owned_flag))"""

SETTINGS = """
settings AS (
    SELECT bits & 1 > 0 AS sb, bits & 2 > 0 AS wo, bits & 4 > 0 AS vo, bits & 8 > 0 AS eighta
    FROM range(16) numbers (bits))"""
