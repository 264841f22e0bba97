"""DuckDB reference queries for the legacy schema jobs."""

from spendreach.plans.inputs_sql import (
    ACTIONS,
    LEGACY_ACTIONS,
    PAIR,
    parse_amount_sql,
    parse_date_sql,
    sum_dollars_sql,
    blanks_to_null_sql,
)
from spendreach.schema import LEGACY_COLUMNS

_CELLS = ", ".join(
    f"""(SELECT DISTINCT nullif(cell_text, '') FROM legacy_cells cell
    WHERE cell.row_index = records.row_index AND field_name = '{name}') AS {name}"""
    for name in LEGACY_COLUMNS[1:]
)

ASSEMBLE_COLUMNS = f"""
WITH records AS (
    SELECT DISTINCT row_index FROM legacy_cells WHERE field_name = 'a_aid_acontid_piid')
SELECT * REPLACE ({parse_amount_sql("obligatedamount")} AS obligatedamount)
FROM (SELECT row_index, {_CELLS} FROM records)
"""

FILTER_DATE_RANGE = f"""
SELECT *, {parse_date_sql("signeddate")} AS signed_on FROM legacy_actions
WHERE signed_on BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'
"""

FILTER_PSC_LIST = """
SELECT * FROM legacy_actions WHERE prod_or_serv_code IN ('R961', 'D873', '0742', '7E12', 'ZZZZ')
"""

DATE_RANGE = f"""
WITH {LEGACY_ACTIONS}
SELECT min(date_signed) AS first_date, max(date_signed) AS last_date,
    count(date_signed) AS dated_rows, count(*) FILTER (date_signed IS NULL) AS undated_rows
FROM older
"""

DISTINCT_PSC = """
SELECT DISTINCT nullif(prod_or_serv_code, '') AS prod_or_serv_code FROM legacy_actions
"""

FISCAL_YEAR_SLICES = f"""
WITH {LEGACY_ACTIONS}
SELECT CAST(wanted AS INT) AS fiscal_year, count(date_signed) AS row_count,
    min(date_signed) AS first_date, max(date_signed) AS last_date
FROM range(2012, 2018) years (wanted) LEFT JOIN older ON older.fiscal_year = wanted
GROUP BY wanted
"""

_SHARED_COLUMNS = (
    f"fiscal_year, date_signed, reference_piid, {PAIR}, co_bus_size_determination_code,"
    " dollars_obligated"
)

UNIFY_LAYOUTS = f"""
WITH {ACTIONS}, {LEGACY_ACTIONS}
SELECT 'current' AS layout, action_id AS record_id, {_SHARED_COLUMNS} FROM actions
UNION ALL SELECT 'legacy', row_index, {_SHARED_COLUMNS} FROM older
"""

_AWARD_ATTRIBUTES = (
    "vend_dunsnumber, vend_contoffbussizedeterm, funding_agency_name, refidvid_piid,"
    " prod_or_serv_code, naics_code"
)
_OTHER_TEXT_COLUMNS = (
    "ag_name, bureau_name, cd_contactiontype, cd_descofcontreq, signeddate"
)
_LATEST_ATTRIBUTES = ", ".join(
    f"last({name} ORDER BY signed NULLS FIRST, row_index) FILTER ({name} IS NOT NULL) AS {name}"
    for name in _AWARD_ATTRIBUTES.split(", ")
)

AWARDS = f"""
WITH records AS (
    SELECT a_aid_acontid_piid AS award_id, {blanks_to_null_sql(_AWARD_ATTRIBUTES)}, {blanks_to_null_sql(_OTHER_TEXT_COLUMNS)},
        obligatedamount, {parse_date_sql("signeddate")} AS signed, min(row_index) AS row_index
    FROM legacy_actions WHERE a_aid_acontid_piid <> '' GROUP BY ALL)
SELECT award_id, count(*) AS action_count, min(signed) AS first_signed, max(signed) AS last_signed,
    {sum_dollars_sql(amount="obligatedamount")} AS net_obligations,
    {sum_dollars_sql("obligatedamount < 0", "obligatedamount")} AS deobligations, {_LATEST_ATTRIBUTES}
FROM records GROUP BY award_id
"""
