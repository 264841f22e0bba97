"""DuckDB reference queries for the exact profiling jobs."""

from spendreach.plans.inputs_sql import ACTIONS, HAS_PAIR, PAIR, sum_dollars_sql

CATEGORY_TOTALS = f"""
WITH {ACTIONS}
SELECT fiscal_year, level_1_category, {sum_dollars_sql()} AS cat_total FROM actions
WHERE fiscal_year IS NOT NULL AND level_1_category IS NOT NULL GROUP BY ALL
"""

HEAVY_PAIRS = f"""
WITH {ACTIONS}
SELECT {PAIR}, count(*) AS row_estimate, CAST(sum(count(*)) OVER () AS BIGINT) AS total_rows
FROM actions WHERE {HAS_PAIR} GROUP BY {PAIR} QUALIFY row_estimate >= 0.005 * total_rows
"""

_IS_REPORTED = "CAST(reported_at AS DATE) - date_signed <= within_days"

REPORTING_LAG = f"""
WITH {ACTIONS}
SELECT fiscal_year, within_days, count(*) FILTER ({_IS_REPORTED}) AS row_count,
    {sum_dollars_sql(_IS_REPORTED)} AS obligations, row_count / count(*) AS row_share
FROM actions, (VALUES (7), (30), (90), (180), (365)) waits (within_days)
WHERE fiscal_year BETWEEN 2012 AND 2017 GROUP BY fiscal_year, within_days
"""

_DEFECT_CONDITIONS = {
    "missing_date": "date_signed IS NULL",
    "date_out_of_range": "fiscal_year NOT BETWEEN 2012 AND 2017",
    "missing_code": f"NOT ({HAS_PAIR})",
    "missing_category": "level_1_category IS NULL",
    "missing_amount": "dollars_obligated IS NULL",
    "missing_size": "co_bus_size_determination_code IS NULL",
    "odd_size": "co_bus_size_determination_code NOT IN ('S', 'O')",
    "missing_flag": "(women_owned_flag || veteran_owned_flag || eight_a_flag) IS NULL",
    "odd_flag": """women_owned_flag NOT IN ('YES', 'NO') OR veteran_owned_flag NOT IN ('YES', 'NO')
        OR eight_a_flag NOT IN ('YES', 'NO')""",
    "repeated_id": "copies > 1",
}

_DEFECT_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{defect}' AS defect, count(*) FILTER ({condition}) AS row_count,
    {sum_dollars_sql(condition)} AS obligations, row_count / nullif(count(*), 0) AS row_share FROM counted"""
    for defect, condition in _DEFECT_CONDITIONS.items()
)

EXTRACT_QUALITY_PROFILE = f"""
WITH {ACTIONS}, counted AS (SELECT *, count(*) OVER (PARTITION BY action_id) AS copies FROM actions)
{_DEFECT_SUMMARY}
"""
