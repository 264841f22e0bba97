"""DuckDB reference queries for the streaming jobs' results once all input has been processed."""

from spendreach.plans.corrections_sql import LATEST_CHANGES
from spendreach.plans.inputs_sql import (
    ACTION_COLUMNS,
    ACTIONS,
    HAS_PAIR,
    PAIR,
    sum_dollars_sql,
)

_MONTH = "CAST(date_trunc('month', date_signed) AS DATE) AS signing_month"
_IS_SMALL = "co_bus_size_determination_code IN ('S', 'YES')"
_IS_OTHER = "co_bus_size_determination_code IN ('O', 'NO')"

MONTHLY_ADDRESSABLE_SPEND = f"""
WITH {ACTIONS}
SELECT contract, {_MONTH}, count(*) AS row_count, {sum_dollars_sql()} AS addressable_obligations
FROM footprints JOIN testing USING ({PAIR}) GROUP BY ALL
"""

MONTHLY_SMALL_BUSINESS = f"""
WITH {ACTIONS}
SELECT {_MONTH}, level_1_category, count(*) AS row_count,
    {sum_dollars_sql(_IS_SMALL)} AS small_value, count(*) FILTER ({_IS_SMALL}) AS small_count,
    {sum_dollars_sql(_IS_OTHER)} AS other_value, count(*) FILTER ({_IS_OTHER}) AS other_count
FROM actions WHERE date_signed IS NOT NULL GROUP BY ALL
"""

YEARLY_FOOTPRINTS = f"""
WITH {ACTIONS}
SELECT contract_name AS contract, fiscal_year, {PAIR}, min(date_signed) AS first_signed,
    max(date_signed) AS last_signed
FROM actions WHERE contract_name IS NOT NULL AND date_signed IS NOT NULL AND {HAS_PAIR} GROUP BY ALL
"""

DEDUPLICATED_TOTALS = f"""
WITH {ACTIONS}
SELECT contract_name AS contract, fiscal_year, count(*) AS action_count, {sum_dollars_sql()} AS obligations
FROM (SELECT DISTINCT * EXCLUDE (reported_at) FROM actions)
WHERE contract_name IS NOT NULL AND date_signed IS NOT NULL GROUP BY ALL
"""

LATEST_ACTIONS = f"""
WITH {LATEST_CHANGES} SELECT action_id, change_id, {ACTION_COLUMNS} FROM winners WHERE NOT is_deleted
"""
