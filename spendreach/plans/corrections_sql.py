"""DuckDB reference queries for the correction jobs."""

from spendreach.plans.inputs_sql import (
    ACTION_COLUMNS,
    FISCAL_YEAR,
    HAS_PAIR,
    PAIR,
    TEXT_COLUMNS,
    sum_dollars_sql,
    blanks_to_null_sql,
)

LATEST_CHANGES = """
winners AS (
    FROM action_changes
    QUALIFY row_number() OVER (
        PARTITION BY action_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

APPLY_ACTION_CHANGES = f"""
WITH {LATEST_CHANGES}
SELECT action_id, {ACTION_COLUMNS}, false AS is_changed
FROM contract_actions ANTI JOIN winners USING (action_id)
UNION ALL SELECT action_id, {ACTION_COLUMNS}, true FROM winners WHERE NOT is_deleted
"""

RESTATE_MARKET_TOTALS = f"""
WITH versions AS (
    SELECT {ACTION_COLUMNS}, true AS is_old FROM contract_actions
    UNION ALL SELECT {ACTION_COLUMNS}, false FROM ({APPLY_ACTION_CHANGES}))
SELECT {FISCAL_YEAR} AS fiscal_year, {PAIR},
    count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count,
    {sum_dollars_sql("is_old")} AS old_obligations, {sum_dollars_sql("NOT is_old")} AS new_obligations
FROM versions WHERE date_signed IS NOT NULL AND product_or_service_code <> '' AND naics_code <> ''
GROUP BY ALL HAVING old_count <> new_count OR old_obligations <> new_obligations
"""

_CLEANED_COLUMNS = (
    f"action_id, date_signed, {blanks_to_null_sql(TEXT_COLUMNS)}, dollars_obligated"
)

ADDRESSABLE_SPEND_AFTER_CORRECTIONS = f"""
WITH {LATEST_CHANGES},
delivered AS (SELECT {_CLEANED_COLUMNS} FROM contract_actions),
stages AS (
    SELECT 'delivered' AS stage, * FROM delivered
    UNION ALL SELECT DISTINCT 'distinct', * FROM delivered
    UNION ALL SELECT DISTINCT 'corrected', * FROM delivered ANTI JOIN winners USING (action_id)
    UNION ALL SELECT 'corrected', {_CLEANED_COLUMNS} FROM winners WHERE NOT is_deleted),
footprints AS (
    SELECT DISTINCT stage, contract_name AS contract, {PAIR} FROM stages
    WHERE {FISCAL_YEAR} = 2015 AND contract_name IS NOT NULL AND {HAS_PAIR})
SELECT stage, contract, count(DISTINCT ({PAIR})) AS pair_count,
    {sum_dollars_sql()} AS addressable_obligations
FROM footprints LEFT JOIN (FROM stages WHERE {FISCAL_YEAR} = 2016) USING (stage, {PAIR})
GROUP BY ALL
"""

ACTION_VERSION_HISTORY = f"""
WITH originals AS (
    SELECT action_id, min(reported_at) AS valid_from, {ACTION_COLUMNS}
    FROM contract_actions GROUP BY ALL),
counting AS (
    FROM action_changes
    QUALIFY row_number() OVER (PARTITION BY action_id, changed_at ORDER BY change_id DESC) = 1),
versions AS (
    SELECT action_id, CAST(NULL AS BIGINT) AS change_id, valid_from,
        (SELECT min(changed_at) FROM counting c WHERE c.action_id = o.action_id) AS valid_to,
        {ACTION_COLUMNS}
    FROM originals o
    UNION ALL SELECT action_id, change_id, changed_at,
        (SELECT min(changed_at) FROM counting later
            WHERE later.action_id = c.action_id AND later.changed_at > c.changed_at),
        {ACTION_COLUMNS}
    FROM counting c WHERE NOT is_deleted)
FROM versions WHERE valid_to IS NULL OR valid_from < valid_to
"""
