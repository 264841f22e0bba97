"""DuckDB reference queries for the key pool and key list jobs."""

from spendreach.plans.inputs_sql import (
    ACTIONS,
    ADD_KEY,
    HAS_PAIR,
    PAIR,
    PAIR_KEY,
    PROFILE,
    PROFILES,
    sum_dollars_sql,
)

_POOL = f"""{ACTIONS}, {PROFILES},
pool AS (
    SELECT *, {ADD_KEY} AS add_key
    FROM (SELECT DISTINCT official_bic_contract AS contract, {PAIR} FROM training
        WHERE official_bic_contract IS NOT NULL AND {HAS_PAIR}), profiles),
priced AS (
    SELECT contract, {PAIR}, {PROFILE}, add_key, {sum_dollars_sql()} AS key_value
    FROM pool LEFT JOIN filled_testing USING ({PAIR}, {PROFILE}) GROUP BY ALL)"""

ADDRESSABILITY_POOL = f"WITH {_POOL} SELECT * FROM pool"

KEY_VALUES = f"WITH {_POOL} SELECT * FROM priced"

PULL_KEYS = f"""
WITH {_POOL}
SELECT contract, {PAIR}, add_key FROM pool
WHERE contract = 'OASIS' AND ends_with(add_key, '_S_YES_YES')
"""


def _matrix_sql(value_col: str) -> str:
    profile_names = [
        f"{s}_{w}_{v}" for s in "os" for w in ("yes", "no") for v in ("yes", "no")
    ]
    columns = ", ".join(
        f"max({value_col}) FILTER (profile = '{name}') AS {name}"
        for name in profile_names
    )
    return f"""
WITH {_POOL},
numbered AS (
    SELECT *, lower(concat_ws('_', {PROFILE})) AS profile, row_number() OVER (
        PARTITION BY contract, {PROFILE} ORDER BY add_key, product_or_service_code) AS pos
    FROM priced),
grid AS (FROM (SELECT DISTINCT contract FROM numbered), (SELECT DISTINCT pos FROM numbered))
SELECT contract, pos, {columns} FROM grid LEFT JOIN numbered USING (contract, pos) GROUP BY ALL
"""


KEY_MATRIX_WIDE = _matrix_sql("add_key")

VALUE_MATRIX_WIDE = _matrix_sql("key_value")

MATCH_KEYS = f"""
WITH {ACTIONS}
SELECT * FROM (
    SELECT action_id, {PAIR}, dollars_obligated,
        EXISTS (FROM key_lists WHERE key_text = {PAIR_KEY}) AS by_pair,
        EXISTS (FROM key_lists WHERE key_text = {ADD_KEY}) AS by_key
    FROM filled_testing)
WHERE by_pair OR by_key
"""


def _price_key_lists_sql(join_key: str) -> str:
    return f"""
WITH {ACTIONS}
SELECT list_id, count(DISTINCT nullif(key_text, '')) AS key_count,
    count(DISTINCT {join_key}) AS matched_keys, {sum_dollars_sql()} AS addressable_obligations
FROM (SELECT DISTINCT list_id, key_text FROM key_lists) LEFT JOIN filled_testing ON key_text = {join_key}
GROUP BY list_id
"""


ADDRESSABLE_BY_PAIR = _price_key_lists_sql(PAIR_KEY)

ADDRESSABLE_BY_KEY = _price_key_lists_sql(ADD_KEY)

KEY_LIST_AUDIT = f"""
WITH {ACTIONS},
spelled AS (
    SELECT unnest([{PAIR_KEY}, {ADD_KEY}]) AS spelling, dollars_obligated FROM filled_testing)
SELECT list_id, key_text, spelling AS repaired_key, {sum_dollars_sql()} AS missed_obligations
FROM (SELECT DISTINCT list_id, key_text FROM key_lists ANTI JOIN spelled ON spelling = key_text)
    LEFT JOIN spelled ON spelling = replace(upper(trim(key_text, ' ')), '-', '_')
WHERE key_text <> '' GROUP BY ALL
"""

PRICE_SUPPLIED_POOL = f"""
WITH {ACTIONS},
prices AS (SELECT {ADD_KEY} AS key_text, {sum_dollars_sql()} AS price FROM filled_testing GROUP BY ALL)
SELECT list_id, nullif(key_text, '') AS key_text,
    CASE WHEN key_text <> '' THEN coalesce(price, 0) END AS key_value
FROM key_lists LEFT JOIN prices USING (key_text)
"""

PULL_KEYS_BY_SUFFIX = r"""
SELECT list_id, regexp_extract(key_text, '[OS]_(YES|NO)_(YES|NO)\z') AS profile, key_text
FROM key_lists WHERE profile <> ''
"""
