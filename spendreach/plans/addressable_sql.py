"""DuckDB reference queries for the addressable-spend jobs."""

from spendreach.plans.inputs_sql import (
    ACTIONS,
    HAS_PAIR,
    MEETS_SETTING,
    PAIR,
    PAIR_KEY,
    PROFILE,
    PROFILES,
    SETTINGS,
    sum_dollars_sql,
)

_PAIR_COUNT = f"count(DISTINCT ({PAIR})) AS pair_count"

ADDRESSABLE_SPEND = f"""
WITH {ACTIONS}
SELECT contract, {_PAIR_COUNT}, {sum_dollars_sql()} AS addressable_obligations
FROM footprints LEFT JOIN testing USING ({PAIR}) GROUP BY contract
"""

ADDRESSABLE_SPEND_BY_PROFILE = f"""
WITH {ACTIONS}, {PROFILES}
SELECT contract, {PROFILE}, {_PAIR_COUNT}, {sum_dollars_sql()} AS addressable_obligations
FROM (FROM footprints, profiles) LEFT JOIN filled_testing USING ({PAIR}, {PROFILE}) GROUP BY ALL
"""

ADDRESSABLE_BY_SET_ASIDE = f"""
WITH {ACTIONS}, {SETTINGS}
SELECT contract, sb, wo, vo, eighta, {_PAIR_COUNT},
    {sum_dollars_sql(MEETS_SETTING)} AS addressable_obligations
FROM (FROM footprints, settings) LEFT JOIN testing USING ({PAIR}) GROUP BY ALL
"""

ADDRESSABLE_WITH_MISSING_CODES = f"""
WITH {ACTIONS},
combinations AS (
    SELECT DISTINCT contract_name AS contract, product_or_service_code AS psc, naics_code AS naics
    FROM training WHERE contract_name IS NOT NULL)
SELECT contract, count(DISTINCT (psc, naics)) AS pair_count, {sum_dollars_sql()} AS addressable_obligations,
    {sum_dollars_sql("psc IS NULL OR naics IS NULL")} AS incomplete_obligations
FROM combinations LEFT JOIN testing
    ON psc IS NOT DISTINCT FROM product_or_service_code AND naics IS NOT DISTINCT FROM naics_code
GROUP BY contract
"""

ADDRESSABLE_SPEND_BY_YEAR = f"""
WITH {ACTIONS},
yearly AS (
    SELECT DISTINCT contract_name AS contract, actions.fiscal_year + 1 AS fiscal_year, {PAIR}
    FROM actions
    WHERE contract_name IS NOT NULL AND {HAS_PAIR} AND actions.fiscal_year BETWEEN 2012 AND 2016),
own AS (SELECT contract_name AS contract, fiscal_year, {sum_dollars_sql()} AS won FROM actions GROUP BY ALL)
SELECT contract, fiscal_year, {_PAIR_COUNT}, {sum_dollars_sql()} AS addressable_obligations,
    coalesce(any_value(won), 0) AS own_obligations,
    {sum_dollars_sql("contract_name = contract")} AS foreseen_obligations
FROM yearly LEFT JOIN actions USING (fiscal_year, {PAIR})
    LEFT JOIN own USING (contract, fiscal_year)
GROUP BY contract, fiscal_year
"""

ADDRESSABLE_SPEND_AS_OF = f"""
WITH {ACTIONS},
known AS (
    FROM actions JOIN (
        VALUES (DATE '2016-03-31'), (DATE '2016-09-30'), (DATE '2016-12-31'), (DATE '2017-09-12')
    ) days (as_of) ON CAST(reported_at AS DATE) <= as_of),
known_footprints AS (
    SELECT DISTINCT as_of, contract_name AS contract, {PAIR} FROM known
    WHERE fiscal_year = 2015 AND contract_name IS NOT NULL AND {HAS_PAIR})
SELECT as_of, contract, {_PAIR_COUNT}, {sum_dollars_sql()} AS addressable_obligations
FROM known_footprints LEFT JOIN (FROM known WHERE fiscal_year = 2016) USING (as_of, {PAIR})
GROUP BY ALL
"""

NOTEBOOK_REPORT = f"""
WITH {ACTIONS}
SELECT 'category' AS section, level_1_category AS label, {sum_dollars_sql()} AS obligations
FROM training WHERE level_1_category IS NOT NULL GROUP BY level_1_category
UNION ALL
SELECT 'addressable', 'OASIS', {sum_dollars_sql()}
FROM testing SEMI JOIN (FROM footprints WHERE contract = 'OASIS') USING ({PAIR})
"""

CONTRACT_FOOTPRINT = f"""
WITH {ACTIONS} SELECT *, {PAIR_KEY} AS pair_key FROM footprints
"""

ADDRESSABILITY_MATRIX = f"""
WITH {ACTIONS}
SELECT *, 'O' AS co_bus_size_determination_code, 'NO' AS women_owned_flag,
    'NO' AS veteran_owned_flag, {PAIR_KEY} || '_O_NO_NO' AS add_key
FROM footprints
"""

RECONCILE_BY_CONTRACT = f"""
WITH {ACTIONS}
SELECT contract, contract_name AS holder, {sum_dollars_sql()} AS obligations
FROM footprints JOIN training USING ({PAIR}) GROUP BY ALL ORDER BY contract, holder NULLS LAST
"""

FOOTPRINT_DRIFT = f"""
WITH {ACTIONS}
SELECT contract_name AS contract, {PAIR},
    CASE WHEN max(fiscal_year) = 2015 THEN 'dropped' WHEN min(fiscal_year) = 2016 THEN 'new'
        ELSE 'kept' END AS status,
    {sum_dollars_sql("fiscal_year = 2015")} AS training_obligations,
    {sum_dollars_sql("fiscal_year = 2016")} AS testing_obligations
FROM actions WHERE fiscal_year IN (2015, 2016) AND contract_name IS NOT NULL AND {HAS_PAIR}
GROUP BY contract_name, {PAIR}
"""

ADDRESSABLE_SPEND_BRIDGE = f"""
WITH {ACTIONS},
sold AS (
    SELECT contract_name AS contract, {PAIR}, min(fiscal_year) = 2014 AS was_in,
        max(fiscal_year) = 2015 AS is_in
    FROM actions WHERE fiscal_year IN (2014, 2015) AND contract_name IS NOT NULL GROUP BY ALL)
SELECT contract, {sum_dollars_sql("was_in AND fiscal_year = 2015")} AS previous_obligations,
    {sum_dollars_sql("NOT is_in AND fiscal_year = 2015")} AS dropped_obligations,
    CAST({sum_dollars_sql("was_in AND is_in AND fiscal_year = 2016")}
        - {sum_dollars_sql("was_in AND is_in AND fiscal_year = 2015")} AS DECIMAL(28, 2)) AS market_growth,
    {sum_dollars_sql("NOT was_in AND fiscal_year = 2016")} AS gained_obligations,
    CAST(previous_obligations - dropped_obligations + market_growth + gained_obligations
        AS DECIMAL(28, 2)) AS addressable_obligations
FROM sold JOIN actions USING ({PAIR}) GROUP BY contract
"""


def _match_level_sql(level: str, codes: str) -> str:
    return f"""
SELECT contract, '{level}' AS match_level, count(DISTINCT ({codes})) AS code_count,
    {sum_dollars_sql()} AS addressable_obligations
FROM (SELECT DISTINCT contract, {codes} FROM footprints)
    LEFT JOIN (FROM testing WHERE {HAS_PAIR}) USING ({codes})
GROUP BY contract"""


ADDRESSABLE_BY_MATCH_LEVEL = f"""
WITH {ACTIONS} {_match_level_sql("pair", PAIR)}
UNION ALL {_match_level_sql("product", "product_or_service_code")}
UNION ALL {_match_level_sql("industry", "naics_code")}
"""
