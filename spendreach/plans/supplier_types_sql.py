"""DuckDB reference queries for the supplier type jobs."""

from spendreach.plans.inputs_sql import (
    ACTIONS,
    FILL_FLAGS,
    HAS_PAIR,
    INVENTORY,
    MEETS_SETTING,
    LEGACY_ACTIONS,
    PAIR,
    PROFILE,
    SETTINGS,
    sum_dollars_sql,
    blanks_to_null_sql,
)

OBLIGATION_SUMMARY = f"""
WITH {ACTIONS}
SELECT fiscal_year, official_bic_contract, {PAIR}, {PROFILE}, eight_a_flag,
    {sum_dollars_sql()} AS obligations
FROM (SELECT * {FILL_FLAGS} FROM actions)
WHERE fiscal_year IS NOT NULL AND official_bic_contract IS NOT NULL GROUP BY ALL
"""

SET_ASIDE_BREAKDOWN = f"""
WITH {SETTINGS}
SELECT official_bic_contract AS contract, sb, wo, vo, eighta, {blanks_to_null_sql(PAIR)},
    {sum_dollars_sql(amount="obligations")} AS obligations
FROM vehicle_obligations, settings WHERE official_bic_contract <> '' AND {MEETS_SETTING}
GROUP BY ALL
"""

SET_ASIDE_ROLLUP = f"""
WITH {ACTIONS}
SELECT CASE grouping(level_1_category, product_or_service_code)
        WHEN 3 THEN 'year' WHEN 1 THEN 'category' ELSE 'product' END AS grain,
    fiscal_year, level_1_category, product_or_service_code, count(*) AS row_count,
    {sum_dollars_sql()} AS obligations,
    {sum_dollars_sql("co_bus_size_determination_code = 'S'")} AS small_obligations,
    {sum_dollars_sql("women_owned_flag = 'YES'")} AS women_obligations,
    {sum_dollars_sql("veteran_owned_flag = 'YES'")} AS veteran_obligations,
    {sum_dollars_sql("eight_a_flag = 'YES'")} AS eight_a_obligations
FROM actions WHERE fiscal_year IS NOT NULL
GROUP BY fiscal_year, ROLLUP (level_1_category, product_or_service_code)
"""

_IS_SMALL = "co_bus_size_determination_code = 'S'"

SMALL_BUSINESS_SCORECARD = f"""
WITH {LEGACY_ACTIONS}
SELECT funding_agency_name, fiscal_year, {sum_dollars_sql()} AS obligations,
    {sum_dollars_sql(_IS_SMALL)} AS small_obligations,
    CAST(small_obligations AS DOUBLE) / nullif(CAST(obligations AS DOUBLE), 0) AS small_share,
    CAST(greatest(obligations * 0.23 - small_obligations, 0) AS DECIMAL(28, 2)) AS shortfall
FROM older WHERE fiscal_year BETWEEN 2012 AND 2017 GROUP BY funding_agency_name, fiscal_year
"""

SET_ASIDE_CANDIDATES = f"""
WITH {LEGACY_ACTIONS}
SELECT {PAIR}, count(DISTINCT vend_dunsnumber) FILTER ({_IS_SMALL}) AS small_suppliers,
    {sum_dollars_sql(_IS_SMALL)} AS small_obligations,
    {sum_dollars_sql(f"({_IS_SMALL}) IS NOT TRUE")} AS other_obligations
FROM older WHERE fiscal_year = 2016 AND {HAS_PAIR} GROUP BY {PAIR}
HAVING small_suppliers >= 2 AND other_obligations > small_obligations AND other_obligations > 0
"""

SUPPLIER_CONCENTRATION = f"""
WITH {INVENTORY}, {LEGACY_ACTIONS},
won AS (
    SELECT contract, vend_dunsnumber, {sum_dollars_sql()} AS won,
        CAST(won AS DOUBLE) / CAST(sum(won) OVER (PARTITION BY contract) AS DOUBLE) AS share
    FROM older JOIN listed USING (reference_piid)
    WHERE fiscal_year = 2016 AND vend_dunsnumber IS NOT NULL
    GROUP BY contract, vend_dunsnumber HAVING won > 0)
SELECT contract, count(*) AS suppliers, {sum_dollars_sql(amount="won.won")} AS obligations,
    first(vend_dunsnumber ORDER BY won.won DESC, vend_dunsnumber) AS top_supplier,
    max(share) AS top_share, sum(share * share) AS herfindahl
FROM won GROUP BY contract
"""
