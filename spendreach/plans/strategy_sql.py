"""DuckDB reference queries for the growth and consolidation jobs."""

from spendreach.plans.inputs_sql import (
    ACTIONS,
    HAS_PAIR,
    LEGACY_ACTIONS,
    LEGACY_FOOTPRINTS,
    PAIR,
    sum_dollars_sql,
)

CAPTURE_RATES = f"""
WITH {ACTIONS}
SELECT contract, {sum_dollars_sql("contract_name = contract")} AS own_obligations,
    {sum_dollars_sql("contract_name <> contract")} AS other_obligations,
    {sum_dollars_sql("contract_name IS NULL")} AS open_obligations,
    CAST(own_obligations AS DOUBLE) / nullif(CAST({sum_dollars_sql()} AS DOUBLE), 0) AS capture_rate
FROM footprints LEFT JOIN testing USING ({PAIR}) GROUP BY contract
"""

TOP_OPPORTUNITIES = f"""
WITH {ACTIONS}
SELECT contract,
    CAST(row_number() OVER (PARTITION BY contract ORDER BY open_obligations DESC, {PAIR}) AS INT)
        AS place,
    {PAIR}, open_obligations, open_count
FROM footprints JOIN (
    SELECT {PAIR}, {sum_dollars_sql()} AS open_obligations, count(*) AS open_count
    FROM testing WHERE contract_name IS NULL GROUP BY ALL) USING ({PAIR})
WHERE open_obligations > 0 QUALIFY place <= 10
"""

UNCOVERED_PAIRS = f"""
WITH {ACTIONS}
SELECT {PAIR}, count(*) AS row_count, {sum_dollars_sql()} AS obligations, count(seen) = 0 AS is_new
FROM testing
    ANTI JOIN (FROM training WHERE official_bic_contract IS NOT NULL) USING ({PAIR})
    LEFT JOIN (SELECT DISTINCT {PAIR}, true AS seen FROM training) USING ({PAIR})
WHERE {HAS_PAIR} GROUP BY {PAIR}
"""

AGENCY_ADDRESSABLE_SPEND = f"""
WITH {LEGACY_FOOTPRINTS}
SELECT contract, funding_agency_name, {sum_dollars_sql()} AS addressable_obligations,
    {sum_dollars_sql("is_listed")} AS used_obligations
FROM footprints JOIN testing USING ({PAIR})
    LEFT JOIN (SELECT *, true AS is_listed FROM listed) USING (contract, reference_piid)
GROUP BY ALL
"""

_OVERLAP = f"""{ACTIONS},
sized AS (SELECT *, count(*) OVER (PARTITION BY contract) AS size FROM footprints),
worth AS (SELECT {PAIR}, {sum_dollars_sql()} AS dollars_obligated FROM testing GROUP BY ALL),
overlap AS (
    SELECT a.contract AS contract_a, b.contract AS contract_b, count(*) AS shared_pairs,
        count(*) / (a.size + b.size - count(*)) AS similarity, {sum_dollars_sql()} AS shared_obligations
    FROM sized a JOIN sized b USING ({PAIR}) LEFT JOIN worth USING ({PAIR})
    WHERE a.contract <> b.contract GROUP BY a.contract, b.contract, a.size, b.size)"""

VEHICLE_OVERLAP = f"WITH {_OVERLAP} SELECT * FROM overlap WHERE contract_a < contract_b"

VEHICLE_FAMILIES = f"""
WITH RECURSIVE {_OVERLAP},
links AS (
    SELECT contract_a AS contract, first(contract_b ORDER BY similarity DESC, contract_b) AS nearest
    FROM overlap GROUP BY contract_a),
both_ways (member, next) AS (FROM links UNION SELECT nearest, contract FROM links),
connected (contract, member) AS (
    SELECT DISTINCT contract, contract FROM footprints
    UNION SELECT contract, next FROM connected JOIN both_ways USING (member))
SELECT contract, nearest, min(member) AS family, count(*) AS family_size
FROM connected LEFT JOIN links USING (contract) GROUP BY ALL
"""

TIER_COVERAGE = f"""
WITH {ACTIONS},
covered AS (
    SELECT *, count(*) OVER (PARTITION BY {PAIR}) AS tiers
    FROM (SELECT DISTINCT tier, {PAIR}
        FROM training JOIN contract_inventory ON reference_piid = unique_contract_id
        WHERE tier <> '' AND {HAS_PAIR}))
SELECT tier, count(DISTINCT ({PAIR})) FILTER (tiers > 0) AS pair_count,
    {sum_dollars_sql()} AS addressable_obligations, {sum_dollars_sql("tiers = 1")} AS exclusive_obligations,
    CAST({sum_dollars_sql()} AS DOUBLE) / nullif(CAST((SELECT {sum_dollars_sql()} FROM testing) AS DOUBLE), 0)
        AS market_share
FROM (SELECT DISTINCT tier FROM contract_inventory WHERE tier <> '')
    LEFT JOIN covered USING (tier) LEFT JOIN testing USING ({PAIR})
GROUP BY tier
"""

SPEND_UNDER_MANAGEMENT = f"""
WITH {LEGACY_ACTIONS},
tiers AS (FROM (VALUES ('BIC', 1), ('TIER 2', 2), ('TIER 1', 3), ('TIER 0', 4)) t (tier, place)),
best AS (
    SELECT unique_contract_id AS reference_piid, arg_min(tier, place) AS tier
    FROM contract_inventory JOIN tiers USING (tier) GROUP BY ALL),
totals AS (
    SELECT fiscal_year, funding_agency_name, coalesce(tier, 'NONE') AS tier,
        count(*) AS row_count, {sum_dollars_sql()} AS obligations
    FROM older LEFT JOIN best USING (reference_piid) GROUP BY ALL)
SELECT *, obligations
    / nullif(sum(obligations) OVER (PARTITION BY fiscal_year, funding_agency_name), 0) AS share
FROM totals
"""

OFF_VEHICLE_PURCHASES = f"""
WITH {LEGACY_ACTIONS},
sales AS (
    SELECT vend_dunsnumber, {PAIR}, contract_name AS contract, date_signed AS last_sale_date
    FROM older JOIN contract_inventory ON unique_contract_id = reference_piid
    WHERE tier = 'BIC' AND contract_name <> ''),
purchases AS (FROM older ANTI JOIN contract_inventory ON unique_contract_id = reference_piid)
SELECT row_index, date_signed, funding_agency_name, vend_dunsnumber,
    product_or_service_code AS prod_or_serv_code, naics_code, dollars_obligated AS obligatedamount,
    contract, last_sale_date
FROM purchases JOIN sales USING (vend_dunsnumber, {PAIR})
WHERE date_signed - last_sale_date BETWEEN 0 AND 365
QUALIFY row_number() OVER (PARTITION BY row_index ORDER BY last_sale_date DESC, contract) = 1
"""
