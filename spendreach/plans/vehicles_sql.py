"""DuckDB reference queries for the vehicle jobs."""

from spendreach.plans.inputs_sql import (
    ACTIONS,
    INVENTORY,
    LEGACY_ACTIONS,
    PAIR,
    PROFILE,
    sum_dollars_sql,
)

LIST_CONTRACTS = """
SELECT 'bic' AS listing, official_bic_contract AS contract FROM contract_actions
WHERE official_bic_contract <> ''
UNION
SELECT 'agency', contract_name FROM contract_actions
WHERE contract_name <> '' AND managing_agency = 'GSA'
"""

SELECT_VEHICLES = f"""
WITH {INVENTORY} SELECT contract, reference_piid AS unique_contract_id FROM best_in_class
"""

FILTER_CONTRACT = f"""
SELECT action_id, contract_name, {PAIR}, {PROFILE}, dollars_obligated FROM contract_actions
WHERE contract_name = 'OASIS'
"""

ATTRIBUTE_VEHICLES = f"""
WITH {INVENTORY}
SELECT contract, action_id, date_signed, reference_piid, {PAIR}, dollars_obligated
FROM contract_actions JOIN best_in_class USING (reference_piid)
WHERE date_signed BETWEEN DATE '2015-10-01' AND DATE '2016-09-30'
"""

CONTRACT_TOTALS = f"""
WITH {ACTIONS}
SELECT contract_name AS contract, {sum_dollars_sql()} AS obligations,
    {sum_dollars_sql("fiscal_year = 2015")} AS training_obligations,
    {sum_dollars_sql("fiscal_year = 2016")} AS testing_obligations
FROM actions WHERE contract_name IS NOT NULL GROUP BY contract_name
"""

VEHICLE_LABEL_AGREEMENT = f"""
WITH {ACTIONS}, {INVENTORY},
owners AS (SELECT reference_piid, list(contract) AS owners FROM listed GROUP BY reference_piid),
ties AS (
    SELECT *, unnest(list_distinct(list_concat([contract_name, official_bic_contract], owners)))
        AS contract
    FROM actions LEFT JOIN owners USING (reference_piid))
SELECT contract, contract IS NOT DISTINCT FROM contract_name AS by_name,
    contract IS NOT DISTINCT FROM official_bic_contract AS by_bic,
    coalesce(list_contains(owners, contract), false) AS by_inventory,
    count(*) AS row_count, {sum_dollars_sql()} AS obligations
FROM ties GROUP BY ALL
"""

INDIRECT_VEHICLE_SPEND = f"""
WITH RECURSIVE {INVENTORY}, {LEGACY_ACTIONS},
reached (contract, reference_piid, depth) USING KEY (contract, reference_piid) AS (
    SELECT contract, reference_piid, 0 FROM listed
    UNION ALL
    SELECT DISTINCT newest.contract, a_aid_acontid_piid, newest.depth + 1
    FROM reached newest JOIN older USING (reference_piid)
    WHERE a_aid_acontid_piid IS NOT NULL AND NOT EXISTS (
        FROM recurring.reached seen
        WHERE seen.contract = newest.contract AND seen.reference_piid = a_aid_acontid_piid))
SELECT contract, depth, count(*) AS row_count, {sum_dollars_sql()} AS obligations
FROM reached JOIN older USING (reference_piid) GROUP BY ALL
"""

UNLISTED_CONTRACT_IDS = f"""
WITH {ACTIONS}, {INVENTORY}
SELECT contract, reference_piid, count(*) AS row_count, {sum_dollars_sql()} AS obligations,
    reference_piid IN (SELECT reference_piid FROM listed) AS listed_elsewhere
FROM (SELECT *, contract_name AS contract FROM actions)
    ANTI JOIN listed USING (contract, reference_piid)
WHERE contract IS NOT NULL AND reference_piid IS NOT NULL GROUP BY contract, reference_piid
"""
