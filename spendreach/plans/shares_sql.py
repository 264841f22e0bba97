"""DuckDB reference queries for the market share jobs."""

from spendreach.plans.inputs_sql import (
    ACTIONS,
    HAS_PAIR,
    INVENTORY,
    PAIR,
    sum_dollars_sql,
)

_IS_SMALL = "co_bus_size_determination_code IN ('S', 'YES')"
_IS_OTHER = "co_bus_size_determination_code IN ('O', 'NO')"

# Requires a ``market`` relation. Tied pairs use their maximum rank for the percentile cutoff.
SHARES = f"""{INVENTORY},
shares AS (
    SELECT *, contract_count / total_count AS frequency
    FROM (SELECT contract, {PAIR}, {sum_dollars_sql()} AS obligations, count(*) AS contract_count
        FROM market JOIN best_in_class USING (reference_piid) WHERE {HAS_PAIR} GROUP BY ALL)
    JOIN (SELECT {PAIR}, count(*) AS total_count FROM market GROUP BY ALL) USING ({PAIR})),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY contract ORDER BY frequency) - 1 AS last_tie,
        count(*) OVER (PARTITION BY contract) - 1 AS last_pair,
        quantile_cont(frequency, 0.05) OVER (PARTITION BY contract) AS threshold
    FROM shares),
kept AS (FROM ranked WHERE last_tie * 100 >= last_pair * 5)"""

SIZE_SPLIT = f"""
SELECT contract, {PAIR},
    {sum_dollars_sql(_IS_SMALL)} AS yes_value, count(*) FILTER ({_IS_SMALL}) AS yes_count,
    {sum_dollars_sql(_IS_OTHER)} AS no_value, count(*) FILTER ({_IS_OTHER}) AS no_count
FROM kept JOIN market USING ({PAIR}) GROUP BY ALL
"""

_TESTING_SHARES = f"{ACTIONS}, market AS (FROM testing), {SHARES}"

SMALL_BUSINESS_REPORT = f"WITH {_TESTING_SHARES} {SIZE_SPLIT}"

PAIR_PROPORTIONS = f"""
WITH {_TESTING_SHARES}
SELECT contract, {PAIR}, obligations, contract_count, total_count,
    CAST(obligations AS DOUBLE) / nullif(CAST((SELECT {sum_dollars_sql()} FROM market) AS DOUBLE), 0)
        AS proportion,
    frequency
FROM shares
"""

FREQUENCY_QUANTILES = f"""
WITH {_TESTING_SHARES}
SELECT contract, count(*) AS pair_count, quantile_cont(frequency, 0.05) AS p05,
    quantile_cont(frequency, 0.95) AS p95
FROM shares GROUP BY contract
"""

QUANTILE_TRIM = (
    f"WITH {_TESTING_SHARES} SELECT contract, {PAIR}, frequency, threshold FROM kept"
)

_FLAG_VALUES = f"""
answers AS (
    SELECT {PAIR}, dollars_obligated,
        unnest(['co_bus_size_determination_code', 'women_owned_flag', 'veteran_owned_flag',
            'eight_a_flag']) AS factor,
        unnest([CASE WHEN {_IS_SMALL} THEN 'YES' WHEN {_IS_OTHER} THEN 'NO' END, women_owned_flag,
            veteran_owned_flag, eight_a_flag]) AS answer
    FROM market)"""

FLAG_SPLIT = f"""
WITH {_TESTING_SHARES}, {_FLAG_VALUES}
SELECT contract, factor, {PAIR},
    {sum_dollars_sql("answer = 'YES'")} AS yes_value, count(*) FILTER (answer = 'YES') AS yes_count,
    {sum_dollars_sql("answer = 'NO'")} AS no_value, count(*) FILTER (answer = 'NO') AS no_count
FROM kept JOIN answers USING ({PAIR}) GROUP BY ALL
"""

FLAGGED_TOTAL = f"""
WITH {_TESTING_SHARES}, {_FLAG_VALUES}
SELECT contract, factor, {sum_dollars_sql("answer = 'YES'")} AS flagged_obligations
FROM kept JOIN answers USING ({PAIR}) GROUP BY ALL
"""


def _trim_order_sql(trim_order: str, market_sql: str) -> str:
    return f"""SELECT * FROM (
WITH {ACTIONS}, market AS ({market_sql}), {SHARES}
SELECT contract, '{trim_order}' AS trim_order, count(DISTINCT ({PAIR})) AS kept_pairs,
    {sum_dollars_sql(_IS_SMALL)} AS small_obligations
FROM kept JOIN market USING ({PAIR}) GROUP BY contract)"""


TRIM_ORDER_COMPARISON = f"""
{_trim_order_sql("trim_first", "FROM testing")}
UNION ALL {_trim_order_sql("filter_first", f"FROM testing WHERE {_IS_SMALL}")}
"""

TRIM_SENSITIVITY = f"""
WITH {_TESTING_SHARES},
cuts AS (
    SELECT contract, unnest([0, 5, 10, 25, 50, 95]) AS cut_percent,
        unnest(quantile_cont(frequency, [0, 0.05, 0.1, 0.25, 0.5, 0.95])) AS cut
    FROM shares GROUP BY contract)
SELECT contract, cut_percent, cut AS threshold, count(DISTINCT ({PAIR})) AS kept_pairs,
    {sum_dollars_sql()} AS market_obligations
FROM cuts JOIN ranked USING (contract) JOIN market USING ({PAIR})
WHERE last_tie * 100 >= last_pair * cut_percent GROUP BY contract, cut_percent, cut
"""

_IS_RETAINED = "last_tie * 100 >= last_pair * 5"

TRIMMED_ADDRESSABLE_SPEND = f"""
WITH {ACTIONS}, market AS (FROM training), {SHARES}
SELECT contract, count(DISTINCT ({PAIR})) AS pair_count,
    count(DISTINCT ({PAIR})) FILTER ({_IS_RETAINED}) AS kept_pairs,
    {sum_dollars_sql()} AS addressable_obligations, {sum_dollars_sql(_IS_RETAINED)} AS trimmed_obligations
FROM ranked LEFT JOIN testing USING ({PAIR}) GROUP BY contract
"""
