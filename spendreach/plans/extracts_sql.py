"""DuckDB reference query for the job that loads the stored extract."""

from spendreach.plans.inputs_sql import ACTION_COLUMNS, ACTIONS, ADD_KEY, FILL_FLAGS

PREPARE_TRANSACTIONS = f"""
WITH {ACTIONS}
SELECT action_id, if(fiscal_year = 2015, 'training', 'testing') AS split, {ACTION_COLUMNS},
    {ADD_KEY} AS add_key
FROM (SELECT * {FILL_FLAGS} FROM actions) WHERE fiscal_year IN (2015, 2016)
"""
