"""Shared DuckDB SQL fragments for the reference queries of the test suite.

Each reference query restates a job's definition in plain SQL over the raw
tables (registered as views under their table names), independent of the
Spark plan, so tests can compare the two.  The fragments below are the
common definitions: the block-time rule, flow rows and weekly edges.
"""

from __future__ import annotations


def ts_sql(col: str) -> str:
    """Trimmed text read as 'yyyy-MM-dd HH:mm:ss' with an optional 1-6 digit fraction."""
    return (
        f"(CASE WHEN regexp_full_match(trim({col}), "
        r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') "
        f"THEN try_cast(trim({col}) AS TIMESTAMP) END)"
    )


def period_sql(ts: str) -> str:
    return f"(isoyear({ts}) * 100 + week({ts}))"


def key_sql(col: str) -> str:
    return f"nullif(trim({col}), '')"


CASPER_FLOWS = f"""
casper_flow AS (
  SELECT 'casper' AS ledger, {period_sql(ts_sql('timestamp'))} AS period,
         {key_sql('"from"')} AS src, {key_sql('"to"')} AS dst,
         CAST(denom_amount AS HUGEINT) AS amount, {ts_sql('timestamp')} AS ts
  FROM (SELECT DISTINCT * FROM transfers) t
  WHERE {key_sql('"from"')} IS NOT NULL AND {key_sql('"to"')} IS NOT NULL
    AND denom_amount IS NOT NULL AND denom_amount <> 0
    AND {ts_sql('timestamp')} IS NOT NULL
)"""

TEZOS_FLOWS = f"""
tezos_ops AS (SELECT DISTINCT ON (id) * FROM transaction_ops),
tezos_flow AS (
  SELECT 'tezos' AS ledger, {period_sql(ts_sql('timestamp'))} AS period,
         CAST(sender_id AS VARCHAR) AS src, CAST(target_id AS VARCHAR) AS dst,
         CAST(amount AS HUGEINT) AS amount, {ts_sql('timestamp')} AS ts
  FROM tezos_ops
  WHERE sender_id IS NOT NULL AND target_id IS NOT NULL AND amount <> 0
    AND {ts_sql('timestamp')} IS NOT NULL
)"""

BOTH_FLOWS = f"""{CASPER_FLOWS},
{TEZOS_FLOWS},
flow AS (SELECT * FROM casper_flow UNION ALL SELECT * FROM tezos_flow)"""

DEGREE_EDGES = f"""
edges AS (
  SELECT DISTINCT 'casper' AS ledger, {period_sql(ts_sql('timestamp'))} AS period,
         {key_sql('"from"')} AS src, {key_sql('"to"')} AS dst
  FROM transfers
  WHERE {key_sql('"from"')} IS NOT NULL AND {key_sql('"to"')} IS NOT NULL
    AND {ts_sql('timestamp')} IS NOT NULL
  UNION
  SELECT DISTINCT 'tezos', {period_sql(ts_sql('timestamp'))},
         CAST(sender_id AS VARCHAR), CAST(target_id AS VARCHAR)
  FROM transaction_ops
  WHERE baker_fee <> 0 AND sender_id IS NOT NULL AND target_id IS NOT NULL
    AND {ts_sql('timestamp')} IS NOT NULL
)"""

COMPONENT_EDGES = f"""{DEGREE_EDGES},
vkeys AS (SELECT DISTINCT {key_sql('public_key')} AS k FROM validators),
tezos_v AS (SELECT DISTINCT CAST(id AS VARCHAR) AS k FROM accounts WHERE type <> 1),
cedges AS (
  SELECT * FROM edges e WHERE ledger = 'casper'
    AND src NOT IN (SELECT k FROM vkeys WHERE k IS NOT NULL)
    AND dst NOT IN (SELECT k FROM vkeys WHERE k IS NOT NULL)
  UNION ALL
  SELECT * FROM edges e WHERE ledger = 'tezos'
    AND src IN (SELECT k FROM tezos_v) AND dst IN (SELECT k FROM tezos_v)
)"""


def gini_sql(values: str, keys: str, value: str) -> str:
    """Pairwise-free Gini by ranks over a relation ``values``."""
    return f"""
SELECT {keys}, sum((2 * rn - n - 1) * x) / (n * sum(x)) AS gini, n AS n_accounts
FROM (
  SELECT {keys}, CAST({value} AS DOUBLE) AS x,
         row_number() OVER (PARTITION BY {keys} ORDER BY {value}) AS rn,
         count(*) OVER (PARTITION BY {keys}) AS n
  FROM {values} WHERE {value} > 0
) r
GROUP BY {keys}, n"""
