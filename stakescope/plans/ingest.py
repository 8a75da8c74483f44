"""Ingest and staging jobs: raw exports to cleaned, week-keyed tables.

Each ``<name>(spark, data_dir)`` returns the staged DataFrame; the
``write_<name>`` companions persist it (week-keyed tables partitioned by
``period``) and report what the contract of the layer needs, such as the
number of rows that have no readable time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stakescope.functions.timekeys import (
    clean_key,
    iso_period,
    iso_week,
    iso_year,
    legacy_key,
    parse_block_time,
    period_legacy_date,
    period_week_start,
)
from stakescope.operators import cleaning
from stakescope.operators.flows import AMOUNT, casper_flow_rows
from stakescope.plans import sqlparts
from stakescope.session import scratch_path
from stakescope.sources.staged import read_all_periods, read_period, write_table
from stakescope.sources.tables import read_csv_export, read_json_export, read_table


def ingest_transaction_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tezos operations, one per id, with parsed block time and ISO week."""
    return cleaning.transaction_ops_staged(read_table(spark, data_dir, "transaction_ops"))


def write_transaction_ops(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Stage operations partitioned by period; returns rows without a period."""
    df = ingest_transaction_ops(spark, data_dir)
    write_table(df, out_path, ["period"])
    return spark.read.parquet(out_path).where(F.col("period").isNull()).count()


def ingest_accounts_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts, one per id, tagged 'delegate' (bakers) or 'rest'."""
    return cleaning.accounts_split(read_table(spark, data_dir, "accounts"))


def write_accounts_split(spark: SparkSession, data_dir: str, delegate_path: str, rest_path: str) -> None:
    df = ingest_accounts_split(spark, data_dir)
    write_table(df.where(F.col("grp") == "delegate"), delegate_path)
    write_table(df.where(F.col("grp") == "rest"), rest_path)


def ingest_baker_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baker-cycle export read with its 18 declared integer columns."""
    return read_table(spark, data_dir, "baker_cycles")


def write_baker_cycles(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return write_table(ingest_baker_cycles(spark, data_dir), out_path)


def ingest_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casper transfers: copies dropped, keys trimmed, ISO week and legacy key."""
    return cleaning.transfers_staged(read_table(spark, data_dir, "transfers"))


def write_transfers(spark: SparkSession, data_dir: str, out_path: str) -> int:
    """Stage transfers partitioned by period; returns rows without a period."""
    write_table(ingest_transfers(spark, data_dir), out_path, ["period"])
    return spark.read.parquet(out_path).where(F.col("period").isNull()).count()


def ingest_transfers_csv(spark: SparkSession, csv_path: str, multi_line: bool = False) -> DataFrame:
    """Casper transfers from a CSV export with a header line, staged as by ``ingest_transfers``.

    Values are trimmed on reading, so copies that differ only in blanks
    around a value are one transfer.
    """
    raw = read_csv_export(spark, csv_path, "transfers", header=True, multi_line=multi_line)
    return cleaning.transfers_staged(raw)


def restage_transfer_weeks(spark: SparkSession, data_dir: str, staged_path: str, periods) -> list[int]:
    """Re-run transfer staging for ``periods`` only, replacing exactly those weeks.

    The staged table keeps one folder per week; the write uses dynamic
    partition overwrite, so every other week's folder is left as it is and a
    re-run never appends a second copy.  Only the chosen weeks are shuffled
    for de-duplication.  Returns the chosen weeks that no longer have any raw
    rows: nothing is written for them, so their old folders stay.
    """
    weeks = sorted({int(p) for p in periods})
    if not weeks:
        return []
    fresh = ingest_transfers(spark, data_dir).where(F.col("period").isin(weeks))
    written = Observation()
    write_table(fresh.observe(written, *[F.count(F.when(F.col("period") == w, 1)).alias(str(w)) for w in weeks]), staged_path, ["period"])
    return [w for w in weeks if not written.get[str(w)]]


def sink_partitioned(
    spark: SparkSession, data_dir: str, periods=None, staged_path: str | None = None
) -> DataFrame:
    """Stage transfers by week, re-stage some weeks, and read the whole table back.

    This is the week-partitioned sink in use: the first run writes every
    week, the second replaces ``periods`` (default: the latest staged week,
    the one late rows usually touch).  The result has the columns of
    ``ingest_transfers`` and equals one staging run.
    """
    path = staged_path or _stage_transfers(spark, data_dir)
    if periods is None:
        last = read_all_periods(spark, path).agg(F.max("period")).first()[0]
        periods = [] if last is None else [int(last)]
    restage_transfer_weeks(spark, data_dir, path, periods)
    return read_all_periods(spark, path).select(*INGEST_TRANSFER_COLUMNS)


def ingest_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casper eras, one per id, parsed bounds and the ISO week of the start."""
    return cleaning.eras_staged(read_table(spark, data_dir, "eras"))


def write_eras(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return write_table(ingest_eras(spark, data_dir), out_path)


def ingest_validators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nested validator export flattened to one row per key."""
    return cleaning.validators_flat(read_table(spark, data_dir, "validators"))


def ingest_validators_json(spark: SparkSession, json_path: str) -> DataFrame:
    """Validators from the nested multi-line JSON export, flattened as ``ingest_validators``."""
    return cleaning.validators_flat(read_json_export(spark, json_path, "validators"))


def ingest_transaction_ops_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Tezos operations from a header-less CSV export, the 17 columns named by position."""
    raw = read_csv_export(spark, csv_path, "transaction_ops", header=False)
    return cleaning.transaction_ops_staged(raw)


def write_validators(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return write_table(ingest_validators(spark, data_dir), out_path)


def stage_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Casper key seen in a transfer or as a validator, flagged."""
    t = read_table(spark, data_dir, "transfers")
    seen = (
        t.select(clean_key("from").alias("account"))
        .unionByName(t.select(clean_key("to").alias("account")))
        .where(F.col("account").isNotNull())
        .distinct()
    )
    vals = cleaning.validator_keys(read_table(spark, data_dir, "validators")).withColumn(
        "is_validator", F.lit(True)
    )
    return (
        seen.join(vals, "account", "full_outer")
        .select("account", F.coalesce("is_validator", F.lit(False)).alias("is_validator"))
    )


def write_stage_accounts(spark: SparkSession, data_dir: str, all_path: str, users_path: str) -> None:
    df = stage_accounts(spark, data_dir)
    write_table(df, all_path)
    write_table(spark.read.parquet(all_path).where(~F.col("is_validator")), users_path)


def stage_user_txs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operations sent by plain user accounts (type 0), with their ISO week."""
    ops = read_table(spark, data_dir, "transaction_ops").where(F.col("sender_id").isNotNull())
    users = (
        cleaning.accounts_distinct(read_table(spark, data_dir, "accounts"))
        .where(F.col("type") == 0)
        .select(F.col("id").alias("sender_id"))
    )
    return (
        ops.join(users, "sender_id", "left_semi")
        .dropDuplicates(["id"])
        .select(
            "id", "sender_id", "target_id", "amount",
            iso_period(parse_block_time("timestamp")).alias("period"),
        )
    )


def write_stage_user_txs(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return write_table(stage_user_txs(spark, data_dir), out_path, ["period"])


def weekly_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct targets and total amount per week and Tezos user sender."""
    return (
        stage_user_txs(spark, data_dir)
        .where(F.col("period").isNotNull())
        .groupBy("period", "sender_id")
        .agg(
            F.count_distinct("target_id").alias("target_count"),
            F.sum(F.col("amount").cast(AMOUNT)).alias("sum_amount"),
        )
    )


def stage_fee_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly Tezos (sender, target) pairs of fee-paying operations."""
    ops = read_table(spark, data_dir, "transaction_ops")
    period = iso_period(parse_block_time("timestamp"))
    kept = ops.where(
        (F.col("baker_fee") != 0) & F.col("sender_id").isNotNull()
        & F.col("target_id").isNotNull() & period.isNotNull()
    ).dropDuplicates(["id"])
    return (
        kept.groupBy(period.alias("period"), F.col("sender_id").alias("src"), F.col("target_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast(AMOUNT)).alias("amount"))
    )


def write_stage_fee_edges(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return write_table(stage_fee_edges(spark, data_dir), out_path, ["period"])


def edges_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct weekly Casper (from, to) edges with their transfer counts."""
    t = read_table(spark, data_dir, "transfers")
    period = iso_period(parse_block_time("timestamp"))
    kept = t.where(clean_key("from").isNotNull() & clean_key("to").isNotNull() & period.isNotNull())
    return (
        kept.dropDuplicates()
        .groupBy(period.alias("period"), clean_key("from").alias("src"), clean_key("to").alias("dst"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw time text of both ledgers with its parsed time and keys."""
    texts = (
        read_table(spark, data_dir, "transfers").select("timestamp")
        .unionByName(read_table(spark, data_dir, "transaction_ops").select("timestamp"))
        .where(F.col("timestamp").isNotNull())
        .distinct()
    )
    ts = parse_block_time("timestamp")
    return texts.select(
        "timestamp", ts.alias("ts"), iso_year(ts).alias("iso_year"), iso_week(ts).alias("iso_week"),
        iso_period(ts).alias("period"), legacy_key(ts).alias("legacy_key"),
    )


def series_date_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar dates for every week of either ledger: ISO Monday and the legacy date."""
    periods = (
        read_table(spark, data_dir, "transfers").select(iso_period(parse_block_time("timestamp")).alias("period"))
        .unionByName(
            read_table(spark, data_dir, "transaction_ops").select(
                iso_period(parse_block_time("timestamp")).alias("period")
            )
        )
        .where(F.col("period").isNotNull())
        .distinct()
    )
    return periods.select(
        "period", period_week_start("period").alias("week_start"), period_legacy_date("period").alias("legacy_date")
    )


def approx_distinct_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct receivers per Casper sender and week, by one theta sketch each.

    A sketch of 4096 entries counts exactly up to that many receivers and
    within about 3 % beyond.  Sketches merge map-side, so a hot sender costs
    one small sketch per task.
    """
    t = read_table(spark, data_dir, "transfers")
    rows = t.select(
        iso_period(parse_block_time("timestamp")).alias("period"),
        clean_key("from").alias("sender"), clean_key("to").alias("receiver"),
    ).where(F.col("period").isNotNull() & F.col("sender").isNotNull() & F.col("receiver").isNotNull())
    return rows.groupBy("period", "sender").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg("receiver", 12)).cast("double").alias("approx_receivers"))


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, rows without a time and time range of both transfer tables.

    One grouping by all columns per table gives both the distinct count and,
    through the group sizes, the plain row counts.
    """
    parts = []
    for name in ("transfers", "transaction_ops"):
        raw = read_table(spark, data_dir, name)
        groups = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
        ts = parse_block_time("timestamp")
        parts.append(
            groups.agg(
                F.sum("_c").alias("n_rows"),
                F.count(F.lit(1)).alias("n_distinct"),
                F.sum(F.when(ts.isNull(), F.col("_c")).otherwise(0)).alias("n_no_time"),
                F.min(ts).alias("min_ts"), F.max(ts).alias("max_ts"),
            ).select(
                F.lit(name).alias("table_name"),
                F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                "n_distinct",
                F.coalesce("n_no_time", F.lit(0)).cast("long").alias("n_no_time"),
                "min_ts", "max_ts",
            )
        )
    return parts[0].unionByName(parts[1])


INGEST_TRANSFER_COLUMNS = [
    "deploy_hash", "block_height", "block_hash", "from", "to", "timestamp", "denom_amount",
    "transfer_id", "indexed_at", "ts", "period", "legacy_key",
]

STAGED_TRANSFER_COLUMNS = [
    "deploy_hash", "block_height", "from", "to", "ts", "denom_amount", "transfer_id", "period",
]


def src_all_periods(spark: SparkSession, data_dir: str, staged_path: str | None = None) -> DataFrame:
    """Every week of the staged Casper transfers, read once with the week as a column.

    With no ``staged_path`` the transfers are staged first into a fresh
    folder under the checkpoint root.
    """
    path = staged_path or _stage_transfers(spark, data_dir)
    return read_all_periods(spark, path).where(F.col("period").isNotNull()).select(*STAGED_TRANSFER_COLUMNS)


def src_partition_pruned(
    spark: SparkSession, data_dir: str, period: int | None = None, staged_path: str | None = None
) -> DataFrame:
    """One week of staged Casper transfers; only that week's folder is read.

    ``period`` defaults to the earliest staged week.
    """
    path = staged_path or _stage_transfers(spark, data_dir)
    if period is None:
        first = read_all_periods(spark, path).agg(F.min("period")).first()[0]
        if first is None:
            return read_all_periods(spark, path).where(F.lit(False)).select(*STAGED_TRANSFER_COLUMNS)
        period = int(first)
    return read_period(spark, path, period).select(*STAGED_TRANSFER_COLUMNS)


def _stage_transfers(spark: SparkSession, data_dir: str) -> str:
    path = scratch_path(spark, "staged-transfers")
    write_transfers(spark, data_dir, path)
    return path


def distinct_validators(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct validators delegators point to, and how many delegations."""
    v = clean_key("validator")
    return (
        read_table(spark, data_dir, "delegators")
        .distinct()
        .agg(
            F.count_distinct(v).alias("n_validators"),
            F.count(v).alias("n_delegations"),
        )
    )


def active_validators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validators that sent a non-zero transfer in a week, with the number sent."""
    flows = casper_flow_rows(read_table(spark, data_dir, "transfers"))
    vals = cleaning.validator_keys(read_table(spark, data_dir, "validators")).withColumnRenamed("account", "src")
    return (
        flows.join(vals, "src", "left_semi")
        .groupBy("period", F.col("src").alias("validator"))
        .agg(F.count(F.lit(1)).alias("n_sent"))
    )


# Reference SQL (DuckDB, raw tables as views) used by the test suite.
_TS = sqlparts.ts_sql("timestamp")
_P = sqlparts.period_sql(_TS)

def ingest_transaction_ops_sql(source: str = "transaction_ops") -> str:
    """SQL of the staged operations over ``source`` (a table name or a sub-query)."""
    return f"""
SELECT *, {_TS} AS ts, {_P} AS period FROM (SELECT DISTINCT ON (id) * FROM {source}) o
"""


INGEST_TRANSACTION_OPS_SQL = ingest_transaction_ops_sql()

INGEST_ACCOUNTS_SPLIT_SQL = """
SELECT id, trim(address) AS address, type, first_level, last_level, balance, delegate_id, staked,
       CASE WHEN type = 1 THEN 'delegate' ELSE 'rest' END AS grp
FROM (SELECT DISTINCT ON (id) * FROM accounts) a
"""

INGEST_BAKER_CYCLES_SQL = "SELECT * FROM baker_cycles"

def ingest_transfers_sql(source: str = "transfers") -> str:
    """SQL of the staged transfers over ``source`` (a table name or a sub-query)."""
    return f"""
SELECT deploy_hash, block_height, block_hash, {sqlparts.key_sql('"from"')} AS "from",
       {sqlparts.key_sql('"to"')} AS "to", timestamp, denom_amount, transfer_id, indexed_at,
       {_TS} AS ts, {_P} AS period,
       CAST(year({_TS}) AS VARCHAR) || CAST(week({_TS}) AS VARCHAR) AS legacy_key
FROM (SELECT DISTINCT * FROM {source}) t
"""


INGEST_TRANSFERS_SQL = ingest_transfers_sql()

# Staging once and re-staging some weeks leaves the table one staging run makes.
SINK_PARTITIONED_SQL = INGEST_TRANSFERS_SQL

INGEST_ERAS_SQL = f"""
SELECT era_id, {sqlparts.ts_sql('start')} AS start_ts, {sqlparts.ts_sql('"end"')} AS end_ts,
       {sqlparts.period_sql(sqlparts.ts_sql('start'))} AS period,
       validators_count, block_count, switch_block_height
FROM (SELECT DISTINCT ON (era_id) * FROM eras) e
"""

INGEST_VALIDATORS_SQL = """
SELECT trim(public_key) AS public_key, bid.staked_amount AS staked_amount,
       bid.delegation_rate AS delegation_rate, bid.inactive AS inactive,
       bid.delegators_count AS delegators_count, is_active, performance,
       CAST(coalesce(len(list_distinct(seen_in_eras)), 0) AS INT) AS n_eras
FROM validators
"""

STAGE_ACCOUNTS_SQL = f"""
WITH k AS (
  SELECT {sqlparts.key_sql('"from"')} AS account FROM transfers
  UNION SELECT {sqlparts.key_sql('"to"')} FROM transfers
  UNION SELECT {sqlparts.key_sql('public_key')} FROM validators
),
v AS (SELECT DISTINCT {sqlparts.key_sql('public_key')} AS account FROM validators)
SELECT k.account, k.account IN (SELECT account FROM v WHERE account IS NOT NULL) AS is_validator
FROM k WHERE k.account IS NOT NULL
"""

STAGE_USER_TXS_SQL = f"""
SELECT id, sender_id, target_id, amount, {_P} AS period
FROM (SELECT DISTINCT ON (id) * FROM transaction_ops) o
WHERE sender_id IN (SELECT id FROM accounts WHERE type = 0)
"""

WEEKLY_DEGREE_SQL = f"""
SELECT period, sender_id, count(DISTINCT target_id) AS target_count,
       CAST(sum(amount) AS DECIMAL(38,0)) AS sum_amount
FROM ({STAGE_USER_TXS_SQL}) u WHERE period IS NOT NULL GROUP BY period, sender_id
"""

STAGE_FEE_EDGES_SQL = f"""
SELECT {_P} AS period, sender_id AS src, target_id AS dst, count(*) AS n,
       CAST(sum(amount) AS DECIMAL(38,0)) AS amount
FROM (SELECT DISTINCT ON (id) * FROM transaction_ops) o
WHERE baker_fee <> 0 AND sender_id IS NOT NULL AND target_id IS NOT NULL AND {_TS} IS NOT NULL
GROUP BY ALL
"""

EDGES_DISTINCT_SQL = f"""
SELECT {_P} AS period, {sqlparts.key_sql('"from"')} AS src, {sqlparts.key_sql('"to"')} AS dst, count(*) AS n
FROM (SELECT DISTINCT * FROM transfers) t
WHERE {sqlparts.key_sql('"from"')} IS NOT NULL AND {sqlparts.key_sql('"to"')} IS NOT NULL AND {_TS} IS NOT NULL
GROUP BY ALL
"""

PERIOD_KEYS_SQL = f"""
SELECT timestamp, {_TS} AS ts, isoyear({_TS}) AS iso_year, week({_TS}) AS iso_week, {_P} AS period,
       CAST(year({_TS}) AS VARCHAR) || CAST(week({_TS}) AS VARCHAR) AS legacy_key
FROM (SELECT timestamp FROM transfers UNION SELECT timestamp FROM transaction_ops) x
WHERE timestamp IS NOT NULL
"""

LAYER_ROW_COUNTS_SQL = f"""
SELECT 'transfers' AS table_name, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers)) AS n_distinct,
       count(*) FILTER (WHERE {_TS} IS NULL) AS n_no_time, min({_TS}) AS min_ts, max({_TS}) AS max_ts
FROM transfers
UNION ALL
SELECT 'transaction_ops', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_ops)),
       count(*) FILTER (WHERE {_TS} IS NULL), min({_TS}), max({_TS})
FROM transaction_ops
"""

SERIES_DATE_AXIS_SQL = f"""
WITH p AS (SELECT {_P} AS period FROM transfers UNION SELECT {_P} FROM transaction_ops)
SELECT period,
       CAST(date_trunc('week', make_date(CAST(period // 100 AS INT), 1, 4)) + INTERVAL 7 DAY * (period % 100 - 1) AS DATE) AS week_start,
       CAST(make_date(CAST(period // 100 AS INT), 1, 1) + INTERVAL 7 DAY * (period % 100) AS DATE) AS legacy_date
FROM p WHERE period IS NOT NULL
"""

SRC_ALL_PERIODS_SQL = f"""
SELECT deploy_hash, block_height, "from", "to", ts, denom_amount, transfer_id, period
FROM ({INGEST_TRANSFERS_SQL}) s WHERE period IS NOT NULL
"""

DISTINCT_VALIDATORS_SQL = f"""
SELECT (SELECT count(DISTINCT {sqlparts.key_sql('validator')}) FROM delegators) AS n_validators,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM delegators)
        WHERE {sqlparts.key_sql('validator')} IS NOT NULL) AS n_delegations
"""

ACTIVE_VALIDATORS_SQL = f"""
WITH {sqlparts.CASPER_FLOWS}
SELECT period, src AS validator, count(*) AS n_sent FROM casper_flow
WHERE src IN (SELECT {sqlparts.key_sql('public_key')} FROM validators) GROUP BY ALL
"""
