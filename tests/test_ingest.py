"""Ingest and staging jobs against the reference SQL."""

from __future__ import annotations

import pytest
from conftest import check_against_sql

from stakescope.plans import ingest as q
from stakescope.sources.tables import BAKER_CYCLE_COLUMNS

OPS_COLS = ["target_id", "amount", "entrypoint", "level", "timestamp", "sender_id", "counter",
            "baker_fee", "storage_fee", "allocation_fee", "gas_limit", "gas_used", "initiator_id",
            "nonce", "storage_id", "token_transfers", "ts", "period"]


def test_ingest_transaction_ops(spark, sf001, duck001):
    check_against_sql(q.ingest_transaction_ops(spark, sf001), duck001, q.INGEST_TRANSACTION_OPS_SQL,
                      ["id"], OPS_COLS)


def test_ingest_accounts_split(spark, sf001, duck001):
    check_against_sql(q.ingest_accounts_split(spark, sf001), duck001, q.INGEST_ACCOUNTS_SPLIT_SQL, ["id"],
                      ["address", "type", "first_level", "last_level", "balance", "delegate_id", "staked", "grp"])


def test_ingest_baker_cycles(spark, sf001, duck001):
    check_against_sql(q.ingest_baker_cycles(spark, sf001), duck001, q.INGEST_BAKER_CYCLES_SQL,
                      ["id"], BAKER_CYCLE_COLUMNS[1:])


def test_ingest_transfers(spark, sf001, duck001):
    cols = ["deploy_hash", "block_height", "block_hash", "from", "to", "timestamp", "denom_amount",
            "transfer_id", "indexed_at", "ts", "period", "legacy_key"]
    check_against_sql(q.ingest_transfers(spark, sf001), duck001, q.INGEST_TRANSFERS_SQL, cols, [])


def test_ingest_eras(spark, sf001, duck001):
    check_against_sql(q.ingest_eras(spark, sf001), duck001, q.INGEST_ERAS_SQL, ["era_id"],
                      ["start_ts", "end_ts", "period", "validators_count", "block_count", "switch_block_height"])


def test_ingest_validators(spark, sf001, duck001):
    check_against_sql(q.ingest_validators(spark, sf001), duck001, q.INGEST_VALIDATORS_SQL, ["public_key"],
                      ["staked_amount", "delegation_rate", "inactive", "delegators_count", "is_active",
                       "performance", "n_eras"])


def test_stage_accounts(spark, sf001, duck001):
    check_against_sql(q.stage_accounts(spark, sf001), duck001, q.STAGE_ACCOUNTS_SQL, ["account"], ["is_validator"])


def test_stage_user_txs(spark, sf001, duck001):
    check_against_sql(q.stage_user_txs(spark, sf001), duck001, q.STAGE_USER_TXS_SQL, ["id"],
                      ["sender_id", "target_id", "amount", "period"])


def test_weekly_degree(spark, sf001, duck001):
    check_against_sql(q.weekly_degree(spark, sf001), duck001, q.WEEKLY_DEGREE_SQL, ["period", "sender_id"],
                      ["target_count", "sum_amount"])


def test_stage_fee_edges(spark, sf001, duck001):
    check_against_sql(q.stage_fee_edges(spark, sf001), duck001, q.STAGE_FEE_EDGES_SQL, ["period", "src", "dst"],
                      ["n", "amount"])


def test_edges_distinct(spark, sf001, duck001):
    check_against_sql(q.edges_distinct(spark, sf001), duck001, q.EDGES_DISTINCT_SQL, ["period", "src", "dst"], ["n"])


def test_period_keys(spark, sf001, duck001):
    check_against_sql(q.period_keys(spark, sf001), duck001, q.PERIOD_KEYS_SQL, ["timestamp"],
                      ["ts", "iso_year", "iso_week", "period", "legacy_key"])


def test_layer_row_counts(spark, sf001, duck001):
    check_against_sql(q.layer_row_counts(spark, sf001), duck001, q.LAYER_ROW_COUNTS_SQL, ["table_name"],
                      ["n_rows", "n_distinct", "n_no_time", "min_ts", "max_ts"])


def test_distinct_validators(spark, sf001, duck001):
    check_against_sql(q.distinct_validators(spark, sf001), duck001, q.DISTINCT_VALIDATORS_SQL, [],
                      ["n_validators", "n_delegations"])


def test_active_validators(spark, sf001, duck001):
    check_against_sql(q.active_validators(spark, sf001), duck001, q.ACTIVE_VALIDATORS_SQL,
                      ["period", "validator"], ["n_sent"])


def test_staged_transfers_round_trip_and_pruning(spark, sf001, duck001):
    allp = q.src_all_periods(spark, sf001)
    check_against_sql(allp, duck001, q.SRC_ALL_PERIODS_SQL, q.STAGED_TRANSFER_COLUMNS, [])
    p = allp.agg({"period": "max"}).first()[0]
    one = q.src_partition_pruned(spark, sf001, p)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(period" in plan and f"(period#" in plan
    assert one.count() == allp.where(allp.period == p).count()
    assert q.src_partition_pruned(spark, sf001, 190001).count() == 0


@pytest.mark.parametrize("text,period,legacy", [
    ("2021-01-02 10:00:00", 202053, "202153"),
    ("2022-01-02 00:00:00", 202152, "202252"),
    ("1996-12-30 00:00:00", 199701, "19961"),
    (" 2020-12-31 23:59:59.5 ", 202053, "202053"),
])
def test_iso_week_keys(spark, text, period, legacy):
    from pyspark.sql import functions as F

    from stakescope.functions.timekeys import iso_period, legacy_key, parse_block_time
    df = spark.createDataFrame([(text,)], "t string").select(parse_block_time("t").alias("ts"))
    r = df.select(iso_period("ts").alias("p"), legacy_key("ts").alias("k")).first()
    assert (r["p"], r["k"]) == (period, legacy)
    assert spark.createDataFrame([("2022-06-07T02:26:02Z",), ("",), ("NULL",)], "t string") \
        .select(parse_block_time("t").alias("ts")).where(F.col("ts").isNotNull()).count() == 0


def test_series_date_axis(spark, sf001, duck001):
    check_against_sql(q.series_date_axis(spark, sf001), duck001, q.SERIES_DATE_AXIS_SQL, ["period"],
                      ["week_start", "legacy_date"])


def test_approx_distinct_receivers_bounds(spark, sf001, duck001):
    from stakescope.plans import sqlparts
    exact_sql = f"""
    SELECT {sqlparts.period_sql(sqlparts.ts_sql('timestamp'))} AS period, {sqlparts.key_sql('"from"')} AS sender,
           count(DISTINCT {sqlparts.key_sql('"to"')}) AS n
    FROM transfers WHERE {sqlparts.key_sql('"from"')} IS NOT NULL AND {sqlparts.key_sql('"to"')} IS NOT NULL
      AND {sqlparts.ts_sql('timestamp')} IS NOT NULL GROUP BY ALL"""
    want = {(p, s): n for p, s, n in duck001.execute(exact_sql).fetchall()}
    got = {(r["period"], r["sender"]): r["approx_receivers"] for r in q.approx_distinct_receivers(spark, sf001).collect()}
    assert set(got) == set(want)
    for k, n in want.items():
        assert got[k] == n if n <= 20 else abs(got[k] - n) <= 0.1 * n


def test_distinct_receivers_of_a_wide_sender(spark, tmp_path):
    rows = spark.range(30_000).selectExpr(
        "'d' deploy_hash", "id block_height", "'b' block_hash", "'wide' `from`", "concat('r', id % 20000) `to`", "'2021-03-01 00:00:00' timestamp",
        "1L denom_amount", "cast(null as long) transfer_id", "current_timestamp() indexed_at")
    rows.write.parquet(str(tmp_path / "transfers.parquet"))
    got = q.approx_distinct_receivers(spark, str(tmp_path)).first().approx_receivers
    assert abs(got - 20_000) <= 2_000
