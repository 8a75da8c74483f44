"""Streaming jobs: weekly results kept current as raw rows arrive.

Each job reads a folder of arriving Parquet files of one table as a stream,
stages new rows by week and recomputes only the weeks a batch touched (see
``stakescope.streaming.incremental``).  ``root`` holds the job's state; a
restarted job with the same ``root`` resumes where it stopped.

Every ``<name>(spark, data_dir)`` runs its job over the table files found
in ``data_dir`` with a fresh state folder under the checkpoint root and
returns the final result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.functions.timekeys import clean_key, iso_period, parse_block_time
from stakescope.operators import balances as bal
from stakescope.operators.flows import AMOUNT
from stakescope.operators.inequality import gini
from stakescope.session import scratch_path
from stakescope.sources.tables import TRANSACTION_OPS, TRANSFERS
from stakescope.streaming.incremental import PartitionedState, file_stream

TRANSFER_COLUMNS = TRANSFERS.fieldNames()
OPS_COLUMNS = TRANSACTION_OPS.fieldNames()
LEVELS_PER_BUCKET = 8192


def _with_period(df: DataFrame) -> DataFrame:
    return df.withColumn("period", iso_period(parse_block_time("timestamp")))


def _timed_with_period(df: DataFrame) -> DataFrame:
    return _with_period(df).where(parse_block_time("timestamp").isNotNull())


def _with_level_bucket(df: DataFrame) -> DataFrame:
    return df.where(F.col("level").isNotNull()).withColumn(
        "level_bucket", F.floor(F.col("level") / LEVELS_PER_BUCKET).cast("long")
    )


def _weekly_totals(rows: DataFrame) -> DataFrame:
    src, dst = clean_key("from"), clean_key("to")
    return rows.groupBy("period").agg(
        F.count(F.lit(1)).alias("n_transfers"),
        F.coalesce(F.sum(F.col("denom_amount").cast(AMOUNT)), F.lit(0).cast(AMOUNT)).alias("total_amount"),
        F.count_distinct(src).alias("n_senders"),
        F.count_distinct(dst).alias("n_receivers"),
    )


def _flows_of(rows: DataFrame) -> DataFrame:
    src, dst = clean_key("from"), clean_key("to")
    return rows.where(
        src.isNotNull() & dst.isNotNull() & F.col("denom_amount").isNotNull() & (F.col("denom_amount") != 0)
    ).select(
        "period", src.alias("src"), dst.alias("dst"), F.col("denom_amount").cast(AMOUNT).alias("amount")
    )


def _net_flows(rows: DataFrame) -> DataFrame:
    return bal.weekly_net_flow(_flows_of(rows), ["period"]).select("period", "account", "balance")


def _late_arrivals(rows: DataFrame) -> DataFrame:
    micros = F.unix_micros(F.col("indexed_at").cast("timestamp")) - F.unix_micros(parse_block_time("timestamp"))
    return rows.select("period", micros.alias("delay")).groupBy("period").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("delay") > 86_400_000_000, 1)).alias("n_late"),
        F.floor(F.max("delay") / 1_000_000).cast("long").alias("max_delay_seconds"),
    )


def _weekly_gini(rows: DataFrame) -> DataFrame:
    flows = _flows_of(rows)
    return gini(bal.positive_weekly_balance(flows, ["period"]), ["period"], "balance", groups=flows)


def _block_times(rows: DataFrame) -> DataFrame:
    ts = parse_block_time("timestamp")
    return rows.where(ts.isNotNull()).groupBy("level_bucket", "level").agg(
        F.max(ts).alias("block_ts"), F.count(F.lit(1)).alias("n_ops")
    )


def transfers_weekly_job(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    state = PartitionedState(spark, root, "period", TRANSFER_COLUMNS, _weekly_totals)
    return state.run(file_stream(spark, source_dir, "transfers", files_per_batch), _with_period)


def net_flow_weekly_job(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    state = PartitionedState(spark, root, "period", TRANSFER_COLUMNS, _net_flows)
    out = state.run(file_stream(spark, source_dir, "transfers", files_per_batch), _with_period)
    return out.where(F.col("balance") > 0).select("period", "account", "balance")


def late_arrivals_job(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    state = PartitionedState(spark, root, "period", TRANSFER_COLUMNS, _late_arrivals)
    return state.run(file_stream(spark, source_dir, "transfers", files_per_batch), _timed_with_period)


def incremental_gini_job(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Weekly Gini recomputed only for weeks that new rows touched.

    ``<root>/log`` records each written week with the batch that wrote it;
    the stream checkpoint records the consumed input files.
    """
    state = PartitionedState(spark, root, "period", TRANSFER_COLUMNS, _weekly_gini)
    out = state.run(file_stream(spark, source_dir, "transfers", files_per_batch), _with_period)
    return out.select("period", "gini", "n_accounts")


def block_times_job(spark: SparkSession, source_dir: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    state = PartitionedState(spark, root, "level_bucket", ["id"], _block_times)
    out = state.run(file_stream(spark, source_dir, "transaction_ops", files_per_batch), _with_level_bucket)
    return out.select("level", "block_ts", "n_ops")


def stream_transfers_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly transfer totals maintained from the transfer stream."""
    return transfers_weekly_job(spark, data_dir, scratch_path(spark, "stream-transfers-weekly"))


def stream_net_flow_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive weekly net inflow per account maintained from the transfer stream."""
    return net_flow_weekly_job(spark, data_dir, scratch_path(spark, "stream-net-flow"))


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late transfers per week and the worst delay from block time to indexing."""
    return late_arrivals_job(spark, data_dir, scratch_path(spark, "stream-late"))


def stream_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block time and operation count per Tezos level from the operation stream."""
    return block_times_job(spark, data_dir, scratch_path(spark, "stream-block-times"))


def incremental_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly Gini kept current incrementally (one result folder per week)."""
    return incremental_gini_job(spark, data_dir, scratch_path(spark, "incremental-gini"))
