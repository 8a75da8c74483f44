"""Cleaning of the raw exports into the staged tables every job builds on.

Re-delivered copies are removed with a shuffle on a near-unique key (all
columns, or the operation id), which spreads evenly even when one account
sends a large share of the rows; heavier keyed aggregations come after it and
use map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.functions.timekeys import (
    clean_key,
    iso_period,
    legacy_key,
    parse_block_time,
)


def transfers_staged(raw: DataFrame) -> DataFrame:
    """Casper transfers: exact copies dropped, keys trimmed, week attached.

    Rows identical in every column are one transfer; other rows sharing a
    deploy hash are separate transfers.  Rows without a readable time keep a
    null ``period`` so that they can be counted.
    """
    ts = parse_block_time("timestamp")
    return (
        raw.dropDuplicates()
        .select(
            "deploy_hash", "block_height", "block_hash",
            clean_key("from").alias("from"), clean_key("to").alias("to"),
            "timestamp", "denom_amount", "transfer_id", "indexed_at",
            ts.alias("ts"),
        )
        .withColumn("period", iso_period("ts"))
        .withColumn("legacy_key", legacy_key("ts"))
    )


def transaction_ops_staged(raw: DataFrame) -> DataFrame:
    """Tezos operations, one row per id, with parsed block time and week."""
    return (
        raw.dropDuplicates(["id"])
        .withColumn("ts", parse_block_time("timestamp"))
        .withColumn("period", iso_period("ts"))
    )


def accounts_distinct(raw: DataFrame) -> DataFrame:
    """One row per account id (rows sharing an id are copies)."""
    return raw.dropDuplicates(["id"])


def accounts_split(raw: DataFrame) -> DataFrame:
    """Accounts tagged 'delegate' (type 1, bakers) or 'rest' (all others)."""
    return accounts_distinct(raw).select(
        "id",
        F.trim("address").alias("address"),
        "type", "first_level", "last_level", "balance", "delegate_id", "staked",
        F.when(F.col("type") == 1, F.lit("delegate")).otherwise(F.lit("rest")).alias("grp"),
    )


def eras_staged(raw: DataFrame) -> DataFrame:
    """Casper eras, one row per era id, with parsed bounds and start week."""
    return (
        raw.dropDuplicates(["era_id"])
        .select(
            "era_id",
            parse_block_time("start").alias("start_ts"),
            parse_block_time("end").alias("end_ts"),
            "validators_count", "block_count", "switch_block_height",
        )
        .withColumn("period", iso_period("start_ts"))
        .select(
            "era_id", "start_ts", "end_ts", "period", "validators_count", "block_count",
            "switch_block_height",
        )
    )


def validators_flat(raw: DataFrame) -> DataFrame:
    """Validator export flattened to one row per key with its bid fields."""
    return raw.select(
        F.trim("public_key").alias("public_key"),
        F.col("bid.staked_amount").alias("staked_amount"),
        F.col("bid.delegation_rate").alias("delegation_rate"),
        F.col("bid.inactive").alias("inactive"),
        F.col("bid.delegators_count").alias("delegators_count"),
        "is_active",
        "performance",
        F.coalesce(F.size(F.array_distinct("seen_in_eras")), F.lit(0)).cast("int").alias("n_eras"),
    )


def validator_keys(raw_validators: DataFrame) -> DataFrame:
    """Distinct trimmed validator public keys, column ``account``."""
    return (
        raw_validators.select(clean_key("public_key").alias("account"))
        .where(F.col("account").isNotNull())
        .distinct()
    )
