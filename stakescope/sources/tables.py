"""Declared schemas of the raw ledger exports and readers for them.

Raw exports arrive as one Parquet dataset per table inside a data folder
(``<data_dir>/<table>.parquet``).  Reading with a declared schema avoids
inference passes over large inputs, and Parquet lets Catalyst prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, S, I, B, D = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType(), T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Account-id ledger (Tezos).
TRANSACTION_OPS = _schema(
    ("id", L), ("target_id", L), ("amount", L), ("entrypoint", S), ("level", L),
    ("timestamp", S), ("sender_id", L), ("counter", L), ("baker_fee", L),
    ("storage_fee", L), ("allocation_fee", L), ("gas_limit", L), ("gas_used", L),
    ("initiator_id", L), ("nonce", L), ("storage_id", L), ("token_transfers", L),
)
ACCOUNTS = _schema(
    ("id", L), ("address", S), ("type", I), ("first_level", L), ("last_level", L),
    ("balance", L), ("counter", L), ("delegate_id", L), ("delegation_level", L),
    ("staked", B), ("transactions_count", L), ("blocks_count", L), ("creator_id", L),
    ("kind", S),
)
CYCLES = _schema(
    ("cycle_index", L), ("snapshot_index", I), ("snapshot_level", L), ("random_seed", S),
    ("first_level", L), ("last_level", L), ("total_bakers", L), ("total_staking", L),
    ("total_delegated", L), ("total_delegators", L), ("selected_bakers", L),
    ("selected_stake", L),
)
# The 18 baker-cycle columns, all integers.
BAKER_CYCLE_COLUMNS = [
    "id", "cycle", "baker_id", "delegators_count", "delegated_balance", "staking_balance",
    "active_stake", "selected_stake", "blocks", "endorsements", "block_rewards",
    "endorsement_rewards", "block_fees", "double_baking_rewards", "double_endorsing_rewards",
    "double_preendorsing_rewards", "revelation_rewards", "expected_blocks",
]
BAKER_CYCLES = _schema(*[(c, L) for c in BAKER_CYCLE_COLUMNS])

# Public-key ledger (Casper).
TRANSFERS = _schema(
    ("deploy_hash", S), ("block_height", L), ("block_hash", S), ("from", S), ("to", S),
    ("timestamp", S), ("denom_amount", L), ("transfer_id", L),
    ("indexed_at", T.TimestampNTZType()),
)
ERAS = _schema(
    ("era_id", L), ("start", S), ("end", S), ("validators_count", L), ("block_count", L),
    ("switch_block_height", L),
)
VALIDATOR_BID = _schema(
    ("bonding_purse", S), ("staked_amount", L), ("delegation_rate", I), ("inactive", B),
    ("delegators_count", L),
)
VALIDATORS = _schema(
    ("public_key", S), ("bid", VALIDATOR_BID), ("is_active", B), ("performance", D),
    ("seen_in_eras", T.ArrayType(L)),
)
DELEGATORS = _schema(
    ("public_key", S), ("validator", S), ("staked_amount", L), ("bonding_purse", S),
    ("era_id", L),
)

SCHEMAS: dict[str, T.StructType] = {
    "transaction_ops": TRANSACTION_OPS,
    "accounts": ACCOUNTS,
    "cycles": CYCLES,
    "baker_cycles": BAKER_CYCLES,
    "transfers": TRANSFERS,
    "eras": ERAS,
    "validators": VALIDATORS,
    "delegators": DELEGATORS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw export with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


# Text exports of the same tables.  Timestamps without a zone are written and
# read with microseconds; the fraction is optional when reading.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_csv_export(
    spark: SparkSession, path: str, name: str, header: bool = True, multi_line: bool = False
) -> DataFrame:
    """Read a CSV export of table ``name`` with its declared schema.

    Blanks around values are trimmed and an empty value reads as null.  A
    header line is checked against the declared column names, so an export
    with moved columns fails instead of filling the wrong columns; header-less
    exports take their names by position.  The declared schema spares
    the inference pass over the whole input that ``inferSchema`` would cost;
    ``multi_line`` is only for exports with line breaks inside quoted values,
    as it makes each file one unsplittable task.
    """
    return (
        spark.read.schema(SCHEMAS[name])
        .option("header", header)
        .option("enforceSchema", not header)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_json_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a multi-line JSON export of table ``name`` (nested fields kept).

    Each file holds one JSON document, an array of objects or one object,
    read with the declared nested schema.
    """
    return (
        spark.read.schema(SCHEMAS[name])
        .option("multiLine", True)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .json(path)
    )
