"""Flow rows and weekly graphs of both ledgers in one shape.

Both ledgers are reduced to rows ``(ledger, period, src, dst[, amount])`` with
text keys (Tezos ids as decimal text), so every downstream operator runs over
all ledgers and weeks at once with ``(ledger, period)`` as the grouping key.

* flow rows carry value: both parties present, non-zero amount, a period.
* degree edges are the distinct weekly (sender, receiver) pairs used by the
  structural measures; Tezos keeps only fee-paying operations.
* component edges are degree edges restricted to non-validator accounts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.functions.timekeys import clean_key, iso_period, parse_block_time
from stakescope.operators.cleaning import accounts_distinct

CASPER, TEZOS = "casper", "tezos"
AMOUNT = "decimal(38,0)"
KEY = ["ledger", "period"]


def casper_flow_rows(transfers_raw: DataFrame, timed: bool = False) -> DataFrame:
    """Casper transfers that move value, copies counted once; ``timed`` adds their block time ``ts``."""
    # The filter depends on each row alone, so copies are kept or dropped
    # together and filtering before the de-duplication shuffle is exact.
    period = iso_period(parse_block_time("timestamp"))
    kept = transfers_raw.where(
        clean_key("from").isNotNull() & clean_key("to").isNotNull()
        & F.col("denom_amount").isNotNull() & (F.col("denom_amount") != 0)
        & period.isNotNull()
    ).dropDuplicates()
    return kept.select(
        F.lit(CASPER).alias("ledger"), period.alias("period"),
        clean_key("from").alias("src"), clean_key("to").alias("dst"),
        F.col("denom_amount").cast(AMOUNT).alias("amount"),
        *([parse_block_time("timestamp").alias("ts")] if timed else []),
    )


def tezos_flow_rows(ops_raw: DataFrame, timed: bool = False) -> DataFrame:
    """Tezos operations that move value, one per operation id; ``timed`` adds their block time ``ts``."""
    o = ops_raw.where(
        F.col("sender_id").isNotNull() & F.col("target_id").isNotNull() & (F.col("amount") != 0)
    ).dropDuplicates(["id"])
    return (
        o.select(
            F.lit(TEZOS).alias("ledger"),
            iso_period(parse_block_time("timestamp")).alias("period"),
            F.col("sender_id").cast("string").alias("src"),
            F.col("target_id").cast("string").alias("dst"),
            F.col("amount").cast(AMOUNT).alias("amount"),
            *([parse_block_time("timestamp").alias("ts")] if timed else []),
        ).where(F.col("period").isNotNull())
    )


def flow_rows(transfers_raw: DataFrame | None, ops_raw: DataFrame | None, timed: bool = False) -> DataFrame:
    parts = []
    if transfers_raw is not None:
        parts.append(casper_flow_rows(transfers_raw, timed))
    if ops_raw is not None:
        parts.append(tezos_flow_rows(ops_raw, timed))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def casper_degree_edges(transfers_raw: DataFrame) -> DataFrame:
    """Distinct weekly (from, to) pairs of Casper transfers, any amount.

    Copies cannot add a distinct pair, so no de-duplication pass is needed;
    the distinct is a partial (map-side) aggregation.
    """
    return (
        transfers_raw.select(
            iso_period(parse_block_time("timestamp")).alias("period"),
            clean_key("from").alias("src"),
            clean_key("to").alias("dst"),
        )
        .where(F.col("period").isNotNull() & F.col("src").isNotNull() & F.col("dst").isNotNull())
        .distinct()
        .select(F.lit(CASPER).alias("ledger"), "period", "src", "dst")
    )


def tezos_degree_edges(ops_raw: DataFrame) -> DataFrame:
    """Distinct weekly (sender, target) pairs of fee-paying Tezos operations."""
    return (
        ops_raw.where(
            (F.col("baker_fee") != 0) & F.col("sender_id").isNotNull() & F.col("target_id").isNotNull()
        )
        .select(
            iso_period(parse_block_time("timestamp")).alias("period"),
            F.col("sender_id").cast("string").alias("src"),
            F.col("target_id").cast("string").alias("dst"),
        )
        .where(F.col("period").isNotNull())
        .distinct()
        .select(F.lit(TEZOS).alias("ledger"), "period", "src", "dst")
    )


def degree_edges(transfers_raw: DataFrame | None, ops_raw: DataFrame | None) -> DataFrame:
    """Weekly directed simple graphs of both ledgers (self-loops kept)."""
    parts = []
    if transfers_raw is not None:
        parts.append(casper_degree_edges(transfers_raw))
    if ops_raw is not None:
        parts.append(tezos_degree_edges(ops_raw))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def non_validator_vertices(validators_raw: DataFrame, accounts_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-ledger vertex filters for the component graph.

    Returns ``(casper_excluded, tezos_allowed)``: Casper keys that are
    validators (excluded) and Tezos ids of accounts that are not bakers
    (allowed; ids missing from the account table are not vertices).
    """
    casper_excluded = (
        validators_raw.select(clean_key("public_key").alias("node"))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    tezos_allowed = (
        accounts_distinct(accounts_raw)
        .where(F.col("type") != 1)
        .select(F.col("id").cast("string").alias("node"))
    )
    return casper_excluded, tezos_allowed


def restrict_edges(edges: DataFrame, casper_excluded: DataFrame, tezos_allowed: DataFrame) -> DataFrame:
    """Keep edges whose two ends are both vertices of the component graph."""
    c = edges.where(F.col("ledger") == CASPER)
    c = c.join(casper_excluded.withColumnRenamed("node", "src"), "src", "left_anti")
    c = c.join(casper_excluded.withColumnRenamed("node", "dst"), "dst", "left_anti")
    t = edges.where(F.col("ledger") == TEZOS)
    t = t.join(tezos_allowed.withColumnRenamed("node", "src"), "src", "left_semi")
    t = t.join(tezos_allowed.withColumnRenamed("node", "dst"), "dst", "left_semi")
    return c.unionByName(t).select("ledger", "period", "src", "dst")


def component_edges(
    transfers_raw: DataFrame, ops_raw: DataFrame, validators_raw: DataFrame, accounts_raw: DataFrame
) -> DataFrame:
    excluded, allowed = non_validator_vertices(validators_raw, accounts_raw)
    return restrict_edges(degree_edges(transfers_raw, ops_raw), excluded, allowed)


def edge_nodes(edges: DataFrame) -> DataFrame:
    """Distinct endpoints ``(ledger, period, node)`` of a weekly edge table."""
    return (
        edges.select(*KEY, F.col("src").alias("node"))
        .unionByName(edges.select(*KEY, F.col("dst").alias("node")))
        .distinct()
    )
