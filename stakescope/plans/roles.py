"""Accounts grouped by how they transfer: exchanges, payout wallets, ordinary users and so on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.operators.grouping import kmeans
from stakescope.plans.inequality import _both_flows
from stakescope.sources.staged import materialize, write_table

COUNTS = ["n_sent", "n_received", "n_targets", "n_sources"]


def transfer_counts(flows: DataFrame) -> DataFrame:
    """Per ledger and account: transfers sent and received, distinct receivers and senders."""
    pairs = flows.groupBy("ledger", "src", "dst").agg(F.count(F.lit(1)).alias("n"))
    side = lambda account, *counts: F.struct(F.col(account).alias("account"), *[c.alias(name) for c, name in zip(counts, COUNTS)])
    n, one, none = F.col("n"), F.lit(1).cast("long"), F.lit(0).cast("long")
    sides = F.array(side("src", n, none, one, none), side("dst", none, n, none, one))
    return pairs.select("ledger", F.inline(sides)).groupBy("ledger", "account").agg(*[F.sum(c).alias(c) for c in COUNTS])


def group_by_behaviour(counts: DataFrame, roles: int = 6) -> DataFrame:
    """``counts`` with a ``role`` per account; accounts with equal counts share one, and numbers carry no meaning.

    Counts are compared by their logarithm, scaled to mean 0 and deviation 1 in
    each ledger.
    """
    counts = materialize(counts, "transfer-counts")
    logs = [F.log1p(F.col(c)) for c in COUNTS]
    stats = counts.groupBy("ledger").agg(
        *[F.avg(x).alias(f"mean_{i}") for i, x in enumerate(logs)], *[F.stddev_pop(x).alias(f"std_{i}") for i, x in enumerate(logs)])
    scale = lambda i: F.when(F.col(f"std_{i}") > 1e-12, (logs[i] - F.col(f"mean_{i}")) / F.col(f"std_{i}")).otherwise(0.0)
    names = [f"x{i}" for i in range(len(logs))]
    scaled = counts.join(F.broadcast(stats), "ledger").select(  # one row per ledger
        "ledger", "account", *COUNTS, *[scale(i).alias(x) for i, x in enumerate(names)])
    points = materialize(scaled.groupBy("ledger", *names).agg(F.count(F.lit(1)).alias("weight")), "behaviour-points")
    role = kmeans(points, "ledger", names, "weight", roles)
    return scaled.select("ledger", "account", *COUNTS, role.cast("int").alias("role"))


def account_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfer counts of every account of both ledgers, and one of six roles."""
    return group_by_behaviour(transfer_counts(_both_flows(spark, data_dir)))


def write_account_roles(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return write_table(account_roles(spark, data_dir), out_path, ["ledger"])
