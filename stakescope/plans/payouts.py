"""What bakers earn in a cycle, and what they pay on to their delegators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.operators.cleaning import accounts_distinct
from stakescope.operators.flows import AMOUNT
from stakescope.sources.staged import write_table
from stakescope.sources.tables import read_table

INCOME = [
    "block_rewards", "endorsement_rewards", "block_fees", "double_baking_rewards", "double_endorsing_rewards",
    "double_preendorsing_rewards", "revelation_rewards",
]


def within_ranges(rows: DataFrame, value: str, ranges: DataFrame, first: str, last: str) -> DataFrame:
    """Rows joined with every range whose bounds (both included) hold ``value``.

    Values are cut into buckets as wide as the average range, and a range is
    listed under each bucket that it touches, so this is a join on equal buckets
    and the list has at most about three rows per range.
    """
    ranges = ranges.where(F.col(first) <= F.col(last))
    mean = ranges.agg(F.avg(F.col(last) - F.col(first) + 1)).first()[0]
    bucket = lambda c: F.floor(F.col(c) / F.lit(max(1, round(mean or 1)))).cast("long")
    listed = ranges.withColumn("bucket_", F.explode(F.sequence(bucket(first), bucket(last))))
    return rows.withColumn("bucket_", bucket(value)).join(listed, "bucket_").where(F.col(value).between(F.col(first), F.col(last))).drop("bucket_")


def baker_payouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cycle and baker: income from baking, and amount and number of own delegators paid during the cycle."""
    income = read_table(spark, data_dir, "baker_cycles").groupBy("cycle", "baker_id").agg(
        F.sum(sum((F.coalesce(F.col(c), F.lit(0)).cast(AMOUNT) for c in INCOME), F.lit(0).cast(AMOUNT))).cast(AMOUNT).alias("income"))
    delegations = accounts_distinct(read_table(spark, data_dir, "accounts")).where("delegate_id <> id").select(
        F.col("id").alias("target_id"), F.col("delegate_id").alias("sender_id"))
    # The conditions hold for a row and its copies alike, so copies are dropped last.
    paid = read_table(spark, data_dir, "transaction_ops").where("amount > 0 and level is not null").join(
        delegations, ["sender_id", "target_id"]).select("id", "sender_id", "target_id", "amount", "level").dropDuplicates(["id"])
    cycles = read_table(spark, data_dir, "cycles").select(F.col("cycle_index").alias("cycle"), "first_level", "last_level")
    per_payee = within_ranges(paid, "level", cycles, "first_level", "last_level").groupBy(
        "cycle", F.col("sender_id").alias("baker_id"), "target_id").agg(F.sum(F.col("amount").cast(AMOUNT)).alias("paid"))
    payouts = per_payee.groupBy("cycle", "baker_id").agg(F.sum("paid").cast(AMOUNT).alias("paid"), F.count(F.lit(1)).alias("n_payees"))
    paid_out = F.coalesce("paid", F.lit(0).cast(AMOUNT))
    return income.join(payouts, ["cycle", "baker_id"], "left").select(
        "cycle", "baker_id", "income", paid_out.alias("paid"), F.coalesce("n_payees", F.lit(0)).alias("n_payees"),
        F.try_divide(paid_out.cast("double"), F.col("income").cast("double")).alias("payout_ratio"))


def write_baker_payouts(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return write_table(baker_payouts(spark, data_dir), out_path, ["cycle"])


# Reference SQL (DuckDB, raw tables as views) used by the test suite.
BAKER_PAYOUTS_SQL = f"""
WITH income AS (SELECT cycle, baker_id, sum({' + '.join(INCOME)}) AS income FROM baker_cycles GROUP BY ALL),
payouts AS (
  SELECT c.cycle_index AS cycle, o.sender_id AS baker_id, sum(o.amount) AS paid, count(DISTINCT o.target_id) AS n_payees
  FROM (SELECT DISTINCT ON (id) * FROM transaction_ops) o
  JOIN (SELECT DISTINCT ON (id) * FROM accounts) a ON a.id = o.target_id AND a.delegate_id = o.sender_id AND a.id <> o.sender_id
  JOIN cycles c ON o.level BETWEEN c.first_level AND c.last_level
  WHERE o.amount > 0 GROUP BY ALL)
SELECT cycle, baker_id, CAST(income AS DECIMAL(38,0)) AS income, CAST(coalesce(paid, 0) AS DECIMAL(38,0)) AS paid,
       coalesce(n_payees, 0) AS n_payees,
       CASE WHEN income <> 0 THEN CAST(coalesce(paid, 0) AS DOUBLE) / CAST(income AS DOUBLE) END AS payout_ratio
FROM income LEFT JOIN payouts USING (cycle, baker_id)
"""
