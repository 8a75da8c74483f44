"""How few hold how much: the richest accounts and busiest contracts per week, bakers per cycle, and validators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakescope.functions.timekeys import clean_key, iso_period, parse_block_time
from stakescope.operators.balances import cumulative_balances
from stakescope.operators.cleaning import accounts_distinct
from stakescope.operators.flows import AMOUNT
from stakescope.operators.ranks import running_totals
from stakescope.plans import sqlparts
from stakescope.plans.inequality import _CUMULATIVE, LEDGER_WEEK, _both_flows
from stakescope.sources.staged import materialize, write_table
from stakescope.sources.tables import read_table


def top_holders(balances: DataFrame) -> DataFrame:
    """Shares and turnover of the richest one percent, from positive balances (ledger, period, account, balance).

    Members are compared with those of the ledger's latest earlier period.
    """
    order = [F.desc("balance"), F.asc("account")]
    ranked = running_totals(balances.select(*LEDGER_WEEK, "account", "balance"), LEDGER_WEEK, order, "balance")
    ranked = ranked.withColumn("n_top", F.ceil(F.col("n") / 100).cast("long"))
    in_top = F.col("position") <= F.col("n_top")
    # Before the last account needed for a majority, at most half is reached.
    weekly = materialize(ranked.groupBy(*LEDGER_WEEK).agg(
        F.first("n").alias("n_accounts"), F.first("n_top").alias("n_top"),
        (F.sum(F.when(in_top, F.col("balance"))).cast("double") / F.first("total").cast("double")).alias("top_share"),
        F.count(F.when(F.col("before") * 2 <= F.col("total"), 1)).alias("n_majority"),
    ), "top-holders-weekly")
    top = materialize(ranked.where(in_top).select(*LEDGER_WEEK, "account"), "top-holders")
    previous = weekly.select(*LEDGER_WEEK, F.lag("period").over(Window.partitionBy("ledger").orderBy("period")).alias("previous"))
    earlier = top.withColumnRenamed("period", "previous")
    stayed = top.join(previous, LEDGER_WEEK).join(earlier, ["ledger", "previous", "account"]).groupBy(*LEDGER_WEEK).agg(
        F.count(F.lit(1)).alias("stayed"))
    return weekly.join(previous, LEDGER_WEEK).join(stayed, LEDGER_WEEK, "left").select(
        *LEDGER_WEEK, "n_accounts", "n_top", "top_share", "n_majority",
        F.when(F.col("previous").isNotNull(), F.coalesce("stayed", F.lit(0))).alias("n_stayed"))


def top_holder_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger and week: share of the richest one percent, fewest accounts holding a majority, and who stayed on top."""
    return top_holders(cumulative_balances(_both_flows(spark, data_dir)).where(F.col("balance") > 0))


def write_top_holder_turnover(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return write_table(top_holder_turnover(spark, data_dir), out_path, ["ledger"])


def stake_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cycle, the fewest bakers that exceed a third and half of the selected stake and of the blocks, and their Gini."""
    bakers = read_table(spark, data_dir, "baker_cycles").groupBy("cycle", "baker_id").agg(
        F.sum(F.col("selected_stake").cast(AMOUNT)).alias("stake"), F.sum(F.col("blocks").cast(AMOUNT)).alias("blocks"))
    bakers = materialize(bakers, "baker-cycles")
    kinds = ["stake", "blocks"]
    shares = bakers.select("cycle", "baker_id", F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).alias("x")) for k in kinds])))
    ranked = running_totals(shares.where(F.col("x") > 0), ["cycle", "kind"], [F.desc("x"), F.asc("baker_id")], "x")
    # In falling order, x at position p exceeds n - p values and is exceeded by p - 1.
    spread = F.sum(F.col("x") * (F.col("n") + 1 - 2 * F.col("position"))).cast("double")
    measures = ranked.groupBy("cycle", "kind").agg(
        F.count(F.when(F.col("before") * 3 <= F.col("total"), 1)).alias("third"),
        F.count(F.when(F.col("before") * 2 <= F.col("total"), 1)).alias("half"),
        (spread / (F.first("n") * F.first("total").cast("double"))).alias("gini"),
    )
    names = ["third", "half", "gini"]
    wide = measures.groupBy("cycle").agg(*[F.max(F.when(F.col("kind") == k, F.col(m))).alias(f"{k}_{m}") for k in kinds for m in names])
    return bakers.groupBy("cycle").agg(F.count(F.lit(1)).alias("n_bakers")).join(wide, "cycle", "left").select(
        "cycle", "n_bakers", *[f"{k}_{m}" for k in kinds for m in names])


def contract_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, the fewest contracts, and the fewest of their creators, that take more than half of all contract calls.

    A contract without a known creator counts as its own.
    """
    operations = read_table(spark, data_dir, "transaction_ops").where(F.col("target_id").isNotNull()).dropDuplicates(["id"])
    calls = operations.groupBy(iso_period(parse_block_time("timestamp")).alias("period"), F.col("target_id").alias("id")).agg(
        F.count(F.lit(1)).alias("x")).where(F.col("period").isNotNull())
    contracts = accounts_distinct(read_table(spark, data_dir, "accounts")).where(F.col("type") == 2).select(
        "id", F.coalesce("creator_id", "id").alias("creator"))
    called = materialize(calls.join(contracts, "id"), "contract-calls")
    takers = called.select("period", F.lit("contract").alias("kind"), F.col("id").alias("taker"), "x").unionByName(
        called.groupBy("period", F.lit("creator").alias("kind"), F.col("creator").alias("taker")).agg(F.sum("x").alias("x")))
    ranked = running_totals(takers, ["period", "kind"], [F.desc("x"), F.asc("taker")], "x")
    kinds = ranked.groupBy("period", "kind").agg(
        F.first("n").alias("n"), F.first("total").alias("total"), F.max("x").alias("most"),
        F.count(F.when(F.col("before") * 2 <= F.col("total"), 1)).alias("half"))
    of = lambda kind, c: F.max(F.when(F.col("kind") == kind, F.col(c)))
    return kinds.groupBy("period").agg(
        F.max("total").alias("n_calls"), of("contract", "n").alias("n_contracts"), of("creator", "n").alias("n_creators"),
        of("contract", "half").alias("contracts_half"), of("creator", "half").alias("creators_half"),
        (of("creator", "most") / F.max("total")).alias("top_creator_share"))


def validator_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own and delegated stake of every validator, its share of all stake, and how far the bid's delegator count is off.

    ``cumulative_share`` is held by all validators with at least this one's stake.
    Keys are trimmed; rows without a validator key are left out.
    """
    bids = read_table(spark, data_dir, "validators").groupBy(clean_key("public_key").alias("validator")).agg(
        F.sum(F.col("bid.staked_amount").cast(AMOUNT)).cast(AMOUNT).alias("own"), F.sum("bid.delegators_count").alias("stated"))
    delegated = read_table(spark, data_dir, "delegators").dropDuplicates(["bonding_purse"]).groupBy(
        clean_key("validator").alias("validator")).agg(
        F.sum(F.col("staked_amount").cast(AMOUNT)).cast(AMOUNT).alias("delegated"), F.count_distinct(F.trim("public_key")).alias("n_delegators"))
    none = F.lit(0).cast(AMOUNT)
    stakes = materialize(
        bids.where("validator is not null").join(delegated.where("validator is not null"), "validator", "full").select(
            "validator", F.coalesce("own", none).alias("own_stake"), F.coalesce("delegated", none).alias("delegated_stake"),
            F.coalesce("n_delegators", F.lit(0)).alias("n_delegators"), "stated",
            (F.coalesce("own", none) + F.coalesce("delegated", none)).cast(AMOUNT).alias("total_stake")), "validator-stakes")
    levels = stakes.groupBy("total_stake").agg(F.sum("total_stake").cast(AMOUNT).alias("held"))
    ranked = running_totals(levels, [], [F.desc("total_stake")], "held")
    share = lambda held: F.try_divide(held.cast("double"), F.col("total").cast("double"))
    return stakes.join(ranked, "total_stake").select(
        "validator", "own_stake", "delegated_stake", "n_delegators", "total_stake",
        share(F.col("total_stake")).alias("stake_share"), share(F.col("before") + F.col("held")).alias("cumulative_share"),
        (F.col("stated") - F.col("n_delegators")).alias("delegators_gap"))


# Reference SQL (DuckDB, raw tables as views) used by the test suite.
TOP_HOLDER_TURNOVER_SQL = f"""
WITH {_CUMULATIVE},
ranked AS (
  SELECT ledger, period, account, balance, count(*) OVER w AS n, sum(balance) OVER w AS total,
         row_number() OVER (PARTITION BY ledger, period ORDER BY balance DESC, account) AS place,
         sum(balance) OVER (PARTITION BY ledger, period ORDER BY balance DESC, account ROWS UNBOUNDED PRECEDING) AS held
  FROM cum WHERE balance > 0 WINDOW w AS (PARTITION BY ledger, period)),
series AS (
  SELECT ledger, period, max(n) AS n_accounts, (max(n) + 99) // 100 AS n_top,
         CAST(sum(balance) FILTER (WHERE place <= (n + 99) // 100) AS DOUBLE) / CAST(max(total) AS DOUBLE) AS top_share,
         min(place) FILTER (WHERE 2 * held > total) AS n_majority,
         lag(period) OVER (PARTITION BY ledger ORDER BY period) AS previous
  FROM ranked GROUP BY ledger, period),
top AS (SELECT ledger, period, account FROM ranked WHERE place <= (n + 99) // 100)
SELECT ledger, period, n_accounts, n_top, top_share, n_majority,
       CASE WHEN previous IS NOT NULL THEN (
         SELECT count(*) FROM top a JOIN top b USING (ledger, account)
         WHERE a.ledger = series.ledger AND a.period = series.period AND b.period = series.previous) END AS n_stayed
FROM series
"""


def _kind_sql(column: str, kind: str) -> str:
    return f"""
{kind}_rows AS (
  SELECT cycle, {column} AS x, count(*) OVER w AS n, sum({column}) OVER w AS total,
         row_number() OVER (PARTITION BY cycle ORDER BY {column} DESC, baker_id) AS place,
         sum({column}) OVER (PARTITION BY cycle ORDER BY {column} DESC, baker_id ROWS UNBOUNDED PRECEDING) AS held
  FROM bakers WHERE {column} > 0 WINDOW w AS (PARTITION BY cycle)),
{kind} AS (
  SELECT cycle, min(place) FILTER (WHERE 3 * held > total) AS {kind}_third, min(place) FILTER (WHERE 2 * held > total) AS {kind}_half,
         sum(CAST(x AS DOUBLE) * (n + 1 - 2 * place)) / (max(n) * CAST(max(total) AS DOUBLE)) AS {kind}_gini
  FROM {kind}_rows GROUP BY cycle)"""


STAKE_CONCENTRATION_SQL = f"""
WITH bakers AS (
  SELECT cycle, baker_id, sum(selected_stake) AS selected_stake, sum(blocks) AS n_blocks FROM baker_cycles GROUP BY ALL),
{_kind_sql('selected_stake', 'stake')}, {_kind_sql('n_blocks', 'blocks')}
SELECT * FROM (SELECT cycle, count(*) AS n_bakers FROM bakers GROUP BY cycle) c LEFT JOIN stake USING (cycle) LEFT JOIN blocks USING (cycle)
"""

CONTRACT_DEPENDENCE_SQL = f"""
WITH calls AS (
  SELECT {sqlparts.period_sql(sqlparts.ts_sql('o.timestamp'))} AS period, a.id AS contract, coalesce(a.creator_id, a.id) AS creator
  FROM (SELECT DISTINCT ON (id) * FROM transaction_ops) o JOIN (SELECT DISTINCT ON (id) * FROM accounts) a ON a.id = o.target_id
  WHERE a.type = 2 AND {sqlparts.ts_sql('o.timestamp')} IS NOT NULL),
takers AS (
  SELECT period, 'contract' AS kind, contract AS taker, count(*) AS x FROM calls GROUP BY ALL
  UNION ALL SELECT period, 'creator', creator, count(*) FROM calls GROUP BY ALL),
ranked AS (
  SELECT *, sum(x) OVER (PARTITION BY period, kind) AS total, row_number() OVER w AS place, sum(x) OVER (w ROWS UNBOUNDED PRECEDING) AS held
  FROM takers WINDOW w AS (PARTITION BY period, kind ORDER BY x DESC, taker))
SELECT period, CAST(max(total) AS BIGINT) AS n_calls, count(*) FILTER (WHERE kind = 'contract') AS n_contracts,
       count(*) FILTER (WHERE kind = 'creator') AS n_creators,
       min(place) FILTER (WHERE kind = 'contract' AND 2 * held > total) AS contracts_half,
       min(place) FILTER (WHERE kind = 'creator' AND 2 * held > total) AS creators_half,
       max(x) FILTER (WHERE kind = 'creator') / max(total) AS top_creator_share
FROM ranked GROUP BY period
"""

VALIDATOR_POWER_SQL = f"""
WITH bids AS (
  SELECT {sqlparts.key_sql('public_key')} AS validator, sum(bid.staked_amount) AS own, sum(bid.delegators_count) AS stated
  FROM validators GROUP BY 1 HAVING validator IS NOT NULL),
delegated AS (
  SELECT {sqlparts.key_sql('validator')} AS key, sum(staked_amount) AS amount, count(DISTINCT trim(public_key)) AS n
  FROM (SELECT DISTINCT ON (bonding_purse) * FROM delegators) GROUP BY 1 HAVING key IS NOT NULL),
stakes AS (
  SELECT coalesce(validator, key) AS validator, coalesce(own, 0) AS own_stake, coalesce(amount, 0) AS delegated_stake,
         coalesce(n, 0) AS n_delegators, own_stake + delegated_stake AS total_stake, stated - coalesce(n, 0) AS delegators_gap
  FROM bids FULL JOIN delegated ON key = validator)
SELECT *, CAST(total_stake AS DOUBLE) / nullif(sum(total_stake) OVER (), 0) AS stake_share,
       CAST(sum(total_stake) OVER (ORDER BY total_stake DESC) AS DOUBLE) / nullif(sum(total_stake) OVER (), 0) AS cumulative_share
FROM stakes
"""
