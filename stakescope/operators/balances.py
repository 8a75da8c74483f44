"""Weekly and cumulative account balances from flow rows.

Net flow is one signed aggregation: every flow row contributes ``+amount``
to the receiver and ``-amount`` to the sender, summed per
``(ledger, period, account)`` with map-side partial aggregation.  This
replaces the debit/credit double join of older pipelines and keeps a hot
exchange account from concentrating raw rows in one task.

Cumulative balances are running sums per account over its active weeks,
carried forward over quiet weeks by expanding each value's validity interval
into the week indexes it covers (a generator, not a range join).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakescope.operators.flows import AMOUNT


def signed_flows(flows: DataFrame, keys: list[str]) -> DataFrame:
    """Flow rows as (keys, account, sent, received) contributions; the flows are read once."""
    zero = F.lit(0).cast(AMOUNT)

    def side(account: str, sent: Column, received: Column) -> Column:
        return F.struct(F.col(account).alias("account"), sent.alias("sent"), received.alias("received"))

    sides = F.array(side("src", F.col("amount"), zero), side("dst", zero, F.col("amount")))
    return flows.select(*keys, F.inline(sides))


def weekly_net_flow(flows: DataFrame, keys: list[str]) -> DataFrame:
    """Per (keys, account): sent, received and balance = received - sent."""
    return (
        signed_flows(flows, keys)
        .groupBy(*keys, "account")
        .agg(F.sum("sent").alias("debit"), F.sum("received").alias("credit"))
        .withColumn("balance", (F.col("credit") - F.col("debit")).cast(AMOUNT))
    )


def positive_weekly_balance(flows: DataFrame, keys: list[str]) -> DataFrame:
    """Accounts that gained in the week: (keys, account, balance > 0)."""
    return weekly_net_flow(flows, keys).where(F.col("balance") > 0).select(*keys, "account", "balance")


def period_index(flows: DataFrame, group: list[str]) -> DataFrame:
    """Dense 0-based index of the periods that have flow rows, per group.

    One row per (group, period): its size is the number of weeks, not the
    number of rows, so the window over it is cheap.
    """
    periods = flows.select(*group, "period").distinct()
    w = Window.partitionBy(*group).orderBy("period")
    return periods.withColumn("pidx", (F.row_number().over(w) - 1).cast("int"))


def carry_forward(
    weekly: DataFrame, index: DataFrame, group: list[str], entity: list[str], values: list[str]
) -> DataFrame:
    """Running sums of ``values`` per entity, one row per later flow period.

    ``weekly`` holds (group, period, entity, values) for the weeks an entity
    was active.  Each running total is valid from its week up to the week
    before the entity's next active week (or the last week of its group);
    the interval is expanded to week indexes and mapped back to periods with
    an equi-join on the small index table.
    """
    last = index.groupBy(*group).agg(F.max("pidx").alias("last_pidx"))
    w_run = Window.partitionBy(*group, *entity).orderBy("pidx").rowsBetween(Window.unboundedPreceding, 0)
    w_next = Window.partitionBy(*group, *entity).orderBy("pidx")
    run = (
        weekly.join(index, [*group, "period"])
        .select(
            *group, *entity, "pidx",
            *[F.sum(v).over(w_run).cast(AMOUNT).alias(v) for v in values],
            F.lead("pidx").over(w_next).alias("next_pidx"),
        )
        .join(last, group)
    )
    expanded = run.select(
        *group, *entity, *values,
        F.explode(
            F.sequence(F.col("pidx"), F.coalesce(F.col("next_pidx") - 1, F.col("last_pidx")))
        ).alias("pidx"),
    )
    return expanded.join(index, [*group, "pidx"]).drop("pidx")


def cumulative_balances(flows: DataFrame) -> DataFrame:
    """(ledger, period, account, debit, credit, balance) up to each period."""
    weekly = weekly_net_flow(flows, ["ledger", "period"]).select(
        "ledger", "period", "account", "debit", "credit"
    )
    index = period_index(flows, ["ledger"])
    cum = carry_forward(weekly, index, ["ledger"], ["account"], ["debit", "credit"])
    return cum.select(
        "ledger", "period", "account", "debit", "credit",
        (F.col("credit") - F.col("debit")).cast(AMOUNT).alias("balance"),
    )


def cumulative_pairs(flows: DataFrame) -> DataFrame:
    """(period, src, dst, amount) summed over all periods up to each period."""
    weekly = flows.groupBy("ledger", "period", "src", "dst").agg(F.sum("amount").alias("amount"))
    index = period_index(flows, ["ledger"])
    return carry_forward(weekly, index, ["ledger"], ["src", "dst"], ["amount"])


def minmax_normalise(balances: DataFrame, keys: list[str], value: str = "balance") -> DataFrame:
    """(value - min) / (max - min) within each group; null when max = min.

    The bounds are a grouped aggregation (one small row per week) joined
    back, so a large week is never gathered into a single task.
    """
    bounds = balances.groupBy(*keys).agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    # Subtracted exactly first: as doubles, large close balances would be equal.
    above, span = (a.cast("double") for a in (F.col(value) - F.col("_lo"), F.col("_hi") - F.col("_lo")))
    return (
        balances.join(bounds, keys)
        .withColumn(
            "norm_balance",
            F.when(F.col("_hi") == F.col("_lo"), F.lit(None).cast("double"))
            .otherwise(F.try_divide(above, span)),
        )
        .drop("_lo", "_hi")
    )
