"""Where money can have gone and where accounts got their first money, over timed flow rows of all ledgers.

Flow rows are ``(ledger, src, dst, ts)``.  Both searches go on until nothing
changes, and each round writes its own result, so a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.operators.iterative import Supersteps

# Earlier than any time in microseconds: start accounts may pass money on at once.
ALWAYS = -(2**62)


def reached_accounts(flows: DataFrame, starts: DataFrame) -> DataFrame:
    """Accounts that money from ``starts`` (ledger, node) can have reached: (ledger, account, reached_at, n_transfers).

    Along a chain, times must strictly rise.  Round n finds what n transfers reach
    earlier than fewer do, so an account's first round is its fewest transfers, even
    if a longer chain gets there earlier.  Only accounts reached earlier than before
    send on in the next round.
    """
    steps = Supersteps(flows.sparkSession, "traced-funds")
    sent = steps.save(flows.select("ledger", "src", "dst", F.unix_micros("ts").alias("at")).distinct())
    frontier = steps.save(starts.select("ledger", "node", F.lit(ALWAYS).alias("since"), F.lit(0).alias("hops")))
    found, n, more = frontier, 0, 1
    while more:
        n += 1
        best = found.groupBy("ledger", "node").agg(F.min("since").alias("known"))
        arrived = sent.join(frontier.select("ledger", F.col("node").alias("src"), "since"), ["ledger", "src"]).where("at > since").groupBy(
            "ledger", F.col("dst").alias("node")).agg(F.min("at").alias("since"))
        earlier = arrived.join(best, ["ledger", "node"], "left").where("known is null or since < known")
        frontier, more = steps.save_counting(earlier.select("ledger", "node", "since", F.lit(n).alias("hops")), F.lit(True))
        found = found.unionByName(frontier)
    return found.where("hops > 0").groupBy("ledger", F.col("node").alias("account")).agg(
        F.timestamp_micros(F.min("since")).alias("reached_at"), F.min("hops").alias("n_transfers"))


def first_funders(flows: DataFrame) -> DataFrame:
    """(ledger, account, first_seen, funder) for every account that moved value to or from another one.

    The funder sent to the account at the time it was first seen, and was itself seen
    earlier; of several, the smallest; null without one.
    """
    flows = flows.where("src <> dst")
    ends = flows.select("ledger", "ts", F.explode(F.array("src", "dst")).alias("account"))
    seen = ends.groupBy("ledger", "account").agg(F.min("ts").alias("first_seen"))
    first = flows.select("ledger", "src", F.col("dst").alias("account"), "ts").join(seen, ["ledger", "account"]).where("ts = first_seen")
    senders = seen.select("ledger", F.col("account").alias("src"), F.col("first_seen").alias("src_seen"))
    funders = first.join(senders, ["ledger", "src"]).where("src_seen < ts").groupBy("ledger", "account").agg(F.min("src").alias("funder"))
    return seen.join(funders, ["ledger", "account"], "left")


def funding_roots(funded: DataFrame) -> DataFrame:
    """``funded`` (ledger, account, funder, ...) with the ``root`` of each account, its ``depth`` below it and ``n_descendants``.

    Every round doubles the steps that an account has looked up the tree, so a chain
    of a million accounts takes 20 rounds.  An account that has gone 2^n steps adds the
    descendants it knows, all within less than 2^n steps, to those of the account it
    has come to; this way each is counted once.
    """
    steps = Supersteps(funded.sparkSession, "funding-tree")
    funded = steps.save(funded)
    climbing = F.col("funder").isNotNull()
    state, more = steps.save_counting(funded.select(
        "ledger", "account", F.coalesce("funder", "account").alias("root"), climbing.cast("int").alias("depth"),
        climbing.alias("climbing"), F.lit(1).cast("long").alias("size")), F.col("climbing"))
    while more:
        moving = state.where("climbing")
        gained = moving.groupBy("ledger", F.col("root").alias("account")).agg(F.sum("size").alias("gained"))
        above = state.select(
            "ledger", F.col("account").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), F.col("climbing").alias("on"))
        moved = moving.join(above, ["ledger", "root"]).select(
            "ledger", "account", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), F.col("on").alias("climbing"), "size")
        after = moved.unionByName(state.where("not climbing")).join(gained, ["ledger", "account"], "left").withColumn(
            "size", F.col("size") + F.coalesce("gained", F.lit(0))).drop("gained")
        before = state
        state, more = steps.save_counting(after, F.col("climbing"))
        steps.drop(before)
    return funded.join(state.select("ledger", "account", "root", "depth", (F.col("size") - 1).alias("n_descendants")), ["ledger", "account"])
