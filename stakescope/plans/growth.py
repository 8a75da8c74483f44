"""How the transfer networks grow: whether new links go to accounts that already have many."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakescope.operators.balances import period_index
from stakescope.plans import sqlparts
from stakescope.plans.structure import weekly_graph


def attachment_by_links(edges: DataFrame) -> DataFrame:
    """New senders per account and week, by the number ``k`` of senders that the account already had.

    An account counts in every week after its first one.  Its ``k`` changes only
    after weeks with new links, so each such week stands for all weeks up to the next
    one, and accounts aren't repeated for every week.
    """
    links = edges.where("src <> dst")
    weeks = period_index(links, ["ledger"])
    first = links.groupBy("ledger", "src", "dst").agg(F.min("period").alias("period")).join(F.broadcast(weeks), ["ledger", "period"])
    end = lambda node, gained: F.struct(F.col(node).alias("node"), F.lit(gained).alias("gained"))
    gains = first.select("ledger", "pidx", F.inline(F.array(end("dst", 1), end("src", 0)))).groupBy("ledger", "node", "pidx").agg(
        F.sum("gained").alias("gained"))
    own = Window.partitionBy("ledger", "node").orderBy("pidx")
    last = weeks.groupBy("ledger").agg(F.max("pidx").alias("last"))
    spans = gains.select(
        "ledger", "pidx", F.sum("gained").over(own).alias("k"), F.lead("pidx").over(own).alias("next"),
        F.coalesce(F.lead("gained").over(own), F.lit(0)).alias("gained"),
    ).join(F.broadcast(last), "ledger").withColumn("n_weeks", F.coalesce("next", "last") - F.col("pidx"))
    return spans.where("n_weeks > 0").groupBy("ledger", "k").agg(
        F.sum("n_weeks").alias("n_exposed"), F.sum("gained").alias("n_new"), (F.sum("gained") / F.sum("n_weeks")).alias("attachment_rate"))


def preferential_attachment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger and number of earlier senders: how often accounts gain a new one in a week."""
    return attachment_by_links(weekly_graph(spark, data_dir))


# Reference SQL (DuckDB, raw tables as views) used by the test suite.
PREFERENTIAL_ATTACHMENT_SQL = f"""
WITH {sqlparts.DEGREE_EDGES},
links AS (SELECT ledger, src, dst, min(period) AS since FROM edges WHERE src <> dst GROUP BY ALL),
nodes AS (
  SELECT ledger, node, min(since) AS seen
  FROM (SELECT ledger, src AS node, since FROM links UNION ALL SELECT ledger, dst, since FROM links) GROUP BY ALL),
weeks AS (SELECT DISTINCT ledger, period FROM edges WHERE src <> dst),
exposed AS (
  SELECT n.ledger, n.node, w.period, count(*) FILTER (WHERE since < w.period) AS k, count(*) FILTER (WHERE since = w.period) AS gained
  FROM nodes n JOIN weeks w ON w.ledger = n.ledger AND w.period > n.seen LEFT JOIN links l ON l.ledger = n.ledger AND l.dst = n.node
  GROUP BY ALL)
SELECT ledger, k, count(*) AS n_exposed, CAST(sum(gained) AS BIGINT) AS n_new, sum(gained) / count(*) AS attachment_rate
FROM exposed GROUP BY ledger, k
"""
