"""Label-propagation entities followed from week to week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakescope.operators.iterative import KEY, spread_labels
from stakescope.operators.numbering import NumberedGraphs
from stakescope.operators.supersteps import Supersteps
from stakescope.plans.structure import weekly_component_graph
from stakescope.sources.staged import write_table


def continued_entities(labels: DataFrame) -> DataFrame:
    """For every entity of (ledger, period, node, label), the entity of the latest earlier period it continues.

    That is the one sharing most nodes with it, ties to the smallest label.
    ``overlap`` is the number of shared nodes over the nodes in either.
    """
    sizes = labels.groupBy(*KEY, "label").agg(F.count(F.lit(1)).alias("n_members"))
    periods = labels.select(*KEY).distinct()
    previous = periods.withColumn("previous", F.lag("period").over(Window.partitionBy("ledger").orderBy("period")))
    earlier = labels.select("ledger", F.col("period").alias("previous"), "node", F.col("label").alias("previous_label"))
    shared = (
        labels.join(previous, KEY).join(earlier, ["ledger", "previous", "node"])
        .groupBy(*KEY, "label", "previous", "previous_label").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*KEY, "label").agg(F.min(F.struct((-F.col("n")).alias("n"), "previous_label", "previous")).alias("best"))
        .select(*KEY, "label", (-F.col("best.n")).alias("n_shared"), "best.previous_label", "best.previous")
    )
    before = sizes.select("ledger", F.col("period").alias("previous"), F.col("label").alias("previous_label"), F.col("n_members").alias("n_before"))
    matched = shared.join(before, ["ledger", "previous", "previous_label"]).drop("previous")
    n_shared = F.coalesce("n_shared", F.lit(0))
    return sizes.join(matched, [*KEY, "label"], "left").select(
        *KEY, "label", "n_members", "previous_label", n_shared.alias("n_shared"),
        F.coalesce(F.col("n_shared") / (F.col("n_members") + F.col("n_before") - F.col("n_shared")), F.lit(0.0)).alias("overlap"))


def entity_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which earlier entity each weekly entity continues, and how many of its members it kept."""
    steps = Supersteps(spark, "entities")
    graphs = NumberedGraphs(steps, weekly_component_graph(spark, data_dir))
    labels, names = spread_labels(steps, graphs)
    # Accounts and labels have the same numbers every week; only the entities found get their names back.
    followed = continued_entities(steps.save(graphs.with_keys(
        labels.select(graphs.graph("node").alias("graph"), graphs.account("node").alias("node"), "label"))))
    before = names.select(F.col("label").alias("previous_label"), F.col("name").alias("previous_name"))
    return followed.join(names, "label").join(before, "previous_label", "left").select(
        *KEY, F.col("name").alias("label"), "n_members", F.col("previous_name").alias("previous_label"), "n_shared", "overlap")


def write_entity_persistence(spark: SparkSession, data_dir: str, out_path: str) -> str:
    return write_table(entity_persistence(spark, data_dir), out_path, ["period"])
