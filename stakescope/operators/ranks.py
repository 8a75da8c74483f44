"""Ranks of values inside groups without ordering any group in one task.

A group (one week, say) may hold a large share of all values, so a window
partitioned by the group alone would put it in one task.  Instead the value
histogram is range-partitioned on ``(group, value)`` into slices of about
equal size, with bounds taken from a sample: a large group is spread over
many slices and a task orders at most one slice.  Inside a group every value
of a slice is below every value of a later slice, so the number of smaller
values is the count in the group's earlier slices (a window over at most one
row per slice) plus the running count inside the slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakescope.sources.staged import materialize


def ranked_histogram(
    hist: DataFrame, keys: list[str], slices: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Rank the histogram ``(keys, x, c)`` of distinct values ``x`` with counts ``c``.

    Returns ``(ranked, per_slice)``.  ``ranked`` is ``(keys, s, x, c, below,
    n)``: ``s`` the slice, ``below`` the number of the group's values smaller
    than ``x`` and ``n`` the group's size.  ``per_slice`` is ``(keys, s,
    below_slice, sc, n)`` with the slice's count ``sc`` and the count in the
    group's earlier slices.  The slices are written once so that every use
    sees the same bounds.  Rows whose group key is null are left out.
    """
    spark = hist.sparkSession
    n_slices = slices or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    sliced = materialize(
        hist.select(*keys, "x", "c")
        .repartitionByRange(n_slices, *keys, "x")
        .withColumn("s", F.spark_partition_id()),
        "ranked-slices",
    )
    w_before = Window.partitionBy(*keys).orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = (
        sliced.groupBy(*keys, "s")
        .agg(F.sum("c").alias("sc"))
        .select(
            *keys, "s", "sc",
            F.coalesce(F.sum("sc").over(w_before), F.lit(0)).alias("below_slice"),
            F.sum("sc").over(Window.partitionBy(*keys)).alias("n"),
        )
    )
    w_in = Window.partitionBy(*keys, "s").orderBy("x").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        sliced.select(*keys, "s", "x", "c", F.coalesce(F.sum("c").over(w_in), F.lit(0)).alias("below_in"))
        .join(per_slice.select(*keys, "s", "below_slice", "n"), [*keys, "s"])
        .select(*keys, "s", "x", "c", (F.col("below_slice") + F.col("below_in")).alias("below"), "n")
    )
    return ranked, per_slice


def running_totals(rows: DataFrame, keys: list[str], order: list[Column], weight: str) -> DataFrame:
    """``rows`` with their place in the order of their group and the weight that comes before them.

    Adds ``position`` (from 1), ``before`` (sum of ``weight`` over earlier rows
    of the group), ``n`` and ``total`` (rows and weight of the group).  ``order``
    must tell the rows of a group apart.  A large group is ordered in slices, as
    by ``ranked_histogram``.
    """
    sliced = materialize(
        rows.repartitionByRange(*[F.asc(k) for k in keys], *order).withColumn("slice_", F.spark_partition_id()), "ordered-slices")
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("slice_").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy(*keys, "slice_").agg(F.count(F.lit(1)).alias("c_"), F.sum(weight).alias("w_")).select(
        *keys, "slice_",
        F.coalesce(F.sum("c_").over(earlier), F.lit(0)).alias("c_"), F.coalesce(F.sum("w_").over(earlier), F.lit(0)).alias("w_"),
        F.sum("c_").over(group).alias("n"), F.sum("w_").over(group).alias("total"),
    )
    inside = Window.partitionBy(*keys, "slice_").orderBy(*order)
    before = F.coalesce(F.sum(weight).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        sliced.withColumns({"position": F.row_number().over(inside), "before": before})
        .join(slices, [*keys, "slice_"])
        .withColumns({"position": F.col("c_") + F.col("position"), "before": F.col("w_") + F.col("before")})
        .drop("slice_", "c_", "w_")
    )
