"""Exact quantiles with linear interpolation, without one task per group.

For a group of n values the q-quantile sits at 0-based position
``h = (n - 1) q`` between the order statistics ``floor(h)`` and
``floor(h) + 1``.  Values are collapsed to a histogram and ranked in range
slices (``ranked_histogram``); a wanted rank is first located in its slice
from the small per-slice table and then matched only against that slice's
values, so no group is ordered or joined in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakescope.operators.ranks import ranked_histogram


def exact_quantiles(df: DataFrame, keys: list[str], value: str, quantiles: dict[str, float]) -> DataFrame:
    """One row per group with a column per named quantile (doubles)."""
    hist = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, F.col(value).cast("double").alias("x"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    ranked, per_slice = ranked_histogram(hist, keys)
    wanted = F.array(*[
        F.struct(F.lit(k).alias("qname"), F.lit(float(q)).alias("q")) for k, q in quantiles.items()
    ])
    h = (F.col("n") - 1) * F.col("q")
    targets = (
        per_slice.select(*keys, "n").distinct()
        .select(*keys, "n", F.explode(wanted).alias("t"))
        .select(*keys, "n", "t.qname", "t.q")
        .select(*keys, "qname", "n", F.floor(h).cast("long").alias("r_lo"), (h - F.floor(h)).alias("frac"))
        .withColumn("r_hi", F.least(F.col("r_lo") + 1, F.col("n") - 1))
    )
    ranks = targets.select(*keys, "qname", "frac", F.lit("lo").alias("side"), F.col("r_lo").alias("r")).unionByName(
        targets.select(*keys, "qname", "frac", F.lit("hi").alias("side"), F.col("r_hi").alias("r"))
    )
    located = ranks.join(per_slice.select(*keys, "s", "below_slice", "sc"), keys).where(
        (F.col("below_slice") <= F.col("r")) & (F.col("r") < F.col("below_slice") + F.col("sc"))
    ).select(*keys, "qname", "frac", "side", "s", "r")
    picked = located.join(ranked.select(*keys, "s", "x", "c", "below"), [*keys, "s"]).where(
        (F.col("below") <= F.col("r")) & (F.col("r") < F.col("below") + F.col("c"))
    )
    per_q = picked.groupBy(*keys, "qname").agg(
        F.max(F.when(F.col("side") == "lo", F.col("x"))).alias("x_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("x"))).alias("x_hi"),
        F.max("frac").alias("frac"),
    ).select(*keys, "qname", (F.col("x_lo") + F.col("frac") * (F.col("x_hi") - F.col("x_lo"))).alias("v"))
    return per_q.groupBy(*keys).pivot("qname", list(quantiles)).agg(F.first("v"))
