"""Power-law tail of the weekly total-degree distributions and its rivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.operators import structure as st
from stakescope.operators import tailfit as tf
from stakescope.plans.structure import weekly_graph

KEY = tf.KEY


def degree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(ledger, period, k, cnt): total-degree histogram of the weekly graphs."""
    return st.degree_histogram(weekly_graph(spark, data_dir)).withColumnRenamed("n_nodes", "cnt")


def powerlaw_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail start by least KS distance and the discrete power-law exponent per week."""
    return tf.powerlaw_fit(degree_counts(spark, data_dir))


def powerlaw_vs_exponential(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = degree_counts(spark, data_dir)
    return tf.vs_exponential(hist, tf.powerlaw_fit(hist))


def powerlaw_vs_lognormal(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = degree_counts(spark, data_dir)
    return tf.vs_lognormal(hist, tf.powerlaw_fit(hist))


def powerlaw_vs_truncated(spark: SparkSession, data_dir: str) -> DataFrame:
    hist = degree_counts(spark, data_dir)
    return tf.vs_truncated(hist, tf.powerlaw_fit(hist))


def powerlaw_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponent summary per ledger over weeks where the power law credibly beats the exponential.

    The input is one row per week, so the exact percentiles work on a table
    whose size is the number of weeks.
    """
    hist = degree_counts(spark, data_dir)
    fit = tf.powerlaw_fit(hist)
    cmp_ = tf.vs_exponential(hist, fit)
    kept = fit.join(cmp_, KEY).where((F.col("exponential_fit_p") > 0.1) & (F.col("exponential_fit_r") >= 0))
    a = F.col("powerlaw_alpha")
    return kept.groupBy("ledger").agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.min(a).alias("alpha_min"), F.max(a).alias("alpha_max"),
        F.percentile(a, 0.1).alias("alpha_q10"), F.percentile(a, 0.3).alias("alpha_q30"),
        F.percentile(a, 0.5).alias("alpha_median"),
    )
