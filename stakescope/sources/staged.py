"""Sinks and readers of the staged and curated layers.

Layers are Parquet folders.  Week-keyed tables are written partitioned by
``period`` with dynamic partition overwrite, so re-running a job for some
weeks replaces exactly those weeks; readers that name one week get
partition pruning instead of a scan of every week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.sources.tables import TIMESTAMP_NTZ_FORMAT


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet; partitioned tables replace only their partitions."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Write ``df`` as CSV text with a header line (for hand-off to other tools).

    Blanks inside values are written as they are (Spark's CSV writer trims
    them by default), and timestamps without a zone keep their microseconds.
    """
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)
        .csv(path)
    )
    return path


def read_period(spark: SparkSession, path: str, period: int) -> DataFrame:
    """One week of a period-partitioned table; only that partition is listed and read."""
    return spark.read.parquet(path).where(F.col("period") == F.lit(int(period)))


def read_all_periods(spark: SparkSession, path: str) -> DataFrame:
    """Every week of a period-partitioned table, the week as a column."""
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the file system it names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the checkpoint root and return a reader of it.

    Jobs that use one input several times (flow rows, weekly graphs) read
    this copy instead of re-running the scan, de-duplication and shuffles
    behind it for every use; the written copy also cuts the lineage.
    """
    from stakescope.session import scratch_path

    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
