"""Intermediate states of iterative jobs, written to the shared checkpoint folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stakescope.session import scratch_path

KEY = ["ledger", "period"]
# Rows in one part of a table kept in place.
KEPT_ROWS = 400_000


class Supersteps:
    """Writes each superstep's state under one fresh folder and reads it back.

    ``drop`` deletes states of this run that nothing reads any more.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self.step = 0
        self.written: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{self.step:05d}"
        self.step += 1
        df.write.parquet(path)
        saved = self.spark.read.parquet(path)
        self.written.append((saved, path))
        return saved

    def keep(self, df: DataFrame, column: str, n_rows: int) -> DataFrame:
        """``df`` laid out by ``column`` on the executors' disks, until ``unpersist``.

        Joins on that column then leave its ``n_rows`` rows where they are and move only the other side.
        """
        kept = df.repartition(max(2, -(-n_rows // KEPT_ROWS)), column).sortWithinPartitions(column).persist(StorageLevel.DISK_ONLY)
        kept.count()  # only a filled copy tells joins how it is laid out
        return kept

    def together(self, states: list[DataFrame]) -> DataFrame:
        """Several states with the same columns, read as one table."""
        return self.spark.read.schema(states[0].schema).parquet(*(path for saved, path in self.written if any(saved is s for s in states)))

    def drop(self, state: DataFrame | None) -> None:
        for saved, path in self.written:
            if saved is state:
                folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    def save_counting(self, df: DataFrame, condition: Column) -> tuple[DataFrame, int]:
        """Save ``df`` and count rows meeting ``condition`` in the same job."""
        saved, counts = self.save_counts(df, n=condition)
        return saved, counts["n"]

    def save_counts(self, df: DataFrame, **conditions: Column) -> tuple[DataFrame, dict[str, int]]:
        """Save ``df`` and count the rows meeting each named condition in the same job."""
        obs = Observation(f"step{self.step}")
        metrics = [F.count(F.when(c, 1)).alias(name) for name, c in conditions.items()]
        saved = self.save(df.observe(obs, *metrics))
        got = obs.get
        return saved, {name: int(got[name]) for name in conditions}
