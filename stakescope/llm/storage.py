"""Reading corpus tables and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakescope.session import scratch_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder (a file or a folder of files)."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


class Workspace:
    """Intermediate tables of one run, written under ``spark.checkpoint.dir``.

    A written table cuts the lineage and survives lost executors.  ``drop``
    deletes tables of this run as soon as nothing reads them any more; those
    behind a returned DataFrame stay.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_path(spark, name)
        self.written: list[tuple[DataFrame, str]] = []

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{len(self.written):03d}-{name}"
        df.write.parquet(path)
        saved = self.spark.read.schema(df.schema).parquet(path)
        self.written.append((saved, path))
        return saved

    def drop(self, *tables: DataFrame) -> None:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for saved, path in self.written:
            if any(saved is t for t in tables):
                folder = jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(conf).delete(folder, True)
