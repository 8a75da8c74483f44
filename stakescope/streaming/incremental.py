"""Keyed incremental maintenance of weekly results from an arriving stream.

A Structured Streaming file source feeds micro-batches to ``foreachBatch``.
Each batch:

1. is written once, so that no later step computes it again;
2. drops rows already seen: new rows are de-duplicated, then anti-joined
   (exact, null-safe on every identifying column, hashed for the join)
   against the staged rows of the partitions the batch touches;
3. appends the genuinely new rows to a staged table partitioned by the key
   (the ISO week, or a level bucket);
4. recomputes the result from the staged rows for the partitions that got new
   rows, and replaces exactly those (dynamic overwrite); a partition that got
   only re-delivered rows is left as it is;
5. appends a log row per written partition and input file, which records
   which partitions were written, in which batch and from which input.

The stream's checkpoint records the files already consumed, so a stopped
job restarts from its last committed batch.  A batch that fails midway is
replayed: staged rows carry the number of their batch, so step 4 finds those
that the failed attempt had staged and rewrites their partitions.  Late rows simply
touch their own (older) week again; nothing is dropped for lateness, and the
state lives in files, not in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.operators.iterative import Supersteps
from stakescope.sources.staged import path_exists
from stakescope.sources.tables import SCHEMAS


def file_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream one table, ``<table>*.parquet``, whose parts are files or folders of files.

    The column ``input_file`` names the file of each row.  By default a batch
    takes all files that have arrived.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{source_dir}/{table}*.parquet").select("*", F.col("_metadata.file_path").alias("input_file"))


class PartitionedState:
    """Staged rows and results of one incremental job under ``root``."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        part_col: str,
        identity: list[str],
        recompute: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.part_col = part_col
        self.identity = identity
        self.recompute = recompute
        self.rows_path = f"{self.root}/rows"
        self.result_path = f"{self.root}/result"
        self.log_path = f"{self.root}/log"
        self.checkpoint = f"{self.root}/checkpoint"

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark, part = self.spark, self.part_col
        steps = Supersteps(spark, "batch")
        arrived = steps.save(batch.where(F.col(part).isNotNull()))
        touched = [r[0] for r in arrived.select(part).distinct().collect()]
        if not touched:
            return
        in_touched = F.col(part).isin(touched)
        fresh = arrived.dropDuplicates(self.identity)
        if path_exists(spark, self.rows_path):
            seen = spark.read.parquet(self.rows_path).where(in_touched)
            h = F.xxhash64(*[F.col(c) for c in self.identity])
            a, b = fresh.withColumn("_h", h).alias("a"), seen.select(*self.identity).withColumn("_h", h).alias("b")
            cond = [F.col("a._h") == F.col("b._h")] + [
                F.col(f"a.`{c}`").eqNullSafe(F.col(f"b.`{c}`")) for c in self.identity
            ]
            fresh = a.join(b, cond, "left_anti").drop("_h")
        fresh.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy(part).parquet(self.rows_path)
        rows = spark.read.parquet(self.rows_path)
        # Rows of this batch: staged just now, or by an earlier attempt that stopped before their results were written.
        changed = [r[0] for r in rows.where(in_touched & (F.col("batch_id") == batch_id)).select(part).distinct().collect()]
        if changed:
            in_changed = F.col(part).isin(changed)
            (
                self.recompute(rows.where(in_changed)).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy(part).parquet(self.result_path)
            )
            log = arrived.where(in_changed).select(F.col(part).cast("long").alias(part), "input_file").distinct().select(
                part, F.lit(batch_id).cast("long").alias("batch_id"), "input_file", F.current_timestamp().alias("written_at"))
            log.write.mode("append").parquet(self.log_path)
        steps.drop(arrived)

    def run(self, stream: DataFrame, prepare: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Consume everything available now, then return the result table, empty if no row had a key."""
        rows = prepare(stream)
        query = (
            rows.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if not path_exists(self.spark, self.result_path):
            return self.recompute(self.spark.createDataFrame([], rows.schema))
        return self.result()

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.result_path)

    def written_log(self) -> DataFrame:
        return self.spark.read.parquet(self.log_path)
