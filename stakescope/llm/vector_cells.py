"""Brings a set of query vectors together with all vectors of a table, in cells of bounded size.

Queries are dealt into groups and vectors into lanes.  Every pair of a group
and a lane is a cell; one task reads the cell's queries, then its vectors in
blocks, and keeps only what its search returns.  Rows travel packed, a block of
them in one binary value, so that the number of rows shuffled stays small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows packed into one value, rows that a search gets at a time, and rows of a lane.
PACKED_ROWS = 2048
BLOCK_ROWS = 8192
LANE_ROWS = 1 << 20
#: Queries of a group: few enough to keep all cores busy, but never more than the second number.
LEAST_QUERIES, MOST_QUERIES = 128, 8192


class Search(Protocol):
    """What a cell does: made from its queries, it gets blocks of vectors and returns what it found."""

    def add(self, block: pa.Table) -> None: ...

    def found(self) -> pa.RecordBatch: ...


def usable(rows: DataFrame, vector: str = "vector", key: str = "vec_id") -> DataFrame:
    """Rows with a key and a vector of the usual length whose components are all finite, one row per key.

    The usual length is the one most vectors have (the longer one if two are as
    frequent).  Of rows that share a key, the one with the smallest values stays.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # not a number counts as larger
    kept = rows.where(F.col(key).isNotNull() & (F.size(vector) > 0) & finite)
    length = kept.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    others = [c for c in kept.columns if c != key]
    return (
        kept.where(F.size(vector) == (length["n"] if length else 0))
        .groupBy(key).agg(F.min(F.struct(*others)).alias("row")).select(key, "row.*")
    )


def matrix(block: pa.Table | pa.RecordBatch, column: str = "vector") -> np.ndarray:
    """A list column as a matrix in double precision, one row per vector."""
    values = block.column(column)
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _packed(rows: DataFrame, part: str) -> DataFrame:
    """(part, block): blocks of rows that share ``part``, each written as one Arrow stream."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column(part).to_numpy()
            own = batch.drop_columns([part])
            edges = np.flatnonzero(np.append(True, parts[1:] != parts[:-1])[: len(parts)]).tolist() + [len(parts)]
            for start, end in zip(edges, edges[1:]):
                for at in range(start, end, PACKED_ROWS):
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, own.schema) as stream:
                        stream.write_batch(own.slice(at, min(PACKED_ROWS, end - at)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(parts[start : start + 1]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["part", "block"])

    return rows.repartition(part).sortWithinPartitions(part).mapInArrow(run, "part int, block binary")


def search_cells(queries: DataFrame, vectors: DataFrame, key: str, search: Callable[[pa.Table], Search], schema: str) -> DataFrame:
    """The rows that ``search`` returns for every cell of ``queries`` and ``vectors``.

    Both tables are read twice, to count and to deal them.  Results of one query
    come from several cells, so the caller picks the best of them.
    """
    spark = queries.sparkSession
    n_queries, lanes = queries.count(), max(1, -(-vectors.count() // LANE_ROWS))
    busy = min(-(-n_queries // LEAST_QUERIES), 2 * spark.sparkContext.defaultParallelism)
    groups = max(1, busy, -(-n_queries // MOST_QUERIES))
    deal = lambda n: F.pmod(F.xxhash64(key), F.lit(n)).cast("int")
    asked = _packed(queries.withColumn("group_", deal(groups)), "group_").select(
        F.col("part").alias("group"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.lit(0).alias("kind"), "block")
    given = _packed(vectors.withColumn("lane_", deal(lanes * 16)), "lane_").select(
        F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), (F.col("part") % lanes).alias("lane"), F.lit(1).alias("kind"), "block")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, asked, waiting, work = None, [], [], None

        def flush() -> None:
            nonlocal work, waiting
            if waiting and asked:
                work = work or search(pa.concat_tables(asked))
                work.add(pa.concat_tables(waiting))
            waiting = []

        for batch in batches:
            for group, lane, kind, block in zip(*(batch.column(c) for c in ("group", "lane", "kind", "block"))):
                if (group.as_py(), lane.as_py()) != cell:
                    flush()
                    if work:
                        yield work.found()
                    cell, asked, work = (group.as_py(), lane.as_py()), [], None
                rows = pa.ipc.open_stream(block.as_buffer()).read_all()
                (waiting if kind.as_py() else asked).append(rows)
                if sum(map(len, waiting)) >= BLOCK_ROWS:
                    flush()
        flush()
        if work:
            yield work.found()

    cells = asked.unionByName(given).repartition("group", "lane").sortWithinPartitions("group", "lane", "kind")
    return cells.mapInArrow(run, schema)
