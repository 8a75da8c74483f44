"""Approximate nearest neighbours by counting collisions on single projections.

Every vector is projected on many random directions, and each projection of a
block is a sorted array.  A query opens a window around its own projection in
every array; a vector that lies in enough of the windows at once is verified,
which means that its inner product is computed.  The windows grow step by step
(the same arrays serve every width) until they are wide enough for the distance
of the farthest neighbour kept: a nearer vector would then have collided often
enough, but for a chance of about two in a hundred.  No number of candidates
ends a search.

Inner products are searched as distances: a further component makes the vectors
of a block equally long, and a block whose longest vector can't beat the
neighbours already found is passed over.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakescope.llm.storage import Workspace, table
from stakescope.llm.vector_cells import matrix, search_cells, usable

PROJECTIONS = 128
#: Half width of a window over the distance it serves, and how many standard deviations below
#: the expected number of collisions the threshold lies.
REACH, MARGIN = 1.0, 2.0
#: Width, on vectors of length 1, with which a query without neighbours starts, and its growth.
FIRST_WIDTH, GROWTH = 0.3, 1.25


def directions(length: int, projections: int, seed: int) -> np.ndarray:
    """Random directions as columns, in sets at right angles to each other, with the length of Gaussian ones."""
    draw = np.random.default_rng(seed)
    sets = [np.linalg.qr(draw.standard_normal((length, length)))[0] for _ in range(-(-projections // length))]
    return np.hstack(sets)[:, :projections] * math.sqrt(length)


def collision_threshold(projections: int) -> int:
    """Windows out of ``projections`` in which a vector at the served distance lies, but for rare cases."""
    chance = math.erf(REACH / math.sqrt(2))
    return max(1, math.floor(projections * chance - MARGIN * math.sqrt(projections * chance * (1 - chance))))


class SortedProjections:
    """The projections of one block of vectors, each as a sorted array."""

    def __init__(self, vectors: np.ndarray, axes: np.ndarray):
        squares = (vectors**2).sum(axis=1)
        self.longest = math.sqrt(squares.max())
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(self.longest**2 - squares, 0))]) / self.longest
        projected = (lifted @ axes).T
        order = np.argsort(projected, axis=1)
        values = np.take_along_axis(projected, order, axis=1)
        # One array after another, each moved beyond the one before, can be searched in one go.
        self.least, self.most = values.min(), values.max()
        self.shift = (self.most - self.least + 1) * np.arange(len(values))
        self.values = (values + self.shift[:, None]).ravel()
        self.starts = np.arange(len(values)) * len(vectors)
        # The place of every vector in every array, in as few bytes as hold one more than the last place.
        self.places = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self.places, order, np.arange(len(vectors), dtype=self.places.dtype)[None, :], axis=1)
        self.count_type = np.min_scalar_type(len(values))

    def _places_up_to(self, at: np.ndarray, side: str) -> np.ndarray:
        """In every array, how many values lie below ``at`` (or up to it, with the side "right")."""
        within = np.clip(at, self.least - 0.5, self.most + 0.5)
        return np.searchsorted(self.values, within + self.shift, side) - self.starts

    def collisions(self, at: np.ndarray, width: float) -> np.ndarray:
        """For every vector, the number of arrays in which it lies within ``width`` of ``at``."""
        low, high = self._places_up_to(at - width, "left"), self._places_up_to(at + width, "right")
        low, size = (x.astype(self.places.dtype)[:, None] for x in (low, high - low))
        # Places before the window wrap around to large numbers, so one comparison tests both of its ends.
        return (self.places - low < size).view(np.uint8).sum(axis=0, dtype=self.count_type)


class NeighbourSearch:
    """The nearest vectors of a group of queries, kept while blocks of vectors pass by."""

    def __init__(self, queries: pa.Table, neighbours: int, projections: int, seed: int):
        self.ids, self.queries = queries.column("vec_id").to_numpy(), matrix(queries)
        self.norms = np.sqrt((self.queries**2).sum(axis=1))
        self.neighbours, self.threshold = neighbours, collision_threshold(projections)
        self.axes = directions(self.queries.shape[1] + 1, projections, seed)
        none = np.empty(0, np.int64), np.empty(0)
        self.kept = [none] * len(self.ids)

    def add(self, block: pa.Table) -> None:
        ids, vectors = block.column("vec_id").to_numpy(), matrix(block)
        index = SortedProjections(vectors, self.axes)
        projected = (self.queries / self.norms[:, None]) @ self.axes[:-1]
        for i, at in enumerate(projected):
            self._search(i, at, index, ids, vectors)

    def _radius(self, i: int, longest: float) -> float:
        """Distance of the farthest neighbour kept, on the block's scale; infinite while there are too few."""
        scores = self.kept[i][1]
        if len(scores) < self.neighbours:
            return math.inf
        return math.sqrt(max(0.0, 2 - 2 * scores[-1] / (self.norms[i] * longest)))

    def _search(self, i: int, at: np.ndarray, index: SortedProjections, ids: np.ndarray, vectors: np.ndarray) -> None:
        if len(self.kept[i][1]) == self.neighbours and self.kept[i][1][-1] > self.norms[i] * index.longest * (1 + 1e-12):
            return
        seen = ids == self.ids[i]
        served = self._radius(i, index.longest)
        width = REACH * served if served < math.inf else FIRST_WIDTH
        while True:
            chosen = np.flatnonzero((index.collisions(at, width) >= self.threshold) & ~seen)
            seen[chosen] = True
            if len(chosen):
                self._keep(i, ids[chosen], (vectors[chosen] * self.queries[i]).sum(axis=1))
            needed = REACH * self._radius(i, index.longest)
            if width >= needed or seen.all():
                return
            width = min(width * GROWTH, needed)

    def _keep(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        if len(self.kept[i][1]) == self.neighbours:
            near = scores >= self.kept[i][1][-1]
            ids, scores = ids[near], scores[near]
        ids, scores = np.append(self.kept[i][0], ids), np.append(self.kept[i][1], scores)
        best = np.lexsort((ids, -scores))[: self.neighbours]
        self.kept[i] = ids[best], scores[best]

    def found(self) -> pa.RecordBatch:
        own = np.repeat(self.ids, [len(ids) for ids, _ in self.kept])
        return pa.RecordBatch.from_arrays(
            [pa.array(own), pa.array(np.concatenate([ids for ids, _ in self.kept])), pa.array(np.concatenate([s for _, s in self.kept]))],
            ["query_id", "vec_id", "score"])


def nearest(
    vectors: DataFrame, is_query: Column, neighbours: int = 20, projections: int = PROJECTIONS, seed: int = 7
) -> DataFrame:
    """query_id, rank, vec_id and score of the rows of ``vectors`` (vec_id, vector) nearest to each query row.

    Queries are the rows that meet ``is_query``; all other rows, queries too,
    are candidates.  Nearest is the largest inner product, ties to the smaller
    vec_id; a query has fewer than ``neighbours`` rows only if the table has.
    Rows without a vec_id take no part, nor do vectors that are null, zero, of
    an unusual length or hold a component that is null or not finite.  Rows that
    share a vec_id count once.  Other columns are ignored.
    """
    work = Workspace(vectors.sparkSession, "nearest-vectors")
    nonzero = F.exists("vector", lambda x: x != 0)
    rows = work.save(usable(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where(nonzero)), "usable")
    found = search_cells(
        rows.where(is_query), rows, "vec_id", lambda queries: NeighbourSearch(queries, neighbours, projections, seed),
        "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one."""
    rows = table(spark, data_dir, "embeddings").withColumnRenamed("embedding", "vector")
    return nearest(rows, F.col("vec_id") % 20 == 0)
