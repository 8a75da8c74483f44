"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Vectors are rounded to whole numbers, so that scores (inner products) are exact.
Every vector's angles to a few reference directions are computed once and stored.
On the sphere, the angle between two vectors lies between the difference and the
sum of their angles to any reference.  That gives an interval for the cosine and,
times both lengths, for the score.  Only vectors whose interval overlaps the
scores that an anchor still looks for are scored.

One pass over all vectors finds each anchor's positives, the best rows of its
own label; a second pass finds the negatives in the score window of each positive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakescope.llm.storage import Workspace
from stakescope.llm.vector_cells import matrix, search_cells, usable

#: Reference directions, and the most rows they are fitted on.
REFERENCES = 12
SAMPLE_ROWS = 4000
SCALE = 256


def reference_directions(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors, each in the middle of a part of the sample: spread-out starts, then five rounds of means."""
    lengths = np.sqrt((sample**2).sum(axis=1))
    units = sample[lengths > 0] / lengths[lengths > 0][:, None]
    if not len(units):
        return np.eye(sample.shape[1])[:1]
    chosen = units[:1]
    while len(chosen) < min(count, len(units)):
        chosen = np.vstack([chosen, units[np.argmin((units @ chosen.T).max(axis=1))]])
    for _ in range(5):
        nearest = np.argmax(units @ chosen.T, axis=1)
        sums = np.stack([units[nearest == k].sum(axis=0) for k in range(len(chosen))])
        sizes = np.sqrt((sums**2).sum(axis=1))
        chosen = np.where(sizes[:, None] > 1e-9, sums / np.maximum(sizes, 1e-9)[:, None], chosen)
    return chosen


def _with_angles(rows: DataFrame, references: np.ndarray, scale: float) -> DataFrame:
    """``rows`` with whole-number vectors and the column ``angles``: each vector's angle to every reference direction."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                vectors = np.floor(matrix(batch) * scale)
                lengths = np.sqrt((vectors**2).sum(axis=1))
                cosines = vectors @ references.T / np.maximum(lengths, 1e-300)[:, None]
                angles = np.arccos(np.clip(cosines, -1, 1))
                lists = (pa.array(list(m), pa.list_(pa.float64())) for m in (vectors, angles))
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *lists], ["vec_id", "label", "vector", "angles"])

    return rows.mapInArrow(run, "vec_id long, label long, vector array<double>, angles array<double>")


def exact_scores(vectors: np.ndarray, anchor: np.ndarray, largest: float) -> np.ndarray:
    """Inner products of whole-number vectors, none above ``largest``; a score beyond 64 bits becomes the nearest one within."""
    if largest < 2**53:  # every partial sum is exact in double precision
        return (vectors @ anchor).astype(np.int64)
    own = [int(x) for x in anchor]
    scores = (sum(int(x) * y for x, y in zip(row, own)) for row in vectors)
    return np.array([max(-(2**63), min(2**63 - 1, s)) for s in scores], np.int64)


class _Scored:
    """Anchors of a cell, and the score interval of every vector of a block for each of them."""

    def __init__(self, anchors: pa.Table):
        self.ids, self.labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
        self.vectors, self.angles = matrix(anchors), matrix(anchors, "angles")
        self.lengths = np.sqrt((self.vectors**2).sum(axis=1))

    def add(self, block: pa.Table) -> None:
        ids, labels = block.column("vec_id").to_numpy(), block.column("label").to_numpy()
        vectors, angles = matrix(block), matrix(block, "angles")
        lengths = np.sqrt((vectors**2).sum(axis=1))
        for i, own in enumerate(self.angles):
            # Sums above pi come round again, which the cosine takes care of as long as they are cut at 2 pi.
            nearest = np.abs(angles - own).max(axis=1)
            total = angles + own
            farthest = np.minimum(total, 2 * math.pi - total).min(axis=1)
            product = lengths * self.lengths[i]
            slack = 1e-6 * product + 1e-6  # far above the rounding errors of lengths and angles
            possible = self.wanted(i, labels, product * np.cos(farthest) - slack, product * np.cos(nearest) + slack)
            at = np.flatnonzero(possible & (ids != self.ids[i]))
            if len(at):
                self.keep(i, ids[at], exact_scores(vectors[at], self.vectors[i], float(product[at].max()) * 1.001))


def best(ids: np.ndarray, scores: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, ~scores))[:most]  # inverted bits sort from high to low
    return ids[order], scores[order]


class PositiveSearch(_Scored):
    """The best rows of each anchor's label."""

    def __init__(self, anchors: pa.Table, most: int):
        super().__init__(anchors)
        self.most = most
        self.kept = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(self.ids)

    def wanted(self, i: int, labels: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        scores = self.kept[i][1]
        same = labels == self.labels[i]
        return same & (most >= scores[-1]) if len(scores) == self.most else same

    def keep(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        self.kept[i] = best(np.append(self.kept[i][0], ids), np.append(self.kept[i][1], scores), self.most)

    def found(self) -> pa.RecordBatch:
        ids, scores = (np.concatenate([k[c] for k in self.kept]) for c in (0, 1))
        own = np.repeat(self.ids, [len(k[0]) for k in self.kept])
        return pa.RecordBatch.from_arrays([pa.array(own), pa.array(ids), pa.array(scores)], ["anchor_id", "positive_id", "positive_score"])


class NegativeSearch(_Scored):
    """For each positive of each anchor, the best rows of other labels within a share of the positive's score."""

    def __init__(self, anchors: pa.Table, most: int, window: tuple[int, int]):
        super().__init__(anchors)
        self.most = most
        self.positives = anchors.column("positives").to_pylist()
        # Whole scores from low to high percent of the positive's score.
        self.windows = [[[-(-window[0] * p["positive_score"] // 100), window[1] * p["positive_score"] // 100] for p in own] for own in self.positives]
        self.kept = [[(np.empty(0, np.int64), np.empty(0, np.int64))] * len(own) for own in self.positives]

    def wanted(self, i: int, labels: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        overlaps = np.zeros(len(labels), bool)
        for (low, high), (_, scores) in zip(self.windows[i], self.kept[i]):
            if len(scores) == self.most:
                low = max(low, int(scores[-1]))
            overlaps |= (most >= low) & (least <= high)
        return overlaps & (labels != self.labels[i])

    def keep(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        for k, (low, high) in enumerate(self.windows[i]):
            inside = (scores >= low) & (scores <= high)
            if inside.any():
                known = self.kept[i][k]
                self.kept[i][k] = best(np.append(known[0], ids[inside]), np.append(known[1], scores[inside]), self.most)

    def found(self) -> pa.RecordBatch:
        rows = [
            (anchor, p["positive_id"], p["positive_score"], negative, score)
            for anchor, own, kept in zip(self.ids.tolist(), self.positives, self.kept)
            for p, (ids, scores) in zip(own, kept) for negative, score in zip(ids.tolist(), scores.tolist())
        ]
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], names)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90),
    scale: int = SCALE, references: int = REFERENCES,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score, from rows of (vec_id, label, vector).

    Components are multiplied by ``scale`` and rounded down; a score is the inner
    product of two such vectors.  An anchor's positives are the ``positives``
    highest scores among other rows of its label; for each, the ``negatives``
    highest scores of other labels from ``window[0]`` to ``window[1]`` percent of
    the positive's are returned, ranked from 1.  Ties go to the smaller vec_id.  A
    positive without such rows is left out; one with a negative score has none.

    Rows without a vec_id or label take no part, nor do vectors that are null,
    empty, of an unusual length or hold a component that is null or not finite.
    Rows that share a vec_id count once.  Other columns are ignored.  The
    reference directions are fitted on at most 4,000 rows; they decide how many
    rows are scored, not the result.
    """
    work = Workspace(rows.sparkSession, "hard-negatives")
    kept = rows.where(F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector")
    kept = work.save(usable(kept), "usable")
    sample = kept.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    if not len(sample):
        return rows.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    table = work.save(_with_angles(kept, reference_directions(matrix(sample), references), scale), "angles")
    anchors = table.where(is_anchor)
    found = search_cells(
        anchors, table, "vec_id", lambda asked: PositiveSearch(asked, positives), "anchor_id long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = found.withColumn("n", F.row_number().over(order)).where(F.col("n") <= positives)
    chosen = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asked = work.save(anchors.join(chosen, "vec_id"), "anchors")
    found = search_cells(
        asked, table, "vec_id", lambda asked: NegativeSearch(asked, negatives, window),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
