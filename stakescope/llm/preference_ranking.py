"""Document quality scores learned from preferences between documents.

A Bradley-Terry model says how likely one document is preferred over another:
the logistic function of the difference of their scores.  Scores are linear in
text features, so logistic loss on feature differences of (good, bad) pairs
fits them.  A quantile of the training scores then becomes the threshold.

Every text is read whole and once, on the executors.  All labelled documents take
part in the fit: they are dealt by hash into small groups, and within a group every
good document is compared with every bad one.  Only sums over pairs, as long as the
model's weights and their square, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.llm.hashing import flat_bytes, slices, stretch_hashes, word_bounds
from stakescope.llm.storage import Workspace, table
from stakescope.operators.quantiles import exact_quantiles

#: Documents compared with each other, those that one task holds, and bins of a feature.
GROUP_ROWS = 1000
TASK_ROWS = 100_000
BINS = 10
#: All pairs together weigh as much as this many against the penalty on large weights.
PAIRS = 60_000
PENALTY = 3.0
#: Score from which a document counts as good.
CUT = 0.7
ROWS_AT_A_TIME = 2000


def text_features(texts: pa.Array) -> np.ndarray:
    """Eleven numbers per text about its words, letters and repetition; an empty text has zeros."""
    data, offsets = flat_bytes(texts)
    starts, ends, first = word_bounds(data, offsets)
    n, size = np.diff(first), np.diff(offsets)

    def per_row(marked: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(marked, dtype=np.int64))
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def bytes_in(low: int, high: int) -> np.ndarray:
        return per_row((data >= low) & (data <= high), offsets)

    def distinct(hashes: np.ndarray, row: np.ndarray) -> np.ndarray:
        keys = np.sort((row.astype(np.uint64) << np.uint64(52)) | (hashes >> np.uint64(12)))
        keys = keys[np.append(True, keys[1:] != keys[:-1])[: len(keys)]]
        return np.bincount((keys >> np.uint64(52)).astype(np.int64), minlength=len(n))

    words, row = stretch_hashes(data, starts, ends), np.repeat(np.arange(len(n)), n)
    triples = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7)
    inside = row[:-2] == row[2:]
    symbols = np.zeros(256, bool)
    symbols[list(b"#$%&*+<=>@^_`{|}~!")] = True
    last = data[ends - 1] if len(ends) else data[:0]
    one, letters = np.maximum(n, 1), np.maximum(bytes_in(65, 90) + bytes_in(97, 122), 1)
    return np.column_stack([
        np.log1p(n), per_row(ends - starts, first) / one, per_row(symbols[data], offsets) / one,
        bytes_in(65, 90) / letters, bytes_in(48, 57) / np.maximum(size, 1), per_row(ends - starts <= 3, first) / one,
        per_row((last == 46) | (last == 44), first) / one, distinct(words, row) / one,
        distinct(triples[inside], row[:-2][inside]) / np.maximum(n - 2, 1), bytes_in(10, 10) / one,
        bytes_in(128, 255) / np.maximum(size, 1),
    ]).astype(np.float64)


@dataclass(frozen=True)
class Ranking:
    """Weights of feature bins, and the score that a document needs."""

    edges: np.ndarray
    weights: np.ndarray
    threshold: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        scores = np.zeros(len(features))
        for j, edges in enumerate(self.edges):
            scores += self.weights[j, np.searchsorted(edges, features[:, j], "right")]
        return scores

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1; the threshold is at ``CUT``."""
        above = np.clip(self.raw(features) - self.threshold, -500, 500)
        return CUT / (CUT + (1 - CUT) * np.exp(-above))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _pair_sums(ranking: Ranking, features: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Number of (good, bad) pairs, then slope and curvature of their logistic loss, in one row of numbers."""
    n_features, bins = ranking.weights.shape
    places = np.column_stack([j * bins + np.searchsorted(edges, features[:, j], "right") for j, edges in enumerate(ranking.edges)])
    size = n_features * bins
    n_pairs, slope, curve = 0, np.zeros(size), np.zeros((size, size))
    for group in np.array_split(np.arange(len(good)), max(1, -(-len(good) // GROUP_ROWS))):
        marks = np.zeros((len(group), size))
        np.put_along_axis(marks, places[group], 1, axis=1)
        better, worse = marks[good[group]], marks[~good[group]]
        weights = ranking.weights.ravel()
        lost = 1 / (1 + np.exp((better @ weights)[:, None] - worse @ weights))
        unsure = lost * (1 - lost)
        across = better.T @ (unsure @ worse)
        n_pairs += lost.size
        slope += lost.sum(axis=1) @ better - lost.sum(axis=0) @ worse
        curve += (better * unsure.sum(axis=1)[:, None]).T @ better + (worse * unsure.sum(axis=0)[:, None]).T @ worse - across - across.T
    return np.concatenate([[n_pairs], slope, curve.ravel()])


def fit_ranking(known: DataFrame, bins: int = BINS) -> Ranking:
    """Fit a ranking on ``known`` (doc_id, good, features) so that good documents beat the others.

    The threshold is the quantile of the scores below which the share of bad
    documents lies.  Without both kinds of documents all scores are equal.
    """
    n, n_good = known.agg(F.count(F.lit(1)), F.count(F.when(F.col("good"), 1))).first()
    n_features = text_features(pa.array([""])).shape[1]
    edges, weights = np.zeros((n_features, bins - 1)), np.zeros((n_features, bins))
    if n_good in (0, n):
        return Ranking(edges, weights, 0.0)
    cuts = {f"q{i}": i / bins for i in range(1, bins)}
    for row in exact_quantiles(known.select(F.posexplode("features").alias("feature", "value")), ["feature"], "value", cuts).collect():
        edges[row["feature"]] = [row[c] for c in cuts]
    tasks = -(-n // TASK_ROWS)
    # However finely a session deals rows, a task gets enough of them to fill whole groups.
    dealt = known.repartition(tasks, "doc_id").sortWithinPartitions(F.xxhash64("doc_id"), "good", "features").select(
        "good", "features").coalesce(tasks).persist(StorageLevel.DISK_ONLY)

    def pair_sums(ranking: Ranking) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = [(_matrix(b.column("features")), b.column("good").to_numpy(zero_copy_only=False)) for b in batches if len(b)]
            if parts:
                sums = _pair_sums(ranking, *(np.concatenate(p) for p in zip(*parts)))
                yield pa.RecordBatch.from_arrays([pa.array([sums.tobytes()], pa.binary())], ["sums"])

        return np.sum([np.frombuffer(row.sums) for row in dealt.mapInArrow(run, "sums binary").collect()], axis=0)

    size = weights.size
    while True:  # Newton steps; the penalised loss is strictly convex
        sums = pair_sums(Ranking(edges, weights, 0.0))
        share = PAIRS / max(sums[0], 1)
        slope = share * sums[1 : size + 1] - PENALTY * weights.ravel()
        step = np.linalg.solve(share * sums[size + 1 :].reshape(size, size) + PENALTY * np.eye(size), slope)
        weights = weights + (step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))).reshape(weights.shape)
        if np.abs(step).max() < 1e-6:
            break
    fitted = Ranking(edges, weights, 0.0)

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(fitted.raw(_matrix(batch.column("features"))))], ["raw"])

    scores = dealt.mapInArrow(raw, "raw double").withColumn("all", F.lit(1))
    least = exact_quantiles(scores, ["all"], "raw", {"cut": 1 - n_good / n}).first()["cut"]
    threshold = scores.where(F.col("raw") >= least).agg(F.min("raw")).first()[0]
    dealt.unpersist()
    return Ranking(edges, weights, threshold)


def document_features(docs: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out and features of every row of ``docs``; a null text counts as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", ROWS_AT_A_TIME):
                found = pa.array(list(text_features(part.column("text"))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), found], ["doc_id", "held_out", "features"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", held_out.alias("held_out"), "text").mapInArrow(run, f"doc_id {key}, held_out boolean, features array<double>")


def score_documents(rated: DataFrame, ranking: Ranking) -> DataFrame:
    """doc_id, held_out, score and predicted (score of at least 0.7) of every row of ``rated`` (doc_id, held_out, features)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = ranking.score(_matrix(batch.column("features")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(score), pa.array((score >= CUT).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    key = rated.schema["doc_id"].dataType.simpleString()
    return rated.mapInArrow(run, f"doc_id {key}, held_out boolean, score double, predicted int")


def rank_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id, text) by a ranking learned from ``labels`` (doc_id, quality).

    A quarter of all documents, by the CRC-32 of the id, is held out and never
    lends its labels to the fit.  Columns other than text never reach the model.
    """
    work = Workspace(docs.sparkSession, "preference-ranking")
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    rated = work.save(document_features(docs, fold), "features")
    truth = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    known = work.save(rated.where(~F.col("held_out")).join(truth, "doc_id").select("doc_id", "good", "features"), "known")
    return score_documents(rated, fit_ranking(known))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
