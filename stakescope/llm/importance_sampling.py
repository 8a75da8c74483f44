"""Draws the documents of a corpus that resemble a target text collection.

A document's features are its runs of up to three words, hashed into buckets.
A bucket's gain is the logarithm of how much more often the target uses it, and
a document's weight the sum over its features.  Weight plus Gumbel noise is the
score: taking the highest scores draws without replacement, in proportion to
the weights.

The cutoff is found by counting.  Jobs over the written scores count the rows
above evenly spaced thresholds, which narrows the interval that holds the
cutoff, first by score and then, among the rows that tie on it, by doc_id.
Nothing is sorted but the drawn rows, in ranges, for their ranks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakescope.llm.storage import Workspace, table

BUCKETS = 10_000
MOST_WORDS = 3
#: Thresholds counted by one job, and text bytes cut into words at a time.
THRESHOLDS = 31
BYTES_AT_A_TIME = 1_000_000

#: Bytes of words: digits, letters and all bytes of characters beyond ASCII.  Letters A-Z count as a-z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def word_runs(text: bytes, most_words: int = MOST_WORDS) -> Iterator[tuple[int, list[int]]]:
    """Numbers of words, and CRC-32 of all runs of up to ``most_words`` words joined by a blank, piece by piece."""
    text = text.translate(WORD_BYTES)
    before: list[bytes] = []
    at = 0
    while at < len(text):
        end = text.find(b" ", at + BYTES_AT_A_TIME)
        end = len(text) if end < 0 else end
        new = text[at:end].split()
        words = before + new
        spaced = [b" " + w for w in words]
        hashes = list(map(crc32, words))
        found = hashes[len(before) :]
        for n in range(1, most_words):
            # A longer run carries on the checksum of the run without its last word.
            hashes = list(map(crc32, spaced[n:], hashes))
            found += hashes[max(0, len(before) - n) :]
        yield len(new), found
        before = words[len(words) - most_words + 1 :] if len(words) >= most_words else words
        at = end


def _bucket_counts(texts: DataFrame, buckets: int, most_words: int) -> np.ndarray:
    """How often the features of all ``texts`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for _, hashes in word_runs(text.as_py() or b"", most_words):
                    np.add.at(counts, np.array(hashes, np.int64) % buckets, 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = texts.select(F.col("text").cast("binary")).mapInArrow(run, "bucket long, n long")
    totals = np.zeros(buckets, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # at most one row per bucket
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Thousand times the log of each bucket's share in the target over that in the corpus, rounded down.

    Every bucket counts once more than it occurs, so that none has a share of 0.
    """
    in_corpus, in_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return [
        math.floor(1000 * math.log(((t + 1) * in_corpus) / ((s + 1) * in_target)))
        for s, t in zip(corpus.tolist(), target.tolist())
    ]


def noise(doc_id: object, seed: int) -> float:
    """Gumbel noise that depends on the document's id and the seed only, times 1000."""
    text = f"{seed}:{'' if doc_id is None else doc_id}"
    drawn = int(hashlib.sha256(text.encode()).hexdigest()[:8], 16)
    return -1000 * math.log(-math.log((drawn + 0.5) / 4294967296))


def scored_documents(docs: DataFrame, gains: list[int], seed: int, most_words: int = MOST_WORDS) -> DataFrame:
    """doc_id, n_words, n_features, weight and score of every row of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.array(gains, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                n_words = n_features = weight = 0
                for words, hashes in word_runs(text.as_py() or b"", most_words):
                    n_words += words
                    n_features += len(hashes)
                    weight += int(own[np.array(hashes, np.int64) % len(own)].sum())
                rows.append((n_words, n_features, weight, weight + math.floor(noise(doc_id, seed))))
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 4)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight", "score"])

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        run, f"doc_id {key}, n_words long, n_features long, weight long, score long")


def cutoff(rows: DataFrame, value: Column, wanted: int) -> tuple[int, int]:
    """The largest number that at least ``wanted`` rows reach with ``value``, and how many rows exceed it.

    ``value`` is a whole number and ``rows`` has at least ``wanted`` rows, one or more.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    high, above = high + 1, 0
    while high - low > 1:  # at least ``wanted`` rows reach low, fewer reach high
        tried = sorted({low + (high - low) * i // (THRESHOLDS + 1) for i in range(1, THRESHOLDS + 1)} - {low})
        reached = rows.agg(*(F.count(F.when(value >= t, 1)) for t in tried)).first()
        for threshold, n in zip(tried, reached):
            if n < wanted:
                high, above = threshold, n
                break
            low = threshold
    return low, above


def _ranked(drawn: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``drawn`` with its rank by falling score, then doc_id; rows are sorted in ranges, not in one task."""
    order = [F.desc("score"), F.asc_nulls_last("doc_id"), F.asc("weight"), F.asc("n_features")]
    parts = save(drawn.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    before = parts.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    own = F.row_number().over(Window.partitionBy("part").orderBy(*order))
    return parts.withColumn("own", own).join(F.broadcast(before), "part").withColumn(
        "rank", (F.col("before") + F.col("own")).cast("long")).drop("part", "own", "before")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
    buckets: int = BUCKETS, most_words: int = MOST_WORDS,
) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every row of ``docs`` (doc_id, text).

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, rounded down, and ranked from 1; rank is null for all
    others.  Equal scores go to the smaller doc_id.  A null or empty text has
    no features and weight 0.  Rows that share a doc_id count one by one; a null
    doc_id comes last among equal scores.  An empty target makes rare features
    count more.  ``doc_id`` must be a whole number; other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "importance-sampling")
    gains = bucket_gains(_bucket_counts(docs, buckets, most_words), _bucket_counts(target, buckets, most_words))
    scored = work.save(scored_documents(docs, gains, seed, most_words), "scored")
    long_enough = F.col("n_words") >= least_words
    wanted = percent * scored.where(long_enough).count() // 100
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select("*", unranked)
    score, above = cutoff(scored.where(long_enough), F.col("score"), wanted)
    # Inverted bits turn the smallest doc_id into the largest number.
    by_id = F.bitwise_not(F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)))
    last, _ = cutoff(scored.where(long_enough & (F.col("score") == score)), by_id, wanted - above)
    chosen = long_enough & ((F.col("score") > score) | ((F.col("score") == score) & (by_id >= last)))
    ranked = _ranked(scored.where(chosen), work.save)
    # Rows that share the last doc_id may be one too many.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return ranked.unionByName(scored.where(~chosen).select("*", unranked))


def resample_to_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the five percent drawn."""
    return resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank", "n_words")
