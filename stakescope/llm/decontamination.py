"""Training passages that contain items of a benchmark.

The benchmark becomes an inverted index of word pairs with BM25 weights; every
passage of every document is a query.  Pairs tell a quoted item from a text that
merely uses the same common words.  Weights are divided by what an item scores against
itself, so one threshold between 0 and 1 fits items of any length.  Posting
lists are cut into blocks that know their largest weight, and the search jumps
over blocks that can't bring an item to the threshold (block-max WAND).  Of
the items found, those count that score enough, and whose question and answer
both reappear, within a stretch of twice the item's own length; so no other
item has a say in it.

The benchmark is indexed in blocks of a fixed number of items, one pass over
the documents each, so the broadcast index stays small however many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.llm.hashing import flat_bytes, mix, slices, stretch_hashes
from stakescope.llm.storage import Workspace, table

#: Share of its own BM25 score that an item must reach, and of the word triples of its question and answer.
THRESHOLD = 0.6
OVERLAP = 0.6
#: Items indexed at a time; postings in a block.
ITEMS_PER_INDEX = 20_000
BLOCK = 64
ROWS_AT_A_TIME = 2000
#: BM25 parameters: saturation of repeated words, influence of length.
K1, B = 1.2, 0.75
#: Words are stretches of letters, digits and characters outside ASCII.
NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of lower-case texts and the offsets of the texts in them."""
    letter = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
    inside = np.concatenate([[False], letter[data], [False]])
    cuts = np.unique(offsets)
    starts = np.flatnonzero(inside[1:] & ~inside[:-1])
    joined = cuts[inside[cuts] & inside[np.minimum(cuts + 1, len(data))]] if len(data) else cuts[:0]
    starts = np.union1d(starts, joined[joined < len(data)]).astype(np.int64)
    ends = np.union1d(np.flatnonzero(~inside[1:] & inside[:-1]), joined[joined > 0]).astype(np.int64)
    return stretch_hashes(data, starts, ends), np.searchsorted(starts, offsets)


def _grams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash of the ``n`` words from every word on, without those that reach over the end."""
    return mix(sum(words[i : len(words) - n + 1 + i] * np.uint64(2 * i + 3) for i in range(n))) if len(words) >= n else words[:0]


def _sums_ahead(grams: np.ndarray, wanted: np.ndarray, weights: np.ndarray, reach: int, size: int) -> np.ndarray:
    """For each of ``size`` places the weights of the sorted ``wanted`` that are among the ``reach`` grams from it on, each once."""
    nth = np.minimum(np.searchsorted(wanted, grams), len(wanted) - 1)
    at = np.flatnonzero(wanted[nth] == grams)
    at = at[np.argsort(nth[at], kind="stable")]
    nth = nth[at]
    # A gram counts for the places up to it from which it is in reach and no equal one comes earlier.
    earlier = np.where(np.append(False, nth[1:] == nth[:-1])[: len(at)], np.roll(at, 1), -1)
    first = np.maximum(earlier, at - reach) + 1
    steps = np.bincount(first, weights[nth], size + 1) - np.bincount(at + 1, weights[nth], size + 1)
    return np.cumsum(steps)[:size]


class ItemIndex:
    """Inverted index of the word pairs of benchmark items for searches above a fixed threshold."""

    def __init__(self, items: list[dict], n_items: int, mean_length: float, threshold: float, overlap: float):
        self.ids = [x["item_id"] for x in items]
        self.threshold, self.overlap = threshold, overlap
        self.parts, self.pairs, self.lengths = [], [], []
        postings: dict[int, list[tuple[int, float]]] = {}
        self.longest = 1
        for i, x in enumerate(items):
            df = np.array([w["df"] for w in x["pairs"]], float)
            tf = np.array([w["tf"] for w in x["pairs"]], float)
            hashes = _grams(_words(*flat_bytes(pa.array([w["pair"] for w in x["pairs"]])))[0], 2)[::2]
            length = tf.sum()
            self.lengths.append(int(length) + 1)
            self.longest = max(self.longest, self.lengths[-1])
            weights = np.log1p((n_items - df + 0.5) / (df + 0.5)) * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length / mean_length))
            weights /= weights.sum()
            for h, w in zip(hashes.tolist(), weights.tolist()):
                postings.setdefault(h, []).append((i, w))
            order = np.argsort(hashes)
            self.pairs.append((hashes[order], weights[order]))
            parts = [_words(*flat_bytes(pa.array([x[c]])))[0] for c in ("question", "answer")]
            self.parts.append([(min(3, len(w)), np.unique(_grams(w, min(3, len(w)) or 1))) for w in parts])
        self.vocabulary = np.array(sorted(postings), np.uint64)
        self.postings = [postings[h] for h in self.vocabulary.tolist()]
        self.blocks = [[max(w for _, w in p[a : a + BLOCK]) for a in range(0, len(p), BLOCK)] for p in self.postings]
        self.most = np.array([max(b) for b in self.blocks])

    def terms(self, words: np.ndarray) -> np.ndarray:
        """Number of the pair that starts at every word in the vocabulary, -1 outside it."""
        pairs = np.append(_grams(words, 2), words[:1])[: len(words)]  # the last word starts none
        at = np.minimum(np.searchsorted(self.vocabulary, pairs), len(self.vocabulary) - 1)
        found = np.where(self.vocabulary[at] == pairs, at, -1)
        found[-1:] = -1
        return found

    def search(self, terms: list[int]) -> list[tuple[int, float]]:
        """All items whose share of their own score is at least the threshold, by block-max WAND."""
        end, found = len(self.ids), []
        cursors = [[self.postings[t][0][0], 0, t] for t in terms]  # item, place in the list, term
        while True:
            cursors = sorted(c for c in cursors if c[0] < end)
            bound, pivot = 0.0, -1
            for i, (_, _, t) in enumerate(cursors):
                bound += self.most[t]
                if bound >= self.threshold - 1e-9:
                    pivot = i
                    break
            if pivot < 0:
                return found
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            # The blocks in which the item would stand bound its score more tightly.
            bound, upto = 0.0, cursors[pivot + 1][0] if pivot + 1 < len(cursors) else end
            for c in cursors[: pivot + 1]:
                postings, b = self.postings[c[2]], c[1] // BLOCK
                while (b + 1) * BLOCK < len(postings) and postings[(b + 1) * BLOCK][0] <= item:
                    b += 1
                bound += self.blocks[c[2]][b]
                if (b + 1) * BLOCK < len(postings):
                    upto = min(upto, postings[(b + 1) * BLOCK][0])
            if bound >= self.threshold - 1e-9:
                upto = item + 1
                for c in cursors[: pivot + 1]:
                    self._advance(c, item, end)
                score = sum(self.postings[t][at][1] for i, at, t in cursors[: pivot + 1] if i == item)
                if score >= self.threshold - 1e-9:
                    found.append((item, score))
            for c in cursors[: pivot + 1]:
                self._advance(c, max(upto, item + 1), end)

    def _advance(self, cursor: list[int], item: int, end: int) -> None:
        postings, at = self.postings[cursor[2]], cursor[1]
        while at + BLOCK < len(postings) and postings[at + BLOCK][0] <= item:
            at += BLOCK
        while at < len(postings) and postings[at][0] < item:
            at += 1
        cursor[:2] = (postings[at][0] if at < len(postings) else end), at

    def matches(self, words: np.ndarray, terms: np.ndarray, bounds: np.ndarray) -> dict[int, tuple]:
        """item -> (score, question overlap, answer overlap) of the verified items in one text.

        Passages are twice as long as the longest stretch that may hold an item and
        start at every such length, so each stretch lies whole in one of them.
        """
        best: dict[int, tuple] = {}
        reach = 2 * self.longest
        ahead = bounds[np.minimum(np.arange(len(words)) + reach, len(words))] - bounds[:-1]
        for start in np.unique(np.flatnonzero(ahead >= self.threshold - 1e-6) // reach) * reach:
            passage = words[start : start + 2 * reach]
            own = np.unique(terms[start : start + len(passage) - 1])
            for item, _ in self.search(own[own >= 0].tolist()):
                if found := self.best_stretch(item, passage):
                    best[item] = max(best.get(item, found), found)
        return best

    def best_stretch(self, item: int, words: np.ndarray) -> tuple | None:
        """Score and overlaps of the best stretch of twice the item's length that reaches all thresholds."""
        reach, size = 2 * self.lengths[item], len(words)
        score = np.round(_sums_ahead(_grams(words, 2), *self.pairs[item], reach - 1, size), 9)
        shares = [
            _sums_ahead(_grams(words, n), part, np.ones(len(part)), reach - n + 1, size) / len(part) if n else np.ones(size)
            for n, part in self.parts[item]
        ]
        good = (score >= self.threshold - 1e-9) & (np.minimum(*shares) >= self.overlap)
        return max(zip(*(x[good].tolist() for x in (score, *shares))), default=None)


def question_and_answer(text: Column) -> tuple[Column, Column]:
    """An item's text up to its last sentence, and that sentence; a single sentence is both."""
    trimmed = F.trim(F.coalesce(text, F.lit("")))
    answer = F.regexp_extract(trimmed, r"(?s)[.?!]\s+([^.?!]+[.?!]*)$", 1)
    rest = F.substring(trimmed, F.lit(1), F.char_length(trimmed) - F.char_length(answer))
    question = F.when(answer != "", rest).otherwise(trimmed)
    return question, F.when(answer != "", answer).otherwise(trimmed)


def _indexed_items(items: DataFrame) -> DataFrame:
    """item_id, question, answer and word pairs (pair, tf, df) of every item; equal items count once."""
    items = items.select("item_id", F.lower("question").alias("question"), F.lower("answer").alias("answer")).fillna("").dropDuplicates()
    whole = F.when(F.col("question") == F.col("answer"), F.col("question")).otherwise(F.concat_ws(" ", "question", "answer"))
    words = items.withColumn("words", F.array_remove(F.split(whole, NO_WORD), "")).where("size(words) > 1")
    pairs = words.select(
        "item_id", "question", "answer",
        F.explode(F.expr("transform(sequence(0, size(words) - 2), i -> concat(words[i], ' ', words[i + 1]))")).alias("pair"))
    tf = pairs.groupBy("item_id", "question", "answer", "pair").agg(F.count("*").alias("tf"))
    df = tf.groupBy("pair").agg(F.count("*").alias("df"))
    return tf.join(df, "pair").groupBy("item_id", "question", "answer").agg(
        F.sort_array(F.collect_list(F.struct("pair", "tf", "df"))).alias("pairs"))


def find_benchmark_items(
    docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD, overlap: float = OVERLAP,
    items_per_index: int = ITEMS_PER_INDEX,
) -> DataFrame:
    """Pairs (doc_id, item_id) where a document contains a benchmark item.

    ``docs`` has doc_id and text, ``items`` item_id, question and answer.
    Also returns the best stretch's score and the shares of question and
    answer found in it.  Case and punctuation don't matter.  Null or empty
    texts match nothing; items of fewer than two words are left out; repeated rows match
    each for itself.
    """
    work = Workspace(docs.sparkSession, "decontamination")
    indexed = work.save(_indexed_items(items), "items")
    n, mean = indexed.agg(F.count("*"), F.avg(F.aggregate("pairs", F.lit(0).cast("long"), lambda a, w: a + w["tf"]))).first()
    n_blocks = max(1, math.ceil(n / items_per_index))
    key, item_key = (t.schema[c].dataType.simpleString() for t, c in ((docs, "doc_id"), (items, "item_id")))
    schema = f"doc_id {key}, item_id {item_key}, score double, question_overlap double, answer_overlap double"
    texts = docs.select("doc_id", F.lower("text").alias("text"))
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(n_blocks):
        part = indexed.where(F.pmod(F.xxhash64("question", "answer"), F.lit(n_blocks)) == block).orderBy("item_id", "question", "answer")
        rows = [r.asDict(recursive=True) for r in part.collect()]  # about items_per_index
        if rows:
            index = docs.sparkSession.sparkContext.broadcast(ItemIndex(rows, n, mean, threshold, overlap))
            found = found.unionByName(texts.mapInArrow(_searcher(index), schema))
    return found


def _searcher(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        for batch in (part for whole in batches for part in slices(whole, "text", ROWS_AT_A_TIME)):
            words, offsets = _words(*flat_bytes(batch.column("text")))
            terms = own.terms(words)
            # Running sums of the words' largest weights bound the score of any passage.
            bounds = np.append(0.0, np.cumsum(np.where(terms >= 0, own.most[terms], 0.0)))
            rows = []
            for i in range(len(batch)):
                a, b = offsets[i], offsets[i + 1]
                if bounds[b] - bounds[a] >= own.threshold - 1e-6:
                    found = own.matches(words[a:b], terms[a:b], bounds[a : b + 1])
                    rows += [(i, own.ids[item], *found[item]) for item in sorted(found)]
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(columns[0], pa.int64())), pa.array(columns[1], pa.int64()),
                 *(pa.array(c, pa.float64()) for c in columns[2:])],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

    return run


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """item_id, question and answer of a benchmark table (item_id, text)."""
    question, answer = question_and_answer(F.col("text"))
    return benchmark.select("item_id", question.alias("question"), answer.alias("answer"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain items of the benchmark, with the items."""
    return find_benchmark_items(table(spark, data_dir, "documents"), benchmark_items(table(spark, data_dir, "benchmark")))
