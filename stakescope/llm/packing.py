"""Packing of tokenised documents into training windows by best-fit decreasing.

A document longer than a window is first cut into full windows; what remains
of it, and every shorter document, is a piece.  Pieces are placed from the
longest to the shortest, each into the open window with the least room that
still holds it; a segment tree over remaining room finds that window.

Pieces of one length are alike, so the placement needs only the number of
pieces of each length, at most one row per length.  Windows with equal room
are kept as runs of consecutive numbers, and a run takes all its pieces in one
step.  The outcome is that of placing every piece of the whole corpus one by
one.  Each piece then finds its place from its length and its number among
the pieces of that length.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakescope.llm.hashing import BLANKS, Memory, flat_bytes, slices
from stakescope.llm.storage import Workspace, table

WINDOW = 2048
#: Chunks of text whose ids a task remembers, and text encoded at a time.
REMEMBERED = 1_500_000
ROWS_AT_A_TIME = 2000
BYTES_AT_A_TIME = 1_000_000


ALNUM = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
MARK = np.array([33 <= b < 127 and not chr(b).isalnum() for b in range(256)])


class RoomTree:
    """Segment tree over remaining room that finds the tightest open windows."""

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.filled = [0] * (2 * self.size)
        self.runs: list[deque[tuple[int, int]]] = [deque() for _ in range(window + 1)]

    def add(self, room: int, first: int, count: int) -> None:
        """Open ``count`` windows, numbered from ``first``, that have ``room`` left."""
        self.runs[room].append((first, count))
        self._mark(room, 1)

    def take(self, room: int) -> tuple[int, int]:
        run = self.runs[room].popleft()
        if not self.runs[room]:
            self._mark(room, 0)
        return run

    def _mark(self, room: int, filled: int) -> None:
        node = room + self.size
        self.filled[node] = filled
        while node > 1:
            node //= 2
            self.filled[node] = self.filled[2 * node] | self.filled[2 * node + 1]

    def tightest(self, least: int) -> int | None:
        """The smallest room of at least ``least`` that an open window has."""
        node = least + self.size
        while not self.filled[node]:
            while node & 1:
                node //= 2
            if node == 0:
                return None
            node += 1
            if node & (node - 1) == 0:
                return None
        while node < self.size:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        return node - self.size


def best_fit_decreasing(counts: dict[int, int], window: int = WINDOW) -> np.ndarray:
    """Placement of ``counts[length]`` pieces of each length, as rows of runs.

    A row (length, rank, sequence, each, offset) says: from the piece with
    this rank among those of its length on, windows from ``sequence`` on take
    ``each`` pieces, the first of them at ``offset``.
    """
    tree, plan, n_windows = RoomTree(window), [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                room, each = window, window // length
                first, open_ = n_windows, -(-left // each)
                n_windows += open_
            else:
                first, open_ = tree.take(room)
                each = room // length
            used = min(open_, -(-left // each))
            plan.append((length, rank, first, each, window - room))
            placed = min(left, used * each)
            full = placed // each
            if full:
                tree.add(room - each * length, first, full)
            if placed % each:
                tree.add(room - placed % each * length, first + full, 1)
            if used < open_:
                tree.add(room, first + used, open_ - used)
            rank, left = rank + placed, left - placed
    return np.array(plan, np.int64).reshape(-1, 5)


def chunk_starts(data: np.ndarray, offsets: np.ndarray, marks: np.ndarray = MARK) -> np.ndarray:
    """Where texts can be cut without changing their ids.

    A byte-level vocabulary of this family never joins a blank to what stands
    before it, but groups blanks in a row, also those outside ASCII.  Nor does
    it join one of ``marks``, punctuation, to a letter or digit before it.
    """
    blank = np.zeros(256, bool)
    blank[list(BLANKS)] = True
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = blank[data[1:]] & ~blank[data[:-1]]
    at = np.flatnonzero(cut)
    one, two, three = (data[np.maximum(at - i, 0)] for i in (1, 2, 3))
    wide = (two == 0xC2) & ((one == 0x85) | (one == 0xA0)) | (
        (three >= 0xE1) & (three <= 0xE3) & ((two == 0x80) | (two == 0x81) | (two == 0x9A)))
    cut[at[wide]] = False
    cut[1:-1] |= marks[data[1:]] & ALNUM[data[:-1]]
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut)


class IdEncoder:
    """Token ids of many texts; the library encodes each distinct chunk once."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.marks = MARK.copy()
        for token in self.library.get_added_tokens_decoder().values():  # stay whole
            for a, b in itertools.pairwise(token.content.encode()):
                self.marks[b] &= not ALNUM[a]
        self.memory = Memory(self._learn, self._forget, REMEMBERED)
        self._forget()

    def _forget(self) -> None:
        self.ids, self.ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, chunks: list[bytes]) -> None:
        found = [x.ids for x in self.library.encode_batch([c.decode() for c in chunks], add_special_tokens=False)]
        self.ids = np.append(self.ids, np.fromiter(itertools.chain.from_iterable(found), np.uint32))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([*map(len, found)]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and the offsets of the texts in them."""
        data, offsets = flat_bytes(texts)
        starts = chunk_starts(data, offsets, self.marks)
        number = self.memory.look_up(data, starts, np.append(starts[1:], len(data))[: len(starts)])
        sizes = self.ends[number + 1] - self.ends[number]
        before = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.ends[number] - before[:-1], sizes)]
        return ids, before[np.searchsorted(starts, offsets)]


@functools.cache
def shared_encoder(path: str) -> IdEncoder:
    """One encoder for all tasks that a worker process runs, so that they share its memory."""
    return IdEncoder(path)


def tokenised_pieces(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = 1, keep_ids: bool = False
) -> DataFrame:
    """Every document as pieces of at most ``window`` ids, with their number in the task by length."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, end = shared_encoder(tokenizer_path), np.uint32(end_id).tobytes()
        task, seen = TaskContext.get().partitionId(), [0] * (window + 1)
        for batch in (part for whole in batches for part in slices(whole, "text", ROWS_AT_A_TIME, BYTES_AT_A_TIME)):
            rows, blobs = [], []
            ids, offsets = encoder.encode(batch.column("text"))
            raw, offsets = ids.astype("<u4").tobytes(), offsets.tolist()
            for at, (first, last) in enumerate(zip(offsets, offsets[1:])):
                total = last - first + 1
                for start in range(0, total, window):
                    length = min(window, total - start)
                    piece = raw[4 * (first + start) : 4 * min(first + start + length, last)]
                    if start + length == total:
                        piece += end
                    rows.append((at, start, length, zlib.crc32(piece), total, seen[length]))
                    blobs.append(piece if keep_ids else None)
                    seen[length] += 1
            at, start, length, crc, total, rank = np.array(rows, np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at)), *map(pa.array, (start, length, crc, total, rank)),
                 pa.array(np.full(len(at), task)), pa.array(blobs, pa.binary())],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "rank", "task", "ids"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode,
        f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, rank long, task long, ids binary",
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end_id: int = 1, keep_ids: bool = False
) -> DataFrame:
    """Pack ``docs`` (doc_id, text; other columns are ignored) into windows.

    Returns one row per piece: doc_id, start (ids of the document before it),
    length, ids_crc32, doc_tokens, sequence_id, offset, and with ``keep_ids``
    the ids as little-endian 32-bit numbers.  A null or empty text is packed
    as the end id alone; repeated rows are packed each for itself.
    """
    work = Workspace(docs.sparkSession, "packing")
    pieces = work.save(tokenised_pieces(docs, tokenizer_path, window, end_id, keep_ids), "pieces")
    by_task = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = best_fit_decreasing(counts, window)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    shared = docs.sparkSession.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, firsts, eachs, offsets = shared.value.T
        most = int(ranks.max(initial=0)) + 1
        for batch in batches:
            length, rank = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "rank"))
            # The last run of the same length that starts at or before the piece.
            run = np.searchsorted(lengths * most + ranks, length * most + np.minimum(rank, most - 1), "right") - 1
            nth = rank - ranks[run]
            sequence = firsts[run] + nth // eachs[run]
            offset = offsets[run] + nth % eachs[run] * length
            keep = [c for c in batch.schema.names if c not in ("rank",)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in keep), pa.array(sequence), pa.array(offset)],
                [*keep, "sequence_id", "offset"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    ids = ["ids"] if keep_ids else []
    ranked = pieces.join(before, ["length", "task"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", *ids, (F.col("rank") + F.col("before")).alias("rank")
    )
    return ranked.mapInArrow(
        place,
        f"doc_id {key}, start long, length long, ids_crc32 long, doc_tokens long, {'ids binary, ' if keep_ids else ''}"
        "sequence_id long, offset long",
    )


def pack_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into windows of 2048 tokens of the byte-level vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(table(spark, data_dir, "documents"), f"{folder}/byte_bpe_50k.json")
