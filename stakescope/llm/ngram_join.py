"""Near-duplicate documents by exact Jaccard similarity of their word shingles.

Two documents link when their shingle sets are at least ``percent`` similar;
linked documents form a component.  The join is exact and runs in four steps:

1. Documents with equal sets are one set.  A set can only link if ``percent``
   of its shingles occur in other sets too, so shingles are counted and all
   other sets are left out.  Shingles travel as packed arrays, and those that
   several documents of a batch hold are counted in place, so a shingle that
   a third of all documents share costs one entry per batch.
2. Two linked sets share one of the first shingles in order of rarity (prefix
   filter).  Sets that share such a shingle, directly or through others, form
   a cell; no link leaves a cell.
3. In every cell a signature tree finds the links (``signature_tree``).  Sets
   that are already connected aren't compared again, so a group of copies
   needs about one comparison per copy.  A large cell is cut into blocks, and
   the first one is joined with every other.  If that doesn't connect the cell,
   all sets outside its largest component are joined with the whole cell, pairs
   of blocks side by side.  So a cell of any size takes two turns.
4. Links are merged into components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.llm.components import connected_components
from stakescope.llm.hashing import mix, shingles, slices
from stakescope.llm.signature_tree import Groups, SignatureTree
from stakescope.llm.storage import Workspace, table

#: Shingles counted in one task, sets whose counts meet in one task, rows hashed at a time,
#: and sets of a cell joined in one task.
SHINGLES_PER_TASK = 2_000_000
SETS_PER_HOME = 100_000
ROWS_AT_A_TIME = 2000
SETS_PER_BLOCK = 8000
#: Tasks that count shingles; beyond as many buckets, a task counts several in turn.
COUNTING_TASKS = 20_000


def _batches(batches: Iterator[pa.RecordBatch], n_words: int) -> Iterator[tuple]:
    """Slices of the input with their shingles, row offsets and the ids of the sets."""
    for batch in batches:
        for part in slices(batch, "text", ROWS_AT_A_TIME):
            found, offsets = shingles(part.column("text"), n_words)
            sums = np.append(np.uint64(0), np.cumsum(mix(found + np.uint64(1))))
            size = np.diff(offsets)
            ids = mix(sums[offsets[1:]] - sums[offsets[:-1]] + size.astype(np.uint64)).view(np.int64)
            yield part, found, offsets, size, ids


def _describe(docs: DataFrame, n_words: int) -> DataFrame:
    """doc_id, n_shingles and set_id of every row; a row without shingles has no set_id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, _, _, size, ids in _batches(batches, n_words):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(size), pa.array(ids, mask=size == 0)], ["doc_id", "n_shingles", "set_id"]
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {key}, n_shingles long, set_id long")


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and the sums of their counts."""
    ids, at = np.unique(np.concatenate([i for i, _ in parts]), return_inverse=True)
    return ids, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64)


def _shared_counts(docs: DataFrame, n_words: int, n_buckets: int, n_homes: int) -> DataFrame:
    """set_id and n, the number of shingles that a set shares with other sets.

    Map side, a shingle held by several sets of a batch counts for all of them
    at once and only one witness without owner goes on to its bucket.  Buckets
    send their counts, packed, to the home of each set.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found, offsets, size, ids in _batches(batches, n_words):
            _, first = np.unique(ids, return_index=True)
            once = np.zeros(len(ids), bool)
            once[first] = True
            row = np.repeat(np.arange(len(ids)), size)
            keep = once[row]
            found, row = found[keep], row[keep]
            order = np.argsort(found, kind="stable")
            found, row = found[order], row[order]
            new = np.append(True, found[1:] != found[:-1])[: len(found)]
            alone = new & np.append(new[1:], True)[: len(found)]
            shared = np.bincount(row[~alone], minlength=len(ids))
            hit = np.flatnonzero(shared)
            owner = np.where(alone, row, len(ids))[new]
            found = found[new]
            # By bucket, then by owner: each owner's shingles lie together and need one count.
            bucket = (found >> np.uint64(32)).astype(np.int64) % n_buckets
            order = np.argsort(bucket * (len(ids) + 1) + owner, kind="stable")
            found, owner, bucket = found[order].astype(np.uint32), owner[order], bucket[order]
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            all_ids = np.append(ids, 0)
            rows = [(int(ids[hit[0]]) % n_buckets, ids[hit].tobytes(), shared[hit].astype(np.uint32).tobytes(), None)] if len(hit) else []
            for start, end in zip(starts, np.append(starts[1:], len(bucket))):
                own = owner[start:end]
                firsts = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
                n = np.diff(np.append(firsts, len(own))).astype(np.uint32)
                rows.append((int(bucket[start]), all_ids[own[firsts]].tobytes(), n.tobytes(), found[start:end].tobytes()))
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int32()), *(pa.array(c, pa.binary()) for c in columns[1:])],
                ["bucket", "ids", "counts", "shingles"],
            )

    def counted(parts: list[tuple]) -> pa.RecordBatch:
        """The shared shingles of each set in one bucket, packed by home."""
        known = [(np.frombuffer(i, np.int64), np.frombuffer(n, np.uint32)) for i, n, s in parts if s is None]
        own = [(np.frombuffer(i, np.int64), np.frombuffer(n, np.uint32), np.frombuffer(s, np.uint32)) for i, n, s in parts if s is not None]
        if own:
            owners, counts, tokens = map(np.concatenate, zip(*own))
            owner = np.repeat(np.arange(len(owners), dtype=np.uint32), counts)
            order = np.argsort(tokens)
            tokens, owner = tokens[order], owner[order]
            starts = np.flatnonzero(np.append(True, tokens[1:] != tokens[:-1]))
            # A shingle is shared if its owners differ; copies of one set in other batches don't count.
            sets = owners[owner]
            low, high = np.minimum.reduceat(sets, starts), np.maximum.reduceat(sets, starts)
            shared = np.repeat(low != high, np.diff(np.append(starts, len(tokens))))
            sets, n = np.unique(sets[shared], return_counts=True)
            known.append((sets[sets != 0], n[sets != 0]))
        ids, counts = _summed(known)
        order = np.argsort(ids % n_homes, kind="stable")
        ids, counts = ids[order], counts[order]
        homes, starts = np.unique(ids % n_homes, return_index=True)
        pack = lambda values: pa.array([part.tobytes() for part in np.split(values, starts[1:])][: len(homes)], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(homes, pa.int32()), pack(ids), pack(counts)], ["home", "ids", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in order of their buckets; a bucket is counted as soon as it is complete.
        now, parts = None, []
        for batch in batches:
            for b, *part in zip(*(batch.column(c).to_pylist() for c in ("bucket", "ids", "counts", "shingles"))):
                if b != now and parts:
                    yield counted(parts)
                    parts = []
                now = b
                parts.append(part)
        if parts:
            yield counted(parts)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        homes: dict[int, list] = {}
        for batch in batches:
            for home, i, n in zip(*(batch.column(c).to_pylist() for c in ("home", "ids", "counts"))):
                own = homes.setdefault(home, [])
                own.append((np.frombuffer(i, np.int64), np.frombuffer(n, np.int64)))
                if sum(len(ids) for ids, _ in own[1:]) > 1_000_000:
                    own[:] = [_summed(own)]
        for own in homes.values():
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _summed(own)], ["set_id", "n"])

    dealt = docs.select("text").mapInArrow(deal, "bucket int, ids binary, counts binary, shingles binary")
    return dealt.repartition(min(n_buckets, COUNTING_TASKS), "bucket").sortWithinPartitions("bucket").mapInArrow(
        count, "home int, ids binary, counts binary").repartition(n_homes, "home").mapInArrow(gather, "set_id long, n long")


def _set_shingles(docs: DataFrame, n_words: int) -> DataFrame:
    """set_id and the sorted shingles of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, found, offsets, _, ids in _batches(batches, n_words):
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(ids), lists], ["set_id", "shingles"])

    return docs.select("text").mapInArrow(run, "set_id long, shingles array<long>")


def _cells(sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """(node, component): sets that share one of their rarest shingles, directly or through others."""
    tokens = sets.select("set_id", F.size("shingles").alias("size"), F.explode("shingles").alias("token"))
    common = tokens.groupBy("token").agg(F.count("*").alias("df"), F.min("set_id").alias("leader")).where("df > 1")
    # Shingles of one set only come first in the order, but can't be met by another set.
    rare = (
        tokens.join(common, "token").groupBy("set_id")
        .agg(F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("df", "token", "leader"))).alias("by_df"))
        .withColumn("prefix", F.expr(f"size - ceil({percent} * size / 100) + 1 - (size - size(by_df))").cast("int"))
        .where("prefix > 0")
        .select("set_id", F.explode(F.array_distinct(F.transform(F.slice("by_df", F.lit(1), F.col("prefix")), lambda x: x["leader"]))).alias("leader"))
    )
    return connected_components(rare.select(F.col("set_id").alias("a"), F.col("leader").alias("b")), work)


def _join_cells(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what is similar in every (cell, block)."""

    def join(rows: list[tuple[int, int, np.ndarray]]) -> list[tuple[int, int]]:
        rows.sort(key=lambda r: (int(r[2][0]), len(r[2]), r[0]))
        label: dict[int, int] = {}
        groups = Groups(np.array([label.setdefault(r[1], i) for i, r in enumerate(rows)]))
        SignatureTree([r[2] for r in rows], percent, groups).join()
        return [(r[0], rows[groups.root(i)][0]) for i, r in enumerate(rows)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in order of (cell, block); a block is joined as soon as it is complete.
        now, rows, links = None, [], []
        for batch in batches:
            lists = batch.column("shingles")
            flat, offsets = lists.values.to_numpy().view(np.uint64), lists.offsets.to_numpy()
            keys = zip(*(batch.column(c).to_pylist() for c in ("cell", "block", "set_id", "component")))
            for i, (cell, block, set_id, component) in enumerate(keys):
                if (cell, block) != now:
                    links += join(rows) if len(rows) > 1 else []
                    now, rows = (cell, block), []
                rows.append((set_id, component, flat[offsets[i] : offsets[i + 1]].copy()))
            if len(links) > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])
                links = []
        links += join(rows) if len(rows) > 1 else []
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links)], ["a", "b"])

    return members.repartition("cell", "block").sortWithinPartitions("cell", "block").select(
        "cell", "block", "set_id", "component", "shingles"
    ).mapInArrow(run, "a long, b long")


def _pairs_of_blocks(members: DataFrame) -> DataFrame:
    """``members`` once for every pair of blocks they are in; ``block`` numbers the pairs.

    Blocks outside the cell's largest component come first.  Each is paired with every
    other block; two blocks inside that component need no join.
    """
    inside, n_blocks = F.col("component") == F.col("largest"), F.col("n_outside") + F.col("n_inside")
    place = F.when(inside, F.col("n_outside") + F.pmod(F.xxhash64("set_id"), "n_inside")).otherwise(F.pmod(F.xxhash64("set_id"), "n_outside"))
    partners = F.sequence(F.lit(0).cast("long"), F.when(inside, F.col("n_outside")).otherwise(n_blocks) - 1)
    return members.withColumn("place", place).withColumn("partner", F.explode(partners)).where("partner <> place").withColumn(
        "block", F.least("partner", "place") * n_blocks + F.greatest("partner", "place"))


def _components(sets: DataFrame, percent: int, sets_per_block: int, work: Workspace) -> DataFrame:
    """(node, component) of all sets that link with another one."""
    cells = work.save(_cells(sets, percent, work).select(F.col("node").alias("set_id"), F.col("component").alias("cell")), "cells")
    blocks = cells.groupBy("cell").agg(F.ceil(F.count("*") / sets_per_block).cast("int").alias("n_blocks"))
    members = work.save(
        sets.join(cells, "set_id").join(blocks, "cell")
        .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("n_blocks")).cast("int")), "members")
    others = F.sequence(F.least(F.lit(1), F.col("n_blocks") - 1), F.col("n_blocks") - 1)
    first = members.withColumn("component", F.col("set_id")).withColumn(
        "block", F.explode(F.when(F.col("block") == 0, others).otherwise(F.array("block"))))
    linked = connected_components(work.save(_join_cells(first, percent), "links"), work)
    # With two blocks, the first turn has compared the whole cell.
    now = members.where("n_blocks > 2").join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    sizes = now.groupBy("cell", "component").agg(F.count("*").alias("n"))
    apart = work.save(
        sizes.groupBy("cell").agg(F.max(F.struct("n", "component")).alias("largest"), F.sum("n").alias("n")).where("largest.n < n").select(
            "cell", F.col("largest.component").alias("largest"), F.ceil((F.col("n") - F.col("largest.n")) / sets_per_block).alias("n_outside"),
            F.ceil(F.col("largest.n") / sets_per_block).alias("n_inside")), "apart")
    if apart.isEmpty():
        return linked
    again = _join_cells(_pairs_of_blocks(now.join(apart, "cell")), percent)
    links = linked.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(again)
    return connected_components(work.save(links, "links"), work)


def link_documents(
    docs: DataFrame, n_words: int = 5, percent: int = 75, sets_per_block: int = SETS_PER_BLOCK,
    shingles_per_task: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``docs`` (doc_id, text; other columns are ignored).

    ``component_id`` is the smallest doc_id of the row's component.  Rows
    without words, and null texts, have no shingles and link with nothing;
    their component is their own doc_id.  Repeated rows are linked with each
    other.  Null doc_ids don't name a component unless all of it are null.
    """
    work = Workspace(docs.sparkSession, "ngram-join")
    rows = work.save(_describe(docs, n_words), "rows")
    n_rows, total = rows.agg(F.count("*"), F.sum("n_shingles")).first()
    counts = _shared_counts(
        docs, n_words, max(1, math.ceil((total or 0) / shingles_per_task)), max(1, math.ceil(n_rows / SETS_PER_HOME)))
    classes = rows.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    able = work.save(
        counts.join(classes, "set_id")
        .where(F.col("n") * 100 >= F.col("n_shingles") * percent).select("set_id", "doc_id"), "able")
    texts = docs.alias("d").join(able.select("doc_id").distinct().alias("a"), F.expr("d.doc_id <=> a.doc_id"), "left_semi")
    sets = work.save(_set_shingles(texts, n_words).join(able.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")
    linked = _components(sets, percent, sets_per_block, work)
    named = classes.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    names = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(names, "component").select("set_id", "component_id")
    return rows.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by five-word shingles at a similarity of 0.75."""
    return link_documents(table(spark, data_dir, "documents"))
