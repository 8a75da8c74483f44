"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of ``length`` bytes that also starts elsewhere
is removed.  Suffix arrays find those strings, built over pieces of text that
are routed so that equal strings always meet:

1. A window of ``length`` bytes is represented by the smallest hash among its
   short substrings.  Equal windows have equal representatives, and adjacent
   windows mostly share one, so a document falls into sections of some 80
   windows.  Sections whose representative occurs nowhere else are done.
2. The bytes of the other sections go to the task of their representative,
   equal sections once.  There a two-stage suffix sort (``suffix_sort``) and
   the common prefixes of neighbours show which windows are repeated.
3. The covered bytes are cut out of the documents.

A representative with more than ``most_sections`` different sections, such as
the edge of a passage that very many documents quote, would be too much for one
task.  Its sections are cut into single windows, which are routed by all their
bytes, and two occurrences of each go through the same suffix sort.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.llm.hashing import flat_bytes, slices, stretch_hashes
from stakescope.llm.storage import Workspace, table
from stakescope.llm.suffix_sort import repeated_windows

LENGTH = 200
#: Bytes of the substrings that represent windows, and the most windows of a section.
GRAM = 32
MOST_WINDOWS = 256
#: Different sections of one representative that one task may hold, and bytes sorted at a time.
MOST_SECTIONS = 20_000
BYTES_AT_A_TIME = 1_000_000
ROWS_AT_A_TIME = 2000


def _text_id() -> Column:
    return F.xxhash64(F.coalesce(F.col("text").cast("binary"), F.lit(b"")))


def _slide(values: np.ndarray, width: int, best: np.ufunc) -> np.ndarray:
    """``best`` (minimum or maximum) of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values = best(values[:-reach], values[reach:])
        reach *= 2
    return best(values[: len(values) - (width - reach)], values[width - reach :])


def sections(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Start, number of windows and representative of every section, and whether it may repeat itself.

    A section repeats itself if its representative occurs in it twice.
    """
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none, none.astype(np.uint64), none.astype(bool)
    at = np.arange(len(data) - gram + 1)
    grams = stretch_hashes(data, at, at + gram)
    width = length - gram + 1
    least = _slide(grams, width, np.minimum)
    last = offsets[1:] - length + 1
    fits = last > offsets[:-1]
    starts = np.unique(np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, offsets[:-1][fits], last[fits]]))
    ends = np.append(starts[1:], len(least))
    row = np.searchsorted(offsets, starts, "right") - 1
    inside = (starts < len(least)) & (starts + length <= offsets[np.minimum(row + 1, len(offsets) - 1)])
    starts, ends = starts[inside], ends[inside]
    parts = -(-(ends - starts) // MOST_WINDOWS)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = np.repeat(starts, parts) + nth * MOST_WINDOWS
    count = np.minimum(np.repeat(ends, parts) - starts, MOST_WINDOWS)
    keys = least[starts]
    # Places that represent a window; two neighbours with one hash mark a section that holds it twice.
    edge = np.full(width - 1, 0, np.uint64)
    chosen = grams[_slide(np.concatenate([edge, least, edge]), width, np.maximum) == grams]
    twice = np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
    return starts, count, keys, np.isin(keys, twice) if len(twice) else np.zeros(len(keys), bool)


def _representatives(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """rep, text_id, start, windows and itself (it may repeat itself) of every section of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", ROWS_AT_A_TIME, BYTES_AT_A_TIME):
                data, offsets = flat_bytes(part.column("text"))
                start, count, keys, itself = sections(data, offsets, length, gram)
                row = np.searchsorted(offsets, start, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), part.column("text_id").take(pa.array(row)),
                     pa.array(start - offsets[row]), pa.array(count.astype(np.int32)), pa.array(itself)],
                    ["rep", "text_id", "start", "windows", "itself"],
                )

    return texts.select("text_id", "text").mapInArrow(
        run, "rep long, text_id long, start long, windows int, itself boolean")


def _cut_sections(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of the sections listed with every text, and a digest of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", ROWS_AT_A_TIME, BYTES_AT_A_TIME):
                rows = []
                for text_id, text, found in zip(
                    part.column("text_id").to_pylist(), part.column("text").cast(pa.binary()).to_pylist(), part.column("found")
                ):
                    for s in found.as_py():
                        own = text[s["start"] : s["start"] + s["windows"] + length - 1]
                        digest = int.from_bytes(hashlib.blake2b(own, digest_size=8).digest(), "little", signed=True)
                        rows.append((s["rep"], digest, text_id, s["start"], s["windows"], own))
                columns = list(zip(*rows)) or [[]] * 6
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], ["rep", "digest", "text_id", "start", "windows", "bytes"])

    return texts.select("text_id", "text", "found").mapInArrow(
        run, "rep long, digest long, text_id long, start long, windows int, bytes binary")


def _single_windows(found: DataFrame, length: int) -> DataFrame:
    """Sections cut into single windows, each represented by a hash of all its bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "bytes", ROWS_AT_A_TIME, BYTES_AT_A_TIME):
                data, offsets = flat_bytes(part.column("bytes"))
                count = part.column("windows").to_numpy()
                row = np.repeat(np.arange(len(count)), count)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                at = offsets[row] + nth
                keys = pa.array(stretch_hashes(data, at, at + length).view(np.int64))
                raw = data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [keys, part.column("text_id").take(pa.array(row)), pa.array(part.column("start").to_numpy()[row] + nth),
                     pa.array([raw[a : a + length] for a in at.tolist()], pa.binary())],
                    ["rep", "text_id", "start", "bytes"],
                )

    return found.select("text_id", "start", "windows", "bytes").mapInArrow(run, "rep long, text_id long, start long, bytes binary")


def _repeated(different: DataFrame, length: int) -> DataFrame:
    """Runs (rep, digest, first, count) of repeated windows among sections that share a representative."""

    def sort(keys: list[tuple[int, int]], spans: list[bytes]) -> pa.RecordBatch:
        rows = []
        for key, hit in zip(keys, repeated_windows(spans, length)):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.view(np.int8), [0]])))
            rows += [(*key, int(a), int(b - a)) for a, b in zip(edges[::2], edges[1::2])]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (list(zip(*rows)) or [[]] * 4)], ["rep", "digest", "first", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, spans, size = [], [], 0
        for batch in batches:
            for rep, digest, own in zip(*(batch.column(c).to_pylist() for c in ("rep", "digest", "bytes"))):
                if size > BYTES_AT_A_TIME and rep != keys[-1][0]:
                    yield sort(keys, spans)
                    keys, spans, size = [], [], 0
                keys.append((rep, digest))
                spans.append(own)
                size += len(own)
        if keys:
            yield sort(keys, spans)

    return different.repartition("rep").sortWithinPartitions("rep").select("rep", "digest", "bytes").mapInArrow(
        run, "rep long, digest long, first long, count long")


def covered(found: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """Start and end of the longest runs of bytes that the windows in ``found`` cover."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((f["start"], f["start"] + f["count"] + length - 1) for f in found or ()):
        if runs and start <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(end, runs[-1][1]))
        else:
            runs.append((start, end))
    return runs


def kept_bytes(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    """``text`` without ``runs``."""
    return b"".join(text[a:b] for a, b in zip([0, *(e for _, e in runs)], [*(s for s, _ in runs), len(text)]))


def _summaries(texts: DataFrame, length: int) -> DataFrame:
    """Number, runs and digest of what is removed from and kept of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text").cast(pa.binary()), batch.column("found")):
                text, runs = text.as_py() or b"", covered(found.as_py(), length)
                rows.append((len(text), sum(e - s for s, e in runs), len(runs), hashlib.sha256(kept_bytes(text, runs)).hexdigest()))
            columns = list(zip(*rows)) or [[]] * 4
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    key = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text", "found").mapInArrow(
        run, f"doc_id {key}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_runs(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, most_sections: int = MOST_SECTIONS) -> DataFrame:
    """(text_id, found): per distinct text the runs (start, count) of windows that also start elsewhere."""
    work = Workspace(docs.sparkSession, "repeated-text")
    texts = docs.select("doc_id", "text", _text_id().alias("text_id"), F.octet_length(F.col("text").cast("binary")).alias("size"))
    texts = texts.where(F.col("size") >= length)
    # One row stands for all copies of a text; null and repeated doc_ids may let through more than one.
    copies = texts.groupBy("text_id").agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("size").alias("size"))
    all_ = _representatives(texts, length, gram)
    place = F.struct("text_id", "start")
    shared = all_.groupBy("rep").agg(F.min(place).alias("x"), F.max(place).alias("y"), F.max("itself").alias("itself")).where(
        "x <> y or itself").select("rep")
    listed = (
        all_.join(shared, "rep").groupBy("text_id", "start", "rep").agg(F.first("windows").alias("windows"))
        .groupBy("text_id").agg(F.collect_list(F.struct("rep", "start", "windows")).alias("found"))
        .join(copies.select("text_id", "doc_id"), "text_id")
    )
    one = texts.alias("t").join(listed.alias("l"), F.expr("t.text_id = l.text_id and t.doc_id <=> l.doc_id")).select(
        "t.text_id", "t.text", "l.found")
    cut = work.save(_cut_sections(one, length), "sections")
    different = cut.groupBy("rep", "digest").agg(
        F.min(place).alias("x"), F.max(place).alias("y"), F.first("windows").alias("windows"), F.first("bytes").alias("bytes"))
    different = work.save(different, "different")
    crowded = work.save(different.groupBy("rep").count().where(F.col("count") > most_sections).select("rep"), "crowded")
    runs = _repeated(different.join(crowded, "rep", "left_anti"), length)
    # Sections that occur in several places are repeated as a whole.
    whole = different.where("x <> y").select("rep", "digest", F.lit(0).cast("long").alias("first"), F.col("windows").cast("long").alias("count"))
    places = cut.select("rep", "digest", "text_id", "start")
    found = places.join(runs.unionByName(whole), ["rep", "digest"]).select(
        "text_id", (F.col("start") + F.col("first")).alias("start"), "count")
    single = _single_windows(cut.join(crowded, "rep", "left_semi"), length)
    occurrence = F.struct("text_id", "start", "bytes")
    twice = single.groupBy("rep").agg(F.min(occurrence).alias("x"), F.max(occurrence).alias("y")).where("x <> y").select(
        "rep", F.posexplode(F.array("x.bytes", "y.bytes")).alias("digest", "bytes"))
    again = _repeated(twice.withColumn("digest", F.col("digest").cast("long")), length).select("rep").distinct()
    single = single.join(again, "rep").select("text_id", "start", F.lit(1).cast("long").alias("count"))
    copied = copies.where("n > 1").select(
        "text_id", F.lit(0).cast("long").alias("start"), (F.col("size") - length + 1).cast("long").alias("count"))
    found = found.unionByName(single).unionByName(copied).distinct()
    return found.groupBy("text_id").agg(F.collect_list(F.struct("start", "count")).alias("found"))


def remove_repeated(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, most_sections: int = MOST_SECTIONS) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept_sha256 of every row of ``docs`` (doc_id, text).

    Texts are taken as UTF-8 bytes and a null text as an empty one; strings
    never reach across rows, and a repeated row repeats all strings of the
    first.  Repeats are judged on the input, not on what is left of it.
    """
    found = repeated_runs(docs, length, gram, most_sections)
    return _summaries(docs.select("doc_id", "text", _text_id().alias("text_id")).join(found, "text_id", "left"), length)


def without_repeats(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, most_sections: int = MOST_SECTIONS) -> DataFrame:
    """``docs`` with all its columns, and ``text`` without the strings that occur more than once.

    A character of which a cut leaves only a part goes with it; a null text stays null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            names = [f.name for f in row.type]
            columns = row.flatten()
            at = names.index("text")
            texts = [
                t.as_py() if f.as_py() is None else kept_bytes(t.as_py().encode(), covered(f.as_py(), length)).decode(errors="ignore")
                for t, f in zip(columns[at], batch.column("found"))
            ]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names)

    found = repeated_runs(docs, length, gram, most_sections)
    rows = docs.select(F.struct("*").alias("row"), _text_id().alias("text_id"))
    return rows.join(found, "text_id", "left").select("row", "found").mapInArrow(run, docs.schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur more than once."""
    return remove_repeated(table(spark, data_dir, "documents"))
