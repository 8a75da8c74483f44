"""Prepares a document table for training: five stages, each written before the next reads it.

Quality rules reject documents; of near-duplicate documents one stays;
repeated passages are cut out; documents that contain benchmark items go; what
is left is packed into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.llm.decontamination import benchmark_items, find_benchmark_items
from stakescope.llm.ngram_join import link_documents
from stakescope.llm.packing import pack_documents
from stakescope.llm.quality_rules import keep_good
from stakescope.llm.repeated_text import without_repeats
from stakescope.llm.storage import Workspace, table


def _numbered(docs: DataFrame) -> DataFrame:
    """number and row of every row of ``docs``, as a doc_id may be missing or repeated.

    ``docs`` is a written table: the file and the place in it tell its rows apart, however often they are read.
    """
    number = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    return docs.select(number.alias("number"), F.struct("*").alias("row"))


def reject_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that no quality rule rejects; null and very short texts go."""
    return keep_good(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of every group of near-duplicate rows the one with the smallest doc_id, and only one if several have it.

    A row without a doc_id is judged by its text like any other, but stays only if no row of its group has one.
    """
    rows = _numbered(docs)
    linked = link_documents(rows.select(F.col("number").alias("doc_id"), "row.text")).withColumnRenamed("doc_id", "number")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "number")
    kept = linked.join(rows.select("number", "row.doc_id"), "number").groupBy("component_id").agg(F.min(order).alias("first"))
    return rows.join(kept.select("first.number"), "number", "left_semi").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that also occur elsewhere; emptied documents go."""
    size = docs.schema["n_chars"].dataType
    return without_repeats(docs).where("trim(text) <> ''").withColumn("n_chars", F.char_length("text").cast(size))


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark; each row is judged by its own text."""
    rows = _numbered(docs)
    texts = rows.select(F.col("number").alias("doc_id"), "row.text")
    found = find_benchmark_items(texts, benchmark_items(table(spark, data_dir, "benchmark")))
    return rows.join(found.select(F.col("doc_id").alias("number")).distinct(), "number", "left_anti").select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents, with their ids, in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality_rules", reject_low_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_items", remove_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the packed pieces.

    What a stage wrote is deleted as soon as the next one is written.
    """
    work = Workspace(spark, "corpus-pipeline")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        before, docs = docs, work.save(stage(spark, docs, data_dir), name)
        work.drop(before)
    return docs
