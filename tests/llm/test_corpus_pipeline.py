"""Stages of the corpus pipeline on rows whose doc_id is repeated or missing; all texts are made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars int"


def prose(seed: int, n: int = 80) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(n))


def written(df, path):
    df.write.parquet(str(path))
    return df.sparkSession.read.parquet(str(path))


def table(spark, rows, path):
    return written(spark.createDataFrame([(i, t, len(t)) for i, t in rows], SCHEMA).repartition(3), path)


def contents(df) -> list[tuple]:
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_a_row_delivered_twice_stays_once(spark, tmp_path):
    rows = [(1, prose(1)), (1, prose(1)), (2, prose(2)), (3, prose(1) + " end"), (4, prose(4)), (4, prose(5))]
    docs = table(spark, rows, tmp_path / "documents")
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert left.schema == docs.schema
    left = corpus_pipeline.cut_repeated_passages(spark, written(left, tmp_path / "left"), "")
    assert contents(left) == sorted([(1, prose(1)), (2, prose(2)), (4, prose(4)), (4, prose(5))], key=str)


def test_rows_without_a_doc_id_are_judged_by_their_text(spark, tmp_path):
    rows = [(None, prose(1)), (None, prose(2)), (None, prose(2)), (None, prose(3)), (3, prose(3)), (4, prose(4)), (4, prose(5))]
    docs = table(spark, rows, tmp_path / "documents")
    left = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert contents(left) == sorted([(None, prose(1)), (None, prose(2)), (3, prose(3)), (4, prose(4)), (4, prose(5))], key=str)
    items = [(1, f"{prose(2, 20)}? {prose(2, 30)[120:]}."), (2, f"{prose(4, 20)}? {prose(4, 30)[120:]}.")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    clean = corpus_pipeline.remove_benchmark_items(spark, written(left, tmp_path / "left"), str(tmp_path))
    assert clean.schema == docs.schema
    assert contents(clean) == sorted([(None, prose(1)), (3, prose(3)), (4, prose(5))], key=str)
