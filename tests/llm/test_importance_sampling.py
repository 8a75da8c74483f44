"""Importance resampling against a direct version on small texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from stakescope.llm import importance_sampling as sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank string, part int"


def features(text: str | None) -> tuple[int, Counter]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)


def expected(docs: list[tuple], target: list[str | None], percent: int) -> dict:
    own = [(doc_id, *features(text)) for doc_id, text, *_ in docs]
    s, t = sum((f for _, _, f in own), Counter()), sum((features(x)[1] for x in target), Counter())
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000))))
    rows = []
    for doc_id, n_words, found in own:
        h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(b) * n for b, n in found.items())
        rows.append((doc_id, n_words, found.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: percent * len(able) // 100])}
    return {r[0]: (*r[1:], rank.get(r[0])) for r in rows}


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdEÉß7", k=draw.randint(1, 6))) for _ in range(300)]
    texts = [None, "", " \n.,", "One", "one two", "\x00a\x7fb'c", "x" * 5000]
    texts += [draw.choice(" ,\n").join(draw.choices(vocabulary, k=draw.randint(5, 80))) for _ in range(200)]
    texts += texts[10:14] + [" ".join(draw.choices(vocabulary, k=30_000))]
    return [(i * 7 - 50, t, None, 0) for i, t in enumerate(texts)]


@pytest.mark.parametrize("percent", [5, 50])
def test_draws_the_same_documents_as_a_direct_version(spark, docs, monkeypatch, percent):
    monkeypatch.setattr(sampling, "BYTES_AT_A_TIME", 400)  # so that texts are cut into pieces
    target = [docs[20][1], docs[30][1], None, "new words"]
    got = sampling.resample(
        spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame([(t,) for t in target], "text string"), percent)
    assert got.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected(docs, target, percent)


def test_ties_repeated_rows_and_missing_ids(spark, docs):
    text = " ".join("abcdefghijklmnopqrstuvwxyz")
    rows = [(1, text), (1, text), (1, text), (None, text), (None, text)]
    got = sampling.resample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(text,)], "text string"), 40)
    assert got.count() == 5
    assert sorted(r.rank for r in got.collect() if r["rank"]) == [1, 2]


def test_cutoff_finds_the_row_that_a_sort_would(spark):
    values = [5, 5, 5, -(2**40), 2**62, 7, 7, 0]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in (1, 4, len(values)):
        want = sorted(values, reverse=True)[wanted - 1]
        assert sampling.cutoff(rows, rows.v, wanted) == (want, sum(v > want for v in values))


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert sampling.resample(none, none).collect() == []
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [(r.n_features, r["rank"]) for r in sampling.resample(some, none).collect()] == [(3, None)]
