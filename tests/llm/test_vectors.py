"""Nearest neighbours and hard negatives against brute force, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from stakescope.llm import hard_negatives, nearest_vectors, vector_cells

SCHEMA = "vec_id long, label int, vector array<float>, angles string, lane int"
ODD = [
    (9000, 1, None), (9020, 1, []), (9040, 1, [1.0, 2.0]), (9060, 1, [None] * 12), (9080, 1, [float("nan")] * 12),
    (9100, 1, [float("inf")] + [0.0] * 11), (None, 1, [1.0] * 12), (9200, None, [1.0] * 12),
]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Clusters, single vectors, lengths that differ widely, copies under other ids, and rows that can't be used."""
    draw = np.random.default_rng(1)
    centres = draw.standard_normal((6, 12))
    vectors = np.vstack([centres[draw.integers(0, 6, 500)] + 0.3 * draw.standard_normal((500, 12)), draw.standard_normal((300, 12))])
    vectors *= np.exp(draw.standard_normal(800))[:, None]
    vectors[100:110] = vectors[0]
    vectors = vectors.astype(np.float32)
    return [(i, int(draw.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]


def frame(spark, rows):
    return spark.createDataFrame([(*r, None, 0) for r in rows], SCHEMA).repartition(3)


@pytest.fixture(params=[False, True], ids=["one cell", "many cells"])
def cells(request, monkeypatch):
    if request.param:
        for name, value in {"PACKED_ROWS": 50, "BLOCK_ROWS": 100, "LANE_ROWS": 300, "LEAST_QUERIES": 7}.items():
            monkeypatch.setattr(vector_cells, name, value)


def test_nearest_are_found_with_exact_scores(spark, rows, cells):
    got = nearest_vectors.nearest(frame(spark, rows + ODD), F.col("vec_id") % 20 == 0, 10).collect()
    vectors = np.array([v for _, _, v in rows] + [[1.0] * 12])
    ids = np.array([i for i, _, _ in rows] + [9200])
    wanted, found = 0, 0
    for q in np.flatnonzero(ids % 20 == 0):
        scores = (vectors * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        own = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == ids[q])
        assert [r[0] for r in own] == list(range(1, 11))
        assert own == sorted(own, key=lambda r: (-r[2], r[1]))
        assert all(np.isclose(r[2], scores[np.flatnonzero(ids == r[1])[0]], rtol=1e-12) for r in own)
        wanted, found = wanted + 10, found + len({ids[i] for i in order} & {r[1] for r in own})
    assert len(got) == wanted and found >= 0.95 * wanted


def test_few_zero_and_repeated_vectors(spark):
    few = [(0, 1, [1.0, 0.0]), (1, 1, [0.5, 0.5]), (1, 1, [0.5, 0.5]), (2, 1, [0.0, 0.0]), (3, 1, [-1.0, 0.0])]
    got = nearest_vectors.nearest(frame(spark, few), F.col("vec_id") % 20 == 0)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 1, 0.5), (0, 2, 3, -1.0)]
    none = frame(spark, few[:0])
    assert nearest_vectors.nearest(none, F.lit(True)).collect() == []
    assert hard_negatives.mine_hard_negatives(none, F.lit(True)).collect() == []


def negatives_by_brute_force(rows: list[tuple], is_anchor) -> set[tuple]:
    whole = {i: (label, [int(np.floor(np.float64(x) * 256)) for x in v]) for i, label, v in rows}
    found = set()
    for anchor in filter(is_anchor, whole):
        label, own = whole[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (other, v) in whole.items() if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            found |= {(anchor, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(inside[:10])}
    return found


def test_hard_negatives_equal_brute_force(spark, rows, cells):
    got = hard_negatives.mine_hard_negatives(frame(spark, rows + ODD), F.col("vec_id") % 25 == 0)
    want = negatives_by_brute_force(rows, lambda i: i % 25 == 0)
    assert len(want) > 1000 and sorted(map(tuple, got.collect())) == sorted(want)


def test_scores_beyond_double_precision_stay_exact(spark):
    huge = [(0, 0, [1e7, 1.0]), (1, 0, [1e7, 1.0]), (2, 1, [7e6, 1.0]), (3, 1, [7e6, 1.01]), (4, 1, [-7e6, 0.0])]
    huge = [(i, label, np.float32(v).tolist()) for i, label, v in huge]
    got = hard_negatives.mine_hard_negatives(frame(spark, huge), F.col("vec_id") == 0)
    assert set(map(tuple, got.collect())) == negatives_by_brute_force(huge, lambda i: i == 0)


def test_score_bounds_hold_and_leave_out_far_clusters():
    draw = np.random.default_rng(2)
    centres = 40 * np.eye(8)[:4]
    vectors = centres[draw.integers(0, 4, 400)] + draw.standard_normal((400, 8))
    references = hard_negatives.reference_directions(vectors, 4)
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    angles = np.arccos(np.clip(unit @ references.T, -1, 1))
    upper = np.cos(np.abs(angles - angles[0]).max(axis=1))
    assert (upper >= unit @ unit[0] - 1e-9).all()
    assert (upper < 0.5).mean() > 0.6  # all clusters but the vector's own


@pytest.mark.parametrize("n", [1, 200, 255, 256, 1000])
def test_collisions_are_counted_in_every_window(n):
    draw = np.random.default_rng(3)
    vectors, axes = draw.standard_normal((n, 6)), nearest_vectors.directions(7, 300, 1)
    index = nearest_vectors.SortedProjections(vectors, axes)
    lifted = np.column_stack([vectors, np.sqrt(np.maximum(index.longest**2 - (vectors**2).sum(axis=1), 0))]) / index.longest
    at = draw.standard_normal(300)
    for width in (0.0, 0.4, 2.0, 100.0):
        assert (index.collisions(at, width) == (np.abs(lifted @ axes - at) <= width).sum(axis=1)).all()
