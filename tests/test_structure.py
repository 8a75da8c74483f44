"""Structural graph measures: reference SQL, hand-made graphs and brute force."""

from __future__ import annotations

import itertools
import random

import pytest
from conftest import check_against_sql
from pyspark.sql import functions as F

from stakescope.operators import structure as st
from stakescope.plans import structure as q


def test_degree_histogram(spark, sf001, duck001):
    check_against_sql(q.degree_histogram(spark, sf001), duck001, q.DEGREE_HISTOGRAM_SQL,
                      ["ledger", "period", "k"], ["n_nodes"])


def test_average_degree(spark, sf001, duck001):
    check_against_sql(q.average_degree(spark, sf001), duck001, q.AVERAGE_DEGREE_SQL,
                      ["ledger", "period"], ["n_nodes", "n_edges", "avg_degree"])


def test_graph_vertices(spark, sf001, duck001):
    check_against_sql(q.graph_vertices(spark, sf001), duck001, q.GRAPH_VERTICES_SQL,
                      ["ledger", "period"], ["total_vertices", "total_edges"])


def test_degree_assortativity(spark, sf001, duck001):
    check_against_sql(q.degree_assortativity(spark, sf001), duck001, q.DEGREE_ASSORTATIVITY_SQL,
                      ["ledger", "period"], ["n_edges", "assortativity"], rel=1e-9)


def test_core_periphery(spark, sf001, duck001):
    check_against_sql(q.core_periphery(spark, sf001), duck001, q.CORE_PERIPHERY_SQL,
                      ["ledger", "period"], ["core_count", "network_size"])


def test_local_clustering(spark, sf001, duck001):
    check_against_sql(q.local_clustering(spark, sf001), duck001, q.LOCAL_CLUSTERING_SQL,
                      ["ledger", "period", "node"], ["clustering"], rel=1e-9)


def test_avg_clustering(spark, sf001, duck001):
    check_against_sql(q.avg_clustering(spark, sf001), duck001, q.AVG_CLUSTERING_SQL,
                      ["ledger", "period"], ["n_nodes", "avg_clustering"], rel=1e-9)


def graph(spark, pairs, period=1):
    return spark.createDataFrame([("g", period, str(a), str(b)) for a, b in pairs],
                                 "ledger string, period int, src string, dst string")


def test_triangle_known_answers(spark):
    g = graph(spark, [(1, 2), (2, 3), (3, 1)])
    assert {r["node"]: r["clustering"] for r in st.local_clustering(g).collect()} == {"1": 0.5, "2": 0.5, "3": 0.5}
    assert st.core_periphery(g).first()["core_count"] == 2
    assert st.degree_assortativity(g).first()["assortativity"] is None


def test_star_and_self_loop(spark):
    star = graph(spark, [(1, k) for k in range(2, 7)])
    assert all(r["clustering"] == 0.0 for r in st.local_clustering(star).collect())
    assert st.core_periphery(star).first()["core_count"] == 1
    loop = graph(spark, [(1, 1), (1, 2)])
    degs = {r["node"]: r["degree"] for r in st.node_degrees(loop).collect()}
    assert degs == {"1": 3, "2": 1}
    cp = st.core_periphery(graph(spark, [(7, 7)])).first()
    assert (cp["core_count"], cp["network_size"]) == (0, 1)


def _brute_core(nodes, und):
    best = None
    for k in range(len(nodes) + 1):
        for s in itertools.combinations(nodes, k):
            s = set(s)
            missing = sum(1 for a, b in itertools.combinations(sorted(s), 2) if (a, b) not in und)
            outside = sum(1 for a, b in und if a not in s and b not in s)
            cost = missing + outside
            if best is None or cost < best[0]:
                best = (cost, k)
    return best[1]


@pytest.mark.parametrize("seed", range(6))
def test_core_size_matches_brute_force(spark, seed):
    rnd = random.Random(seed)
    n = rnd.randint(3, 8)
    pairs = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(rnd.randint(2, 16))]
    und = {(min(a, b), max(a, b)) for a, b in pairs if a != b}
    nodes = sorted({x for p in pairs for x in p})
    und_s = {(str(min(a, b)), str(max(a, b))) if str(a) < str(b) else (str(b), str(a)) for a, b in und}
    want = _brute_core([str(x) for x in nodes], {tuple(sorted(p)) for p in und_s})
    got = st.core_periphery(graph(spark, pairs)).first()["core_count"]
    assert got == want


def test_random_graph_clustering_equals_all_graphs(spark):
    """Mean over all graphs of four nodes, each weighted by its probability."""
    pairs, p, want = list(itertools.combinations(range(4), 2)), 0.3, 0.0
    for chosen in itertools.product([0, 1], repeat=len(pairs)):
        links = {e for e, c in zip(pairs, chosen) if c}
        weight = p ** len(links) * (1 - p) ** (len(pairs) - len(links))
        for v in range(4):
            near = [u for u in range(4) if (min(u, v), max(u, v)) in links]
            ends = list(itertools.combinations(near, 2))
            want += weight * sum(e in links for e in ends) / len(ends) / 4 if ends else 0
    got = spark.range(1).select(q.random_graph_clustering(F.lit(4), F.lit(p))).first()[0]
    assert abs(got - want) < 1e-12
