"""Hops between accounts and transfers that go round, against brute force and SQL."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from stakescope.plans import structure
from stakescope.plans.structure import weekly_graph

EDGES = "ledger string, period int, src string, dst string"


def distances(graph: set[tuple[str, str]]) -> tuple[int, Counter]:
    """Number of nodes, and how many ordered pairs lie how many hops apart."""
    near = {v: set() for e in graph for v in e}
    for a, b in graph:
        near[a].add(b)
        near[b].add(a)
    apart = Counter()
    for start in near:
        seen, ring, hops = {start}, {start}, 0
        while ring := {w for v in ring for w in near[v]} - seen:
            hops += 1
            seen |= ring
            apart[hops] += len(ring)
    return len(near), apart


def check_lengths(got, graphs, rel):
    assert {(r.ledger, r.period) for r in got} == graphs.keys() and len(got) == len(graphs)
    for r in got:
        n_nodes, apart = distances(graphs[r.ledger, r.period])
        total = apart.total()
        assert r.n_nodes == n_nodes
        if not total:
            assert r.avg_distance is None and r.effective_diameter is None
            continue
        assert r.avg_distance == pytest.approx(sum(d * n for d, n in apart.items()) / total, rel=rel)
        within = lambda d: sum(n for hops, n in apart.items() if hops <= d) / total
        assert within(r.effective_diameter) >= 0.85 and within(r.effective_diameter - 1) < 0.95


def test_path_lengths_of_exports(spark, sf0001):
    graphs = defaultdict(set)
    for r in weekly_graph(spark, sf0001).collect():
        graphs[r.ledger, r.period].add((r.src, r.dst))
    check_lengths(structure.path_lengths(spark, sf0001).collect(), graphs, 1e-9)


def in_loops(rows: list[tuple]) -> set[int]:
    """Places of the rows (src, dst, time) that are part of a loop."""
    found = set()
    for i, (a, b, t) in enumerate(rows):
        for j, (b2, c, u) in enumerate(rows):
            if b2 != b or u <= t or len({a, b}) < 2 or b == c:
                continue
            if c == a:
                found |= {i, j}
                continue
            for k, (c2, a2, v) in enumerate(rows):
                if c2 == c and a2 == a and v > u:
                    found |= {i, j, k}
    return found
