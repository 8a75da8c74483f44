"""Components, label propagation and landmark distance against brute force."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest
from stakescope.operators.quantiles import exact_quantiles
from stakescope.plans.structure import weekly_component_graph


def _by_week(rows):
    g = defaultdict(list)
    for r in rows:
        g[(r["ledger"], r["period"])].append((r["src"], r["dst"]))
    return g


def brute_scc(edges):
    nodes = sorted({x for e in edges for x in e})
    fwd, bwd = defaultdict(set), defaultdict(set)
    for a, b in edges:
        fwd[a].add(b)
        bwd[b].add(a)

    def closure(start, adj):
        seen, todo = {start}, [start]
        while todo:
            for y in adj[todo.pop()]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        return seen

    comp = {}
    for v in nodes:
        if v in comp:
            continue
        members = closure(v, fwd) & closure(v, bwd)
        label = min(members)
        for m in members:
            comp[m] = label
    return comp


def brute_lpa(edges, rounds=5):
    nodes = {x for e in edges for x in e}
    label = {v: v for v in nodes}
    for _ in range(rounds):
        votes = defaultdict(lambda: defaultdict(int))
        for a, b in edges:
            votes[a][label[b]] += 1
            votes[b][label[a]] += 1
        label = {v: min(votes[v].items(), key=lambda kv: (-kv[1], kv[0]))[0] for v in nodes}
    return label


def brute_distance(edges, landmarks):
    rev = defaultdict(set)
    for a, b in edges:
        rev[b].add(a)
    dist = {v: 0 for v in landmarks}
    todo = deque(landmarks)
    while todo:
        v = todo.popleft()
        for u in rev[v]:
            if u not in dist:
                dist[u] = dist[v] + 1
                todo.append(u)
    return dist


@pytest.fixture(scope="module")
def comp_graph(spark, sf001):
    return weekly_component_graph(spark, sf001).collect()


def graph(spark, pairs):
    return spark.createDataFrame([("g", 1, str(a), str(b)) for a, b in pairs],
                                 "ledger string, period int, src string, dst string")


def test_exact_quantiles_match_numpy(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    vals = [("a", float(x)) for x in rng.random(500)] + [("b", 0.5)] + [("c", float(x)) for x in [0.0, 0.0, 1.0, 0.25]]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {r["g"]: (r["q025"], r["q975"]) for r in
           exact_quantiles(df, ["g"], "v", {"q025": 0.025, "q975": 0.975}).collect()}
    for g in "abc":
        xs = np.array([v for k, v in vals if k == g])
        assert got[g] == pytest.approx((np.quantile(xs, 0.025), np.quantile(xs, 0.975)), rel=1e-12, abs=1e-12)
