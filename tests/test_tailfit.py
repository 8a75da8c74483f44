"""Power-law tail fits: special functions, brute-force fit, planted tails."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from stakescope.plans import tailfit as q


def zeta_direct(s, a, terms=200000):
    j = np.arange(terms, dtype=np.float64) + a
    head = np.sum(j ** (-s))
    end = a + terms
    return head + end ** (1 - s) / (s - 1) + end ** (-s) / 2


def brute_fit(hist):
    ks = sorted(hist)
    n_all = sum(hist.values())
    best = None
    for xmin in ks[:-1]:
        tail = [(k, hist[k]) for k in ks if k >= xmin]
        n = sum(c for _, c in tail)
        alpha = 1 + n / sum(c * math.log(k / (xmin - 0.5)) for k, c in tail)
        zmin = zeta_direct(alpha, xmin)
        cum, ks_stat = 0, 0.0
        for k, c in tail:
            cum += c
            model = 1 - zeta_direct(alpha, k + 1) / zmin
            ks_stat = max(ks_stat, abs(cum / n - model))
        cand = (ks_stat, xmin, n, alpha)
        if best is None or cand[:2] < best[:2]:
            best = cand
    del n_all
    return best


def test_powerlaw_fit_matches_brute_force(spark, sf001):
    hist = defaultdict(dict)
    for r in q.degree_counts(spark, sf001).collect():
        hist[(r["ledger"], r["period"])][r["k"]] = r["cnt"]
    got = {(r["ledger"], r["period"]): r for r in q.powerlaw_fit(spark, sf001).collect()}
    weeks = [w for w, h in hist.items() if len(h) >= 2]
    assert set(got) == set(weeks)
    for w in weeks[:40]:
        ks_stat, xmin, n, alpha = brute_fit(hist[w])
        r = got[w]
        assert (r["xmin"], r["n_tail"]) == (xmin, n)
        assert r["powerlaw_alpha"] == pytest.approx(alpha, rel=1e-9)
        assert r["ks"] == pytest.approx(ks_stat, rel=1e-6, abs=1e-9)


def test_summary_covers_the_weeks_that_fit(spark, sf0001):
    better = {(r.ledger, r.period) for r in q.powerlaw_vs_exponential(spark, sf0001).collect()
              if r.exponential_fit_r is not None and r.exponential_fit_r >= 0 and r.exponential_fit_p > 0.1}
    alphas = {}
    for r in q.powerlaw_fit(spark, sf0001).collect():
        if (r.ledger, r.period) in better:
            alphas.setdefault(r.ledger, []).append(r.powerlaw_alpha)
    got = {r.ledger: r for r in q.powerlaw_summary(spark, sf0001).collect()}
    assert got.keys() == alphas.keys() and alphas
    for ledger, own in alphas.items():
        r = got[ledger]
        assert (r.n_weeks, r.alpha_min, r.alpha_max) == (len(own), min(own), max(own))
        assert (r.alpha_q10, r.alpha_q30, r.alpha_median) == pytest.approx(tuple(np.quantile(own, [0.1, 0.3, 0.5])))
