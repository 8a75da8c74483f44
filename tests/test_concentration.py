"""Top holders, stake concentration, payouts and entity persistence against SQL and brute force."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from conftest import check_against_sql, data_root, duck_for

from stakescope.plans import concentration, entities, payouts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = os.path.join(data_root(), request.param)
    if not os.path.exists(folder):
        pytest.skip(f"no {request.param} tables")
    return folder


def test_top_holder_turnover(spark, tables):
    columns = ["n_accounts", "n_top", "top_share", "n_majority", "n_stayed"]
    got = concentration.top_holder_turnover(spark, tables)
    assert check_against_sql(got, duck_for(tables), concentration.TOP_HOLDER_TURNOVER_SQL, ["ledger", "period"], columns)


def test_stake_concentration(spark, tables):
    got = concentration.stake_concentration(spark, tables)
    assert check_against_sql(got, duck_for(tables), concentration.STAKE_CONCENTRATION_SQL, ["cycle"], got.columns[1:])


def test_contract_dependence(spark, tables):
    got = concentration.contract_dependence(spark, tables)
    assert check_against_sql(got, duck_for(tables), concentration.CONTRACT_DEPENDENCE_SQL, ["period"], got.columns[1:])


def test_validator_power(spark, tables):
    got = concentration.validator_power(spark, tables)
    assert check_against_sql(got, duck_for(tables), concentration.VALIDATOR_POWER_SQL, ["validator"], got.columns[1:])


def test_baker_payouts(spark, tables):
    got = payouts.baker_payouts(spark, tables)
    n = check_against_sql(got, duck_for(tables), payouts.BAKER_PAYOUTS_SQL, ["cycle", "baker_id"], got.columns[2:])
    assert n and got.where("n_payees > 0").count()


def test_ranges_of_any_length_hold_the_same_values_as_a_comparison(spark):
    draw = random.Random(2)
    ranges = [(i, a, a + draw.choice([-5, 0, 3, 40, 4000])) for i in range(40) for a in [draw.randint(-100, 4000)]]
    values = [(draw.randint(-200, 5000),) for _ in range(300)]
    got = payouts.within_ranges(
        spark.createDataFrame(values, "v long"), "v", spark.createDataFrame(ranges, "r int, a long, b long"), "a", "b")
    assert Counter((x.v, x.r) for x in got.collect()) == Counter((v, r) for (v,) in values for r, a, b in ranges if a <= v <= b)


def test_entities_continue_the_one_they_share_most_with(spark):
    draw = random.Random(1)
    rows = {(ledger, week, f"n{i}"): draw.choice("abcdef") for ledger in "xy" for week in (1, 2, 5) for i in range(60) if draw.random() < 0.6}
    rows |= {("x", 7, f"m{i}"): "z" for i in range(3)} | {("x", 8, "m1"): "q", ("x", 8, "other"): "r"}
    members = defaultdict(set)
    for (ledger, week, node), label in rows.items():
        members[ledger, week, label].add(node)
    want = {}
    for (ledger, week, label), own in members.items():
        last = max((w for led, w, _ in members if led == ledger and w < week), default=None)
        best = min(((-len(own & m), name) for (led, w, name), m in members.items() if (led, w) == (ledger, last) and own & m), default=None)
        if best:
            either = len(own | members[ledger, last, best[1]])
            want[ledger, week, label] = (len(own), best[1], -best[0], pytest.approx(-best[0] / either))
        else:
            want[ledger, week, label] = (len(own), None, 0, 0.0)
    labels = spark.createDataFrame([(*k, v) for k, v in rows.items()], "ledger string, period int, node string, label string")
    assert {tuple(r)[:3]: tuple(r)[3:] for r in entities.continued_entities(labels).collect()} == want
