"""Numbers in place of node names: right, in order, and used in every repeated step."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stakescope.operators import  structure
from stakescope.operators.numbering import NumberedGraphs, number_nodes, with_names
from stakescope.operators.supersteps import Supersteps

ROWS = [("x", w, a, b) for w in (1, 2) for a, b in (("b", "a"), ("a", "c"), ("c", "b"), ("c", "10"), ("10", "9"), ("9", "9"))]


@pytest.fixture
def edges(spark):
    return spark.createDataFrame(ROWS, "ledger string, period int, src string, dst string")


@pytest.mark.parametrize("ordered", [False, True])
def test_numbers_stand_for_one_node_of_one_week(spark, edges, ordered):
    names, numbered = number_nodes(Supersteps(spark, "numbers"), edges, ordered=ordered)
    of = {r.id: (r.ledger, r.period, r.node) for r in names.collect()}
    assert len(of) == names.count() == 10
    assert sorted((*of[r.src], of[r.dst][2]) for r in numbered.collect()) == sorted(ROWS)
    if ordered:
        assert [of[i] for i in sorted(of)] == sorted(of.values())
    found = with_names(names.selectExpr("id as node", "period * 2 as twice"), names)
    assert {tuple(r) for r in found.collect()} == {(*name, 2 * name[1]) for name in of.values()}


def test_mean_clustering_writes_no_weekly_names(edges, monkeypatch):
    written, save = [], Supersteps.save
    monkeypatch.setattr(Supersteps, "save", lambda self, df: (written.append(dict(df.dtypes)), save(self, df))[1])
    means = {r.period: (r.n_nodes, r.avg_clustering) for r in structure.average_clustering(edges).collect()}
    assert written and not any("period" in types and "string" in (types.get("node"), types.get("name")) for types in written)
    for week in means:
        own = [r.clustering for r in structure.local_clustering(edges).where(f"period = {week}").collect()]
        assert means[week] == (5, pytest.approx(sum(own) / 5)) and sum(own) > 0


def test_busy_nodes_rank_first_within_their_graph(spark, edges):
    graphs = NumberedGraphs(Supersteps(spark, "numbers"), edges)
    links = graphs.edges.groupBy(F.col("src").alias("node")).count()
    ranked = links.withColumn("rank", graphs.rank("node", F.col("count"))).withColumn("back", graphs.ranked("rank", "node"))
    found = graphs.with_names(ranked).collect()
    assert len(found) == 10 and all(r["rank"] >= 0 for r in found)
    for week in (1, 2):
        counts = [r["count"] for r in sorted(found, key=lambda r: r["rank"]) if r.period == week]
        assert counts == sorted(counts, reverse=True)
    assert ranked.where("back <> node").count() == 0
