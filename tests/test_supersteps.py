"""How much the graph jobs move and write from one superstep to the next."""

from __future__ import annotations

import pytest
from stakescope.operators.supersteps import Supersteps

EDGES = "ledger string, period int, src string, dst string"


@pytest.fixture
def written(monkeypatch):
    """Row counts of all states that a job writes."""
    rows, save = [], Supersteps.save

    def counting(self, df):
        saved = save(self, df)
        rows.append(saved.count())
        return saved

    monkeypatch.setattr(Supersteps, "save", counting)
    return rows


def test_kept_edges_stay_in_place(spark):
    steps = Supersteps(spark, "kept")
    edges = steps.keep(spark.range(100).selectExpr("id as src", "id + 1 as dst"), "src", 100)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = spark.range(50).withColumnRenamed("id", "src").join(edges, "src")
        assert joined.count() == 50
        around = joined._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]
        assert around.count("Exchange") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        edges.unpersist()
