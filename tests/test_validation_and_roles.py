"""Export checks with their quarantine, and account roles."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from conftest import check_against_sql, data_root, duck_for
from pyspark.sql import functions as F

from stakescope.plans import roles, validation


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_report_and_quarantine(spark, name, tmp_path):
    folder = os.path.join(data_root(), name)
    if not os.path.exists(folder):
        pytest.skip(f"no {name} tables")
    con = duck_for(folder)
    got = validation.validate_exports(spark, folder, str(tmp_path))
    assert check_against_sql(got, con, validation.VALIDATE_EXPORTS_SQL, ["table_name", "check_name"], ["n_rows", "n_failed"]) == 10
    failed = Counter()
    for table in ("transfers", "transaction_ops", "delegators", "eras"):
        written = spark.read.parquet(str(tmp_path / table))
        own = con.execute(f"SELECT count(*) FROM (SELECT DISTINCT * FROM {table})").fetchone()[0]
        assert written.count() == own == written.drop("failed_checks", "state").distinct().count()
        assert written.where("(state = 'usable') <> (size(failed_checks) = 0)").count() == 0
        failed.update((table, c) for r in written.where("state = 'quarantined'").select("failed_checks").collect() for c in r[0])
    assert failed == {(r.table_name, r.check_name): r.n_failed for r in got.collect() if r.n_failed}


def test_roles_are_compact_and_shared_by_equal_accounts(spark, sf001):
    found = roles.account_roles(spark, sf001).toPandas()
    for _, own in found.groupby("ledger"):
        assert set(own.role) == set(range(6))
        assert (own.groupby(roles.COUNTS).role.nunique() == 1).all()
        x = np.log1p(own[roles.COUNTS].to_numpy())
        x = (x - x.mean(axis=0)) / np.where(x.std(axis=0) > 0, x.std(axis=0), 1)
        means = np.stack([x[own.role == k].mean(axis=0) for k in range(6)])
        away = ((x[:, None] - means) ** 2).sum(axis=2)
        to_own = away[np.arange(len(x)), own.role]
        assert (to_own <= away.min(axis=1) + 1e-9).mean() >= 0.99
        assert to_own.sum() <= (x**2).sum() / 4


def test_counts_and_few_accounts(spark):
    flows = [("x", "a", "b")] * 3 + [("x", "a", "c"), ("x", "c", "c"), ("y", "a", "b")]
    counts = roles.transfer_counts(spark.createDataFrame(flows, "ledger string, src string, dst string"))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in roles.group_by_behaviour(counts).collect()}
    assert {k: v[:4] for k, v in got.items()} == {
        ("x", "a"): (4, 0, 2, 0), ("x", "b"): (0, 3, 0, 1), ("x", "c"): (1, 2, 1, 2), ("y", "a"): (1, 0, 1, 0), ("y", "b"): (0, 1, 0, 1)}
    assert len({v[4] for k, v in got.items() if k[0] == "x"}) == 3 and len({v[4] for k, v in got.items() if k[0] == "y"}) == 2
    assert roles.group_by_behaviour(counts.limit(0)).collect() == []


def test_rows_of_a_busy_account_are_flagged_in_many_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.range(2000).selectExpr("id", "if(id < 1900, 7, id) as sender_id")
        unknown = validation._unknown(rows.selectExpr("sender_id as key"), spark.range(1990).selectExpr("id as key").where("key <> 7"))
        flagged = validation._with_flag(rows, F.col("sender_id"), unknown, "unknown_sender")
        found = flagged.where("unknown_sender").select("id", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(r.id for r in found) == [*range(1900), *range(1990, 2000)]
    assert len({r.task for r in found}) > 1
