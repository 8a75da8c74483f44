"""Every writer stores exactly the rows of its job, in the folders it promises."""

from __future__ import annotations

from collections import Counter

import pytest

from stakescope.plans import  ingest


def counted(df, columns):
    return Counter(map(str, df.select(*columns).collect()))


def check_written(spark, module, writer, result, folders, data_dir, path):
    getattr(module, writer)(spark, data_dir, str(path))
    stored = spark.read.parquet(str(path))
    assert sorted(stored.columns) == sorted(result.columns) and counted(stored, result.columns) == counted(result, result.columns)
    level = [p.name for p in path.iterdir() if p.is_dir()]
    assert all(name.startswith(f"{folders[0]}=") for name in level) and level if folders else not level


def test_tables_that_are_written_in_two_parts(spark, sf0001, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    ingest.write_accounts_split(spark, sf0001, first, second)
    accounts = ingest.ingest_accounts_split(spark, sf0001)
    for path, group in ((first, "delegate"), (second, "rest")):
        assert counted(spark.read.parquet(path), accounts.columns) == counted(accounts.where(accounts.grp == group), accounts.columns)

    every, users = str(tmp_path / "every"), str(tmp_path / "users")
    ingest.write_stage_accounts(spark, sf0001, every, users)
    accounts = ingest.stage_accounts(spark, sf0001)
    assert counted(spark.read.parquet(every), accounts.columns) == counted(accounts, accounts.columns)
    assert counted(spark.read.parquet(users), accounts.columns) == counted(accounts.where("not is_validator"), accounts.columns)
