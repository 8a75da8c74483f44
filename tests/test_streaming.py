"""Streaming jobs: multi-file arrival, stop and restart, equal to the batch result."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from conftest import assert_same_rows, rows_of_spark
from pyspark.sql import functions as F
from stakescope.sources.tables import read_table
from stakescope.streaming import weekly as w
from stakescope.streaming.incremental import PartitionedState


def split_table(src_dir: str, table: str, parts: int) -> list[str]:
    """Cut one table into ``parts`` files in arrival order, written to a new folder."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    out = tempfile.mkdtemp(prefix=f"arrivals-{table}-", dir="/tmp")
    step = (t.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(out, f"{table}-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), p)
        paths.append(p)
    return out, paths


@pytest.fixture(scope="module")
def arrivals(sf001):
    return split_table(sf001, "transfers", 4)


def staged_copy(paths, upto, table):
    d = tempfile.mkdtemp(prefix=f"feed-{table}-", dir="/tmp")
    for p in paths[:upto]:
        os.link(p, os.path.join(d, os.path.basename(p)))
    return d


def test_transfers_weekly_stream(spark, sf001, arrivals):
    folder, _ = arrivals
    got = w.transfers_weekly_job(spark, folder, tempfile.mkdtemp(prefix="state-", dir="/tmp"))
    t = read_table(spark, sf001, "transfers").dropDuplicates()
    t = w._with_period(t).where(F.col("period").isNotNull())
    want = w._weekly_totals(t)
    cols = ["period", "n_transfers", "total_amount", "n_senders", "n_receivers"]
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(want, cols))


def test_late_arrivals_stream(spark, sf001, arrivals):
    folder, _ = arrivals
    got = w.late_arrivals_job(spark, folder, tempfile.mkdtemp(prefix="state-", dir="/tmp"))
    t = w._timed_with_period(read_table(spark, sf001, "transfers").dropDuplicates())
    want = w._late_arrivals(t)
    cols = ["period", "n_rows", "n_late", "max_delay_seconds"]
    assert_same_rows(rows_of_spark(got, cols), rows_of_spark(want, cols))
    assert sum(r["n_late"] for r in got.collect()) > 0


def test_folder_table_and_rows_without_a_week(spark, tmp_path):
    columns = "deploy_hash string, block_height long, block_hash string, `from` string, `to` string, timestamp string, denom_amount long, transfer_id long, indexed_at timestamp"
    row = lambda i, ts, at: (f"d{i}", i, "b", "x", "y", ts, 5, None, at)
    day = dt.datetime(2021, 3, 2, 12, tzinfo=dt.timezone.utc)
    late = [row(1, "2021-03-01 11:59:59.500", day), row(2, "2021-03-01 12:00:00", day), row(3, None, day)]
    folder = str(tmp_path / "a" / "transfers.parquet")
    spark.createDataFrame(late, columns).repartition(3).write.parquet(folder)
    got = w.late_arrivals_job(spark, str(tmp_path / "a"), str(tmp_path / "state"))
    assert [tuple(r) for r in got.select("period", "n_rows", "n_late", "max_delay_seconds").collect()] == [(202109, 2, 1, 86400)]
    spark.createDataFrame(late[2:], columns).write.parquet(str(tmp_path / "b" / "transfers.parquet"))
    empty = w.transfers_weekly_job(spark, str(tmp_path / "b"), str(tmp_path / "empty"))
    assert empty.count() == 0 and "n_transfers" in empty.columns


def test_known_rows_rewrite_nothing_and_a_failed_batch_is_finished(spark, tmp_path):
    fails = []

    def totals(rows):
        if fails:
            raise RuntimeError(fails.pop())
        return rows.groupBy("period").count()

    state = PartitionedState(spark, str(tmp_path), "period", ["id"], totals)
    batch = lambda rows: spark.createDataFrame(rows, "id long, period int, input_file string")
    state.process(batch([(1, 202101, "a"), (1, 202101, "a"), (2, 202102, "a")]), 0)
    state.process(batch([(1, 202101, "b"), (3, 202102, "b"), (3, 202102, "c")]), 1)
    written = lambda: {(r.period, r.batch_id, r.input_file) for r in state.written_log().collect()}
    assert written() == {(202101, 0, "a"), (202102, 0, "a"), (202102, 1, "b"), (202102, 1, "c")}

    fails.append("stopped after the rows were staged")
    again = batch([(4, 202101, "d")])
    with pytest.raises(RuntimeError, match="stopped"):
        state.process(again, 2)
    state.process(again, 2)
    assert {(r.period, r["count"]) for r in state.result().collect()} == {(202101, 2), (202102, 2)}
    assert (202101, 2, "d") in written()
