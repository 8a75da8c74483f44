"""Text-export readers and the week-partitioned sink."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from conftest import check_against_sql

from stakescope.plans import ingest as q
from stakescope.sources.tables import SCHEMAS, read_csv_export, read_json_export


def _transfer(deploy, ts, amount, sender="a", receiver="b", height=1):
    return (deploy, height, "blk", sender, receiver, ts, amount, None, dt.datetime(2022, 1, 1, 0, 0, 0, 123456))


def _write_raw(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["transfers"]).write.mode("overwrite").parquet(
        os.path.join(folder, "transfers.parquet"))


def test_restage_replaces_only_the_chosen_week(spark):
    raw = tempfile.mkdtemp(prefix="raw-", dir="/tmp")
    staged = os.path.join(tempfile.mkdtemp(prefix="staged-", dir="/tmp"), "t")
    # Made-up transfers over three ISO weeks of 2022 (weeks 1, 2 and 3), one without a time.
    first = [
        _transfer("d1", "2022-01-03 10:00:00", 5),
        _transfer("d2", "2022-01-04 10:00:00", 7),
        _transfer("d3", "2022-01-11 10:00:00", 9),
        _transfer("d3", "2022-01-11 10:00:00", 9),
        _transfer("d4", "2022-01-18 10:00:00", 11),
        _transfer("d5", None, 13),
    ]
    _write_raw(spark, raw, first)
    q.write_transfers(spark, raw, staged)
    before = {r.deploy_hash: r.period for r in spark.read.parquet(staged).collect()}
    assert before == {"d1": 202201, "d2": 202201, "d3": 202202, "d4": 202203, "d5": None}

    # Week 2 is re-exported with a changed amount and one more transfer; week 1 lost a row.
    second = [
        _transfer("d1", "2022-01-03 10:00:00", 5),
        _transfer("d3", "2022-01-11 10:00:00", 90),
        _transfer("d6", "2022-01-12 10:00:00", 1),
        _transfer("d4", "2022-01-18 10:00:00", 11),
    ]
    _write_raw(spark, raw, second)
    assert q.restage_transfer_weeks(spark, raw, staged, [202202, 201501]) == [201501]
    after = sorted((r.deploy_hash, r.period, r.denom_amount) for r in spark.read.parquet(staged).collect()
                   if r.period is not None)
    # Week 1 keeps both old rows (not re-staged), week 2 is exactly the new export, week 3 is untouched.
    assert after == [("d1", 202201, 5), ("d2", 202201, 7), ("d3", 202202, 90), ("d4", 202203, 11),
                     ("d6", 202202, 1)]
    assert spark.read.parquet(staged).where("period IS NULL").count() == 1
    # A second identical re-run leaves the table as it is (no appended copies).
    assert q.restage_transfer_weeks(spark, raw, staged, [202202]) == []
    assert spark.read.parquet(staged).count() == 6
    # A staged week whose raw rows are all gone is reported.
    _write_raw(spark, raw, second[:3])
    assert q.restage_transfer_weeks(spark, raw, staged, [202202, 202203]) == [202203]


def test_sink_partitioned_equals_one_staging_run(spark, sf001, duck001):
    check_against_sql(q.sink_partitioned(spark, sf001), duck001, q.SINK_PARTITIONED_SQL,
                      q.INGEST_TRANSFER_COLUMNS, [])


def test_csv_export_with_header_trims_and_types(spark):
    d = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # Made-up export text: blanks around values, an empty value and a quoted comma.
    text = (
        "deploy_hash,block_height,block_hash,from,to,timestamp,denom_amount,transfer_id,indexed_at\n"
        "  h1 ,10, b1,  alice ,bob,2022-01-03 10:00:00 ,500,,2022-01-03T10:00:05.25\n"
        "h2,11,b2,\"carol, inc\",,2022-01-04 11:00:00,7,3,2022-01-04T11:00:00\n"
    )
    with open(os.path.join(d, "part-0.csv"), "w") as fh:
        fh.write(text)
    rows = sorted(read_csv_export(spark, d, "transfers").collect(), key=lambda r: r.deploy_hash)
    assert [r.deploy_hash for r in rows] == ["h1", "h2"]
    assert rows[0]["from"] == "alice" and rows[0].block_hash == "b1" and rows[0].transfer_id is None
    assert rows[0].timestamp == "2022-01-03 10:00:00"
    assert rows[0].indexed_at == dt.datetime(2022, 1, 3, 10, 0, 5, 250000)
    assert rows[1]["from"] == "carol, inc" and rows[1]["to"] is None and rows[1].transfer_id == 3
    staged = q.ingest_transfers_csv(spark, d).where("deploy_hash = 'h1'").first()
    assert staged.period == 202201 and staged["from"] == "alice"


def test_csv_export_without_header_takes_names_by_position(spark):
    d = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # Made-up operation rows, 17 positional values each; the second is a copy of the first.
    line = "1,2,300,,50,2021-05-01 00:00:00,3,7,10,0,0,1000,900,,,,\n"
    with open(os.path.join(d, "ops.csv"), "w") as fh:
        fh.write(line + line + "2,3,400, transfer ,51,2021-05-02 00:00:00,4,8,10,0,0,1000,900,,,,\n")
    rows = sorted(q.ingest_transaction_ops_csv(spark, d).collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == [1, 2]
    assert rows[0].amount == 300 and rows[0].sender_id == 3 and rows[0].entrypoint is None
    assert rows[1].entrypoint == "transfer" and rows[1].gas_used == 900 and rows[1].period == 202117


def test_json_document_keeps_nesting(spark):
    d = tempfile.mkdtemp(prefix="json-", dir="/tmp")
    # Made-up validator export: one indented JSON array over many lines.
    doc = """[
  {
    "public_key": " 01ab ",
    "bid": {"bonding_purse": "uref-1", "staked_amount": 100, "delegation_rate": 10,
            "inactive": false, "delegators_count": 2},
    "is_active": true,
    "performance": 99.5,
    "seen_in_eras": [1, 2, 2, 3]
  },
  {
    "public_key": "02cd",
    "is_active": false,
    "performance": 0.0,
    "seen_in_eras": []
  }
]"""
    with open(os.path.join(d, "validators.json"), "w") as fh:
        fh.write(doc)
    assert read_json_export(spark, d, "validators").count() == 2
    rows = {r.public_key: r for r in q.ingest_validators_json(spark, d).collect()}
    assert rows["01ab"].staked_amount == 100 and rows["01ab"].n_eras == 3 and rows["01ab"].inactive is False
    assert rows["02cd"].staked_amount is None and rows["02cd"].n_eras == 0


def test_csv_export_with_moved_columns_is_rejected(spark):
    import pytest

    d = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    # Made-up export whose header swaps the sender and receiver columns.
    with open(os.path.join(d, "part-0.csv"), "w") as fh:
        fh.write("deploy_hash,block_height,block_hash,to,from,timestamp,denom_amount,transfer_id,indexed_at\n"
                 "h1,10,b1,bob,alice,2022-01-03 10:00:00,500,,2022-01-03T10:00:05\n")
    with pytest.raises(Exception, match="(?i)header|schema"):
        read_csv_export(spark, d, "transfers").collect()


def test_csv_sink_keeps_blanks_and_microseconds(spark):
    from stakescope.sources.staged import write_csv

    out = os.path.join(tempfile.mkdtemp(prefix="csv-out-", dir="/tmp"), "t")
    rows = [_transfer(" h1 ", "2022-01-03 10:00:00", 5, sender="  alice ")]
    write_csv(spark.createDataFrame(rows, SCHEMAS["transfers"]), out)
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert "  alice " in text and "2022-01-01T00:00:00.123456" in text
    back = read_csv_export(spark, out, "transfers").first()
    assert back.deploy_hash == "h1" and back["from"] == "alice"
    assert back.indexed_at == dt.datetime(2022, 1, 1, 0, 0, 0, 123456)
