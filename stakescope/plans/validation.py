"""Checks of the raw exports before staging.

Every table is read once: its rows are tagged with the names of all checks they
fail and written, usable ones and quarantined ones in folders of their own.  The
report counts what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakescope.functions.timekeys import clean_key, parse_block_time
from stakescope.operators.cleaning import validator_keys
from stakescope.plans import sqlparts
from stakescope.session import scratch_path
from stakescope.sources.staged import materialize, write_table
from stakescope.sources.tables import read_table


# Parts that the rows of one key are dealt into where rows have to move to be flagged.
KEY_PARTS = 32


def _unknown(used: DataFrame, known: DataFrame) -> DataFrame:
    """Distinct keys in ``used`` that ``known`` lacks; each is compared once, however often it occurs.

    They are written, so that joins see how few they are and leave the other side's rows in place.
    """
    return materialize(used.where(F.col("key").isNotNull()).distinct().join(known, "key", "left_anti"), "unknown-keys")


def _with_flag(rows: DataFrame, key: Column, unknown: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag`` true where ``key`` is unknown; a busy account's rows don't meet in one task."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1)))
    marked = unknown.select(F.col("key").alias("key_"), F.lit(True).alias(flag), parts.alias("part_"))
    part = F.pmod(F.xxhash64(*rows.columns), F.lit(KEY_PARTS)).cast("int")
    return rows.join(marked, (key == F.col("key_")) & (part == F.col("part_")), "left").drop("key_", "part_")


def _rows_and_checks(spark: SparkSession, data_dir: str, table: str) -> tuple[DataFrame, dict[str, Column]]:
    """Distinct rows of ``table``, and for each of its checks when a row fails."""
    raw = read_table(spark, data_dir, table)
    rows = raw.dropDuplicates()
    no_time = lambda c: parse_block_time(c).isNull()
    if table == "transfers":
        return rows, {
            "no_time": no_time("timestamp"), "no_party": clean_key("from").isNull() | clean_key("to").isNull(),
            "no_amount": F.col("denom_amount").isNull()}
    if table == "eras":
        return rows, {"no_time": no_time("start"), "no_size": F.col("validators_count").isNull()}
    if table == "delegators":
        known = validator_keys(read_table(spark, data_dir, "validators")).select(F.col("account").alias("key"))
        unknown = _unknown(raw.select(clean_key("validator").alias("key")), known)
        return _with_flag(rows, clean_key("validator"), unknown, "unknown_"), {
            "no_validator": clean_key("validator").isNull(), "unknown_validator": F.col("unknown_").isNotNull()}
    accounts = read_table(spark, data_dir, "accounts").select(F.col("id").alias("key")).distinct()
    parties = raw.select(F.explode(F.array("sender_id", "target_id")).alias("key"))
    unknown = _unknown(parties, accounts)
    rows = _with_flag(_with_flag(rows, F.col("sender_id"), unknown, "unknown_sender_"), F.col("target_id"), unknown, "unknown_target_")
    return rows, {
        "no_time": no_time("timestamp"), "no_party": F.col("sender_id").isNull() | F.col("target_id").isNull(),
        "unknown_party": F.col("unknown_sender_").isNotNull() | F.col("unknown_target_").isNotNull()}


def validate_exports(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """How many distinct rows of each table fail each check: table_name, check_name, n_rows, n_failed.

    Rows are written to ``<out_path>/<table>``, below ``state=usable`` or
    ``state=quarantined``; ``failed_checks`` names the reasons.  By default the
    folder is a fresh one below the checkpoint folder.
    """
    out_path = out_path or scratch_path(spark, "validated-exports")
    report = None
    for table in ("transfers", "transaction_ops", "delegators", "eras"):
        rows, checks = _rows_and_checks(spark, data_dir, table)
        failed = F.array_compact(F.array(*[F.when(fails, F.lit(name)) for name, fails in checks.items()]))
        names = read_table(spark, data_dir, table).columns
        tagged = rows.withColumn("failed_checks", failed).select(
            *names, "failed_checks", F.when(F.size("failed_checks") > 0, "quarantined").otherwise("usable").alias("state"))
        write_table(tagged, f"{out_path}/{table}", ["state"])
        written = spark.read.schema(tagged.schema).parquet(f"{out_path}/{table}")
        counts = written.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count(F.when(F.array_contains("failed_checks", c), 1)).alias(c) for c in checks])
        lines = counts.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("check_name"), F.col("n_rows"), F.col(c).alias("n_failed")) for c in checks])))
        report = lines if report is None else report.unionByName(lines)
    return report


# Reference SQL (DuckDB, raw tables as views) used by the test suite.
def _check_sql(table: str, checks: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS check_name, count(*) AS n_rows, count(*) FILTER (WHERE {fails}) AS n_failed "
        f"FROM (SELECT DISTINCT * FROM {table}) t" for name, fails in checks.items())


_VALIDATOR = sqlparts.key_sql("validator")
VALIDATE_EXPORTS_SQL = " UNION ALL ".join([
    _check_sql("transfers", {
        "no_time": f"{sqlparts.ts_sql('timestamp')} IS NULL",
        "no_party": f"""{sqlparts.key_sql('"from"')} IS NULL OR {sqlparts.key_sql('"to"')} IS NULL""",
        "no_amount": "denom_amount IS NULL"}),
    _check_sql("transaction_ops", {
        "no_time": f"{sqlparts.ts_sql('timestamp')} IS NULL", "no_party": "sender_id IS NULL OR target_id IS NULL",
        "unknown_party": "(sender_id IS NOT NULL AND sender_id NOT IN (SELECT id FROM accounts)) OR "
                         "(target_id IS NOT NULL AND target_id NOT IN (SELECT id FROM accounts))"}),
    _check_sql("delegators", {
        "no_validator": f"{_VALIDATOR} IS NULL",
        "unknown_validator": f"{_VALIDATOR} IS NOT NULL AND {_VALIDATOR} NOT IN (SELECT trim(public_key) FROM validators)"}),
    _check_sql("eras", {"no_time": f"{sqlparts.ts_sql('start')} IS NULL", "no_size": "validators_count IS NULL"}),
])
