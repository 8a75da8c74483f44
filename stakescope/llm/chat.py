"""Chat logs to training text, without the shorter snapshots of a conversation.

Services often log a conversation after every reply, so the log holds the same
turns again and again as ever longer snapshots.  Every turn gets the hash of
all turns up to it.  A conversation whose whole hash is the hash of a proper
prefix of another one is a snapshot of it and is left out by an anti-join; of
conversations with equal turns the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakescope.llm.storage import table

TURNS_PER_PART = 1000


def _clean(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Distinct turns with an id; null roles read "user", null texts are empty, null turns come first."""
    return turns.select(
        "conv_id", F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"),
        F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).where("conv_id IS NOT NULL").distinct().withColumn("part", F.floor(F.col("turn") / turns_per_part))


def maximal_conversations(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Ids of the conversations that are no snapshot of another: conv_id, n_turns, n_copies.

    ``turns`` has conv_id, turn, role and text.  A prefix hash is the XOR of two
    64-bit hashes of (turn number, role, text) over the turns so far, so long
    conversations are hashed in parts of ``turns_per_part`` turn numbers and
    the parts are combined: no task holds a whole conversation.
    """
    hashed = _clean(turns, turns_per_part).select(
        "conv_id", "part", "turn",
        F.xxhash64("turn", "role", "text").alias("a"), F.xxhash64(F.lit("b"), "text", "role", "turn").alias("b"),
    )
    parts = hashed.groupBy("conv_id", "part").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.count("*").alias("n")
    )
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(
        "conv_id", "part", *(F.coalesce(F.bit_xor(c).over(earlier), F.lit(0)).alias(f"{c}0") for c in "ab"),
        F.max("part").over(Window.partitionBy("conv_id")).alias("last_part"),
    )
    in_part = Window.partitionBy("conv_id", "part").orderBy("turn", "a", "b")
    so_far = in_part.rowsBetween(Window.unboundedPreceding, 0)
    prefixes = hashed.select(
        "conv_id", "part", F.bit_xor("a").over(so_far).alias("a"), F.bit_xor("b").over(so_far).alias("b"),
        F.lead("turn").over(in_part).isNull().alias("ends_part"),
    ).join(before, ["conv_id", "part"]).where(~F.col("ends_part") | (F.col("part") < F.col("last_part")))
    prefixes = prefixes.select(
        F.col("a").bitwiseXOR(F.col("a0")).alias("a"), F.col("b").bitwiseXOR(F.col("b0")).alias("b")
    ).distinct()
    whole = parts.groupBy("conv_id").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("n").alias("n"))
    return (
        whole.groupBy("a", "b")
        .agg(F.min("conv_id").alias("conv_id"), F.max("n").alias("n_turns"), F.count("*").alias("n_copies"))
        .join(prefixes, ["a", "b"], "left_anti")
        .select("conv_id", "n_turns", "n_copies")
    )


def render_chats(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Maximal conversations as training text: conv_id, part, n_turns, n_copies, text.

    A turn reads ``<|im_start|>role``, a line break, its text, ``<|im_end|>``
    and a line break.  The same markers inside a role or text get a space
    after ``<``, so no message can open or close a turn.  A conversation with
    more than ``turns_per_part`` turns spans several rows, which read in order
    of ``part`` give the whole.  Turns without a conv_id are left out, repeated
    turns count once, and turns without a number come first.
    """
    safe = lambda c: F.regexp_replace(c, r"<\|(im_start|im_end)\|>", "< |$1|>")
    kept = maximal_conversations(turns, turns_per_part)
    clean = _clean(turns, turns_per_part)
    # Turns are counted, whatever their numbers: those before their stretch of numbers and those inside it.
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = clean.groupBy("conv_id", "part").count().select(
        "conv_id", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy("turn", "line")) - 1
    lines = (
        clean.join(kept, "conv_id").select(
            "conv_id", "part", "turn", "n_turns", "n_copies",
            F.concat(F.lit("<|im_start|>"), safe("role"), F.lit("\n"), safe("text"), F.lit("<|im_end|>\n")).alias("line"))
        .withColumn("nth", inside).join(before, ["conv_id", "part"])
        .withColumn("nth", F.col("before") + F.col("nth")).withColumn("part", F.floor(F.col("nth") / turns_per_part))
    )
    return (
        lines.groupBy("conv_id", "part")
        .agg(F.first("n_turns").alias("n_turns"), F.first("n_copies").alias("n_copies"),
             F.sort_array(F.collect_list(F.struct("nth", "line"))).alias("lines"))
        .select("conv_id", "part", "n_turns", "n_copies",
                F.array_join(F.transform("lines", lambda x: x["line"]), "").alias("text"))
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation of the log that no longer one contains, as training text."""
    return render_chats(table(spark, data_dir, "conversations"))
