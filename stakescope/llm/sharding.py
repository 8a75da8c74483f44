"""Placement of documents on shards by a weighted hash tree.

The tree has three levels: regions hold racks, racks hold shards.  A document
starts at the top and draws a number for every child of the node it stands
on, from a hash of its key and the child's place, scaled by the child's total
weight; it descends into the child with the smallest draw.  Draws of a child
depend on nothing but the key, the child and its weight.  So when weights
change, rows move only into or out of subtrees whose weight changed, and the
order inside every other subtree stays as it was.

A shard that joins by ``with_new_shard`` forms a region of its own.  Only that
region's weight is new, so every row that moves, moves into the new shard.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stakescope.llm.storage import table

#: regions -> racks -> weights of the shards; shards are numbered in this order.
Tree = list[list[list[float]]]


def even_tree(regions: int = 4, racks: int = 3, shards: int = 2) -> Tree:
    """Shards of equal weight in equal racks and regions."""
    return [[[1.0] * shards for _ in range(racks)] for _ in range(regions)]


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard, in a region of its own; its number follows the others."""
    return [*tree, [[weight]]]


def _draw(weights: Column, *place: Column) -> Column:
    """Index of the child with the smallest exponential draw; weight 0 never wins."""

    def one(weight: Column, child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(*place, child), 11)
        uniform = (bits.cast("double") + 1.0) / float(2**53 + 1)
        return F.struct(
            F.when(weight > 0, -F.ln(uniform) / weight).otherwise(F.lit(math.inf)).alias("draw"),
            child.alias("child"),
        )

    return F.array_min(F.transform(weights, one))["child"]


def place(key: Column, tree: Tree) -> Column:
    """Shard of ``key`` in ``tree``, counted from 0 through racks and regions."""
    first, n = [], 0
    for region in tree:
        first.append([])
        for rack in region:
            first[-1].append(n)
            n += len(rack)
    region_w = F.lit([float(sum(map(sum, region))) for region in tree])
    rack_w = F.lit([[float(sum(rack)) for rack in region] for region in tree])
    shard_w = F.lit([[[float(w) for w in rack] for rack in region] for region in tree])
    # Each level is bound once by a one-element transform, so no draw is repeated.
    key = F.coalesce(key.cast("string"), F.lit("\0"))

    def in_region(region: Column) -> Column:
        def in_rack(rack: Column) -> Column:
            shard = _draw(F.get(F.get(shard_w, region), rack), key, F.lit("shard"), region, rack)
            return F.get(F.get(F.lit(first), region), rack) + shard

        rack = _draw(F.get(rack_w, region), key, F.lit("rack"), region)
        return F.get(F.transform(F.array(rack), in_rack), F.lit(0))

    return F.get(F.transform(F.array(_draw(region_w, key, F.lit("region"))), in_region), F.lit(0)).cast("int")


def assign_shards(
    docs: DataFrame, tree: Tree, grown: Tree | None = None, rows_per_bucket: int = 50_000
) -> DataFrame:
    """Shard and slot of every row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard,
    slot (0, 1, 2 ... within the shard, without gaps) and grown_shard, the
    shard after the change to ``grown``.  A null text counts as empty; rows
    with equal or null doc_id go to the same shard and get slots of their own.

    No shard is numbered in one task: rows of a shard are spread over hash
    buckets of about ``rows_per_bucket`` rows, each bucket numbers its rows,
    and the counts of the buckets before it are added.  Buckets go by doc_id and
    text, so that rows without a doc_id are spread too.
    """
    n_shards = sum(len(rack) for region in tree for rack in region)
    buckets = max(1, math.ceil(docs.count() / n_shards / rows_per_bucket))
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    bucket = F.pmod(F.xxhash64(F.lit("slot"), "doc_id", F.crc32(text)), F.lit(buckets)).cast("int")
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        docs.select(place(F.col("doc_id"), tree).alias("shard"), bucket.alias("bucket"))
        .groupBy("shard", "bucket").count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    )
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        place(F.col("doc_id"), tree).alias("shard"), bucket.alias("bucket"),
        (place(F.col("doc_id"), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
    )
    in_bucket = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32")
    return (
        rows.withColumn("rank", F.row_number().over(in_bucket) - 1)
        .join(offsets, ["shard", "bucket"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("rank")).cast("long").alias("slot"),
                "grown_shard")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents on 24 shards in 4 regions, and where they go when a 25th shard joins."""
    tree = even_tree()
    placed = assign_shards(table(spark, data_dir, "documents"), tree, with_new_shard(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
