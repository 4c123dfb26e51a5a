"""Placing rows in shards by descending a weighted tree.

Shards form racks and racks form regions. At each level a key draws one number
per child, scaled by the weight of everything below that child, and follows the
smallest. A draw depends on the key and the child's place alone, so a change of
weight moves keys only into or out of the subtree whose weight changed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_table

# Weights of shards by region and rack.
Tree = list[list[list[float]]]


def even_tree(regions: int, racks: int, shards: int) -> Tree:
    return [[[1.0] * shards for _ in range(racks)] for _ in range(regions)]


def _child(key: Column, place: list[Column], weights: Column) -> Column:
    """Index of the child whose weighted draw is smallest; children of weight 0 are never drawn."""
    def draw(weight: Column, index: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, *place, index), 11)
        return F.struct(F.when(weight > 0, -F.log((bits + 0.5) / float(1 << 53)) / weight)
                        .otherwise(float("inf")).alias("draw"), index.alias("index"))

    return F.array_min(F.transform(weights, draw))["index"]


def shard_of(key: Column, tree: Tree) -> Column:
    """Shard number of ``key``; shards are numbered region by region, rack by rack."""
    def literal(values) -> Column:
        return F.array(*map(literal, values)) if isinstance(values, list) else F.lit(values)

    first, shards = [], 0
    for region in tree:
        first.append([])
        for rack in region:
            first[-1].append(shards)
            shards += len(rack)
    regions = literal([float(sum(map(sum, region))) for region in tree])
    racks = literal([[float(sum(rack)) for rack in region] for region in tree])
    leaves = literal([[[float(w) for w in rack] for rack in region] for region in tree])
    # Each level is bound once by a one-element array, not repeated in the levels below.
    with_region = F.transform(F.array(_child(key, [F.lit("region")], regions)), lambda region: F.struct(
        region.alias("region"), _child(key, [F.lit("rack"), region], F.get(racks, region)).alias("rack")))
    placed = F.transform(with_region, lambda at: F.get(F.get(literal(first), at["region"]), at["rack"]) + _child(
        key, [F.lit("shard"), at["region"], at["rack"]], F.get(F.get(leaves, at["region"]), at["rack"])))
    return F.get(placed, F.lit(0)).cast("int")


def numbered(rows: DataFrame, group: str, order: list[str], cells: int) -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... within each ``group``, without gaps.

    A group is split by hash into ``cells`` parts that are numbered on their
    own and shifted by the rows in the parts before, so no task holds a group.
    """
    from pyspark.sql import Window

    parts = rows.withColumn("cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    before = (parts.groupBy(group, "cell").count()
              .withColumn("before", F.sum("count").over(
                  Window.partitionBy(group).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)))
              .select(group, "cell", F.coalesce("before", F.lit(0)).alias("before")))
    place = F.row_number().over(Window.partitionBy(group, "cell").orderBy(*order)) - 1
    return (parts.withColumn("place", place).join(before, [group, "cell"])
            .withColumn("slot", F.col("before") + F.col("place")).drop("cell", "before", "place"))


def place_documents(documents: DataFrame, tree: Tree, grown: Tree | None = None) -> DataFrame:
    """Shard of every document, by its ``doc_id`` and the tree alone.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of ``text`` plus 16 for the id and
    offset), ``text_crc32``, ``law`` (always ``key``), ``shard``, ``slot`` (the
    row's place in its shard) and ``grown_shard``, the shard under the tree
    ``grown`` (null without one). A null text counts as empty. Rows repeating a
    ``doc_id`` share a shard and have slots of their own; rows without
    ``doc_id`` all go to one shard. Other columns are ignored.
    """
    checkpoint_dir(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    key = F.col("doc_id")
    sized = documents.select(
        "doc_id", (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), shard_of(key, tree).alias("shard"),
        (shard_of(key, grown) if grown else F.lit(None).cast("int")).alias("grown_shard")).checkpoint()
    shards = sum(len(rack) for region in tree for rack in region)
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = numbered(sized, "shard", ["doc_id", "size", "text_crc32"], math.ceil(4 * partitions / shards))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """``documents`` in 40 shards (5 regions of 2 racks), and where they go when a region with one shard joins."""
    tree = even_tree(5, 2, 4)
    return place_documents(read_table(spark, warehouse, "documents"), tree, [*tree, [[1.0]]])
