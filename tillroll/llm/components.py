"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node id reachable from every node that has an edge.

    ``edges`` has two long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter, edges with a null end are ignored. Returns
    ``id`` and ``component``.

    Every node is tied to its smallest neighbour, in turn among larger and
    among smaller neighbours, until nothing changes; a long chain takes a
    logarithmic number of turns. Minima are combined before each shuffle, and
    every turn is written to the shared checkpoint folder, so a lost executor
    repeats one turn at most.
    """
    checkpoint_dir(edges.sparkSession)
    links = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (links.select(F.col("v").alias("u"), F.col("u").alias("v"))
                 .join(nearest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # The node's own link to its minimum stays; the others move to that minimum.
        nearest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(nearest, "u").select(
            F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        links = small.select("e.u", "e.v").where("u <> v").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("v").alias("id")).distinct()
    return (links.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .unionByName(roots.select("id", F.col("id").alias("component"))))
