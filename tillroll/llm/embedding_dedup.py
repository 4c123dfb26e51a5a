"""Near-duplicate vectors by cosine, compared in tiles of 8-bit integers.

Every vector is scaled to length 1 and rounded to 8-bit integers. The rounding
error of each vector is known, so the integer product of two vectors gives a
range that their cosine lies in. Only where the threshold lies in that range is
the cosine computed again in double precision. Vectors are grouped into tiles
around pivots; two tiles whose angles rule out a near pair are never compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import read_table

TILE = 2048
LEVELS = 127


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Integer vectors, their scales, and how far each scaled vector is from the true one of length 1."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1) / LEVELS
    whole = np.rint(unit / scale[:, None])
    error = np.linalg.norm(unit - whole * scale[:, None], axis=1) + 1e-12
    return whole.astype(np.int8), scale, error


def near_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which rows of ``left`` and ``right`` (double precision) have a cosine of ``threshold`` or more.

    ``|cos - product| <= e1 + e2 + e1 * e2`` for rounding errors ``e1`` and
    ``e2``, as both true vectors have length 1.
    """
    (a, a_scale, a_error), (b, b_scale, b_error) = quantised(left), quantised(right)
    # Products of 8-bit integers summed in float32 are exact up to 1,000 dimensions.
    kind = np.float32 if left.shape[1] * LEVELS ** 2 < 1 << 24 else np.float64
    product = (a.astype(kind) @ b.astype(kind).T) * a_scale[:, None].astype(np.float32) * b_scale.astype(np.float32)
    slack = (a_error[:, None] + b_error + a_error[:, None] * b_error).astype(np.float32) + np.float32(1e-6)
    near = product - slack >= threshold
    i, j = np.nonzero(~near & (product + slack >= threshold))
    for low in range(0, len(i), 1 << 16):
        x, y = i[low:low + (1 << 16)], j[low:low + (1 << 16)]
        u, v = left[x], right[y]
        cosine = (u * v).sum(axis=1) / (np.linalg.norm(left, axis=1)[x] * np.linalg.norm(right, axis=1)[y])
        near[x, y] = cosine >= threshold
    return near


def _forest(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that tie the same rows and columns together as all of ``near`` does: pairs of nodes, columns after rows."""
    rows, columns = near.shape
    group = np.arange(rows + columns)
    x, y = np.nonzero(near)
    y = y + rows
    while True:
        low = group.copy()
        np.minimum.at(low, x, group[y])
        np.minimum.at(low, y, group[x])
        low = np.minimum(low, low[low])
        if (low == group).all():
            break
        group = low
    tied = np.flatnonzero(group != np.arange(rows + columns))
    return tied, group[tied]


def _compare(block: pa.Table, threshold: float) -> pa.Table:
    """Links of one pair of tiles: for each vector how many it has, and one that ties it to its group."""
    ids, copies = block.column("id").to_numpy(), block.column("copies").to_numpy()
    side = block.column("side").to_numpy()
    flat = block.column("embedding").combine_chunks()
    vectors = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
    left, right = (np.flatnonzero(side == name) for name in (0, 1))
    alone = not len(right)
    if alone:
        right = left
    near = near_pairs(vectors[left], vectors[right], threshold) if len(left) else np.zeros((0, len(right)), bool)
    if alone:
        np.fill_diagonal(near, False)
    names = np.concatenate([ids[left], ids[right]])
    links = np.concatenate([near @ copies[right], np.zeros(len(right), np.int64) if alone else copies[left] @ near])
    tied_to = names.copy()
    node, root = _forest(near)
    tied_to[node] = names[root]
    kept = (links > 0) | (tied_to != names)
    return pa.table({"id": names[kept], "links": links[kept].astype(np.int64), "tied_to": tied_to[kept]})


def _tiled(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with the nearest pivot of each and its angle to it."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            rows = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            rows = rows.reshape(len(batch), -1)
            cosine = rows @ shared.value.T / np.linalg.norm(rows, axis=1, keepdims=True)
            best = cosine.argmax(axis=1)
            angle = np.arccos(np.clip(cosine[np.arange(len(batch)), best], -1, 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best), pa.array(angle)], [*batch.schema.names, "pivot", "angle"])

    return vectors.select("id", "copies", "embedding").mapInArrow(
        run, f"id long, copies long, embedding {dict(vectors.dtypes)['embedding']}, pivot long, angle double")


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """Link all vectors whose cosine is at least ``threshold`` and group them.

    ``embeddings`` needs ``vec_id`` and ``embedding``; other columns are
    ignored. Returns one row per input row: ``vec_id``, ``n_links`` (other
    vectors it is linked with), ``component_id`` (the smallest ``vec_id``
    reachable over links) and ``kept`` (``vec_id = component_id``).

    A vector that is null, empty or zero, or holds a null or non-finite number,
    is linked with nothing, and so is a row without ``vec_id``. Vectors of
    different lengths are never compared with each other. Equal vectors are
    compared once, however many there are.
    """
    checkpoint_dir(embeddings.sparkSession)
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = (F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    # Adding 0.0 turns -0.0 into 0.0, so that equal vectors have equal digests.
    plain = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
    digest = F.when(usable, F.sha2(F.concat_ws(",", F.transform(plain, lambda x: x.cast("string"))), 256))
    named = rows.select("vec_id", "embedding", digest.alias("digest"))
    distinct = (named.where("digest IS NOT NULL").groupBy("digest")
                .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"),
                     F.first("embedding").alias("embedding")).checkpoint())
    links = []
    for size in [row[0] for row in distinct.select(F.size("embedding")).distinct().collect()]:
        links.append(_links(distinct.where(F.size("embedding") == size), threshold))
    if not links:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.col("vec_id").isNotNull().alias("kept"))
    found = links[0]
    for more in links[1:]:
        found = found.unionByName(more)
    found = found.checkpoint()
    components = connected_components(found.select(F.col("id").alias("a"), F.col("tied_to").alias("b")))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (distinct.select("digest", "id", "copies").join(counts, "id", "left").join(components, "id", "left")
               .select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    return (named.select("vec_id", "digest").join(classes, "digest", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")) & F.col("vec_id").isNotNull()))


def _links(vectors: DataFrame, threshold: float) -> DataFrame:
    """Link counts and group ties of distinct vectors of one length."""
    # About as many pivots as tiles are needed, 1,024 at most.
    pivots = min(-(-vectors.count() // TILE), 1024)
    chosen = vectors.orderBy(F.xxhash64("digest"), "digest").limit(pivots).select("embedding").collect()
    points = np.array([row["embedding"] for row in chosen], np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    placed = _tiled(vectors, points).checkpoint()
    sizes = placed.groupBy("pivot").agg(F.count("*").alias("n"), F.max("angle").alias("reach")).orderBy("pivot").collect()
    # A pivot's vectors fill as many tiles as they need; the list of tiles is split by hash.
    reach = math.acos(min(threshold, 1.0)) + 1e-9
    between = np.arccos(np.clip(points @ points.T, -1, 1))
    partners = {row["pivot"]: [other["pivot"] for other in sizes if between[row["pivot"], other["pivot"]]
                               <= row["reach"] + other["reach"] + reach] for row in sizes}
    tiles = {row["pivot"]: -(-row["n"] // TILE) for row in sizes}
    plan = placed.sparkSession.createDataFrame(
        [(pivot, tiles[pivot], [(other, tiles[other]) for other in partners[pivot]]) for pivot in tiles],
        "pivot long, tiles long, others array<struct<pivot:long,tiles:long>>")
    own = F.struct("pivot", F.pmod(F.xxhash64("id"), F.col("tiles")).alias("tile"))
    seen = (placed.join(F.broadcast(plan), "pivot").withColumn("own", own)
            .withColumn("other", F.explode("others"))
            .withColumn("other", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("other.tiles") - 1), lambda tile: F.struct(
                F.col("other.pivot").alias("pivot"), tile.alias("tile"))))))
    sided = seen.select("id", "copies", "embedding", F.least("own", "other").alias("low"),
                        F.greatest("own", "other").alias("high"),
                        F.when(F.col("own") <= F.col("other"), 0).otherwise(1).alias("side"))
    return sided.groupBy("low", "high").applyInArrow(
        lambda block: _compare(block, threshold), "id long, links long, tied_to long")


def embedding_duplicates(spark: SparkSession, warehouse: str | None) -> DataFrame:
    """Near-duplicate groups of ``embeddings`` at a cosine of 0.9."""
    return near_duplicate_vectors(read_table(spark, warehouse, "embeddings"))
