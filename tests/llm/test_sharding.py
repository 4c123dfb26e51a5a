"""Placement by a weighted tree: balance, gapless slots and bounded movement."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.llm.cases import ODD_TEXTS, documents
from tillroll.llm.sharding import even_tree, place_documents, shard_of


def test_every_row_has_a_gapless_slot_and_its_size(spark):
    texts = [*ODD_TEXTS, *(f"text {i % 50}" for i in range(2000))]
    ids = [0, 0, None, None, *range(4, len(texts))]
    rows = place_documents(documents(spark, texts, ids), even_tree(2, 2, 3)).collect()
    assert len(rows) == len(texts)
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert set(slots) == set(range(12))
    assert all(sorted(held) == list(range(len(held))) for held in slots.values())
    by_id = {row.doc_id: row for row in rows}
    for i in range(4, len(texts)):
        data = texts[i].encode()
        assert (by_id[i].size, by_id[i].text_crc32) == (len(data) + 16, zlib.crc32(data))
    assert place_documents(documents(spark, ["a"]).limit(0), even_tree(1, 1, 1)).count() == 0


def test_a_new_region_takes_rows_only_into_itself(spark):
    tree = even_tree(5, 2, 4)
    moved = (spark.range(40_000).select(shard_of(F.col("id"), tree).alias("old"),
                                        shard_of(F.col("id"), [*tree, [[1.0]]]).alias("new"))
             .where("old <> new").groupBy("new").count().collect())
    assert [row.new for row in moved] == [40]
    assert 800 < moved[0]["count"] < 1150


def test_weights_set_shares_and_confine_movement(spark):
    tree = [[[1.0, 3.0], [0.0]], [[2.0], [2.0]]]
    heavier = [[[1.0, 3.0], [0.0]], [[2.0], [4.0]]]
    rows = spark.range(40_000).select(shard_of(F.col("id"), tree).alias("old"),
                                      shard_of(F.col("id"), heavier).alias("new")).collect()
    count = Counter(row.old for row in rows)
    assert count[2] == 0
    for shard, weight in enumerate([1, 3, 0, 2, 2]):
        assert abs(count[shard] / 40_000 - weight / 8) < 0.02
    # Region 0 kept its weight, so nothing moves between its own shards or into it.
    assert all(row.new >= 3 for row in rows if row.old != row.new)
