"""Equal texts form one group, however their rows are spread."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import duckdb
import pytest

from tests.helpers import assert_same_rows, rows_of_duck, rows_of_spark
from tests.llm.cases import ODD_TEXTS, documents, prose
from tillroll.llm.exact_dedup import EQUAL_DOCUMENTS_SQL, equal_documents, exact_duplicates


def plain(text: str | None) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_groups_equal_brute_force(spark, keep):
    pick = random.Random(3)
    # Two texts with a long common start, one text that holds a third of all rows, and odd ones.
    base = [prose(i, 60) for i in range(40)] + [prose(1, 500) + " a", prose(1, 500) + " b", "É", "é", "K", "K", *ODD_TEXTS]
    texts = [pick.choice(base) for _ in range(1500)] + ["Hot text"] * 700
    texts = [text.upper() if text and len(text) < 1000 and pick.random() < .2 else text for text in texts]
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[plain(text)].append(i)
    rows = exact_duplicates(documents(spark, texts).repartition(6), keep).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        members = groups[plain(texts[r.doc_id])]
        stays = members[0] if keep == "smallest" else members[-1]
        assert (r.keep_id, r.group_size, r.kept) == (stays, len(members), r.doc_id == stays)
        assert r.text_sha256 == hashlib.sha256(plain(texts[r.doc_id]).encode()).hexdigest()


def test_one_row_stays_where_ids_repeat_or_are_missing(spark):
    rows = exact_duplicates(documents(spark, ["a", "A", "a", "b", "b", None], [4, 4, None, None, None, None])).collect()
    assert sorted((r.group_size, r.keep_id is None, r.kept) for r in rows) == [
        (1, True, True), (2, True, False), (2, True, True), (3, False, False), (3, False, False), (3, False, True)]
    assert exact_duplicates(documents(spark, ["a"]).limit(0)).count() == 0
    with pytest.raises(ValueError):
        exact_duplicates(documents(spark, ["a"]), "newest")


def test_a_group_may_cover_several_tasks(spark):
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = exact_duplicates(documents(spark, ["Same"] * 4000 + ["other", "zebra"])).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert [r.doc_id for r in rows if r.kept and r.group_size == 4000] == [0]
    assert {(r.keep_id, r.group_size) for r in rows} == {(0, 4000), (4000, 1), (4001, 1)}


def test_whole_table_equals_sql(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf001}/documents.parquet')")
    assert_same_rows(rows_of_spark(equal_documents(spark, sf001)), rows_of_duck(con, EQUAL_DOCUMENTS_SQL))
