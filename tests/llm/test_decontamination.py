"""Benchmark passages in documents, also with words replaced."""

from __future__ import annotations

import random
import re

from tests.llm.cases import ODD_TEXTS, documents, prose
from tillroll.llm.decontamination import MASKS, SHORT_MASK, benchmark_overlaps, contamination, masks_fit, without_overlaps


def _plain_words(text: str | None) -> list[str]:
    return re.findall(r"[a-z0-9\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _overlap(text: str | None, item: str | None) -> bool:
    """Compare every window of a document with every window of a benchmark text."""
    mine, test = _plain_words(text), _plain_words(item)
    size = min(len(test), 13)
    if not size or (size < 4 and len(mine) != size):
        return False
    allowed = 2 if size == 13 else int(size >= 8)
    return any(sum(a != b for a, b in zip(mine[i:i + size], test[j:j + size])) <= allowed
               for i in range(len(mine) - size + 1) for j in range(len(test) - size + 1))


def test_masks_survive_replaced_words():
    assert masks_fit()
    assert not masks_fit(masks=((0, 1, 2, 3, 4, 5),))
    assert all(masks_fit((*MASKS, SHORT_MASK), words, 1) for words in range(8, 13))


def test_passages_are_found_and_clean_documents_left_alone(spark):
    items = [prose(900 + i, 30) for i in range(5)] + ["one two three four five six seven eight nine", "too short", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    passage = items[0].split(" ")[5:18]
    changed = [*passage[:3], "other", *passage[4:9], "else", *passage[10:]]
    worse = ["x1", *changed[1:6], "x2", *changed[7:]]
    texts = [f"{prose(i, 200)} {' '.join(words)} {prose(i + 50, 200)}" for i, words in enumerate(
        [passage, changed, worse, [w.upper() + "," for w in passage], passage[:12], items[5].split(" ")])]
    texts += [items[1], "Too short!", "this is too short", prose(77, 500), *ODD_TEXTS]
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 0), (1, 0), (3, 0), (5, 5), (6, 1), (7, 6)} | ({(4, 0)} & found)
    rows = contamination(documents(spark, [*texts, texts[0]], [*range(len(texts)), 0]), benchmark).collect()
    assert len(rows) == len(texts) + 1 and sum(r.contaminated for r in rows) == len(found) + 1
    assert benchmark_overlaps(documents(spark, texts).limit(0), benchmark).count() == 0
    assert benchmark_overlaps(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_equals_comparing_all_windows(spark):
    pick = random.Random(5)
    items = [prose(i, words) for i, words in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 8, 9, 10, 11, 12, 13, 14, 20, 40])]
    items += ["what is the capital of france", None, "", "?!"]
    texts = []
    for item in items * 4:
        words = _plain_words(item)
        for _ in range(pick.randint(0, 2)):
            if words:
                words[pick.randrange(len(words))] = "changed"
        around = pick.choice([0, 0, 1, 30])
        texts.append(" ".join([*_plain_words(prose(pick.randint(100, 999), around)), *words, *_plain_words(prose(7, around))]))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(documents(spark, texts), benchmark).collect()}
    want = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items) if _overlap(text, item)}
    assert found == want and len(want) > 30


def test_documents_and_benchmark_texts_without_an_id_are_compared(spark):
    item = prose(1, 20)
    benchmark = spark.createDataFrame([(None, item), (None, item)], "item_id long, text string")
    docs = documents(spark, [item, item, prose(2, 50), None, f"so {item}", prose(3, 9)], [None, None, None, None, 4, 5])
    flags = sorted((str(r.doc_id), r.contaminated, r.n_items) for r in contamination(docs, benchmark).collect())
    assert flags == [("4", True, 1), ("5", False, 0), *[("None", False, 0)] * 2, *[("None", True, 1)] * 2]
    left = without_overlaps(docs, benchmark)
    assert left.columns == docs.columns
    assert sorted(str(r.text) for r in left.collect()) == sorted([prose(2, 50), "None", prose(3, 9)])
