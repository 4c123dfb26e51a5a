"""Near-duplicate groups against sets compared pair by pair."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from tests.llm.cases import ODD_TEXTS, documents, prose
from tillroll.llm import minhash, textscan
from tillroll.llm.near_dedup import near_duplicates, word_similarity


def shingles(text: str | None, size: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i:i + size]) for i in range(len(words) - size + 1))


def expected(texts: list, size: int, percent: int) -> list[int]:
    sets = [shingles(text, size) for text in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def edited(text: str, seed: int, changes: int) -> str:
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return " ".join(words)


def test_groups_match_pairwise_comparison(spark):
    texts = [prose(i, 80) for i in range(20)]
    # A family whose members are similar to some others only, so that stars alone would miss links.
    texts += [edited(texts[0], 100 + i, i % 7) for i in range(120)]
    texts += [texts[1].upper(), texts[1].replace(" ", "\n "), texts[2], *ODD_TEXTS, "", "a"]
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts), word_similarity(3, 85)).collect()}
    want = expected(texts, 3, 85)
    assert [got[i].component_id for i in range(len(texts))] == want
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles(t, 3)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_repeated_rows_missing_ids_and_no_rows(spark):
    text = prose(5, 40)
    rows = near_duplicates(documents(spark, [text, text, text, None], [3, 3, None, 9])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in rows if r.doc_id) == [
        (3, 3, True), (3, 3, True), (9, 9, True)]
    assert [(r.component_id, r.kept) for r in rows if r.doc_id is None] == [(None, None)]
    assert near_duplicates(documents(spark, [text]).limit(0)).count() == 0


def test_signatures_estimate_similarity():
    left = prose(1, 2000).split(" ")
    right = left[:1500] + prose(2, 500).split(" ")
    piece = textscan.chunk(pa.array([" ".join(left), " ".join(right), "one", "two words", ""]))
    keys = textscan.distinct_keys(*textscan.word_shingles(piece, 1))
    signs = minhash.signatures(keys, 5, 9, minhash.borrow_order(512))
    exact = len(set(left) & set(right)) / len(set(left) | set(right))
    assert abs((signs[0] == signs[1]).mean() - exact) < 0.1
    # One shingle fills every bin; no shingle fills none.
    assert len(np.unique(signs[2])) == 1 and signs[2][0] > 0 and not signs[4].any()
