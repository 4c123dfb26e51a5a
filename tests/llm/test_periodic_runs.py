"""Periodic passages equal those of a search that tries every period."""

from __future__ import annotations

import hashlib
import random

from tests.llm.cases import ODD_TEXTS, documents
from tillroll.llm.periodic_runs import collapse_runs, document_runs, run_summary


def every_run(words: list[str], min_words: int = 6) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        place = 0
        while place + period < len(words):
            end = place
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - place + period
            if length >= max(min_words, 4 * period):
                found.setdefault((place, length), period)
            place = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_texts() -> list[str]:
    """Invented texts over few and many words, with passages that repeat."""
    pick = random.Random(5)
    texts = []
    for case in range(300):
        size, variety = pick.randint(1, 400), pick.choice([1, 2, 3, 9, 1000])
        words = [f"w{pick.randrange(variety)}" for _ in range(size)]
        for _ in range(case % 4):
            start = pick.randrange(size)
            period = 1 + pick.randrange(1 + (size - start) // 4)
            for i in range(start, min(size, start + period * pick.randint(3, 9) + pick.randint(0, 2))):
                words[i] = words[start + (i - start) % period]
        texts.append("".join(word + pick.choice([" ", "\n", " \t"]) for word in words))
    return texts


def test_runs_and_remaining_text_equal_brute_force(spark):
    texts = [*made_texts(), "a b " * 3, "A a A a A a A a", "é é é é " * 5]
    rows = {r.doc_id: r for r in collapse_runs(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = [word.decode() for word in text.encode().split()]
        runs = every_run(words)
        dropped = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert [tuple(run) for run in rows[i].runs] == runs, text
        assert rows[i].collapsed_text == " ".join(w for place, w in enumerate(words) if place not in dropped)
        assert rows[i].n_words == len(words)


def test_summary_names_the_most_repetitive_run(spark):
    texts = ["x " * 8 + "a b " * 4 + "c", "one two three", None]
    rows = {r.doc_id: r for r in run_summary(collapse_runs(documents(spark, texts))).collect()}
    assert tuple(rows[0])[1:6] == (2, 0, 8, 1, 8000)
    assert rows[0].runs_sha256 == hashlib.sha256(b"0,8,1\n8,8,2\n").hexdigest()
    assert rows[0].collapsed_sha256 == hashlib.sha256(b"x a b c").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[1])[1:7] == (0, None, None, None, None, empty)
    assert (rows[2].runs_sha256, rows[2].collapsed_sha256) == (empty, empty)


def test_odd_rows_keep_their_place(spark):
    ids = [None, 7, 7, *range(10, 10 + len(ODD_TEXTS))]
    texts = ["a a a a a a", "b", "b", *ODD_TEXTS]
    rows = collapse_runs(documents(spark, texts, ids)).collect()
    assert len(rows) == len(texts)
    assert [tuple(r.runs[0]) for r in rows if r.doc_id is None] == [(0, 6, 1)]
    assert {r.collapsed_text for r in rows if r.n_words == 60_000} == {"a b"}
    assert collapse_runs(documents(spark, ["a"]).limit(0)).count() == 0


def test_every_document_has_a_row(spark, sf0001):
    assert document_runs(spark, sf0001).count() == spark.read.parquet(f"{sf0001}/documents.parquet").count()
