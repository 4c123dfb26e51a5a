"""Near words, forms and roots equal those of a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.cases import ODD_TEXTS, documents
from tillroll.llm.spelling import count_words, spelling_variants, word_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def variants(words: dict[str, int], times: int = 5) -> dict[str, tuple]:
    found = {}
    for word, n in words.items():
        near = sorted((-m, other) for other, m in words.items() if one_edit(word, other))
        form = near[0] if near and -near[0][0] >= times * n else None
        found[word] = (n, len(near), form and form[1], form and -form[0])
    for word, row in found.items():
        root = word
        while found[root][2]:
            root = found[root][2]
        found[word] = (*row, root)
    return found


def made_words(letters: str, lengths: tuple[int, int], number: int, seed: int) -> dict[str, int]:
    """Invented words of few letters, so that many are near."""
    pick = random.Random(seed)
    words = {"".join(pick.choice(letters) for _ in range(pick.randint(*lengths))) for _ in range(number)}
    return {word: int(10 ** pick.uniform(0, 5)) for word in sorted(words)}


@pytest.mark.parametrize("words", [
    made_words("ab", (2, 9), 400, 1), made_words("abé𝒳", (6, 7), 700, 2), made_words("aab", (6, 20), 500, 3),
    {"letter": 1000, "leter": 100, "lettter": 9, "leters": 20, "letters": 700, "lettes": 20, "x" * 5000: 9, "x" * 5001: 50}])
def test_variants_equal_brute_force(spark, words):
    rows = spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert len(rows) == len(words)
    assert {r.word: tuple(r)[1:] for r in rows} == variants(words)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Summer SUMMER summér", "summer-SUMMER ÉTÉété winter", "winter " * 9 + "x", "sum" * 5000, *ODD_TEXTS]
    want = Counter(w for text in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    rows = count_words(documents(spark, texts), 6, 1).collect()
    assert {r.word: r.n for r in rows} == {w: n for w, n in want.items() if len(w) >= 6}
    assert {r.word for r in count_words(documents(spark, texts), 6, 4).collect()} == {"summer", "winter"}


def test_no_words_and_single_letters(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(empty).count() == 0
    rows = spelling_variants(spark.createDataFrame([("a", 9), ("b", 1), (None, 3), ("", 2)], "word string, n long")).collect()
    assert {(r.word, r.n_near, r.form, r.root) for r in rows} == {("a", 0, None, "a"), ("b", 0, None, "b"), (None, 0, None, None), ("", 0, None, "")}
    with pytest.raises(ValueError):
        spelling_variants(empty, times=1)


def test_documents_give_each_word_once(spark, sf0001):
    rows = word_variants(spark, sf0001).select("word").collect()
    assert rows and len({r.word for r in rows}) == len(rows)
