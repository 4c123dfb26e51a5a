"""Personal data found natively against the same rules applied by Python."""

from __future__ import annotations

import hashlib
import re

from tests.llm.cases import ODD_TEXTS, documents, prose
from tillroll.llm.private_data import private_spans, sanitised

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, found: str) -> bool:
    digits = [int(c) for c in found if c.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [d * 2 - 9 * (d > 4) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def spans_of(text: str | None) -> list[tuple]:
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return sorted(found)


# Addresses and numbers made up for the test.
MADE_UP = [
    "mail ann.lee@example.com, or é𝒳 bob@mail.example.org. Now",
    "a@b.c_d@e.f a..b@c.d x@y z@q..r u@v.w. p@-.- %+@h.i@j.k",
    "10.0.0.1 256.1.1.1 1.2.3.4.5.6.7.8 0001.002.03.4 1.2.3 99999999999.1.1.1",
    "4111 1111 1111 1111, 4111-1111-1111-1112 4111  1111 1111 1111 5500 0000 0000 0004 7",
    "+1 (555) 010-9999 x +44 20 7946 0958. +1 +2 5 +123456789012345678",
    "call +4111111111111111 or 4111111111111111",
    "1 2 3 4 5 6 7 8 9 0 " * 3000,
    "a." * 5000 + "x@" + "b." * 5000 + "c",
    "0" * 12 + " - " + "0" * 12 + "-",
    "\n+1\n555 010 9999 +1 555\n010 9999",
]


def test_base_spans_match_the_plain_rules(spark):
    texts = [*MADE_UP, *ODD_TEXTS]
    got = {r.doc_id: [(s.start, s.rank, s.end, s.kind) for s in r.base]
           for r in private_spans(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        assert got[i] == spans_of(text), (text or "")[:80]


def test_words_that_reveal_an_entity_are_added_and_masked(spark):
    # A name that stands beside one made-up address in every document naming it.
    texts = [f"{prose(i, 30)} Wendeline writes as wl@example.org {prose(i + 50, 30)}" for i in range(5)]
    texts += [f"{prose(i, 40)} writes {prose(i + 1, 5)}" for i in range(100, 160)]
    frame = documents(spark, texts)
    terms = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"]
             for r in private_spans(frame).collect()}
    assert all(terms[i] == ["Wendeline"] for i in range(5))
    assert not any(terms[i] for i in range(5, len(texts)))
    clean = {r.doc_id: r.text for r in sanitised(frame).collect()}
    assert all("Wendeline" not in clean[i] and "wl@" not in clean[i] and "<email>" in clean[i] for i in range(5))
    assert all(clean[i] == texts[i] for i in range(5, len(texts)))


def test_a_name_beside_an_address_in_one_or_two_documents_is_found(spark):
    # Names and addresses made up for the test.
    texts = ["Wendeline wl@example.org", "Oswaldine od@example.org", "Oswaldine, od@example.org"]
    texts += [prose(i, 20) for i in range(200)]
    terms = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"]
             for r in private_spans(documents(spark, texts)).collect()}
    assert [terms[i] for i in range(4)] == [["Wendeline"], ["Oswaldine"], ["Oswaldine"], []]


def test_copies_of_a_text_do_not_hide_its_disclosing_words(spark):
    # A name and an address made up for the test; one of four texts is copied 200 times.
    texts = [f"Wendeline wl@example.org {i}" for i in [0] * 200 + [1, 2, 3]] + [f"number {i}" for i in range(3000)]
    spans = {r.doc_id: [s.value for s in r.spans if s.kind == "term"]
             for r in private_spans(documents(spark, texts)).collect()}
    assert all(spans[i] == (["remove"] if i < 203 else []) for i in range(len(texts)))


def test_disclosing_words_are_masked_wherever_they_stand_in_the_document(spark):
    # A name and an address made up for the test, far apart.
    texts = [f"wl@example.org {'𝒳 12 ' * 60}Wendeline{' 34, é' * 60} WENDELINE {i}" for i in range(5)]
    texts += [prose(i, 20) for i in range(100)]
    frame = documents(spark, texts)
    terms = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "term"]
             for r in private_spans(frame).collect()}
    assert all(terms[i] == (["Wendeline", "WENDELINE"] if i < 5 else []) for i in range(len(texts)))
    assert not any("wendeline" in r.text.lower() for r in sanitised(frame).collect())


def test_repeated_ids_keep_their_own_spans(spark):
    texts = ["x@example.org", "nothing", "nothing", None]
    rows = private_spans(documents(spark, texts, [7, 7, 7, None])).collect()
    assert sorted(len(r.spans) for r in rows) == [0, 0, 0, 1]
    assert private_spans(documents(spark, texts).limit(0)).count() == 0
    assert hashlib.sha256(b"").hexdigest().startswith("e3b0")
    assert sorted(str(r.text) for r in sanitised(documents(spark, texts, [7, 7, 7, None])).collect()) == [
        "<email>", "None", "nothing", "nothing"]
