"""Toxicity and quality on generated texts that the models did not see."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.cases import ODD_TEXTS, documents, prose
from tillroll.llm.joins import hash_limit
from tillroll.llm.quality import GOOD, POOR, SILENT, quality_model, quality_scores, rule_accuracies
from tillroll.llm.toxicity import toxicity_model, toxicity_scores

# Stand-ins for insults, made up for the test.
INSULTS = ["zorgwump", "quibblefrot", "snarkwudge"]


def toxic_text(seed: int, insults: list[str]) -> str:
    pick, words = random.Random(seed), prose(seed, 60).split(" ")
    for _ in range(4):
        words.insert(pick.randrange(len(words)), pick.choice(insults))
    return " ".join(words)


def test_toxicity_ranks_unseen_texts_and_misspellings(spark):
    texts = [toxic_text(i, INSULTS) if i % 3 == 0 else prose(i, 60) for i in range(300)]
    labelled = documents(spark, texts)
    model = toxicity_model(labelled, labelled.selectExpr("doc_id", "IF(doc_id % 3 = 0, 1, 0) AS toxic"))
    fresh = [toxic_text(1000 + i, ["zorgwummp", "quiblefrot"]) for i in range(30)] + [prose(2000 + i, 60) for i in range(30)]
    rows = {r.doc_id: r.score for r in toxicity_scores(documents(spark, [*fresh, *ODD_TEXTS]), model).collect()}
    assert len(rows) == 60 + len(ODD_TEXTS) and all(0 <= score <= 1 for score in rows.values())
    assert np.mean([rows[i] > rows[j] for i in range(30) for j in range(30, 60)]) > 0.95
    assert toxicity_scores(documents(spark, fresh).limit(0), model).count() == 0


def test_without_labelled_texts_all_score_alike(spark):
    frame = documents(spark, ["a", "b", None])
    labels = spark.createDataFrame([(7, 1), (8, 0), (9, None), (None, 1)], "doc_id long, toxic int")
    for known, share in ((labels, 0.5), (labels.limit(0), 0.0)):
        rows = toxicity_scores(frame, toxicity_model(frame, known)).collect()
        assert len(rows) == 3 and all(abs(r.score - share) < 1e-3 for r in rows if r.doc_id < 2)
    assert toxicity_scores(frame.limit(0), toxicity_model(frame.limit(0), labels)).count() == 0


def test_sample_limits_hold_at_every_size():
    draw = np.random.default_rng(3).integers(-(1 << 63), 1 << 63, 200_000, dtype=np.int64)
    for total in (1, 100, 5000, 200_000):
        chosen = (draw[:total] <= hash_limit(2000, total)).sum()
        assert chosen == total if total <= 2000 else abs(chosen - 2000) < 200


def test_rule_accuracies_recover_the_hidden_class():
    draw = np.random.default_rng(1)
    hidden = draw.random(20_000) < 0.2
    right = np.array([0.95, 0.9, 0.8])
    votes = np.where(draw.random((20_000, 3)) < right, hidden[:, None], ~hidden[:, None]).astype(int)
    votes[draw.random((20_000, 3)) < 0.2] = SILENT
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance = rule_accuracies(patterns, counts.astype(float))
    assert {GOOD, POOR, SILENT} == set(np.unique(patterns))
    assert ((chance[place.ravel()] > 0.5) == hidden).mean() > 0.93


def test_quality_rejects_junk_and_keeps_prose(spark):
    def junk(i: int) -> str:
        words = prose(i, 80).split(" ")
        return " ".join([w + "%%%" for w in words] if i % 2 else [words[0]] * 80)

    texts = [junk(i) if i % 4 == 0 or i % 4 == 1 and i % 8 == 1 else prose(i, 80) for i in range(240)]
    frame = documents(spark, [*texts, *ODD_TEXTS])
    rows = {r.doc_id: r.quality for r in quality_scores(frame, quality_model(frame)).collect()}
    poor = [i for i, text in enumerate(texts) if "%%%" in text or len(set(text.split(" "))) == 1]
    good = [i for i in range(240) if i not in poor]
    assert np.mean([rows[i] < 0.5 for i in poor]) > 0.9 and np.mean([rows[i] >= 0.5 for i in good]) > 0.98
    assert [rows[240 + i] for i in (0, 1, 2)] == [0, 0, 0]
    empty = frame.limit(0)
    assert quality_scores(empty, quality_model(empty)).count() == 0
