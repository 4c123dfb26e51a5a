"""Near-duplicate vectors against all cosines."""

from __future__ import annotations

import numpy as np

from tillroll.llm import embedding_dedup
from tillroll.llm.embedding_dedup import near_duplicate_vectors, near_pairs


def test_quantised_comparison_never_errs():
    draw = np.random.default_rng(0)
    base = draw.normal(size=(40, 16))
    rows = base[draw.integers(0, 40, 600)] + draw.normal(0, 0.33, (600, 16))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    assert (near_pairs(rows, rows, 0.9) == (unit @ unit.T >= 0.9)).all()


def test_links_and_groups_match_all_pairs(spark, monkeypatch):
    # Small tiles, so that several are compared.
    monkeypatch.setattr(embedding_dedup, "TILE", 64)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(60, 12))
    rows = (base[draw.integers(0, 60, 500)] + draw.normal(0, 0.3, (500, 12))).astype(np.float32).tolist()
    rows += [rows[0]] * 5 + [[-0.0] * 12, [0.0] * 12, None, [], [1.0] * 11 + [None], [float("nan")] * 12, [1.0] * 5]
    frame = spark.createDataFrame([(i + 10, row, 1, 7) for i, row in enumerate(rows)],
                                  "vec_id long, embedding array<float>, label int, n_links int")
    got = {r.vec_id - 10: r for r in near_duplicate_vectors(frame).collect()}
    usable = np.array(rows[:505], float)
    usable /= np.linalg.norm(usable, axis=1, keepdims=True)
    near = usable @ usable.T >= 0.9
    group = np.arange(505)
    while (lower := np.where(near, group, 999).min(axis=1)).tolist() != group.tolist():
        group = lower
    assert [got[i].n_links for i in range(505)] == (near.sum(axis=1) - 1).tolist()
    assert [got[i].component_id - 10 for i in range(505)] == group.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(505, len(rows)))
    assert near_duplicate_vectors(frame.limit(0)).count() == 0
