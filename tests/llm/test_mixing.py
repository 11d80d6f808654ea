"""Mixing: budgets against a plain calculation, exact cuts, and odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from wayfare.llm import mixing


def shares(sizes: dict, most: int = 3) -> dict:
    """Share out all words by weight; what full sources can't take is shared out again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    total, full = sum(sizes.values()), {}
    while True:
        open_ = [s for s in names if s not in full]
        left = total - sum(full.values())
        given = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        over = [s for s in open_ if given[s] > most * sizes[s]]
        if not over:
            return full | given
        full |= {s: most * sizes[s] for s in over}


def test_every_source_is_cut_at_its_budget(spark):
    draw = random.Random(2)
    rows = []
    for source, n in (("a", 300), ("b", 4), ("B", 30), ("é", 1), ("", 20), (None, 25), ("none", 0), ("empty", 3)):
        for _ in range(n):
            rows.append((len(rows), None if source == "empty" else "w \n" * draw.randrange(60), source, "x"))
    docs = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, source string, size string")
    found = mixing.mix(docs).collect()
    assert len(found) == len(rows) + 5
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.passes * r.size + r.cut
    expected = shares(sizes)
    for source in sizes:
        assert target[source] == pytest.approx(expected[source], rel=1e-9)
        assert abs(taken[source] - target[source]) <= 0.5
    again = mixing.mix(docs.repartition(3)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)


def test_no_documents_and_no_words(spark):
    schema = "doc_id long, text string, source string"
    assert mixing.mix(spark.createDataFrame([], schema)).count() == 0
    rows = mixing.mix(spark.createDataFrame([(1, None, "a"), (None, "", None)], schema)).collect()
    assert [(r.size, r.target, r.taken) for r in rows] == [(0, 0.0, 0)] * 2
