"""Hard negatives against scores of every anchor with every row."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wayfare.llm.negatives import Settings, hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, size int, id string"


def plain(rows, s):
    usable = {(i, label, tuple(v)) for i, label, v in rows if None not in (i, label, v) and v and all(x is not None and abs(x) < 1e300 for x in v)}
    found = []
    for i, label, v in usable:
        if i % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in usable if j != i and len(w) == len(v))
        for score, j, _ in [x for x in scored if x[2] == label][: s.positives]:
            fits = [x for x in scored if x[2] != label and s.percent * -score <= 100 * -x[0] <= 100 * -score]
            found += [(i, j, k + 1, x[1], int(-score), int(-x[0])) for k, x in enumerate(fits[: s.negatives])]
    return sorted(found)


def mined(spark, rows, s):
    table = spark.createDataFrame([(*r, 7, "clash") for r in rows], SCHEMA)
    return sorted(tuple(r) for r in hard_negatives(table, F.col("vec_id") % 10 == 0, s).collect())


def test_equals_all_scores(spark):
    draw = random.Random(5)
    rows = [(i, draw.randrange(3), [float(draw.randrange(-9, 10)) for _ in range(12)]) for i in range(400)]
    # near copies of one anchor, ties, repeated rows, another size, and rows that take no part
    rows += [(400 + i, i % 3, [*rows[10][2][:-1], float(i % 4)]) for i in range(150)] + rows[:30]
    rows += [(600 + i, i % 2, [float(i % 5), 1.0]) for i in range(40)]
    nan, inf = float("nan"), float("inf")
    rows += [(700, 1, None), (710, None, [1.0] * 12), (720, 1, []), (730, 1, [nan] * 12), (740, 1, [inf] * 12), (750, 1, [None] * 12), (760, 1, [0.0] * 12), (None, 1, [9.0] * 12)]
    s = Settings(small=100, lists=5)
    expected = plain(rows, s)
    assert len(expected) > 300
    assert mined(spark, rows, s) == expected


def test_few_rows(spark):
    assert mined(spark, [], Settings()) == []
    assert mined(spark, [(0, 1, [1.0])], Settings()) == []
    assert mined(spark, [(0, 1, [2.0]), (1, 1, [3.0]), (2, 2, [3.0]), (3, 0, [2.0])], Settings()) == [(0, 1, 1, 2, 6, 6)]
