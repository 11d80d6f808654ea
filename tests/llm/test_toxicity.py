"""Toxicity: held-out accuracy on generated texts, and odd rows. The texts are made up for the test."""

from __future__ import annotations

import random

from wayfare.llm import toxicity


def made_up(n: int, seed: int) -> list[tuple[int, str, int]]:
    draw = random.Random(seed)
    plain = [f"word{i}" for i in range(300)]
    rows = []
    for i in range(n):
        toxic = int(draw.random() < 0.3)
        text = [draw.choice(plain) for _ in range(draw.randrange(5, 80))]
        for _ in range(3 * toxic):
            text.insert(draw.randrange(len(text)), draw.choice(["Rotter,", "BLOCKHEAD!!", "wretch"]))
        rows.append((i, " ".join(text), toxic))
    return rows


def test_unseen_texts_are_told_apart(spark):
    train = spark.createDataFrame(made_up(1500, 1), "doc_id long, text string, label int")
    model = toxicity.fit(train)
    assert 0 < len(model.features) < 2000
    truth = made_up(400, 2)
    unseen = spark.createDataFrame(truth, "doc_id long, text string, label int")
    scores = {r.doc_id: r.score for r in toxicity.score(unseen, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(label) for i, _, label in truth) >= 0.97 * len(truth)


def test_the_sample_is_bounded_and_reruns_agree(spark):
    train = spark.createDataFrame(made_up(300, 3), "doc_id long, text string, label int").repartition(5)
    small = toxicity.Settings(train_rows=100)
    first, second = toxicity.fit(train, small), toxicity.fit(train.repartition(2), small)
    assert list(first.features) == list(second.features) and list(first.weights) == list(second.weights)


def test_odd_rows(spark):
    schema = "doc_id long, text string, label int, score string"
    odd = spark.createDataFrame([(1, None, 1, "x"), (None, "", 0, "x"), (2, "a", None, None), (2, "a", None, None)], schema)
    model = toxicity.fit(odd)
    rows = toxicity.score(odd, model).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    none = toxicity.fit(odd.limit(0))
    assert {r.score for r in toxicity.score(odd, none).collect()} == {0.5}
