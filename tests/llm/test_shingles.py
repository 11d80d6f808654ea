"""Similar documents against brute force over sets of shingles."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from wayfare.llm import shingles


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up():
    draw = random.Random(8)
    text = lambda n: [draw.choice("abcdefghij") + str(draw.randrange(40)) for _ in range(n)]
    passage, rows = text(30), []
    for _ in range(40):
        own = text(draw.randrange(1, 120)) + (passage if draw.random() < 0.6 else [])
        for _ in range(draw.choice([1, 1, 2, 12])):
            changed = [draw.choice("xyz") if draw.random() < draw.choice([0, 0.01, 0.04]) else w for w in own]
            rows.append(draw.choice([" ", "\n"]).join(changed).upper())
    rows += [None, "", " \n", " ", "a b c", "A  b c", "a b", "É b", "é b", "the " * 5000, "the " * 4000]
    draw.shuffle(rows)
    return [(i, t, "x") for i, t in enumerate(rows)] + [(3, rows[3], "x")]


@pytest.fixture(scope="module")
def expected():
    rows = made_up()
    sets = [shingle_set(t) for _, t, _ in rows]
    root = [i for i, _, _ in rows]
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if r == old else r for r in root]
    return sorted((i, len(s), r) for (i, _, _), s, r in zip(rows, sets, root, strict=True))


@pytest.mark.parametrize("sent_rows", [shingles.SENT_ROWS, 0])
def test_equals_brute_force(spark, monkeypatch, expected, sent_rows):
    monkeypatch.setattr(shingles, "SENT_ROWS", sent_rows)
    found = shingles.similar_documents(spark.createDataFrame(made_up(), "doc_id long, text string, node string"))
    assert sorted((r.doc_id, r.n_shingles, r.component) for r in found.collect()) == expected


def test_sketches_never_tell_more_than_the_difference():
    draw = np.random.default_rng(9)
    for _ in range(200):
        shared, a, b = (draw.integers(0, 2**64, draw.integers(1, 900), dtype=np.uint64) for _ in range(3))
        told = shingles.least_difference(shingles.sketch(np.append(shared, a)), shingles.sketch(np.append(shared, b)))
        assert 0 < told <= len(a) + len(b)
        assert shingles.least_difference(shingles.sketch(a), shingles.sketch(a[::-1])) == 0


def test_long_texts_that_share_passages_are_told_apart_before_they_are_paired(spark, monkeypatch):
    draw, written = random.Random(12), {}
    # made up for the test: long texts of passages that each stand in three of them, and a near copy of one
    passages = [" ".join(f"w{draw.randrange(10**9)}" for _ in range(40)) for _ in range(320)] * 3
    draw.shuffle(passages)
    texts = [" ".join(passages[32 * i : 32 * i + 32]) for i in range(30)]
    texts.append(texts[20].rsplit(" ", 100)[0])

    def counted(df, name, write=shingles.write_table):
        table = write(df, name)
        written.setdefault(name, []).append(table.count())
        return table

    monkeypatch.setattr(shingles, "write_table", counted)
    found = shingles.similar_documents(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    assert {r.doc_id: r.component for r in found.collect()} == {i: 20 if i == 30 else i for i in range(31)}
    assert written["document-pairs"][-1] <= 1


def test_sketches_of_any_length_are_compared_alike(spark):
    draw = np.random.default_rng(11)
    rows = []
    for n, m in ((40, 50), (300, 390), (1000, 1030), (9000, 9000), (8000, 10000)):
        a, b = (shingles.sketch(draw.integers(0, 2**64, k, dtype=np.uint64)) for k in (n, m))
        both = [shingles.carried(x) for x in (a, b)]
        told = shingles.least_difference(*(x.tobytes() for x in both))
        # at a limit of a seventh of both sizes: just within it and just beyond
        rows += [(*(x.tolist() for x in both), 7 * told, 0, True), (*(x.tolist() for x in both), 7 * told - 1, 0, False)]
        rows += [(r[1], r[0], *r[2:]) for r in rows[-2:]]
    table = spark.createDataFrame(rows, "carried array<long>, other_carried array<long>, size int, other_size int, expected boolean")
    assert table.where(shingles._similar_sketches() != table["expected"]).count() == 0


def test_no_documents(spark):
    assert shingles.similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_meet_on_one_of_the_shingles_they_share(spark, monkeypatch):
    draw, rows, written = random.Random(10), [], {}
    for i in range(12):
        words = [f"w{draw.randrange(10**6)}" for _ in range(400)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join([*words[:-1], "other"]))]

    def counted(df, name, write=shingles.write_table):
        table = write(df, name)
        written.setdefault(name, []).append(table.count())
        return table

    monkeypatch.setattr(shingles, "write_table", counted)
    found = shingles.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component for r in found.collect()} == {i: i - i % 2 for i in range(24)}
    assert written["open-shingles"][0] == 24
