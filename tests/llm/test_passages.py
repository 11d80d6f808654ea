"""Benchmark passages against a plain search of every window in every text."""

from __future__ import annotations

import random
import re

from wayfare.llm import passages


def words(text):
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def plain(text, items, size=13):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        asked = words(item_text)
        for i in range(max(1, len(asked) - size + 1) if asked else 0):
            window = asked[i : i + size]
            for at in range(len(own) - len(window) + 1):
                if own[at : at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def made_up():
    draw = random.Random(4)
    vocabulary = ["the", "of", "Été", "été", "a1", "İx", "ſ", "K", "x-y", "end."] + [f"w{i}" for i in range(15)]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", " ", "\n", "... "]) for _ in range(n))
    items = [(i, text(draw.randrange(1, 30))) for i in range(12)] + [(12, ""), (13, None), (13, "the the the"), (14, "!!"), (15, "the the the")]
    docs = []
    for i in range(60):
        parts = [text(draw.randrange(0, 40))]
        for _ in range(draw.randrange(3)):
            copied = (draw.choice(items)[1] or "").split(" ")
            parts += [" ".join(copied[draw.randrange(3) :]).swapcase() if draw.random() < 0.3 else " ".join(copied), text(draw.randrange(9))]
        docs.append((i, draw.choice(["", " ", "("]) + " ".join(parts), "x"))
    return docs + [(None, None, "x"), (60, "", "x"), (60, "...", None), *docs[:4], (61, "the " * 3000, "x")], items


def test_equals_a_plain_search(spark):
    docs, items = made_up()
    tables = spark.createDataFrame(docs, "doc_id long, text string, items string"), spark.createDataFrame(items, "item_id long, text string")
    found = passages.find_passages(*tables).select("doc_id", "text", "n_words", "n_hit", "items").collect()
    assert len(found) == len(docs)
    assert sum(r.n_hit > 0 for r in found) > 20
    for r in found:
        assert (r.n_words, r.n_hit, r["items"]) == plain(r.text, items), r


def test_a_shuffle_gives_the_same(spark, monkeypatch):
    docs, items = made_up()
    tables = spark.createDataFrame(docs, "doc_id long, text string, items string"), spark.createDataFrame(items, "item_id long, text string")
    sent = sorted(map(str, passages.find_passages(*tables).collect()))
    monkeypatch.setattr(passages, "SENT_ROWS", 0)
    assert sorted(map(str, passages.find_passages(*tables).collect())) == sent


def test_no_rows(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert passages.find_passages(docs, items).count() == 0
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in passages.find_passages(one, items).collect()] == [(2, 0, [])]


def test_near_matches(spark):
    items = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "gamma x x alpha x beta"), (2, "alpha beta" + " x" * 30 + " gamma")], "doc_id long, text string")
    rare = passages.rarest_words(docs, passages.windows_of(items))
    assert passages.near_matches(passages.postings_of(docs, rare), rare).count() == 1
