"""Spelling variants against a search of every possible edit of each word."""

from __future__ import annotations

import random

import pytest

from wayfare.llm import spelling


def plain(used, times=5):
    letters = sorted({c for word in used for c in word})
    found = {}
    for word, n in used.items():
        edits = {word[:i] + c + word[i + k :] for i in range(len(word) + 1) for k in (0, 1) for c in ["", *letters]}
        near = (edits & used.keys()) - {word}
        best = min(((-used[w], w) for w in near), default=(0, None))
        found[word] = (best[1] if -best[0] >= times * n else None, len(near))
    rows = {}
    for word, (form, near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows[word] = (form, root, used[word], near, used[form] if form else None)
    return rows


def forms(spark, used):
    return {r.word: tuple(r)[1:] for r in spelling.spelling_forms(spark.createDataFrame(list(used.items()), "word string, n long")).collect()}


def test_forms_of_random_words(spark):
    draw = random.Random(3)
    used = {"".join(draw.choice("abé") for _ in range(draw.randrange(1, 7))): 5 ** draw.randrange(5) + draw.randrange(3) for _ in range(220)}
    # longer than the walk goes, at its limit and just beyond it, with edits at either end and in the middle
    long = "".join(draw.choice("abc") for _ in range(spelling.WALKED))
    used |= {long: 1000, long + "a": 100, "x" + long: 90, long[:30] + "y" + long[31:]: 5, long[1:]: 6, long + "ab": 7, "y" + long[1:] + "ab": 1}
    assert forms(spark, used) == plain(used)


def test_ties_go_to_the_first_word_and_chains_are_followed(spark):
    used = {"colour": 5000, "coloür": 1000, "coloürs": 200, "coloürz": 200, "coloüs": 3}
    found = forms(spark, used)
    assert found["coloürs"][:2] == ("coloür", "colour")
    assert found["coloüs"][:2] == ("coloür", "colour")
    assert found["colour"][:2] == (None, "colour")


def test_no_words(spark):
    assert forms(spark, {}) == {}
    assert forms(spark, {"alone": 5}) == {"alone": (None, "alone", 5, 0, None)}


def test_words_of_texts(spark):
    texts = [("Colour colour\ncolour-COLOUR colour5",), ("ÉTUDES études " * 3,), (None,), ("",), ("short " * 9,), ("x" * 100_000,)]
    found = spelling.count_words(spark.createDataFrame(texts, "text string"))
    assert {tuple(r) for r in found.collect()} == {("colour", 5)}
    found = spelling.count_words(spark.createDataFrame(texts, "text string"), letters=5, uses=3)
    assert {tuple(r) for r in found.collect()} == {("colour", 5), ("Études", 3), ("études", 3), ("short", 9)}


def test_forms_must_be_more_common(spark):
    with pytest.raises(ValueError):
        spelling.spelling_forms(spark.createDataFrame([("word", 1)], "word string, n long"), times=1)
