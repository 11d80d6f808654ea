"""Quality rules against plain counts of each text, and lines shared within a host."""

from __future__ import annotations

import random
import re
from collections import Counter

from wayfare.llm import quality

SPACES = "\x20\x09\x0a\x0b\x0c\x0d"


def plain(text):
    text = text or ""
    words = re.findall(rf"[^{SPACES}]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often, hit = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            hit |= set(range(i, i + 8))
    lines = [line for line in text.split("\n") if re.search(rf"[^{SPACES}]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def test_counts(spark):
    draw = random.Random(2)
    texts = [None, "", " \n\n", "one", "a " * 7, "a " * 8, "a " * 9, "a b c d e f g h " * 2, "| <é😀> #\r\n| <é😀> #\r\n", "\x00 \x1f x\n x\n x", "long words " * 30_000]
    texts += ["".join(draw.choice("abc") + draw.choice([" ", " ", "\n", "\t\x0b"]) for _ in range(draw.randrange(80))) for _ in range(60)]
    rows = quality.measure(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).select("doc_id", "counts.*")
    for r in rows.collect():
        assert (r.words, r.word_chars, r.symbols, r.dup_lines, r.repeat_words) == plain(texts[r.doc_id])


def judged(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row string, host string, counts string")
    return {r.doc_id: r for r in quality.judge(docs, quality.Limits(**options)).collect()}


def body(i, words=25):
    letters = lambda n: chr(97 + n // 10) + chr(97 + n % 10)
    return " ".join(letters(i) + letters(k) for k in range(words))


def test_documents_depleted_of_shared_lines(spark):
    notice = "All  rights reserved 20{}, " + " ".join(f"notice{k}" for k in range(60))
    rows = [(i, f"{body(i, 60)}\n{notice.format(i)}", "a") for i in range(12)]
    rows += [(20, f"{body(20, 20)}\n{notice.upper().format(5)}", "a"), (21, f"{body(21, 20)}\n{notice.format(5)}", "b"), (22, "too short", "a")]
    found = judged(spark, [(*r, None, "x", None) for r in rows])
    assert all(found[i].kept and found[i].shared_words == 64 for i in range(12))
    assert not found[20].kept and not found[20].base_failed
    # the same line isn't shared on the other host
    assert found[21].kept and found[21].shared_words == 0
    assert found[22].base_failed and not found[22].kept


def test_copies_alone_make_no_line_shared(spark):
    rows = [(i, body(0), None, None, None, None) for i in range(40)] + [(None, body(1), None, None, None, None), (None, None, None, None, None, None)]
    found = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, source string, row string, host string, counts string")).collect()
    assert len(found) == 42
    assert sum(r.kept for r in found) == 41
    assert judged(spark, []) == {}
