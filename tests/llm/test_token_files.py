"""Token files: exact round trips against encoding whole texts, and the order of texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from wayfare.llm import queries, token_files


@pytest.fixture(scope="module")
def definition() -> str:
    return queries.tokenizer_definition()


def test_numbers_round_trip():
    draw = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 1), (5, 3), (1000, 50_000), (9999, 300), (200_000, 150_000)):
        ids = draw.integers(0, top, n)
        assert (token_files.unpack(*token_files.pack(ids), n) == ids).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_as_whole_texts(name):
    definition = queries.tokenizer_definition(name=name)
    plain, encoder = Tokenizer.from_str(definition), token_files.Encoder(definition)
    draw = random.Random(3)
    parts = ["the", " ", "  ", "\n", "\t", "é", "don't", "12", ",", "\u00a0", "\u2003", "\x1c", "\x85", "<|endoftext|>", "ß", "日本", "_", "\u200b", "👍", "Word.", "ŒUVRE!!", "naïve%%%", "ª"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(12))) for _ in range(3000)]
    ids, lengths = encoder.encode([None, *texts])
    assert lengths[0] == 0
    ends = np.cumsum(lengths)
    for text, a, b in zip(texts, ends[:-1], ends[1:], strict=True):
        assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_a_worker_keeps_few_pieces_between_tasks(definition, monkeypatch):
    monkeypatch.setattr(token_files.Encoder, "KEPT", 50)
    plain, encoder = Tokenizer.from_str(definition), token_files.Encoder(definition)
    texts = [" ".join(f"the word{i * k}" for i in range(40)) for k in range(1, 9)]
    expected = [i for text in texts for i in plain.encode(text, add_special_tokens=False).ids]
    for _ in range(3):
        assert encoder.encode(texts)[0].tolist() == expected
        assert len(encoder.known) > 50
        encoder.forget_rare()
        assert len(encoder.known) == len(encoder.ends) - 1 == 50
        assert len(encoder.flat) == encoder.ends[-1]


def test_files_hold_every_text_in_order(spark, scratch, definition):
    rows = [(5, "five of them", "x"), (None, "no id", "x"), (2, None, None), (2, "two", "x"), (2, "two", "x"), (9, "", "x"), (-1, "w " * 40_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    token_files.write_tokens(docs, f"{scratch}/t", definition, 2)
    read = sorted(token_files.read_tokens(spark, f"{scratch}/t").collect(), key=lambda r: r.start)
    assert [r.id for r in read] == [None, -1, 2, 2, 2, 5, 9]
    plain = Tokenizer.from_str(definition)
    expected = sorted(tuple(plain.encode(t or "", add_special_tokens=False).ids) + (2,) for _, t, _ in rows)
    assert sorted(tuple(np.frombuffer(r.tokens, "<u4").tolist()) for r in read) == expected
    assert all(a.start + len(a.tokens) // 4 == b.start for a, b in zip(read, read[1:])) and read[0].start == 0


def test_no_documents(spark, scratch, definition):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/t", definition, 2)
    assert token_files.read_tokens(spark, f"{scratch}/t").count() == 0
