"""The stages of the corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_what_is_clean(spark, scratch):
    draw = random.Random(9)
    text = lambda n: " ".join(f"w{draw.randrange(2000)}" for _ in range(n))
    question = text(40)
    docs, labels = [], []
    for i in range(400):
        toxic = i % 5 == 0
        docs.append((i, text(60) + " blockhead rotter" * toxic, "en", f"s{i % 3}", 0))
        labels.append((i, 1, int(toxic)))
    copied = docs[1][1]
    docs += [(1000, copied, "en", "s0", 0), (1001, copied + " end", "en", "s1", 0), (1002, question, "en", "s2", 0)]
    docs += [(1003, None, None, None, None), (None, "no id at all", "en", "s0", 0), docs[2], (1004, "", "en", "s0", 0)]
    # columns with the names of some that the stages add
    clashing = {name: 7 for name in ("id", "time", "times", "key", "text_key", "n_words", "row", "size")}
    schema = "doc_id long, text string, lang string, source string, n_chars int" + "".join(f", {name} int" for name in clashing)
    docs = [(*doc, *clashing.values()) for doc in docs]
    spark.createDataFrame(docs, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    table, kept = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, table, scratch).write.parquet(f"{scratch}/{i}")
        table = spark.read.parquet(f"{scratch}/{i}")
        kept.append(sorted(r.doc_id if r.doc_id is not None else -1 for r in table.select("doc_id").collect()))
        assert i == 4 or table.columns == ["doc_id", "text", "lang", "source", "n_chars", *clashing]
        assert i == 4 or table.select(*clashing).distinct().collect() == [tuple(clashing.values())]
    clean = [i for i in range(400) if i % 5]
    assert kept[0] == sorted([-1, 2, *clean, 1000, 1001, 1002, 1003, 1004])
    assert kept[1] == sorted([-1, *clean, 1002, 1003, 1004])
    assert kept[2] == sorted([-1, *clean, 1003, 1004])
    assert set(kept[3]) <= set(kept[2]) and len(kept[3]) > 200
    assert kept[4] == kept[3]


def test_no_documents(spark, scratch):
    empty = lambda schema, name: spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}.parquet")
    empty("doc_id long, text string, lang string, source string, n_chars int", "documents")
    empty("doc_id long, quality int, toxic int", "labels")
    empty("item_id long, text string", "benchmark")
    assert corpus_pipeline.run(spark, scratch).collect() == []
