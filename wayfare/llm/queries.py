"""Corpus queries: each takes the session and a folder of tables and applies one operator to a whole table."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import embeddings, hosts, mixing, passages, pii, quality, secrets, shingles, token_files, toxicity
from wayfare.llm.spans import counted, listed, of_kinds
from wayfare.sources.sinks import new_table_path

#: Which pages are wanted.
URL_RULES = [
    hosts.Rule("allow", "com"),
    hosts.Rule("block", "example.com", "/en/"),
    hosts.Rule("allow", "www.example.com", "/en/"),
    hosts.Rule("block", "net", "/es/"),
    hosts.Rule("block", "net", "/fr/"),
]
TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(doc_id: str, folds: int) -> Column:
    """The part, from 0 to ``folds`` - 1, that a document belongs to; by its id, so reruns agree."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)) % folds


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per known format, a digest of those spans, and all spans."""
    found = secrets.find_secrets(_table(spark, folder, "documents"))
    base = of_kinds(F.col("spans"), secrets.BASE_KINDS)
    return found.select(
        "doc_id",
        *(counted(F.col("spans"), kind).alias(f"n_{kind}") for kind in secrets.BASE_KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def personal_data_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of those spans, and all spans."""
    found = pii.find_personal_data(_table(spark, folder, "documents"))
    base = of_kinds(F.col("spans"), pii.BASE_KINDS)
    return found.select(
        "doc_id",
        *(counted(F.col("spans"), kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Model:
    """The model learnt from the labelled documents outside the held-out fifth."""
    labels = _table(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label")).where(_fold("doc_id", 5) != 0)
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return toxicity.fit(documents.join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and whether it was held out from training."""
    scored = toxicity.score(_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return scored.select(
        "doc_id",
        (_fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights 1, 2, 3 in turn."""
    mixed = mixing.mix(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "passes", "cut")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is wanted: by the longest rule that fits, else by its host's reputation."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    judged = hosts.judge(pages, URL_RULES, hosts.is_thin(F.col("html")))
    return judged.select("page_id", "host", "path", "rule", "verdict", "at_least")


def tokenizer_definition(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The text of a tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def encode_documents(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Write the token files of ``documents``, read them back and describe each document's tokens."""
    path = new_table_path(spark, "tokens")
    token_files.write_tokens(documents, path, tokenizer_definition(), END_ID)
    return token_files.read_checksums(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.col("crc32").alias("ids_crc32"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Place, number and checksum of each document's token ids, read from the files written of all documents."""
    return encode_documents(spark, _table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = passages.find_passages(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        passages.is_contaminated().alias("contaminated"),
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """How many embeddings each one links with at a cosine of 0.9, its group, and whether it stands for the group."""
    found = embeddings.near_duplicates(_table(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", F.col("component").alias("component_id"), (F.col("vec_id") == F.col("component")).alias("kept"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of each document: all that three quarters of shared shingles link it with, directly or not."""
    found = shingles.similar_documents(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each document is worth keeping: by its own counts, then by what is left of it without lines its source repeats."""
    judged = quality.judge(_table(spark, folder, "documents"))
    names = {"n_words": "words", "word_chars": "word_chars", "n_symbols": "symbols", "n_dup_lines": "dup_lines", "n_repeat_words": "repeat_words"}
    counts = (F.col("counts")[part].cast("long").alias(name) for name, part in names.items())
    return judged.select("doc_id", *counts, "base_failed", "kept", "shared_words")
