"""From raw documents to training tokens, stage by stage.

Each stage takes all documents that the one before it kept, as a written table, and returns those that
it keeps itself; the last returns where each document's tokens lie in the token files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm import mixing, passages, queries, shingles, toxicity
from wayfare.llm.tables import sent
from wayfare.sources.sinks import write_table


def _set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all but the ``used`` columns renamed, so that no name clashes with those a stage adds, and all columns as they were."""
    names = [c if c in used else f"kept {i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(f"`{name}`").alias(c) for name, c in zip(names, docs.columns)]


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model gives less than even odds. A null text is judged as an empty one."""
    model = queries.toxicity_model(spark, sf_dir)
    return toxicity.keep_below(docs, model)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar ones; of repeated rows, one. Documents without words stay."""
    docs, given = _set_aside(docs, "doc_id", "text")
    known = shingles.similar_documents(docs.select("doc_id", "text"))
    first = known.where((F.col("n_shingles") == 0) | (F.col("doc_id").eqNullSafe(F.col("component")) & (F.col("text_key") == F.col("first_key"))))
    first = write_table(first.groupBy("doc_id", "text_key").agg(F.count("*").alias("rows"), F.max("n_shingles").alias("words")), "kept-documents")
    keyed = docs.withColumn("text_key", F.xxhash64("text"))

    def chosen(keys: DataFrame) -> DataFrame:
        keys = sent(write_table(keys.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")), "kept-keys"), shingles.SENT_ROWS)
        return keyed.join(keys, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left_semi")

    repeated = (F.col("rows") > 1) & (F.col("words") > 0)
    once = chosen(first.where(repeated)).dropDuplicates(["doc_id", "text_key"])
    return chosen(first.where(~repeated)).unionByName(once).select(given)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than one word in twenty lies in passages of the benchmark. Null and empty texts have no words and stay."""
    docs, given = _set_aside(docs, "text")
    found = passages.find_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~passages.is_contaminated()).select(given)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Where a source's budget ends within a document, the document is taken whole if at least half of it fits.
    Rows that share an id are taken as often as the mix takes them on average, rounded up. Documents without
    words count for no budget and stay as the mix takes them.
    """
    docs, given = _set_aside(docs, "doc_id", "source", "text")
    taken = mixing.mix(docs).withColumn("times", F.col("passes") + (F.col("cut") * 2 >= F.greatest("size", F.lit(1))).cast("long"))
    taken = taken.where("times > 0").groupBy(F.col("doc_id").alias("id"), F.col("source").alias("from")).agg(F.ceil(F.avg("times")).cast("int").alias("times"))
    taken = sent(write_table(taken, "mix"), shingles.SENT_ROWS)
    rows = docs.join(taken, F.col("doc_id").eqNullSafe(F.col("id")) & F.col("source").eqNullSafe(F.col("from")))
    return rows.withColumn("time", F.explode(F.sequence(F.lit(1), F.col("times")))).select(given)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files of all documents; return each one's place, number and checksum of tokens. A null or empty text is its end token alone."""
    return queries.encode_documents(spark, docs)


STAGES = [
    ("toxicity", without_toxic),
    ("similar documents", one_of_each_group),
    ("benchmark passages", without_benchmark),
    ("source mix", mixed),
    ("token files", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each result is written, and read by the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), name)
    return docs
