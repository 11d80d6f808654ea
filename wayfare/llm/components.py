"""Connected components of a graph of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.sources.sinks import write_table


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the links (a, b): the smallest id that links lead to, its own included.

    Each step moves links to smaller ids, so a few steps leave every id linked to its component's
    smallest. Steps are groupings with a minimum and a join; each result is written, and the steps end
    when a result repeats. Links of an id with itself are ignored unless it has no others.
    """
    links = write_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    alone = links.where("a = b").select("a", "b")
    links, last = links.where("a > b"), None
    while True:
        now = links.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if now == last or not now["n"]:
            break
        last = now
        # large star: larger neighbours of each id move to the smallest of its neighbours and itself
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # small star: each id and its smaller neighbours move to the smallest of them
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = links.join(least, "a").select("b", "m").where("b > m").union(least).distinct().toDF("a", "b")
        links = write_table(links, "links")
    found = links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b")).union(alone)
    return found.groupBy("id").agg(F.min("component").alias("component"))
