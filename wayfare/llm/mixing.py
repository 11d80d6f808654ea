"""Mixing sources to target weights: how many words of each document a training mix takes.

Each document gets a random key from its id. Ranges of keys are summed within each source, the sums
run up over the ranges, and then over the documents of a range: so every document knows how many
words of its source come before it, and each source is cut exactly at its budget. A source whose
budget is larger than itself is taken whole as often as it fits, then cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.sources.sinks import write_table

#: Ranges of keys within each source; a source's documents are ordered range by range.
RANGES = 1024
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a whole text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(cycle: tuple[float, ...] = (1, 2, 3)) -> Column:
    """Weights for sources in order of their names by code point, null last, starting over at the end."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*(F.lit(float(w)) for w in cycle)), (place % len(cycle) + 1).cast("int"))


def targets(sizes: DataFrame, weight: Column, most: int = 3) -> DataFrame:
    """(source, source_size, target) for (source, source_size): all words shared out by weight.

    No source gets over ``most`` times its size; what it can't take goes to the others by weight.
    Sorted by how soon they are full, the first source that isn't full sets the share of all others.
    The table has one row per source, so its order is made in one task.
    """
    full = F.col("source_size") * most
    ordered = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    rows = sizes.withColumn("weight", weight).select(
        "source", "source_size", "weight",
        F.sum("source_size").over(Window.partitionBy(F.lit(0))).alias("all"),
        (F.sum(full).over(ordered.rowsBetween(Window.unboundedPreceding, 0)) - full).alias("taken"),
        F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing)).alias("left"),
        F.row_number().over(ordered).alias("place"),
    )
    share = (F.col("all") - F.col("taken")) / F.col("left")
    fits = F.when(share * F.col("weight") <= full, F.struct("place", share.alias("share")))
    shares = rows.withColumn("share", F.min(fits).over(Window.partitionBy(F.lit(0))).share)
    return shares.select("source", "source_size", F.least(full.cast("double"), F.col("share") * F.col("weight")).alias("target"))


def mix(docs: DataFrame, weight: Column | None = None, most: int = 3, seed: int = 17, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """(id, source, size, source_size, target, passes, cut, taken) for each row of ``docs``.

    ``passes``: how often the mix takes the whole document; ``cut``: words it takes once more, less than
    the document's own only where the source's budget ends. taken = passes * size + cut.
    A null text has no words, null is a source of its own, repeated rows count each; documents
    that share an id are ordered by size. An empty table gives no rows.
    """
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
        word_count(F.col(text_col)).alias("size"), F.xxhash64(F.lit(seed), F.col(id_col)).alias("key"),
    )
    # a name that is never null, so that documents without a source meet in joins
    sized = sized.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    sized = write_table(sized.withColumn("range", F.shiftright("key", 54)), "document-sizes")
    ranges = sized.groupBy("name", "source", "range").agg(F.sum("size").alias("words"))
    budgets = targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), cycled_weights() if weight is None else weight, most)
    budgets = budgets.withColumn("name", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source")
    running = Window.partitionBy("name").orderBy("range")
    ranges = ranges.select("name", "range", (F.sum("words").over(running) - F.col("words")).alias("before")).join(budgets, "name")
    within = Window.partitionBy("name", "range").orderBy("key", "size").rowsBetween(Window.unboundedPreceding, 0)
    ordered = sized.withColumn("own_before", F.sum("size").over(within) - F.col("size")).join(ranges, ["name", "range"])
    budget = F.round("target").cast("long")
    whole = F.greatest(F.col("source_size"), F.lit(1))
    left = budget % whole - F.col("before") - F.col("own_before")
    return (
        ordered.withColumn("passes", F.floor(budget / whole))
        .withColumn("cut", F.greatest(F.lit(0).cast("long"), F.least("size", left)))
        .select("id", "source", "size", "source_size", "target", "passes", "cut", (F.col("passes") * F.col("size") + F.col("cut")).alias("taken"))
        .withColumnRenamed("id", id_col)
    )
