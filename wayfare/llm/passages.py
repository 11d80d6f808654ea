"""Benchmark passages in documents, found through a positional inverted index.

A passage is a window of consecutive words of a benchmark item. Of each window the rarest words in
the documents are looked up: their postings (text, position), moved back by their offsets in the window,
must meet at the same start. The few starts where they do are then compared word by word.

Texts are known by a digest, so copies of one text share their postings, and rows that share or lack
an id are told apart. Everything here is DataFrame work; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.tables import sent
from wayfare.sources.sinks import write_table

WINDOW = 13
#: Rarest words of a window whose postings are intersected.
RAREST = 3
#: Tables up to this many rows are sent to all tasks; larger ones are joined by a shuffle.
SENT_ROWS = 500_000
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII; the first and last may be empty strings."""
    return F.split(F.coalesce(text.cast("string"), F.lit("")), SEPARATORS)


def lower_ascii(word: Column) -> Column:
    """Lower-case A-Z only. ``lower`` is faster, and the same for words that are all ASCII."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, UPPER, LOWER))


def windows_of(items: DataFrame, size: int = WINDOW, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(window, items, words): each different window, with the ids of its items as strings.

    An item with fewer words is one window; without words, or without a text, none.
    """
    words = F.filter(split_words(F.col(text_col)), lambda w: w != "")
    rows = items.select(F.col(id_col).cast("string").alias("item"), F.transform(words, lower_ascii).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - size + 1))
    rows = rows.select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, size))).alias("words"))
    return rows.groupBy("words").agg(F.collect_set("item").alias("items")).select(F.xxhash64(F.array_join("words", " ")).alias("window"), "items", "words")


def _text_key(text: Column) -> Column:
    """A text's digest in 16 bytes; every posting and candidate carries one."""
    return F.unhex(F.md5(text.cast("string").cast("binary")))


def _tokens(docs: DataFrame, text_col: str) -> DataFrame:
    """(text_key, position, word) of every word of every text."""
    text = F.col(text_col).cast("string")
    rows = docs.where(text.isNotNull()).select(_text_key(text).alias("text_key"), split_words(text).alias("words"))
    return rows.select("text_key", F.posexplode("words").alias("position", "word")).withColumn("word", lower_ascii(F.col("word")))


def rarest_words(docs: DataFrame, windows: DataFrame, text_col: str = "text") -> DataFrame:
    """(window, offset, word, bit): the words of each window that the documents use least, each with a bit of its own."""
    spread = windows.select("window", F.posexplode("words").alias("offset", "word"))
    vocabulary = sent(write_table(spread.select("word").distinct(), "passage-words"), SENT_ROWS)
    uses = _tokens(docs, text_col).join(vocabulary, "word").groupBy("word").agg(F.count("*").alias("uses"))
    rarest = Window.partitionBy("window").orderBy(F.coalesce("uses", F.lit(0)), "offset")
    placed = spread.join(uses, "word", "left").withColumn("place", F.row_number().over(rarest) - 1)
    return placed.where(F.col("place") < RAREST).select("window", "offset", "word", F.expr("shiftleft(1, place)").alias("bit"))


def postings_of(docs: DataFrame, words: DataFrame, text_col: str = "text") -> DataFrame:
    """The index: (word, text_key, position) of every use of ``words``; copies of a text count once."""
    found = _tokens(docs, text_col).join(sent(write_table(words.select("word").distinct(), "passage-rare-words"), SENT_ROWS), "word")
    return write_table(found.select("word", "text_key", "position"), "passage-postings")


def _asked(rare: DataFrame) -> DataFrame:
    """Add the bits of all words of a window."""
    return rare.withColumn("asked", F.sum("bit").over(Window.partitionBy("window")).cast("int"))


def phrase_candidates(postings: DataFrame, rare: DataFrame) -> DataFrame:
    """(text_key, window, start) where the rarest words of a window meet at one start."""
    met = postings.join(sent(write_table(_asked(rare), "passage-offsets"), SENT_ROWS), "word")
    met = met.groupBy("text_key", "window", "asked", (F.col("position") - F.col("offset")).alias("start")).agg(F.bit_or("bit").alias("met"))
    return met.where((F.col("met") == F.col("asked")) & (F.col("start") >= 0)).select("text_key", "window", "start")


def near_matches(postings: DataFrame, rare: DataFrame, within: int = 2 * WINDOW) -> DataFrame:
    """(text_key, window) where the rarest words of a window occur in any order within so many words."""
    met = postings.join(_asked(rare), "word")
    # every stretch of ``within`` words begins at some use of one of the words
    ordered = Window.partitionBy("text_key", "window").orderBy("position").rangeBetween(0, within - 1)
    met = met.withColumn("met", F.bit_or("bit").over(ordered))
    return met.where(F.col("met") == F.col("asked")).select("text_key", "window").distinct()


def find_passages(docs: DataFrame, items: DataFrame, size: int = WINDOW, text_col: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add n_words, n_hit and items to ``docs``: words of the text, those inside passages, and whose they are.

    ``items`` holds item ids as strings, sorted. Null and empty texts have no words; rows are kept as they
    come; columns of ``docs`` with the added names are replaced.
    """
    windows = write_table(windows_of(items, size, item_id, item_text), "passage-windows")
    rare = write_table(rarest_words(docs, windows, text_col), "passage-rarest")
    starts = phrase_candidates(postings_of(docs, rare, text_col), rare)
    known = windows.select("window", "items", F.size("words").alias("length"))
    found = starts.join(known, "window").groupBy("text_key").agg(F.collect_list(F.struct("start", "length", "window", "items")).alias("starts"))
    found = write_table(found, "passage-starts")
    starts_found = found.agg(F.coalesce(F.sum(F.size("starts")), F.lit(0)).alias("n")).first()["n"]
    found = F.broadcast(found) if starts_found <= SENT_ROWS else found
    kept = docs.drop("n_words", "n_hit", "items", "text_key", "starts")
    joined = kept.withColumn("text_key", _text_key(F.col(text_col))).join(found, "text_key", "left")

    def same(words: Column, at: Column) -> Column:
        passage = F.slice(words, at.start + 1, at.length)
        return F.xxhash64(F.array_join(F.transform(passage, lower_ascii), " ")) == at.window

    def described(words: Column) -> Column:
        ends = F.when(words[0] == "", 1).otherwise(0) + F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)
        hits = F.filter("starts", lambda at: same(words, at))
        return F.struct((F.size(words) - ends).cast("long").alias("n_words"), hits.alias("hits"))

    # the words are bound once per text, as the only element of an array
    seen = joined.withColumn("seen", F.transform(F.array(split_words(F.col(text_col))), described)[0])
    hits = F.col("seen.hits")
    places = F.array_distinct(F.flatten(F.transform(hits, lambda at: F.sequence(at.start, at.start + at.length - 1))))
    return seen.select(
        *kept.columns,
        F.col("seen.n_words").alias("n_words"),
        F.when(hits.isNull(), 0).otherwise(F.size(places)).cast("long").alias("n_hit"),
        F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform(hits, lambda at: at["items"])))), F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated(one_in: int = 20) -> Column:
    """Whether at least one in so many words of a text lies in passages."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))
