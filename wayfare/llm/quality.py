"""Quality rules for documents: counts over each text, and lines that many documents of a host share.

A text that is too short or repeats itself fails by its own counts. Lines that a notable share of a host's
documents have in common (menus, notices, licences) are taken out of the others; a document of which
too little is left fails too. Everything here is DataFrame work.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.tables import sent
from wayfare.sources.sinks import write_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words in the windows that are searched for repetition.
WINDOW = 8
#: Shared lines up to this number, of 16 bytes each, are sent to all tasks; more are joined by a shuffle.
SENT_ROWS = 1_000_000


@dataclass(frozen=True)
class Limits:
    """``share``, ``documents``: a line is shared if at least this share of a host's documents, and so many of them, have it.

    ``left``: the share of its words that a document must keep without shared lines.
    """

    words: int = 20
    repeated_percent: int = 30
    share: float = 0.01
    documents: int = 10
    left: float = 0.3


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, as the only element of an array."""
    return F.transform(F.array(value), use)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda word: word != "")


def _windows(words: Column) -> Column:
    """A hash of every run of ``WINDOW`` words, by hashing neighbours 1, 2 and 4 places apart."""

    def with_next(hashes: Column, places: int) -> Column:
        return F.zip_with(hashes, F.slice(hashes, places + 1, F.greatest(F.lit(0), F.size(hashes) - places)), lambda a, b: F.xxhash64(a, b))

    runs = _bound(with_next(words, 1), lambda two: _bound(with_next(two, 2), lambda four: with_next(four, 4)))
    return F.slice(runs, 1, F.greatest(F.lit(0), F.size(words) - WINDOW + 1))


def _repeated_words(words: Column) -> Column:
    """How many words lie in windows that the text holds at least twice."""

    def covered(starts: Column) -> Column:
        reach = F.transform(starts, lambda at, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - at, F.lit(WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def twice(runs: Column) -> Column:
        same = lambda run, other: F.coalesce(run["hash"] == other["hash"], F.lit(False))
        held = F.filter(runs, lambda run, k: same(run, F.get(runs, k - 1)) | same(run, F.get(runs, k + 1)))
        return F.sort_array(F.transform(held, lambda run: run["at"]))

    def counted(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda hash, at: F.struct(hash.alias("hash"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_bound(_bound(placed, twice), covered))

    return _bound(_windows(words), counted)


def _lines(text: Column) -> Column:
    """(hash, words) of every line with words; case, spacing and the values of numbers don't tell lines apart."""

    def described(words: Column) -> Column:
        plain = F.regexp_replace(F.lower(F.array_join(words, " ")), r"[0-9]+", "0")
        return F.struct(F.xxhash64(plain).alias("hash"), F.size(words).alias("words"))

    found = F.transform(F.split(text, "\n"), lambda line: _bound(_words(line), described))
    return F.filter(found, lambda line: line["words"] > 0)


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``counts`` to ``docs``: words, word_chars, symbols, repeated lines and repeated words of each text, all 0 for a null text."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).alias("words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            _repeated_words(words).alias("repeat_words"),
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    dup_lines = _bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    counted = docs.withColumn("counts", _bound(_words(text), of_words))
    more = {"symbols": F.regexp_count(text, F.lit(SYMBOLS)), "dup_lines": dup_lines}
    return counted.withColumn("counts", F.struct("counts.*", *(value.alias(name) for name, value in more.items())))


def judge(docs: DataFrame, limits: Limits = Limits(), text_col: str = "text", host_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """(id, counts, base_failed, shared_words, kept) for each row of ``docs``.

    ``base_failed``: too few words, or too many of them repeated; ``shared_words``: those in lines that the
    host's documents share. Rows with equal texts count as one document of a host, so copies alone make no line
    shared. Null hosts are one host; null and empty texts have no words and fail.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(host_col).cast("string")).alias("host"), text.alias("text"))
    rows = measure(rows).select("id", "host", F.xxhash64("text").alias("text_key"), "counts", _lines(F.col("text")).alias("lines"))
    rows = write_table(rows.withColumn("row", F.monotonically_increasing_id()), "document-lines")

    known = rows.select("host", "text_key", F.explode(F.array_distinct(F.transform("lines", lambda line: line["hash"]))).alias("hash"))
    uses = known.groupBy("host", "hash").agg(F.count_distinct("text_key").alias("uses")).where(F.col("uses") >= limits.documents)
    hosts = rows.groupBy("host").agg(F.count_distinct("text_key").alias("documents"))
    shared = uses.join(hosts, "host").where(F.col("uses") >= limits.share * F.col("documents")).select("host", "hash")
    shared = sent(write_table(shared, "shared-lines"), SENT_ROWS)

    placed = rows.select("row", "host", F.explode("lines").alias("line")).select("row", "host", "line.hash", "line.words")
    taken = placed.join(shared, ["host", "hash"]).groupBy("row").agg(F.sum("words").alias("shared_words"))
    words = F.col("counts.words")
    failed = (words < limits.words) | (100 * F.col("counts.repeat_words") > limits.repeated_percent * words)
    judged = rows.join(taken, "row", "left").withColumn("shared_words", F.coalesce("shared_words", F.lit(0)))
    return judged.select(
        F.col("id").alias(id_col),
        "counts",
        failed.alias("base_failed"),
        "shared_words",
        (~failed & (words - F.col("shared_words") >= limits.left * words)).alias("kept"),
    )
