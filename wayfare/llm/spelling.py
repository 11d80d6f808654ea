"""Spelling variants: words one edit apart, and the common word that each rare one stands for.

All words are kept as a trie in a table of edges (node, letter), a node being the letters that lead to it.
Each word walks the trie from its middle: states (word, position, node, edits) meet the edges of their
node level by level, may leave the word's own path once by a letter more, fewer or other, and become a pair when
they end at another word. Edits in the first half are found the same way from the other end, in the trie of
the reversed words. So states branch only deep in the trie, where nodes have few letters.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.sources.sinks import write_table

LETTERS = "[A-Za-zÀ-ÿ]"
#: Different words that a task counts before it passes their numbers on.
HELD_WORDS = 500_000
#: Longer words are compared by halves, so that the number of levels stays small.
WALKED = 64


def lowered(text: str) -> str:
    """``text`` with A-Z lower-cased, other letters as they are."""
    return text.encode().lower().decode()


def count_words(texts: DataFrame, text_col: str = "text", letters: int = 6, uses: int = 5) -> DataFrame:
    """(word, n): runs of letters, A-Z lower-cased, of at least ``letters`` letters and ``uses`` uses in all texts."""
    run = re.compile(f"{LETTERS}{{{letters},}}")

    def passed_on(counts: Counter[str]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([lowered(word) for word in counts], pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                counts.update(run.findall(text.as_py() or ""))
                if len(counts) > HELD_WORDS:
                    yield passed_on(counts)
                    counts.clear()
        yield passed_on(counts)

    words = texts.select(F.col(text_col).cast("string").alias("text")).mapInArrow(counted, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= uses)


def _letter(word: str, place: Column) -> Column:
    """The letter after ``place`` letters; empty at the end of the word."""
    return F.substring(F.col(word), place + 1, F.lit(1))


def _spelled(words: DataFrame) -> DataFrame:
    """(word, middle): each word forwards after ``>`` and backwards after ``<``, and where its second half begins."""
    half = F.floor(F.char_length("word") / 2).cast("int")
    forwards = F.struct(F.concat(F.lit(">"), "word").alias("word"), (half + 1).alias("middle"))
    backwards = F.struct(F.concat(F.lit("<"), F.reverse("word")).alias("word"), (F.char_length("word") - half + 1).alias("middle"))
    return words.select(F.inline(F.array(forwards, backwards)))


def _walk(words: DataFrame) -> DataFrame:
    """(word, near) for words of up to ``WALKED`` letters."""
    spelled = write_table(_spelled(words), "spelled-words")
    length = F.char_length("word")
    # a word that is one letter shorter enters the trie up to one level higher
    depths = F.explode(F.sequence(F.greatest(F.lit(1), F.col("middle") - 1), length)).alias("depth")
    edges = spelled.select("word", depths).select("depth", F.substring("word", F.lit(1), F.col("depth")).alias("node"), _letter("word", F.col("depth")).alias("letter"))
    edges = write_table(edges.distinct().repartition("depth", F.pmod(F.hash("node"), F.lit(16))), "trie", "depth")
    first, last = spelled.agg(F.min("middle"), F.max(length)).first()

    states, ended = None, []
    for depth in range(first or 0, (last or -1) + 1):
        entering = spelled.where(F.col("middle") == depth).select("word", F.col("middle").alias("place"), F.substring("word", F.lit(1), F.col("middle")).alias("node"), F.lit(0).alias("edits"))
        states = entering if states is None else states.unionByName(entering)
        states = write_table(_step(states, edges.where(F.col("depth") == depth).select("node", "letter")), "trie-states")
        ended.append(states.where("ended").select("word", F.col("node").alias("near")))
        states = states.where("not ended").drop("ended")
    if not ended:
        return words.select("word", F.col("word").alias("near")).limit(0)
    pairs = ended[0]
    for more in ended[1:]:
        pairs = pairs.union(more)
    plain = lambda c: F.when(F.col(c).startswith("<"), F.reverse(F.substring(c, 2, WALKED + 1))).otherwise(F.substring(c, 2, WALKED + 1)).alias(c)
    return pairs.select(plain("word"), plain("near"))


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Move all states along the edges of their nodes; ``ended`` states are at the end of another word."""
    here, own = F.col("place"), F.col("edits") == 0
    state = lambda place, node, edits, ended=False: F.struct(place.alias("place"), node.alias("node"), F.lit(edits).alias("edits"), F.lit(ended).alias("ended"))
    # a letter of the word that the other lacks: passed over without leaving the node
    stay = F.array(F.struct("place", "node", "edits"))
    skip = F.array(F.struct((here + 1).alias("place"), "node", F.lit(1).alias("edits")))
    states = states.select("word", F.inline(F.when(own & (_letter("word", here) != ""), F.concat(stay, skip)).otherwise(stay)))
    states = states.withColumn("next", _letter("word", here)).withColumnRenamed("node", "at")
    met = states.join(edges, (F.col("at") == F.col("node")) & (own | (F.col("next") == F.col("letter")))).drop("node")
    child, letter, following = F.concat("at", "letter"), F.col("letter"), F.col("next")
    moves = (
        F.when((letter == following) & (letter != ""), F.when(own, F.array(state(here + 1, child, 0))).otherwise(F.array(state(here + 1, child, 1))))
        .when(letter == following, F.when(own, F.array().cast(MOVES)).otherwise(F.array(state(here, F.col("at"), 1, True))))
        .when(letter == "", F.array().cast(MOVES))
        .when(following == "", F.array(state(here, child, 1)))
        .otherwise(F.array(state(here, child, 1), state(here + 1, child, 1)))
    )
    return met.select("word", F.inline(moves))


MOVES = "array<struct<place:int,node:string,edits:int,ended:boolean>>"


def _halves(words: DataFrame) -> DataFrame:
    """(word, near) for longer words: one edit leaves the first or the second half as it is."""
    length = F.char_length("word")
    sizes = F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2)).cast("array<int>"))
    keys = F.flatten(F.transform(sizes, lambda k: F.array(F.concat(F.lit(">"), F.substring(F.col("word"), F.lit(1), k)), F.concat(F.lit("<"), F.substring(F.col("word"), length - k + 1, k)))))
    keyed = words.select("word", F.explode(keys).alias("half"))
    other = keyed.withColumnRenamed("word", "near")
    return keyed.join(other, "half").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near): every two of the different ``words`` that one inserted, deleted or replaced letter tells apart, both ways round."""
    short = words.where(F.char_length("word") <= WALKED).select("word")
    # a word at the limit may be near one beyond it
    long = words.where(F.char_length("word") >= WALKED).select("word")
    return _walk(short).union(_halves(long)).distinct()


def _followed(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms from each word ends, by doubling the steps until none leads on."""
    links = write_table(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), F.col("onward").isNotNull().alias("moved"))
        links = write_table(links, "spelling-roots")
        if links.where("moved").isEmpty():
            return links.select("word", "root")
        links = links.select("word", "root")


def spelling_forms(words: DataFrame, times: int = 5) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for a table of different words with their numbers of uses ``n``.

    ``form``: the most used near word (of ties the first), if used at least ``times`` times (2 or more) as often;
    ``root``: the last of the forms that lead on from the word, or the word itself.
    """
    if times < 2:
        raise ValueError("a form must be used more often than the word, or forms could lead in circles")
    words = write_table(words.select("word", "n").where(F.col("word").isNotNull()), "words")
    used = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    # the least of (-n, word) is the most used near word, the first in order of code points among equals
    near = near_words(words).join(used, "near").groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    found = words.join(near, "word", "left").withColumn("is_form", F.coalesce(-F.col("best.n") >= times * F.col("n"), F.lit(False)))
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("is_form"), F.col("best.near")).alias("form"), F.when(F.col("is_form"), -F.col("best.n")).alias("form_n"))
    found = write_table(found, "spelling-forms")
    roots = _followed(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
