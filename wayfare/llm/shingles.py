"""Documents that share most of their shingles, found by a prefix-filtered join.

A document's set is its different runs of five words. Sets are ordered rarest shingle first; two sets
with a Jaccard similarity of at least three quarters then share a shingle among the first quarter of
each. Documents meet on those shingles only. Sizes and positions rule out most pairs that meet, counts of
both sets by ranges of hashes bound how far they differ, and what is left is compared in full, once per pair.
Before whole texts move to be compared, sketches that grow with the sets rule out nearly all others.

Groups of near copies are joined without listing their pairs: each document is first compared with a few
leaders that it meets, and later only with documents that aren't yet in its group. Equal texts count as one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.llm.components import components
from wayfare.llm.tables import sent
from wayfare.llm.text import ngrams, slices, words
from wayfare.sources.sinks import write_table

SHINGLE = 5
#: Similarity, in hundredths, from which documents are linked.
LINKED = 75
#: Counters of how common shingles are; several shingles share one, which changes only their order.
COUNTERS = 1 << 21
CHUNK = 1 << 14
SENT_ROWS = 2_000_000
RANGES = 64
#: Numbers of 64 bits that tell how far two sets differ at least.
BITS = 8
#: Numbers of 64 bits, at most, of the sketch that a text takes along where all pairs are sought.
CARRIED = 64
#: Shingles, at most, that a text takes along there, so that a pair is found on one of those it shares.
NAMED = 32
#: Texts of each shingle that others are compared with in one turn, after the first.
LEADERS = 8


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bounds, hashes): the different shingles of text i, ascending, are ``hashes[bounds[i]:bounds[i + 1]]``."""
    text, hashes = ngrams(words(texts), SHINGLE)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    first = np.ones(len(text), bool)
    first[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    text, hashes = text[first], hashes[first]
    return np.searchsorted(text, np.arange(len(texts) + 1)), hashes


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Uses of each counter in one task, in chunks."""
    counts = np.zeros(COUNTERS, "<u4")
    for batch in batches:
        for part in slices(batch, "text"):
            _, hashes = shingle_sets(part.column("text"))
            counts += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype("<u4")
    if counts.any():
        packed = [zlib.compress(c.tobytes(), 1) for c in counts.reshape(-1, CHUNK)]
        yield pa.record_batch([pa.array(np.arange(len(packed), dtype=np.int32)), pa.array(packed, pa.binary())], ["chunk", "counts"])


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the chunks as steps of a quarter of a power of two."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for chunk, packed in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            counts = np.frombuffer(zlib.decompress(packed), "<u4").astype(np.int64)
            total[chunk] = total[chunk] + counts if chunk in total else counts
    steps = [np.rint(4 * np.log2(c + 1)).astype(np.uint8).tobytes() for c in total.values()]
    yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array(steps, pa.binary())], ["chunk", "counts"])


def commonness(texts: DataFrame) -> np.ndarray:
    """How common the shingles of each counter are in all texts: one byte each, so its size never grows."""
    schema = "chunk int, counts binary"
    rows = texts.select("text").mapInArrow(_counted, schema).repartition("chunk").mapInArrow(_summed, schema).collect()
    found = np.zeros((COUNTERS // CHUNK, CHUNK), np.uint8)
    for row in rows:
        found[row["chunk"]] = np.frombuffer(row["counts"], np.uint8)
    return found.reshape(-1)


def _prefixes(common: np.ndarray):
    """The rarest quarter of each set: shingle, node, size of the set, and the shingle's position in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                bounds, hashes = shingle_sets(part.column("text"))
                sizes = np.diff(bounds)
                text = np.repeat(np.arange(len(sizes)), sizes)
                order = np.lexsort((hashes, common[(hashes % np.uint64(COUNTERS)).astype(np.int64)], text))
                position = np.arange(len(hashes)) - np.repeat(bounds[:-1], sizes)
                kept = position <= (sizes - -(-LINKED * sizes // 100))[text]
                text, hashes, position = text[kept], hashes[order][kept], position[kept]
                node = part.column("node").to_numpy()
                yield pa.record_batch(
                    [pa.array(hashes.view(np.int64)), pa.array(node[text]), pa.array(sizes[text].astype(np.int32)), pa.array(position.astype(np.int32))],
                    ["shingle", "node", "size", "position"],
                )

    return run


def _may_link(a: str, b: str) -> Column:
    """Length and positional filters for rows that share a shingle: whether the sets can still be similar enough."""
    size_a, size_b, at_a, at_b = F.col(f"{a}size"), F.col(f"{b}size"), F.col(f"{a}position"), F.col(f"{b}position")
    shared = F.least(at_a, at_b) + 1 + F.least(size_a - at_a, size_b - at_b) - 1
    lengths = F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * LINKED
    return lengths & (shared * (100 + LINKED) >= (size_a + size_b) * LINKED)


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            bounds, _ = shingle_sets(part.column("text"))
            yield pa.record_batch([part.column("id"), part.column("node"), pa.array(np.diff(bounds))], ["id", "node", "n_shingles"])


def sketch(hashes: np.ndarray) -> bytes:
    """Whether an odd number of shingles fall on each bit of a power of two, at least two bits a shingle."""
    size = 1 << max(6, (2 * len(hashes) - 1).bit_length())
    places = (hashes >> np.uint64(32)).astype(np.int64) & (size - 1)
    return np.packbits((np.bincount(places, minlength=size) & 1).astype(np.uint8)).tobytes()


def least_difference(a: bytes, b: bytes) -> int:
    """How many shingles at least are in one of two sets only, by their sketches; the longer is folded to the other's length."""
    a, b = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    return int(np.bitwise_count(np.bitwise_xor.reduce(b.reshape(-1, len(a)), axis=0) ^ a).sum())


def carried(sketch: bytes) -> np.ndarray:
    """A sketch as numbers of 64 bits; one that is too long to take along is folded."""
    longs = np.frombuffer(sketch, np.int64)
    return np.bitwise_xor.reduce(longs.reshape(-1, min(CARRIED, len(longs))), axis=0)


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts that their sketches don't tell apart."""
    for batch in batches:
        differ = np.array([least_difference(a.as_buffer(), b.as_buffer()) for a, b in zip(batch.column("sketch"), batch.column("other_sketch"), strict=True)], np.int64)
        size = batch.column("size").to_numpy().astype(np.int64) + batch.column("other_size").to_numpy()
        yield batch.filter(pa.array(differ * (100 + LINKED) <= size * (100 - LINKED))).select(["a", "b"])


def _bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text, whether an odd number of its shingles fall on each of some hundred bits.

    A bit differs between two texts only where one has a shingle that the other lacks, so two sets differ
    by at least as many shingles as their bits do. Sketches tell larger sets apart in the same way.
    """
    for batch in batches:
        for part in slices(batch, "text"):
            bounds, hashes = shingle_sets(part.column("text"))
            rows = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            odd = np.zeros((part.num_rows, 64 * BITS), np.uint8)
            np.bitwise_xor.at(odd, (rows, (hashes >> np.uint64(32)).astype(np.int64) % (64 * BITS)), 1)
            bits = np.packbits(odd, axis=1).view(np.int64)
            sizes = pa.array(np.diff(bounds).astype(np.int32))
            sketches = pa.array([sketch(hashes[i:j]) for i, j in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())
            longs = pa.array([carried(s.as_buffer()) for s in sketches], pa.list_(pa.int64()))
            columns = ["node", "size", "sketch", "carried", *(f"bits{i}" for i in range(BITS))]
            yield pa.record_batch([part.column("node"), sizes, sketches, longs, *(pa.array(c) for c in bits.T.copy())], columns)


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of texts whose sets are similar enough."""
    for batch in batches:
        for part in slices(batch, "other_text"):
            # each different text of the slice is cut into shingles once
            both = pa.concat_arrays([part.column("text"), part.column("other_text")]).dictionary_encode()
            place = both.indices.to_numpy().reshape(2, -1).T
            bounds, hashes = shingle_sets(both.dictionary)
            spread = np.zeros((len(both.dictionary), RANGES), np.int32)
            np.add.at(spread, (np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), (hashes >> np.uint64(58)).astype(np.int64)), 1)
            size = np.diff(bounds)[place].sum(1)
            most = np.minimum(spread[place[:, 0]], spread[place[:, 1]]).sum(1)
            linked = most * (100 + LINKED) >= size * LINKED
            for i in np.flatnonzero(linked):
                a, b = (hashes[bounds[k] : bounds[k + 1]] for k in place[i])
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked[i] = 100 * shared >= LINKED * (size[i] - shared)
            yield part.filter(pa.array(linked)).select(["a", "b"])


def _beside(pairs: DataFrame, table: DataFrame, columns: list[str]) -> DataFrame:
    """Written pairs (a, b) with these columns of both nodes. The pairs go to the table, so that only rows they name are shuffled."""
    pairs = sent(pairs, SENT_ROWS)
    first = table.select(F.col("node").alias("a"), *columns).join(pairs, "a")
    second = table.select(F.col("node").alias("b"), *(F.col(c).alias(f"other_{c}") for c in columns)).join(pairs, "b")
    return first.join(second, ["a", "b"])


def _alike(pairs: DataFrame, bits: DataFrame) -> DataFrame:
    """The written pairs (a, b) of nodes that neither their bits nor their sketches tell apart."""
    pairs = _beside(pairs, bits, ["size", *(f"bits{i}" for i in range(BITS))]).where(_similar_bits()).select("a", "b")
    pairs = _beside(write_table(pairs, "similar-bits"), bits, ["size", "sketch"]).mapInArrow(_close, "a long, b long")
    return write_table(pairs, "compared-documents")


def _linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The written pairs (a, b) whose sets are similar enough. Only texts that pairs name are moved, equal ones once."""
    named = write_table(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "compared-nodes")
    texts = texts.join(sent(named, SENT_ROWS), "node", "left_semi").dropDuplicates(["node"])
    joined = _beside(pairs, write_table(texts, "compared-texts"), ["text"])
    return write_table(joined.mapInArrow(_compared, "a long, b long"), "document-links")


def _similar_bits() -> Column:
    """Whether the bits of two sets differ in few enough places (see ``_bits``)."""
    differ = reduce(add, (F.bit_count(F.col(f"bits{i}").bitwiseXOR(F.col(f"other_bits{i}"))) for i in range(BITS)))
    return differ * (100 + LINKED) <= (F.col("size") + F.col("other_size")) * (100 - LINKED)


def _similar_sketches() -> Column:
    """The same by the sketches taken along, which grow with the sets, so that long texts are told apart too.

    Sets of similar sizes have sketches of one length, or one of twice the other's, which is folded.
    """
    a, b = F.col("carried"), F.col("other_carried")
    xor = lambda x, y: F.zip_with(x, y, lambda i, j: i.bitwiseXOR(j))
    folded = lambda long, n: xor(F.slice(long, F.lit(1), n), F.slice(long, n + 1, n))
    places = F.when(F.size(a) == F.size(b), xor(a, b)).when(F.size(a) < F.size(b), xor(a, folded(b, F.size(a)))).otherwise(xor(b, folded(a, F.size(b))))
    differ = F.aggregate(places, F.lit(0), lambda total, x: total + F.bit_count(x))
    return differ * (100 + LINKED) <= (F.col("size") + F.col("other_size")) * (100 - LINKED)


def linked_texts(texts: DataFrame) -> DataFrame:
    """(node, component) of every text (node, text) that is similar to another; components are named by a node.

    Every turn compares texts with leaders of the shingles they share, as long as a tenth of the texts
    compared are linked. Then all pairs that share a shingle and aren't in one group are compared.
    """
    postings = texts.mapInArrow(_prefixes(commonness(texts)), "shingle long, node long, size int, position int")
    met = Window.partitionBy("shingle")
    postings = postings.withColumn("least", F.min("node").over(met)).withColumn("most", F.max("node").over(met))
    # most shingles are in one text only
    postings = write_table(postings.where("least <> most").drop("least", "most").distinct(), "shared-shingles")
    postings = write_table(_one_of_each_set(postings), "telling-shingles")
    asked = sent(write_table(postings.select("node").distinct(), "open-documents"), SENT_ROWS)
    columns = [f"bits{i}" for i in range(BITS)]
    bits = texts.join(asked, "node", "left_semi").mapInArrow(_bits, f"node long, size int, sketch binary, carried array<long>, {', '.join(f'{c} long' for c in columns)}")
    bits = write_table(bits.dropDuplicates(["node"]), "document-bits")
    groups = bits.limit(0).select(F.col("node").alias("id"), F.col("node").alias("component"))
    turn, joining = 0, True
    while joining:
        pairs = _alike(_with_leaders(_unresolved(postings, groups), turn), bits)
        found = _linked(pairs, texts)
        # a group's links are as many as its texts from now on
        groups = write_table(components(groups.toDF("a", "b").union(found)), "document-groups")
        turn, joining = turn + 1, found.count() * 10 > pairs.count()
    rest = _unresolved(postings, groups).join(bits.drop("size", "sketch"), "node")
    return components(groups.toDF("a", "b").union(_linked(_alike(_across(rest), bits), texts))).withColumnRenamed("id", "node")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, text_key, n_shingles, component, first_key) for each row of ``docs``.

    ``n_shingles`` is the size of the row's set and ``component`` the smallest id that links lead to, its own
    included; ``text_key`` is a 64-bit hash by which equal texts are known, ``first_key`` that of the text that
    stands for the group. A text of fewer than five words is one shingle; null, empty and blank texts
    have none and link with nothing. Repeated rows link with each other.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("node", F.xxhash64("text"))
    id_type = given.schema["id"].dataType.simpleString()
    sizes = write_table(given.mapInArrow(_sizes, f"id {id_type}, node long, n_shingles long"), "shingle-counts")
    groups = linked_texts(given.where("text is not null").select("node", "text"))
    known = sizes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    alone = F.col("n_shingles") == 0
    first = known.where(~alone).groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "node")).alias("first"))
    known = known.withColumn("component", F.when(~alone, F.col("component"))).join(first, "component", "left")
    return known.select(
        F.col("id").alias(id_col),
        F.col("node").alias("text_key"),
        "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("component"),
        F.when(alone, F.col("node")).otherwise(F.col("first.node")).alias("first_key"),
    )


def _one_of_each_set(postings: DataFrame) -> DataFrame:
    """Postings of one shingle for each different set of texts. Copies share long runs of shingles, which all lead to the same pairs."""
    sets = postings.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("least"), F.max("node").alias("most"), F.bit_xor(F.xxhash64("node")).alias("all"))
    return postings.join(sets.groupBy("n", "least", "most", "all").agg(F.min("shingle").alias("shingle")), "shingle", "left_semi")


def _unresolved(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Postings of the shingles whose texts aren't all in one group yet, with their groups."""
    known = postings.join(groups.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    several = known.groupBy("shingle").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("shingle")
    return write_table(known.join(several, "shingle"), "open-shingles")


def _with_leaders(postings: DataFrame, turn: int) -> DataFrame:
    """Each text with the leaders of its shingles, where they aren't in one group yet; leaders change every turn.

    One leader finds most copies of a text. After that several are drawn, as texts that are still apart
    may be linked with some texts of their group only.
    """
    columns = ("node", "size", "position", "component")
    drawn = (F.min(F.struct(F.xxhash64(F.lit(turn), F.lit(i), "node").alias("draw"), *columns)) for i in range(LEADERS if turn else 1))
    leaders = postings.groupBy("shingle").agg(F.array(*drawn).alias("leaders"))
    leaders = leaders.select("shingle", F.explode(F.array_distinct(F.transform("leaders", lambda x: x.dropFields("draw")))).alias("leader"))
    return _pairs(postings.join(leaders.select("shingle", *(F.col(f"leader.{c}").alias(f"other_{c}") for c in columns)), "shingle"))


def _across(postings: DataFrame) -> DataFrame:
    """All pairs that share a shingle and aren't in one group, unless their bits or sketches tell them apart.

    A pair is made once, on the least shingle that both texts name, or on each that they share if they name none in common.
    """
    named = postings.groupBy("node").agg(F.slice(F.array_sort(F.collect_set("shingle")), 1, NAMED).alias("named"))
    postings = postings.join(named, "node")
    other = postings.select("shingle", *(F.col(c).alias(f"other_{c}") for c in postings.columns if c != "shingle"))
    first = F.array_min(F.array_intersect("named", "other_named"))
    met = postings.join(other, "shingle").where("node < other_node").where(_similar_bits())
    return _pairs(met, _similar_sketches() & (F.coalesce(first, "shingle") == F.col("shingle")))


def _pairs(met: DataFrame, similar: Column | None = None) -> DataFrame:
    apart = met.where("component <> other_component").where(_may_link("", "other_"))
    apart = apart if similar is None else apart.where(similar)
    return write_table(apart.select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b")).distinct(), "document-pairs")
