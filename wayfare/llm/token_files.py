"""Token ids of texts in compact binary blocks, and reading them back.

A block holds consecutive texts. Its ids are numbered by how often the block uses them, so frequent
ids take one byte and rare ones two to four; the lengths stand apart, four to a control byte, and a
table turns each control byte into the places of its four numbers. Blocks carry their own numbering
and can be decoded alone, in any order. They are the rows of a Parquet table, so Spark writes them to
any store and only complete files of successful tasks count.

Columns: ``part`` and ``first`` (the place of the block: its range of ids, and the tokens of that
range before it), ``ids`` and ``lengths`` of its texts, ``used`` (token ids by frequency, 32-bit
little-endian), ``controls`` and ``data``.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.llm.text import slices

BLOCK_BYTES = 4 << 20
#: Lengths, from 1 to 4, of the four numbers that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(used, controls, data) of token ids."""
    counts = np.bincount(ids)
    used = np.flatnonzero(counts)
    used = used[np.argsort(-counts[used], kind="stable")]
    rank = np.zeros(len(counts), "<u4")
    rank[used] = np.arange(len(used))
    numbers = rank[ids]
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.zeros((-(-len(ids) // 4), 4), np.uint8)
    fours.reshape(-1)[: len(ids)] = extra
    controls = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return used.astype("<u4").tobytes(), controls.astype(np.uint8).tobytes(), data.tobytes()


def unpack(used: bytes, controls: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` token ids that ``pack`` was given."""
    sizes = LENGTHS[np.frombuffer(controls, np.uint8)].reshape(-1)[:n]
    starts = np.cumsum(sizes) - sizes
    given = np.frombuffer(data + b"\0\0\0", np.uint8)
    numbers = np.zeros(n, np.uint32)
    for k in range(int(sizes.max(initial=0))):
        numbers |= np.where(sizes > k, given[starts + k], 0).astype(np.uint32) << np.uint32(8 * k)
    return np.frombuffer(used, "<u4")[numbers]


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Pieces(dict):
    """Numbers pieces in the order in which they are first asked for; ``new`` are those not yet encoded.

    A piece follows a space unless it starts with a line break or is given as a tuple of one.
    """

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, piece: str | tuple[str]) -> int:
        self[piece] = place = len(self)
        self.new.append(piece[0] if type(piece) is tuple else piece if piece[0] == "\n" else " " + piece)
        return place


class Encoder:
    """Token ids of whole texts, remembering those of pieces already seen.

    Byte-level vocabularies never join characters across a single space between two others, so such
    texts are cut there and each different piece is encoded once. Other vocabularies get whole texts.
    """

    #: Different pieces that are remembered at most, and how many of them stay when there are more or a task ends.
    REMEMBERED, KEPT = 1_000_000, 1 << 18
    #: Marks that end many words; a word's letters and such marks are never joined.
    MARKS = ".,;:!?%&*$|"
    _LETTERS = _byte_letters()
    #: Space that isn't a single space or line break between two words.
    _UNEVEN = ("  ", " \n", "\n ", "\n\n", *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n"))
    _CUT = re.compile(r"(?<=\S) (?=\S)")

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        import json

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        rules = json.loads(definition)
        before = rules.get("pre_tokenizer") or {}
        self.cuts = (
            before.get("type") == "ByteLevel"
            and before.get("use_regex", True)
            and not before.get("add_prefix_space")
            and not rules.get("normalizer")
            and (rules.get("model") or {}).get("type") == "BPE"
            and not any(" " in t["content"] or t["content"].isalpha() or t["lstrip"] or t["rstrip"] for t in rules.get("added_tokens", ()))
        )
        self.known = _Pieces()
        self.flat, self.ends = array("I"), array("q", [0])

    def forget_rare(self) -> None:
        """Keep only the pieces met first, which frequent ones are among: a worker outlives its tasks, with all that it holds."""
        if len(self.known) > self.KEPT:
            known = _Pieces()
            known.update(islice(self.known.items(), self.KEPT))
            self.known = known
            del self.ends[self.KEPT + 1 :]
            del self.flat[self.ends[-1] :]

    def _pieces(self, text: str) -> list[str | tuple[str]]:
        if not self.cuts:
            return [(text,)]
        if not (text[0] in " \n" or text[-1] in " \n" or any(map(text.__contains__, self._UNEVEN))):
            # only single spaces and line breaks between words; a line break is always a token of its own
            pieces = text.replace("\n", " \n").split(" ")
        else:
            pieces = self._CUT.split(text)
        pieces[0] = (pieces[0],)
        return pieces

    def _learn(self, new: list[str]) -> None:
        """Encode new pieces: words by the vocabulary alone, others by all rules of the tokenizer."""
        words: dict[str, list[int]] = {}
        marks = {"": []}
        flat = self.flat
        for piece in new:
            start = piece[:1] == "\n"
            word = piece[start:].rstrip(self.MARKS) if self.cuts else ""
            if word[word[:1] == " " :].isalpha():
                ids = words.get(word)
                if ids is None:
                    letters = word.encode().decode("latin-1").translate(self._LETTERS)
                    ids = words[word] = [t.id for t in self.model.tokenize(letters)]
                around = piece[:start], piece[start + len(word) :]
                for part in around:
                    if part not in marks:
                        marks[part] = self.tokenizer.encode(part, add_special_tokens=False).ids
                flat.extend(marks[around[0]] + ids + marks[around[1]])
            else:
                flat.extend(self.tokenizer.encode(piece, add_special_tokens=False).ids)
            self.ends.append(len(flat))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each)."""
        if len(self.known) > self.REMEMBERED:
            self.forget_rare()
        pieces: list[str | tuple[str]] = []
        counts = np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            if text:
                own = self._pieces(text)
                counts[i] = len(own)
                pieces += own
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        self._learn(self.known.new)
        self.known.new.clear()
        if not len(at):
            return np.zeros(0, np.uint32), counts
        ends, flat = np.frombuffer(self.ends, np.int64), np.frombuffer(self.flat, np.uint32)
        sizes = ends[at + 1] - ends[at]
        done = np.cumsum(sizes)
        ids = flat[np.arange(int(sizes.sum())) + np.repeat(ends[at + 1] - done, sizes)]
        total = np.append(0, done)[np.append(0, np.cumsum(counts))]
        return ids, np.diff(total)


_ENCODERS: dict[int, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a Python worker."""
    key = zlib.crc32(definition.encode())
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write the token ids of every whole text, each followed by ``end_id``, to the new folder ``path``.

    ``definition`` is the JSON text of a tokenizers file. Texts are in ascending order of their id,
    those without an id first, those that share one by a hash of their text; ranges of ids are
    encoded in parallel. A null or empty text is written as the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = _encoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows in slices(batch, "text", BLOCK_BYTES):
                # a few texts at a time, so that the pieces of a whole block never exist at once
                encoded = [encoder.encode(few.column("text").to_pylist()) for few in slices(rows, "text")]
                ids, lengths = map(np.concatenate, zip(*encoded, strict=True))
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                used, controls, data = pack(ids)
                keys = rows.column("id")
                yield pa.record_batch(
                    [
                        pa.array([part], pa.int32()),
                        pa.array([first], pa.int64()),
                        pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                        pa.array([lengths + 1], pa.list_(pa.int64())),
                        *(pa.array([x], pa.binary()) for x in (used, controls, data)),
                    ],
                    ["part", "first", "ids", "lengths", "used", "controls", "data"],
                )
                first += len(ids)
        encoder.forget_rare()

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).withColumn("tie", F.xxhash64("text"))
    id_type = given.schema["id"].dataType.simpleString()
    ordered = given.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    schema = f"part int, first long, ids array<{id_type}>, lengths array<long>, used binary, controls binary, data binary"
    ordered.mapInArrow(run, schema).write.parquet(path)


def _read(spark: SparkSession, path: str, view: Callable[[bytes], object], kind: pa.DataType, ddl: str) -> DataFrame:
    """(id, start, n_tokens, seen) of each text: ``view`` gets its ids as 32-bit little-endian integers."""
    blocks = spark.read.parquet(path)
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                lengths = row.column("lengths")[0].values.to_numpy()
                ids = unpack(*(row.column(c)[0].as_py() for c in ("used", "controls", "data")), int(lengths.sum()))
                ends = np.append(0, np.cumsum(lengths))
                raw = memoryview(ids.astype("<u4").tobytes())
                yield pa.record_batch(
                    [
                        pa.array(np.full(len(lengths), row.column("part")[0].as_py(), np.int32)),
                        row.column("ids")[0].values,
                        pa.array(ends[:-1] + row.column("first")[0].as_py()),
                        pa.array(lengths),
                        pa.array([view(raw[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], kind),
                    ],
                    ["part", "id", "start", "n_tokens", "seen"],
                )

    texts = blocks.mapInArrow(run, f"part int, id {id_type}, start long, n_tokens long, seen {ddl}")
    # one row for each range of ids
    totals = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return texts.join(F.broadcast(before), "part").select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "seen")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The texts of ``path``: id, start (tokens of all texts before it), n_tokens and tokens (32-bit little-endian ids)."""
    return _read(spark, path, bytes, pa.binary(), "binary").withColumnRenamed("seen", "tokens")


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_tokens``, with the unsigned CRC-32 of the tokens in their place."""
    return _read(spark, path, zlib.crc32, pa.int64(), "long").withColumnRenamed("seen", "crc32")
