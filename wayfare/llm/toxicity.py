"""Toxicity of texts: logistic regression over hashed word n-grams and skip-grams, fitted by FTRL-proximal.

Each coordinate has its own learning rate, and the L1 term keeps most weights at exactly zero, so the
fitted model is a short list of (feature, weight) that every task receives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.text import ALNUM, mix, slices, words


@dataclass(frozen=True)
class Settings:
    """``train_rows``: labelled texts that the fit uses at most, chosen by a hash of their id."""

    bits: int = 20
    train_rows: int = 16_000
    passes: int = 3
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 8.0
    l2: float = 0.1


@dataclass(frozen=True)
class Model:
    """Weights other than zero by feature, ascending, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self, bits: int) -> np.ndarray:
        full = np.zeros(1 << bits)
        full[self.features] = self.weights
        return full


def features(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature) for every word, word pair and pair around one word, repeats included."""
    found = words(texts, ALNUM)
    h = found.hashes
    text = np.repeat(np.arange(len(found.bounds) - 1, dtype=np.int64), np.diff(found.bounds))
    rows, keys = [text], [h]
    with np.errstate(over="ignore"):
        for gap in (1, 2):
            same = text[gap:] == text[:-gap]
            rows.append(text[gap:][same])
            keys.append(mix(h[:-gap][same] * np.uint64(2 * gap + 1) + h[gap:][same]))
    return np.concatenate(rows), (np.concatenate(keys) >> np.uint64(64 - bits)).astype(np.int64)


def _feature_lists(bits: int):
    """Distinct features of each text, as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows, keys = features(part.column("text"), bits)
                pairs = np.unique((rows << bits) | keys)
                ends = np.searchsorted(pairs, np.arange(1, part.num_rows) << bits)
                lists = np.split((pairs & ((1 << bits) - 1)).astype("<u4"), ends)
                packed = pa.array([x.tobytes() for x in lists], pa.binary())
                yield pa.record_batch([part.column("rank"), part.column("label"), packed], ["rank", "label", "features"])

    return run


def _ftrl(s: Settings):
    """Fit in one task on the bounded sample; yields the weights other than zero, the bias as feature -1."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for b in batches:
            rows += zip(b.column("rank").to_pylist(), b.column("label").to_pylist(), b.column("features").to_pylist(), strict=True)
        rows.sort()
        size = 1 << s.bits
        z, n = np.zeros(size + 1), np.zeros(size + 1)
        for _ in range(s.passes):
            for _, label, packed in rows:
                at = np.append(np.frombuffer(packed, "<u4").astype(np.int64), size)
                w = _weights(z[at], n[at], s)
                g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
                step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / s.alpha
                z[at] += g - step * w
                n[at] += g * g
        w = _weights(z, n, s)
        kept = np.flatnonzero(w[:-1])
        yield pa.record_batch([pa.array(np.append(kept, -1)), pa.array(np.append(w[kept], w[-1]))], ["feature", "weight"])

    return run


def _weights(z: np.ndarray, n: np.ndarray, s: Settings) -> np.ndarray:
    return np.where(np.abs(z) <= s.l1, 0.0, (np.sign(z) * s.l1 - z) / ((s.beta + np.sqrt(n)) / s.alpha + s.l2))


def fit(labelled: DataFrame, settings: Settings = Settings(), id_col: str = "doc_id", text_col: str = "text", label_col: str = "label") -> Model:
    """Learn from labelled texts (1: toxic). Rows without a label are skipped; null texts are empty.

    With no labelled rows every score is 0.5.
    """
    chosen = (
        labelled.where(F.col(label_col).isNotNull())
        .select(F.xxhash64(F.col(id_col)).alias("rank"), F.col(label_col).cast("int").alias("label"), F.col(text_col).cast("string").alias("text"))
    )
    # the cut by rank reads no texts
    last = chosen.select("rank").orderBy("rank").offset(settings.train_rows).limit(1)
    cut = [r["rank"] for r in last.collect()]
    if cut:
        chosen = chosen.where(F.col("rank") < cut[0])
    lists = chosen.mapInArrow(_feature_lists(settings.bits), "rank long, label int, features binary")
    rows = lists.repartition(1).mapInArrow(_ftrl(settings), "feature long, weight double").toPandas().sort_values("feature")
    weights, keys = rows["weight"].to_numpy(), rows["feature"].to_numpy()
    return Model(keys[1:], weights[1:], float(weights[0])) if len(rows) else Model(keys, weights, 0.0)


def _scores(texts: pa.Array, weights: np.ndarray, bias: float, bits: int) -> np.ndarray:
    rows, keys = features(texts, bits)
    used = weights[keys] != 0
    pairs = np.unique((rows[used] << bits) | keys[used])
    total = bias + np.bincount(pairs >> bits, weights[pairs & ((1 << bits) - 1)], len(texts))
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def score(docs: DataFrame, model: Model, bits: int = Settings.bits, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) for each row of ``docs``: the probability that its whole text is toxic.

    A null or empty text has no features and gets the bias alone; repeated rows are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.dense(bits)
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch([part.column("id"), pa.array(_scores(part.column("text"), weights, model.bias, bits))], ["id", "score"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(run, f"id {id_type}, score double").withColumnRenamed("id", id_col)


def keep_below(docs: DataFrame, model: Model, limit: float = 0.5, bits: int = Settings.bits, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose whole text scores less than ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = model.dense(bits)
        for batch in batches:
            for part in slices(batch, text_col):
                yield part.filter(pa.array(_scores(part.column(text_col), weights, model.bias, bits) < limit))

    return docs.mapInArrow(run, docs.schema)
