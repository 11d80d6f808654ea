"""Hard negatives for training embeddings: rows of another label that score almost as high as a true partner.

Scores are inner products, found by threshold joins between anchors and blocks of all rows. A block is an
inverted index: lists of values by dimension, the heaviest dimensions first, with the norm that each row
has left behind every few lists. Anchors add up partial scores from the first lists only; the norms left bound
what a row can still reach, and rows whose bounds lie under all thresholds stay out of further lists.
Thresholds start near the highest bound and are lowered until the anchor's window has enough rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.sources.sinks import write_table


@dataclass(frozen=True)
class Settings:
    """``positives`` partners for each anchor, ``negatives`` for each partner, which score at least ``percent`` of it.

    ``small``, ``large``: how many rows an index holds. It is small while there are at most ``few`` of them, so that
    tasks share the work, and large beyond, as every anchor is sent to every index. ``lists``: dimensions added at a time;
    ``together``: anchors that search an index at once.
    """

    positives: int = 5
    negatives: int = 5
    percent: int = 80
    small: int = 4_000
    large: int = 50_000
    few: int = 100
    lists: int = 16
    together: int = 64


def _norms_left(parts: list[np.ndarray]) -> np.ndarray:
    """The norm of each row behind the first 0, 1, 2, ... parts of its dimensions."""
    squares = np.array([(part**2).sum(1) for part in parts] + [np.zeros(len(parts[0]))])
    return np.sqrt(np.cumsum(squares[::-1], 0)[::-1])


class Index:
    """Some rows as lists by dimension."""

    def __init__(self, vectors: np.ndarray, lists: int):
        self.order = np.argsort(-(vectors**2).sum(0), kind="stable")
        cuts = range(0, vectors.shape[1], lists)
        self.parts = [np.ascontiguousarray(vectors[:, self.order[i : i + lists]]) for i in cuts]
        self.lists = lists
        self.left = _norms_left(self.parts)


class Search:
    """Partial scores of some anchors with the rows of an index, continued as far as thresholds ask."""

    def __init__(self, index: Index, anchors: np.ndarray):
        self.index = index
        ordered = anchors[:, index.order]
        self.parts = [ordered[:, i : i + index.lists] for i in range(0, ordered.shape[1], index.lists)]
        self.left = _norms_left(self.parts)
        self.score = np.zeros((len(anchors), index.left.shape[1]))
        self.done = np.zeros(self.score.shape[1], np.int64)
        self.bound = self._most(np.arange(len(self.done)), 0)

    def _most(self, rows: np.ndarray, done: int) -> np.ndarray:
        """The highest scores that rows can reach; a little is added for rounding until all parts are in."""
        if done == len(self.parts):
            return self.score[:, rows]
        return self.score[:, rows] + np.outer(self.left[done] * (1 + 1e-9), self.index.left[done, rows]) + 1e-3

    def complete(self, thresholds: np.ndarray) -> np.ndarray:
        """Finish the scores of every row that can reach the threshold of an anchor; return which rows are finished."""
        for k, part in enumerate(self.parts):
            rows = np.flatnonzero(self.done == k)
            rows = rows[(self.bound[:, rows] >= thresholds[:, None]).any(0)]
            if len(rows):
                self.score[:, rows] += part @ self.index.parts[k][rows].T
                self.done[rows] = k + 1
                self.bound[:, rows] = self._most(rows, k + 1)
        return self.done == len(self.parts)


@dataclass
class Wanted:
    """Rows ``among`` all whose scores with an anchor lie from ``floor`` to ``ceiling``; ``partner`` is the score of the partner they go with."""

    anchor: int
    among: np.ndarray
    floor: float
    ceiling: float = np.inf
    partner: int = 0


def best(search: Search, ids: np.ndarray, wanted: list[Wanted], most: int) -> Iterator[tuple[Wanted, np.ndarray]]:
    """For each of ``wanted`` the ``most`` rows with the highest scores, smaller ids first among equals."""
    tops, share = search.bound.max(1), 1 / 8
    while wanted:
        at = [max(w.floor, w.floor + (1 - share) * (min(w.ceiling, tops[w.anchor]) - w.floor)) for w in wanted]
        lowest = np.full(len(tops), np.inf)
        np.minimum.at(lowest, [w.anchor for w in wanted], at)
        finished, open_ = search.complete(lowest), []
        for w, threshold in zip(wanted, at):
            score = search.score[w.anchor]
            found = np.flatnonzero(finished & w.among & (score >= threshold) & (score <= w.ceiling))
            if len(found) >= most or threshold <= w.floor:
                yield w, found[np.lexsort((ids[found], -score[found]))[:most]]
            else:
                open_.append(w)
        wanted, share = open_, 2 * share


def _joined(s: Settings, wanted, most: int):
    """Rows that ``wanted(rows, anchor, its number)`` asks for, for every anchor of each block; the rows of a block come first, then its anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, rows, index = None, [], None, None
        for batch in batches:
            keys = np.stack([batch.column(c).to_numpy() for c in ("size", "block", "asks")], 1)
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            for start, end in zip(np.append(0, cuts), np.append(cuts, len(keys))):
                part, (size, number, asks) = batch.slice(start, end - start), keys[start]
                if (size, number) != block:
                    block, held, rows, index = (size, number), [], None, None
                if not asks:
                    held.append(part)
                    continue
                if not held:
                    continue
                if index is None:
                    rows = {c: np.concatenate([p.column(c).to_numpy() for p in held]) for c in ("id", "label")}
                    index = Index(np.concatenate([_matrix(p) for p in held]), s.lists)
                for first in range(0, part.num_rows, s.together):
                    some = part.slice(first, s.together)
                    anchors, search, found = some.select(["id", "label", "scores"]).to_pylist(), Search(index, _matrix(some)), []
                    asked = [w for k, anchor in enumerate(anchors) for w in wanted(rows, anchor, k)]
                    for w, rest in best(search, rows["id"], asked, most):
                        found += [(anchors[w.anchor]["id"], w.partner, rows["id"][i], _long(search.score[w.anchor, i])) for i in rest]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], [], []))], ["anchor", "partner_score", "id", "score"])

    return run


def _matrix(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)


def _long(score: float) -> int:
    return min(int(score), 2**63 - 1)


def _partners(rows: dict[str, np.ndarray], anchor: dict, number: int) -> list[Wanted]:
    return [Wanted(number, (rows["label"] == anchor["label"]) & (rows["id"] != anchor["id"]), 0)]


def _negatives(s: Settings):
    def wanted(rows: dict[str, np.ndarray], anchor: dict, number: int) -> list[Wanted]:
        among = rows["label"] != anchor["label"]
        return [Wanted(number, among, -(-s.percent * score // 100), score, score) for score in set(anchor["scores"])]

    return wanted


def _first(found: DataFrame, most: int, *keys: str) -> DataFrame:
    ordered = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ordered)).where(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, settings: Settings = Settings(), id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``is_anchor`` holds.

    An anchor's positives are the rows of its label that score highest with it; the negatives of each are the
    highest-scoring rows of other labels between ``percent`` of the positive's score and that score. Smaller ids come first
    among equal scores. ``vector_col`` holds whole numbers; scores are exact below 2^53. Rows with a null id or
    label, or an empty vector or one with null or non-finite parts, take no part; vectors of different sizes aren't
    compared; equal rows count once. Positives that score below 0 have no negatives, as no score lies in their range.
    """
    given = vectors.select(F.col(id_col).alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), is_anchor.alias("asks"))
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    given = given.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~bad)
    given = write_table(given.distinct().withColumn("size", F.size("vector").cast("long")), "labelled-vectors")
    count = given.count()
    blocks = max(1, min(ceil(count / settings.small), max(settings.few, ceil(count / settings.large))))
    number = F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")
    none = F.array().cast("array<long>").alias("scores")
    rows = given.select("size", number, F.lit(0).cast("long").alias("asks"), "id", "label", none, "vector")
    asked = given.where("asks").select("size", "id", "label", "vector")

    def join(anchors: DataFrame, wanted, most: int) -> DataFrame:
        """Every block meets every anchor."""
        everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block")
        anchors = anchors.select("size", everywhere, F.lit(1).cast("long").alias("asks"), "id", "label", "scores", "vector")
        met = rows.unionByName(anchors).repartition(blocks, "size", "block").sortWithinPartitions("size", "block", "asks")
        return met.mapInArrow(_joined(settings, wanted, most), "anchor long, partner_score long, id long, score long")

    partners = _first(join(asked.withColumn("scores", none), _partners, settings.positives), settings.positives, "anchor")
    partners = write_table(partners.select("anchor", F.col("id").alias("positive"), F.col("score").alias("partner_score")), "positives")
    scores = partners.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("partner_score").alias("scores"))
    found = _first(join(asked.join(scores, "id"), _negatives(settings), settings.negatives), settings.negatives, "anchor", "partner_score")
    return partners.join(found, ["anchor", "partner_score"]).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        F.col("partner_score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
