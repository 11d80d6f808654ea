"""Near-duplicate embeddings: lattice hashing finds pairs, their cosine decides.

Each table projects unit vectors at random to two times eight dimensions and takes the nearest points
of the lattice E8 as a cell; a vector is also put into the cells across the nearest wall of one of the
two lattices. Vectors that meet in a cell are compared. Large cells are cut into blocks that are compared two by two, and tasks
return how many links each vector has and a tree of each linked group, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.components import components
from wayfare.llm.tables import sent
from wayfare.llm.text import mix
from wayfare.sources.sinks import write_table


@dataclass(frozen=True)
class Settings:
    """``width``: size of the cells; ``block``: vectors of a cell that one task compares with as many others."""

    cosine: float = 0.9
    tables: int = 10
    lattices: int = 2
    width: float = 2.8
    block: int = 1000
    seed: int = 7


def nearest_e8(x: np.ndarray) -> np.ndarray:
    """Twice the nearest point of E8 (whole numbers, or all halves, with an even sum) to each row."""

    def even(y: np.ndarray) -> np.ndarray:
        near = np.rint(y)
        off = y - near
        odd = np.flatnonzero(near.sum(1) % 2)
        worst = np.abs(off[odd]).argmax(1)
        near[odd, worst] += np.where(off[odd, worst] < 0, -1, 1)
        return near

    whole, half = even(x), even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return (2 * np.where(closer[:, None], half, whole)).astype(np.int64)


def cells(unit: np.ndarray, s: Settings) -> np.ndarray:
    """The cells of each row: in every table its own, and for each lattice the one across the nearest wall of it alone."""
    draw = np.random.default_rng(s.seed)
    found = []
    for table in range(s.tables):
        places = [np.full(len(unit), table + 1, np.uint64) for _ in range(1 + s.lattices)]
        for lattice in range(s.lattices):
            x = unit @ draw.standard_normal((unit.shape[1], 8)) / s.width + draw.uniform(0, 1, 8)
            point = nearest_e8(x)
            across = nearest_e8(point / 2 + 1.5 * (x - point / 2))
            places = [_joined(cell, across if k == lattice + 1 else point) for k, cell in enumerate(places)]
        found += places
    return np.stack(found, 1)


def _joined(cell: np.ndarray, point: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        for k in range(8):
            cell = mix(cell * np.uint64(31) + point[:, k].view(np.uint64))
    return cell


def matrix(vectors: pa.Array) -> np.ndarray:
    """The given vectors as rows of unit length, in double precision; all must have the same size."""
    x = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _placed(s: Settings):
    """A row for each vector and cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                found = cells(matrix(part.column("vector")), s)
                # a vector whose cells of a table are partly one is put there once
                found = np.sort(found, axis=1)
                at = np.flatnonzero(np.append(np.ones((len(found), 1), bool), found[:, 1:] != found[:, :-1], axis=1).ravel())
                rows = part.take(pa.array(at // found.shape[1]))
                yield pa.record_batch([pa.array(found.view(np.int64).ravel()[at]), *rows.columns], ["cell", *rows.schema.names])

    return run


def _linked(s: Settings):
    """Compare the vectors of each group of rows with equal keys, which lie next to each other.

    Returns (node, links, root): how many vectors a node links with that it meets in no earlier cell,
    copies counted, and a member of its linked group.
    """

    def compare(rows: pa.Table) -> pa.RecordBatch | None:
        x = matrix(rows.column("vector").combine_chunks())
        near = x @ x.T >= s.cosine
        side, first, second = (rows.column(c).to_numpy() for c in ("block", "left", "right"))
        if first[0] != second[0]:
            near &= side[:, None] != side
        np.fill_diagonal(near, False)
        used = np.flatnonzero(near.any(1))
        if not len(used):
            return None
        near, node, copies = near[np.ix_(used, used)], rows.column("node").to_numpy()[used], rows.column("copies").to_numpy()[used]
        cell, own = rows.column("cell")[0].as_py(), cells(x[used], s).view(np.int64).reshape(len(used), s.tables, 1 + s.lattices)
        links = np.zeros(len(used), np.int64)
        a, b = np.nonzero(np.triu(near))
        for i in range(0, len(a), 50_000):
            p, q = a[i : i + 50_000], b[i : i + 50_000]
            shared = (own[p][..., None] == own[q][:, :, None, :]).any(3)
            counted = np.where(shared, own[p], np.iinfo(np.int64).max).min((1, 2)) == cell
            np.add.at(links, p[counted], copies[q[counted]])
            np.add.at(links, q[counted], copies[p[counted]])
        root, last = np.arange(len(used)), None
        while last is None or (root != last).any():
            last = root
            root = np.minimum(root, np.where(near, root, len(used)).min(1))
        return pa.record_batch([pa.array(node), pa.array(links), pa.array(node[root])], ["node", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            ends = _group_ends(held)
            start = 0
            for end in ends[:-1]:
                if end - start > 1 and (found := compare(held.slice(start, end - start))):
                    yield found
                start = end
            held = held.slice(start)
        if held is not None and held.num_rows > 1 and (found := compare(held)):
            yield found

    return run


def _group_ends(rows: pa.Table) -> np.ndarray:
    keys = [rows.column(c).to_numpy() for c in ("cell", "size", "left", "right")]
    changes = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.append(np.flatnonzero(changes) + 1, rows.num_rows)


def near_duplicates(vectors: DataFrame, settings: Settings = Settings(), id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component) for each row of ``vectors``.

    ``n_links``: other rows found with a cosine of at least ``settings.cosine``; ``component``: the smallest id
    that links lead to, its own included. Null, empty and zero vectors and those with null or
    non-finite parts link with nothing, nor do vectors of different sizes; equal vectors always link.
    """
    given = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    usable = F.coalesce((F.size("vector") > 0) & ~bad & F.exists("vector", lambda v: v != 0), F.lit(False))
    nodes = given.where(usable).groupBy("vector").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    nodes = write_table(nodes.withColumn("node", F.monotonically_increasing_id()).withColumn("size", F.size("vector")), "vectors")
    placed = nodes.select("node", "copies", "size", "vector").mapInArrow(_placed(settings), f"cell long, node long, copies long, size int, vector {nodes.schema['vector'].dataType.simpleString()}")
    # cells with more vectors than one task should compare at once; few, as each takes that many rows
    large = placed.groupBy("cell", "size").agg(F.count("*").alias("n")).where(F.col("n") > settings.block)
    large = sent(write_table(large.select("cell", "size", F.ceil(F.col("n") / settings.block).cast("int").alias("blocks")), "large-cells"), 1_000_000)
    dealt = placed.join(large, ["cell", "size"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    keys = ["cell", "size", "left", "right"]
    dealt = dealt.select("node", "copies", "vector", "cell", "size", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"))
    met = dealt.repartition(*keys).sortWithinPartitions(*keys)
    linked = write_table(met.mapInArrow(_linked(settings), "node long, links long, root long"), "vector-links")
    groups = components(linked.select(F.col("node").alias("a"), F.col("root").alias("b"))).withColumnRenamed("id", "node")
    links = linked.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = known.groupBy("component").agg(F.min("first").alias("smallest"))
    known = known.join(smallest, "component").join(links, "node", "left")
    known = known.select("vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "smallest")
    usable_rows = given.withColumn("vector", F.when(usable, F.col("vector")))
    return usable_rows.join(known, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("smallest", "id").alias("component")
    )
