"""Near-duplicate vectors and components against brute force."""

from __future__ import annotations

import random

import numpy as np

from wayfare.llm import components, embeddings


def groups(ids, links):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_components(spark):
    draw = random.Random(1)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(40)] + [(5000, 5000)]
    ids = {i for link in links for i in link}
    found = components.components(spark.createDataFrame(links, "a long, b long"))
    assert {r.id: r.component for r in found.collect()} == groups(ids, links)
    assert components.components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_lattice_points():
    draw = np.random.default_rng(2)
    points = embeddings.nearest_e8(draw.standard_normal((500, 8)) * 2)
    assert ((points % 2).min(1) == (points % 2).max(1)).all() and (points.sum(1) % 4 == 0).all()
    assert (embeddings.nearest_e8(points / 2) == points).all()


def test_pairs_at_the_threshold_meet():
    draw = np.random.default_rng(4)
    s = embeddings.Settings()
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in draw.standard_normal((2, 4000, 64)))
    b -= (a * b).sum(1, keepdims=True) * a
    near = s.cosine * a + (1 - s.cosine**2) ** 0.5 * b / np.linalg.norm(b, axis=1, keepdims=True)
    met = (embeddings.cells(a, s)[:, :, None] == embeddings.cells(near, s)[:, None, :]).any((1, 2))
    assert met.mean() > 0.99


def check(spark, rows, settings=embeddings.Settings()):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string")
    found = {r.vec_id: r for r in embeddings.near_duplicates(table, settings).collect()}
    usable = {i: np.float32(v).astype(float) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    links = [(a, b) for a in unit for b in unit if a < b and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= settings.cosine]
    counts = {i: 0 for i, _, _ in rows}
    for a, b in links:
        counts[a] += 1
        counts[b] += 1
    assert len(found) == len(rows)
    assert sum(r.n_links for r in found.values()) >= 0.9 * 2 * len(links)
    assert all(r.n_links <= counts[i] for i, r in found.items())
    return found, counts, groups(counts, links)


def vectors():
    draw = np.random.default_rng(3)
    rows = []
    for group in range(30):
        centre = draw.standard_normal(32)
        for _ in range([1, 2, 40][group % 3]):
            rows.append((len(rows), [float(v) for v in centre + 0.1 * draw.standard_normal(32)], "x"))
    rows += [(len(rows) + i, rows[5][1], "x") for i in range(30)]
    odd = [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32, [1.0, 2.0], [2.0, 4.0]]
    return rows + [(len(rows) + i, v, None) for i, v in enumerate(odd)]


def test_links_and_groups(spark):
    found, counts, group = check(spark, vectors())
    assert {i: r.component for i, r in found.items()} == group
    assert sum(found[i].n_links == n for i, n in counts.items()) >= 0.9 * len(counts)


def test_large_cells_are_compared_in_blocks(spark):
    small = embeddings.Settings(block=7)
    found, counts, group = check(spark, vectors(), small)
    whole, _, _ = check(spark, vectors())
    assert {i: r.n_links for i, r in found.items()} == {i: r.n_links for i, r in whole.items()}


def test_no_vectors(spark):
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
