"""Exact percentiles against a brute-force computation, including the bracketed path."""

from __future__ import annotations

import math
import random

import pytest

from wayfare.operators import percentiles
from wayfare.operators.percentiles import (
    CONTINUOUS,
    DISCRETE,
    PercentileRequest,
    approx_percentiles,
    exact_percentiles,
)


def brute(values, p, kind):
    xs = sorted(v for v in values if v is not None)
    n = len(xs)
    if n == 0:
        return None
    if kind == DISCRETE:
        from fractions import Fraction

        return float(xs[max(1, math.ceil(Fraction(repr(p)) * n)) - 1])
    pos = p * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    return xs[lo] + (pos - lo) * (xs[hi] - xs[lo])


def frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x double")


@pytest.mark.parametrize("max_candidates", [1_000_000, 40])
def test_matches_brute_force(spark, max_candidates):
    rng = random.Random(7)
    # Ties, a value held by a third of the rows, NULLs and a long tail.
    values = [float(rng.randint(0, 50)) for _ in range(600)] + [7.0] * 400 + [None] * 30
    values += [rng.expovariate(0.01) for _ in range(200)]
    reqs = [
        PercentileRequest("c90", "x", 0.9, CONTINUOUS),
        PercentileRequest("c10", "x", 0.1, CONTINUOUS),
        PercentileRequest("c50", "x", 0.5, CONTINUOUS),
        PercentileRequest("d90", "x", 0.9, DISCRETE),
        PercentileRequest("d10", "x", 0.1, DISCRETE),
    ]
    got = exact_percentiles(frame(spark, values), reqs, max_candidates=max_candidates)
    for r in reqs:
        assert got[r.name] == pytest.approx(brute(values, r.fraction, r.kind), rel=1e-12), r.name


@pytest.mark.parametrize("side", [0, -1])
def test_missed_brackets_are_narrowed(spark, monkeypatch, side):
    """Sketches that are far off cost passes over the data, but neither exactness nor more values in one task."""
    values, calls = [float(i % 700) for i in range(2000)], []

    def far_off(df, column, shares, error):
        calls.append(df.count())
        if len(calls) > 3:
            return df.stat.approxQuantile(column, shares, error)
        edge = sorted(r[0] for r in df.select(column).distinct().collect())
        return [edge[:50], edge[-50:]][side][:: 49] * (len(shares) // 2)

    monkeypatch.setattr(percentiles, "_sketch", far_off)
    found = exact_percentiles(frame(spark, values), [PercentileRequest("p", "x", 0.5, DISCRETE)], max_candidates=40)
    assert found["p"] == brute(values, 0.5, DISCRETE)
    assert len(calls) >= 4 and calls == sorted(calls, reverse=True) and calls[3] < calls[0]


def test_small_cases(spark):
    reqs = [PercentileRequest("c90", "x", 0.9), PercentileRequest("c10", "x", 0.1),
            PercentileRequest("d90", "x", 0.9, DISCRETE)]
    got = exact_percentiles(frame(spark, [float(i) for i in range(1, 11)] + [None]), reqs)
    assert got["c90"] == pytest.approx(9.1) and got["c10"] == pytest.approx(1.9) and got["d90"] == 9.0
    same = exact_percentiles(frame(spark, [3.0, 3.0, 3.0]), reqs)
    assert same == {"c90": 3.0, "c10": 3.0, "d90": 3.0}
    empty = exact_percentiles(frame(spark, [None, None]), reqs)
    assert empty == {"c90": None, "c10": None, "d90": None}


def test_approx_within_rank_bound(spark):
    rng = random.Random(3)
    values = [rng.random() for _ in range(5000)]
    got = approx_percentiles(frame(spark, values), [PercentileRequest("p", "x", 0.9)], 10_000).first()[0]
    xs = sorted(values)
    lo = xs[math.floor((0.89) * (len(xs) - 1))]
    hi = xs[math.ceil((0.91) * (len(xs) - 1))]
    assert lo <= got <= hi
