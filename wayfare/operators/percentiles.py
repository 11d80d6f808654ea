"""Exact and approximate population percentiles that never gather a whole column in one task.

Spark's exact ``percentile`` merges a map of every distinct value in one task, so its memory
grows with the data. ``exact_percentiles`` instead selects order statistics in a few distributed
passes:

1. Count the non-NULL values of each column (one aggregate).
2. Turn each requested fraction into the 0-based ranks it needs: the continuous percentile at
   ``p`` interpolates between ranks ``floor(p(n-1))`` and ``ceil(p(n-1))``; the discrete one takes
   rank ``ceil(p n) - 1``. Fractions are handled as exact rationals.
3. If a column has more than ``max_candidates`` values, bracket each rank with two values from
   ``approxQuantile`` (Greenwald-Khanna, rank error at most ``eps n``), then count exactly how many
   values fall below and inside each bracket. A rank that lies outside is sought again among the values
   on its side of the bracket, until it is found or few enough values are left.
4. Inside each bracket, collapse equal values with a partial aggregate, order the (bounded)
   distinct values with a window and pick the value whose cumulative count covers the rank.

Every task handles either partial aggregates or one bracket of at most ``max_candidates``
distinct values, whatever the size of the population; ties collapse before they travel, so a
value held by a third of all rows costs one row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CONTINUOUS = "continuous"
DISCRETE = "discrete"


@dataclass(frozen=True)
class PercentileRequest:
    """Percentile ``fraction`` of ``column``, reported as ``name``."""

    name: str
    column: str
    fraction: float
    kind: str = CONTINUOUS


@dataclass(frozen=True)
class _Target:
    group: int
    column: str
    rank: int


def _exact_fraction(p: float) -> Fraction:
    # The decimal form the caller wrote (0.9), not the nearest binary double.
    return Fraction(repr(float(p)))


def _ranks(req: PercentileRequest, n: int) -> tuple[int, int, Fraction]:
    p = _exact_fraction(req.fraction)
    if not 0 <= p <= 1:
        raise ValueError(f"fraction {req.fraction} is outside [0, 1]")
    if req.kind == DISCRETE:
        r = max(1, math.ceil(p * n)) - 1
        return r, r, Fraction(0)
    if req.kind != CONTINUOUS:
        raise ValueError(f"unknown percentile kind {req.kind!r}")
    pos = p * (n - 1)
    lo = math.floor(pos)
    return lo, math.ceil(pos), pos - lo


def non_null_counts(columns) -> list:
    """Aggregates counting the non-NULL values of each column, named ``n:<column>``."""
    return [F.count(F.col(c)).alias(f"n:{c}") for c in sorted(set(columns))]


def exact_percentiles(
    df: DataFrame,
    requests: list[PercentileRequest],
    max_candidates: int = 200_000,
    counts: dict[str, int] | None = None,
) -> dict[str, float | None]:
    """Exact percentiles of columns of ``df``, NULLs skipped; ``None`` for an empty column.

    ``counts`` (non-NULL values per column) saves the counting pass when the caller already ran
    ``non_null_counts`` in an aggregate of its own.
    """
    columns = sorted({r.column for r in requests})
    if counts is None:
        row = df.agg(*non_null_counts(columns)).first()
        counts = {c: row[f"n:{c}"] for c in columns}
    n_of = {c: int(counts[c]) for c in columns}

    # Ranks each column needs, deduplicated into selection targets.
    plan: dict[str, tuple[int, int, Fraction]] = {}
    targets: dict[tuple[str, int], _Target] = {}
    for req in requests:
        n = n_of[req.column]
        if n == 0:
            continue
        lo, hi, frac = _ranks(req, n)
        plan[req.name] = (lo, hi, frac)
        for r in (lo, hi):
            if (req.column, r) not in targets:
                targets[(req.column, r)] = _Target(len(targets), req.column, r)

    values = _select_ranks(df, list(targets.values()), n_of, max_candidates)
    out: dict[str, float | None] = {}
    for req in requests:
        if req.name not in plan:
            out[req.name] = None
            continue
        lo, hi, frac = plan[req.name]
        x_lo = values[(req.column, lo)]
        x_hi = values[(req.column, hi)]
        out[req.name] = x_lo if frac == 0 else x_lo + float(frac) * (x_hi - x_lo)
    return out


@dataclass(frozen=True)
class _Range:
    """Where the value of a rank lies: ``n`` values between ``low`` and ``high`` (no bound if None), after ``below`` others."""

    target: _Target
    n: int
    below: int = 0
    low: float | None = None
    high: float | None = None
    closed: bool = False

    def holds(self) -> Column:
        """Whether a row's value is in the range; the bounds belong to it only if ``closed``."""
        x = F.col(self.target.column).cast("double")
        inside = x.isNotNull()
        if self.low is not None:
            inside &= x >= self.low if self.closed else x > self.low
        if self.high is not None:
            inside &= x <= self.high if self.closed else x < self.high
        return inside


def _sketch(df: DataFrame, column: str, shares: list[float], error: float) -> list[float]:
    return df.stat.approxQuantile(column, shares, error)


def _bracketed(df: DataFrame, ranges: list[_Range], max_candidates: int) -> list[_Range]:
    """For each of ``ranges`` a closed range around its rank by a sketch, with exact counts; the rank may still lie outside."""
    alike: dict[tuple, list[_Range]] = {}
    for r in ranges:
        alike.setdefault((r.target.column, r.low, r.high), []).append(r)
    found = []
    for (column, *_), rs in alike.items():
        n = rs[0].n
        error = max_candidates / (8.0 * n)
        margin = 2 * error * n + 2
        shares = [min(1.0, max(0.0, (r.target.rank - r.below + side) / n)) for r in rs for side in (-margin, margin)]
        bounds = _sketch(df.where(rs[0].holds()), column, shares, error)
        found += [_Range(r.target, 0, 0, bounds[2 * i], bounds[2 * i + 1], True) for i, r in enumerate(rs)]
    counts = df.agg(
        *(F.count_if(F.col(r.target.column).cast("double") < r.low).alias(f"b{i}") for i, r in enumerate(found)),
        *(F.count_if(r.holds()).alias(f"w{i}") for i, r in enumerate(found)),
    ).first()
    return [replace(r, below=counts[f"b{i}"], n=counts[f"w{i}"]) for i, r in enumerate(found)]


def _ranges(df: DataFrame, targets: list[_Target], n_of: dict[str, int], max_candidates: int) -> dict[int, _Range]:
    """The range in which each target's value is to be selected, by group; each holds few different values."""
    found: dict[int, _Range] = {}
    wanted = {t.group: _Range(t, n_of[t.column]) for t in targets}
    while wanted:
        found |= {g: r for g, r in wanted.items() if r.n <= max_candidates}
        wanted = {g: r for g, r in wanted.items() if g not in found}
        for tried in _bracketed(df, list(wanted.values()), max_candidates) if wanted else ():
            group, rank, upto = tried.target.group, tried.target.rank, tried.below + tried.n
            whole = wanted[group]
            if tried.below <= rank < upto:
                found[group] = tried
                del wanted[group]
            elif rank < tried.below:
                wanted[group] = replace(whole, n=tried.below - whole.below, high=tried.low)
            else:
                wanted[group] = replace(whole, n=whole.below + whole.n - upto, below=upto, low=tried.high)
    return found


def _select_ranks(
    df: DataFrame, targets: list[_Target], n_of: dict[str, int], max_candidates: int
) -> dict[tuple[str, int], float]:
    if not targets:
        return {}
    ranges = _ranges(df, targets, n_of, max_candidates)

    # One row per (target, value) inside the target's bracket.
    memberships = [F.when(ranges[t.group].holds(), F.lit(t.group)) for t in targets]
    value_of = F.lit(None).cast("double")
    for t in targets:
        value_of = F.when(F.col("__g") == t.group, F.col(t.column).cast("double")).otherwise(value_of)
    exploded = (
        df.select(*{t.column for t in targets})
        .select("*", F.explode(F.array(*memberships)).alias("__g"))
        .where(F.col("__g").isNotNull())
        .select("__g", value_of.alias("__v"))
        .groupBy("__g", "__v")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    w = Window.partitionBy("__g").orderBy("__v")
    cum = exploded.select(
        "__g",
        "__v",
        (F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("__n")).alias("__before"),
        F.sum("__n").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__upto"),
    )
    picks = []
    for t in targets:
        r = t.rank - ranges[t.group].below
        picks.append(
            F.max(
                F.when(
                    (F.col("__g") == t.group) & (F.col("__before") <= r) & (F.lit(r) < F.col("__upto")),
                    F.col("__v"),
                )
            ).alias(f"p{t.group}")
        )
    row = cum.agg(*picks).first()
    return {(t.column, t.rank): row[f"p{t.group}"] for t in targets}


def approx_percentiles(
    df: DataFrame, requests: list[PercentileRequest], accuracy: int = 10_000
) -> DataFrame:
    """One-row DataFrame of approximate percentiles with rank error at most ``n / accuracy``.

    ``percentile_approx`` keeps a bounded sketch per task and merges sketches, so it runs in a
    single aggregate over any population. Both kinds of request return a value of the column.
    """
    return df.agg(
        *[
            F.percentile_approx(F.col(r.column).cast("double"), F.lit(r.fraction), F.lit(accuracy)).alias(r.name)
            for r in requests
        ]
    )
