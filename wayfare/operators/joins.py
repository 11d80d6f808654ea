"""Joins of a large fact table to a keyed table, safe against hot and NULL keys.

A sort-merge join sends every row of one key to one task. When a single customer owns a third of
all sessions, or most sessions carry a NULL ``trip_id``, that task does a third (or most) of the
work alone. ``lookup_join`` avoids this and still reads the fact table once:

1. Keys known to be hot come as a bounded list (``hot_keys``, fewer than N / threshold keys).
   Their rows of the keyed table are broadcast, and fact rows of those keys pick up their columns
   in a broadcast hash join, which needs no shuffle.
2. All fact rows then meet the keyed table in one shuffle join on ``(key, salt)``. Cold rows carry
   salt 0 and match normally. Hot rows and NULL-key rows carry a salt from 1 to ``spread`` hashed
   from their own columns, so they scatter over many tasks and match nothing there (the keyed side
   only has salt 0).
3. Each row takes its columns from whichever join matched it.

The keyed table must be unique on the key, so the join never multiplies fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.sources.sinks import write_table

_SALT = "__salt"
_HOT = "__hot_match"
_IS_HOT = "__is_hot"
_COLD = "__cold_match"


def hot_keys_by_count(fact: DataFrame, key: str, threshold: int) -> DataFrame:
    """Keys with more than ``threshold`` rows in ``fact``.

    There are fewer than ``count(fact) / threshold`` of them, which bounds the broadcast built from
    them. The count is a partial aggregate, so even the hottest key ships one row per input
    partition through the shuffle.
    """
    return (
        fact.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") > threshold)
        .select(key)
    )


def frequent_keys(fact: DataFrame, key: str, share: float) -> DataFrame:
    """Keys that may hold more than ``share`` of the rows of ``fact``.

    One pass with ``freqItems`` (frequent-element counting with at most ``1 / share`` counters per
    task): every key above the share is found, some lighter keys may be included, and there are
    never more than ``1 / share`` of them, whatever the size of ``fact``. Only the per-task
    summaries are shuffled, and the keys stay in the query plan: nothing passes through the
    driver.
    """
    found = fact.select(key).where(F.col(key).isNotNull()).stat.freqItems([key], support=share)
    return found.select(F.explode(F.col(found.columns[0])).alias(key))


def frequent_keys_together(fact: DataFrame, keys: Sequence[str], share: float) -> dict[str, DataFrame]:
    """``frequent_keys`` of several columns, all found in one pass; the lists are written, so each is worked out once."""
    found = write_table(fact.select(*keys).stat.freqItems(list(keys), support=share), "frequent-keys")
    return {key: found.select(F.explode(F.col(f"{key}_freqItems")).alias(key)).where(F.col(key).isNotNull()) for key in keys}


def lookup_join(
    fact: DataFrame,
    keyed: DataFrame,
    key: str,
    columns: Sequence[str],
    how: str = "left",
    hot_keys: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
    spread: int = 64,
) -> DataFrame:
    """Attach ``columns`` of ``keyed`` (unique on ``key``) to the rows of ``fact``.

    ``how`` is ``"left"`` (every fact row is kept; unmatched rows get NULLs) or ``"inner"`` (only
    matched fact rows are kept). ``hot_keys`` is a one-column DataFrame of keys known to have many
    fact rows; the caller bounds its size. ``spread_by`` names fact columns whose hash scatters hot
    and NULL-key rows; by default all fact columns are used.
    """
    if how not in ("left", "inner"):
        raise ValueError("how must be 'left' or 'inner'")
    columns = list(columns)
    fact_cols = fact.columns
    clash = set(columns) & (set(fact_cols) - {key})
    if clash:
        raise ValueError(f"columns already present in the fact table: {sorted(clash)}")
    hot_name = {c: f"__hot_{c}" for c in columns}
    cold_name = {c: f"__cold_{c}" for c in columns}
    keyed_cols = keyed.select(key, *columns)

    # NULL keys never match; an inner join drops them before any shuffle.
    staged = fact.where(F.col(key).isNotNull()) if how == "inner" else fact
    is_hot = hot_match = F.lit(False)
    if hot_keys is not None:
        # The hot keys keep their place when the keyed table has no row for them, so that their rows
        # are spread like any others.
        hot = hot_keys.select(key).distinct()
        found = keyed_cols.select(key, F.lit(True).alias(_HOT), *[F.col(c).alias(hot_name[c]) for c in columns])
        hot_side = hot.join(found, key, "left").withColumn(_IS_HOT, F.lit(True))
        staged = staged.join(F.broadcast(hot_side), key, "left")
        is_hot = F.coalesce(F.col(_IS_HOT), F.lit(False))
        hot_match = F.coalesce(F.col(_HOT), F.lit(False))

    spread_cols = [F.col(c) for c in (spread_by or fact_cols)]
    salt = F.pmod(F.xxhash64(*spread_cols), F.lit(spread)) + F.lit(1)
    staged = staged.withColumn(
        _SALT, F.when(F.col(key).isNull() | is_hot, salt).otherwise(F.lit(0))
    )
    # The keyed side's salt is 0 on every row, but it is computed from the row (a hash modulo 1)
    # rather than written as a literal: the optimizer turns an equality with a constant into a
    # filter after the join, and the shuffle would then partition by the key alone.
    cold_side = keyed_cols.select(
        key,
        F.pmod(F.xxhash64(F.col(key)), F.lit(1)).alias(_SALT),
        F.lit(True).alias(_COLD),
        *[F.col(c).alias(cold_name[c]) for c in columns],
    )
    joined = staged.join(cold_side, [key, _SALT], "left")
    cold_match = F.coalesce(F.col(_COLD), F.lit(False))
    if how == "inner":
        joined = joined.where(hot_match | cold_match)

    picked = []
    for c in columns:
        if hot_keys is not None:
            picked.append(F.when(hot_match, F.col(hot_name[c])).otherwise(F.col(cold_name[c])).alias(c))
        else:
            picked.append(F.col(cold_name[c]).alias(c))
    return joined.select(*fact_cols, *picked)
