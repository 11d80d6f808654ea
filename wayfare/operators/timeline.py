"""Running totals over the rows of a key in order of time, without one task for all rows of a key.

A window over a customer's rows would send the heaviest customer to a single task. Here each window holds
one key and one day; what earlier days add comes from one row per key and day.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.sources.sinks import write_table


def running(
    rows: DataFrame,
    key: str,
    time: str,
    values: dict[str, Column],
    total: Callable[[Column], Column],
    join: Callable[[Column, Column], Column],
    then_by: Sequence[str] = (),
) -> DataFrame:
    """Add to each row the total of each of ``values`` over all rows of its key up to it, rows of equal rank included.

    Rows rank by ``time`` and then by ``then_by``; key and time must not be NULL. ``total`` is an aggregate that skips NULLs,
    such as ``F.sum``; ``join`` makes one total of that of earlier rows and that of later ones.
    """
    named = {f"__value_{name}": value for name, value in values.items()}
    rows = write_table(rows.withColumns({"__day": F.to_date(time), **named}), "timeline")
    in_day = Window.partitionBy(key, "__day").orderBy(time, *then_by)
    earlier = Window.partitionBy(key).orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(key, "__day").agg(*(total(F.col(c)).alias(c) for c in named))
    days = days.select(key, "__day", *(total(F.col(c)).over(earlier).alias(f"__before{c}") for c in named))
    within = rows.select(*rows.columns, *(total(F.col(c)).over(in_day).alias(f"__within{c}") for c in named))
    joined = within.join(days, [key, "__day"])

    def up_to(c: str) -> Column:
        before, now = F.col(f"__before{c}"), F.col(f"__within{c}")
        return F.when(before.isNull(), now).when(now.isNull(), before).otherwise(join(before, now))

    kept = [c for c in rows.columns if not c.startswith("__")]
    return joined.select(*kept, *(up_to(c).alias(name) for c, name in zip(named, values)))
