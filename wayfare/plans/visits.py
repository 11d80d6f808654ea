"""When customers are active: retention by month of sign-up, and visitor counts for any period."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months in one bitmap, the bits of a long.
_BITS = 64
#: Registers of a visitor sketch as a power of two: counts are off by 0.8 % on average, and a sketch has 16 KB at most.
SKETCH_SIZE = 14


def month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def active_months(sessions: DataFrame) -> DataFrame:
    """(user_id, first_month, months): the months in which each user has sessions, as bits from ``first_month`` on.

    Bitmaps merge by "or", so users are combined before the shuffle and repeated rows change nothing.
    """
    month = month_number(F.col("session_start"))
    placed = sessions.where(F.col("user_id").isNotNull() & F.col("session_start").isNotNull())
    placed = placed.select("user_id", (month - month % _BITS).alias("first_month"), (month % _BITS).cast("int").alias("bit"))
    return placed.groupBy("user_id", "first_month").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("months"))


def signup_retention(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """For each month of sign-up, how many of its users are active so many months later, where any are."""
    signed = users.where(F.col("sign_up_date").isNotNull()).select("user_id", F.trunc("sign_up_date", "month").alias("sign_up_month"))
    sizes = signed.groupBy("sign_up_month").agg(F.count("*").alias("cohort_size"))
    bits = F.filter(F.sequence(F.lit(0), F.lit(_BITS - 1)), lambda bit: F.getbit("months", bit) == 1)
    active = active_months(sessions).join(signed, "user_id").select("sign_up_month", "first_month", F.explode(bits).alias("bit"))
    since = (F.col("first_month") + F.col("bit") - month_number(F.col("sign_up_month"))).cast("int")
    # a user's months are different bits, so rows are users
    counted = active.select("sign_up_month", since.alias("months_since")).where(F.col("months_since") >= 0)
    counted = counted.groupBy("sign_up_month", "months_since").agg(F.count("*").alias("active_users"))
    rate = (F.col("active_users") / F.col("cohort_size")).alias("retention")
    return counted.join(F.broadcast(sizes), "sign_up_month").select("sign_up_month", "months_since", "cohort_size", "active_users", rate)


def daily_visitors(users: DataFrame, sessions: DataFrame) -> DataFrame:
    """(day, home_country, visitors): a sketch of the different users with sessions on each day, per country.

    Sketches merge, so the visitors of any period can be told from this small table. Users without a
    country, or without a row in ``users``, are under a NULL country.
    """
    seen = sessions.where(F.col("user_id").isNotNull() & F.col("session_start").isNotNull())
    # one row per user and day, so that a busy account weighs no more than others in the join
    seen = seen.select("user_id", F.to_date("session_start").alias("day")).distinct()
    placed = seen.join(users.select("user_id", "home_country"), "user_id", "left")
    return placed.groupBy("day", "home_country").agg(F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("visitors"))


def visitors_of_periods(daily: DataFrame, periods: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """(first_day, last_day, home_country, visitors) for each period, both days included; by default every month with visitors."""
    if periods is None:
        days = daily.select("home_country", "visitors", F.trunc("day", "month").alias("first_day"), F.last_day("day").alias("last_day"))
    else:
        if any(first > last for first, last in periods):
            raise ValueError("a period ends before it starts")
        wanted = F.array(*(F.struct(F.lit(a).alias("first_day"), F.lit(b).alias("last_day")) for a, b in sorted(set(periods))))
        fitting = F.filter(wanted, lambda p: F.col("day").between(p["first_day"], p["last_day"]))
        days = daily.select("home_country", "visitors", F.inline(fitting)) if periods else daily.selectExpr("home_country", "visitors", "day first_day", "day last_day").limit(0)
    merged = days.groupBy("first_day", "last_day", "home_country").agg(F.hll_union_agg("visitors").alias("visitors"))
    return merged.withColumn("visitors", F.hll_sketch_estimate("visitors"))
