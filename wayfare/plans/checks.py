"""Data checks of the raw travel tables: rows breaking the rules the segmentation relies on.

Every check is one conditional count, and all checks of a table share one pass over it; the two
reference checks are anti-joins on distinct keys. Every check is reported, with 0 when nothing
fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.sources.sinks import write_table
from wayfare.sources.tables import TravelTables

CHECKS = [
    ("repeated_session_rows", "sessions"),
    ("session_without_user", "sessions"),
    ("session_unknown_user", "sessions"),
    ("session_ends_before_start", "sessions"),
    ("trip_without_product", "sessions"),
    ("flight_zero_seats", "flights"),
    ("flight_one_way", "flights"),
    ("stay_negative_nights", "hotels"),
    ("stay_null_nights", "hotels"),
    ("stay_checkout_before_checkin", "hotels"),
    ("duplicate_user_id", "users"),
    ("duplicate_flight_trip", "flights"),
    ("duplicate_hotel_trip", "hotels"),
]


def _counts(df: DataFrame, **conditions) -> DataFrame:
    return df.agg(*[F.count_if(cond).alias(name) for name, cond in conditions.items()])


def _duplicates(df: DataFrame, key: str, name: str) -> DataFrame:
    """Rows minus distinct keys: the extra copies of repeated keys."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias(name))
    )


def travel_data_checks(tables: TravelTables) -> DataFrame:
    """One row per check: ``check, tbl, bad_rows``."""
    # copies of a session are alike, so rows alike in these columns are one session
    known = ("session_id", "user_id", "trip_id", (F.col("session_end") < F.col("session_start")).alias("ends_early"))
    copies = tables.sessions.select(*known).groupBy("session_id", "user_id", "trip_id", "ends_early").agg(F.count("*").alias("n"))
    # what the checks ask of sessions, in one written row per user and trip
    sessions = copies.groupBy("user_id", "trip_id").agg(
        F.count("*").alias("sessions"), F.sum(F.col("n") - 1).alias("repeated"), F.count_if("ends_early").alias("ends_early")
    )
    sessions = write_table(sessions, "session-checks")
    total = lambda x: F.coalesce(F.sum(x), F.lit(0))
    session_counts = sessions.agg(
        total("repeated").alias("repeated_session_rows"),
        total(F.when(F.col("user_id").isNull(), F.col("sessions"))).alias("session_without_user"),
        total("ends_early").alias("session_ends_before_start"),
    )
    # one row per user, so that no account is heavy in the join
    by_user = sessions.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.sum("sessions").alias("sessions"))
    unknown = by_user.join(tables.users.select("user_id"), "user_id", "left_anti").agg(total("sessions").alias("session_unknown_user"))
    products = tables.flights.select("trip_id").unionByName(tables.hotels.select("trip_id"))
    orphan_trips = (
        sessions.where(F.col("trip_id").isNotNull())
        .select("trip_id")
        .distinct()
        .join(products, "trip_id", "left_anti")
        .agg(F.count(F.lit(1)).alias("trip_without_product"))
    )
    flight_counts = _counts(
        tables.flights,
        flight_zero_seats=F.col("seats") == 0,
        flight_one_way=F.col("return_time").isNull(),
    )
    stay_counts = _counts(
        tables.hotels,
        stay_negative_nights=F.col("nights") < 0,
        stay_null_nights=F.col("nights").isNull(),
        stay_checkout_before_checkin=F.col("check_out_time") < F.col("check_in_time"),
    )
    row = (
        session_counts.crossJoin(unknown)
        .crossJoin(orphan_trips)
        .crossJoin(flight_counts)
        .crossJoin(stay_counts)
        .crossJoin(_duplicates(tables.users, "user_id", "duplicate_user_id"))
        .crossJoin(_duplicates(tables.flights, "trip_id", "duplicate_flight_trip"))
        .crossJoin(_duplicates(tables.hotels, "trip_id", "duplicate_hotel_trip"))
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(name).alias("check"), F.lit(tbl).alias("tbl"), F.col(name).cast("bigint").alias("bad_rows"))
                for name, tbl in CHECKS
            ]
        )
    )
    return row.select(stacked.alias("c")).select("c.check", "c.tbl", "c.bad_rows")
