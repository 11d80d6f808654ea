"""Session-grain enrichment: every cohort session with its user, flight, stay and features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.config import SegmentationConfig
from wayfare.functions import columns as C
from wayfare.operators.joins import lookup_join
from wayfare.plans import cohort as cohort_plan
from wayfare.plans.trips import TRIP_FEATURES, trip_table
from wayfare.plans.users import active_from_groups, cohort_cancelled_trips
from wayfare.sources.sinks import write_table
from wayfare.sources.tables import TravelTables

USER_FEATURES = ["birthdate", "married", "has_children", "home_airport_lat", "home_airport_lon", "sign_up_date"]

SESSION_FEATURE_COLUMNS = [
    "session_id",
    "user_id",
    "trip_id",
    "num_sessions",
    "nights_cleaned",
    "trip_was_cancelled",
    "minutes_in_session",
    "is_weekday_trip",
    "age",
    "travel_distance_km",
    "flight_cost_per_person",
    "has_combined_booking",
    "hotel_cost",
]


# Session columns that the cohort and its cancellations depend on, and those of all session features.
COHORT_INPUT_COLUMNS = ["session_id", "user_id", "trip_id", "session_start", "cancellation"]
FEATURE_INPUT_COLUMNS = [
    *COHORT_INPUT_COLUMNS,
    "session_end",
    "flight_booked",
    "hotel_booked",
    "flight_discount_amount",
    "hotel_discount_amount",
]


def cohort_trip_facts(since: DataFrame, config: SegmentationConfig) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Small tables about the cohort, all read from one written (user, trip) aggregate.

    Returns the active users (``user_id, num_sessions``), the trips a cohort session cancels
    (``trip_id, trip_cancelled``), the trips with more than ``hot_trip_sessions`` sessions, and a
    one-row flag: 1 when a cohort session without a trip has ``cancellation`` true. The
    session-grain rows are then joined once per key and never recomputed for these facts.
    """
    groups = (
        since.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "trip_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.max(C.flag(F.col("cancellation"))).alias("has_cancel"))
    )
    groups = write_table(groups, "user_trip_groups")
    active = write_table(active_from_groups(groups, config), "cohort_users")
    trip_groups = groups.where(F.col("trip_id").isNotNull())
    cancelled = cohort_cancelled_trips(trip_groups, active, config).withColumn("trip_cancelled", F.lit(1))
    hot_trips = (
        trip_groups.groupBy("trip_id")
        .agg(F.sum("n_rows").alias("n"))
        .where(F.col("n") > config.hot_trip_sessions)
        .select("trip_id")
    )
    # Sessions without a trip form one group for the cancellation flag; a one-row aggregate
    # replaces a window over that group, which would hold most sessions in one task.
    null_flag = (
        groups.where(F.col("trip_id").isNull())
        .join(active.select("user_id"), "user_id", "left_semi")
        .agg(F.coalesce(F.max("has_cancel"), F.lit(0)).alias("null_trip_cancelled"))
    )
    return active, cancelled, hot_trips, null_flag


def with_trip_cancelled(sessions: DataFrame, null_flag: DataFrame) -> DataFrame:
    """Add ``trip_was_cancelled`` to rows that carry ``trip_cancelled`` from the trip join."""
    return (
        sessions.crossJoin(F.broadcast(null_flag))
        .withColumn(
            "trip_was_cancelled",
            F.when(F.col("trip_id").isNull(), F.col("null_trip_cancelled")).otherwise(
                F.coalesce(F.col("trip_cancelled"), F.lit(0))
            ),
        )
        .drop("null_trip_cancelled")
    )


def enriched_cohort_sessions(tables: TravelTables, config: SegmentationConfig, repeated: bool = True) -> DataFrame:
    """Cohort sessions joined to their user and trip, with the session columns that features need.

    The session rows shuffle twice: once on ``user_id`` for the cohort and the user's attributes
    (merged into one keyed table), once on ``trip_id`` for the flight, stay and cancellation
    (merged likewise). Heavy users and trips take the broadcast side of ``lookup_join``.
    Without ``repeated`` rows, as in a stored table, no task has to hold whole sessions to find copies.
    """
    sessions_since = cohort_plan.distinct_sessions_since if repeated else cohort_plan.sessions_since
    narrow = sessions_since(tables.sessions.select(*COHORT_INPUT_COLUMNS), config)
    active, cancelled, hot_trips, null_flag = cohort_trip_facts(narrow, config)
    since = sessions_since(tables.sessions.select(*FEATURE_INPUT_COLUMNS), config)
    people = active.join(tables.users.select("user_id", *USER_FEATURES), "user_id", "left")
    cohort_rows = lookup_join(
        since,
        people,
        "user_id",
        ["num_sessions", *USER_FEATURES],
        how="inner",
        hot_keys=cohort_plan.hot_users(active, config),
        spread_by=["session_id"],
    )
    with_trips = lookup_join(
        cohort_rows,
        trip_table(tables.flights, tables.hotels, cancelled),
        "trip_id",
        [*TRIP_FEATURES, "trip_cancelled"],
        how="left",
        hot_keys=hot_trips,
        spread_by=["session_id"],
    )
    return with_trip_cancelled(with_trips, null_flag)


def session_features(tables: TravelTables, config: SegmentationConfig, repeated: bool = True) -> DataFrame:
    """Every cohort session with the per-session features the segmentation uses; ``repeated``: whether rows may be."""
    e = enriched_cohort_sessions(tables, config, repeated)
    return e.select(
        "session_id",
        "user_id",
        "trip_id",
        "num_sessions",
        F.col("nights_cleaned").cast("int").alias("nights_cleaned"),
        F.col("trip_was_cancelled").cast("int").alias("trip_was_cancelled"),
        C.minutes_between("session_start", "session_end").alias("minutes_in_session"),
        F.coalesce(F.col("is_weekday_trip"), F.lit(0)).cast("int").alias("is_weekday_trip"),
        C.age_on("birthdate", config.age_as_of).alias("age"),
        F.when(
            C.is_false("cancellation"),
            C.haversine_km(
                "home_airport_lat",
                "home_airport_lon",
                "destination_airport_lat",
                "destination_airport_lon",
                config.earth_radius_km,
            ),
        ).alias("travel_distance_km"),
        C.flight_cost_per_person("base_fare_usd", "flight_discount_amount", "seats", "cancellation")
        .cast("double")
        .alias("flight_cost_per_person"),
        C.combined_booking("flight_booked", "hotel_booked", "cancellation").alias("has_combined_booking"),
        C.hotel_cost(
            "hotel_per_room_usd", "rooms", "nights_cleaned", "hotel_discount_amount", "cancellation"
        )
        .cast("double")
        .alias("hotel_cost"),
    )


def trip_cancelled(sessions: DataFrame, config: SegmentationConfig) -> DataFrame:
    """``session_id, trip_id, trip_was_cancelled`` of every cohort session.

    Only the cohort's own cancelling sessions count, so a trip booked before the cutoff and
    cancelled after it is marked on the cancelling row alone.
    """
    since = cohort_plan.distinct_sessions_since(sessions.select(*COHORT_INPUT_COLUMNS), config)
    active, cancelled, hot_trips, null_flag = cohort_trip_facts(since, config)
    cohort_rows = cohort_plan.cohort_sessions(since.select("session_id", "user_id", "trip_id"), active, config)
    marked = lookup_join(
        cohort_rows,
        cancelled,
        "trip_id",
        ["trip_cancelled"],
        how="left",
        hot_keys=hot_trips,
        spread_by=["session_id"],
    )
    return with_trip_cancelled(marked, null_flag).select(
        "session_id", "trip_id", F.col("trip_was_cancelled").cast("int").alias("trip_was_cancelled")
    )
