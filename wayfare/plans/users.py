"""User-grain totals and features of the cohort.

``user_metrics`` aggregates before it joins. Distinct sessions since the cutoff are reduced to one
row per (user, trip) and one row per user for browsing; only the (user, trip) rows meet the trip
table, and browsing rows, the bulk of all sessions, never join anything. Because a trip's flight
and stay are the same on each of its sessions, every per-session sum the segmentation needs
(seats, bags, rooms, nights, spend, distance) is the trip's value times a count or a sum of
discount factors over the trip's sessions. Trips of users outside the cohort are dropped before they
meet the trip table; their browsing rows go with the cohort test (``total_sessions`` above the
minimum) on the per-user result.

All sums are over exact values (integers, decimals, microseconds), so they do not depend on row
order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.config import SegmentationConfig
from wayfare.functions import columns as C
from wayfare.operators.joins import hot_keys_by_count, lookup_join
from wayfare.plans import cohort as cohort_plan
from wayfare.plans.trips import TRIP_FEATURES, trip_table
from wayfare.sources.sinks import write_table
from wayfare.sources.tables import TravelTables

METRIC_COLUMNS = [
    "user_id",
    "total_sessions",
    "total_page_clicks",
    "total_session_minutes",
    "total_bookings",
    "successful_bookings",
    "flight_bookings",
    "hotel_bookings",
    "total_seats",
    "total_bags",
    "total_rooms",
    "total_nights",
    "weekday_trips",
    "total_travel_distance",
    "discount_bookings",
    "total_hotel_cost",
    "total_flight_cost",
    "combined_bookings",
    "is_married",
    "has_children",
    "days_since_signup_to_last_booking",
    "age",
]

FEATURE_COLUMNS = [
    "user_id",
    "age",
    "has_children",
    "is_married",
    "total_nights",
    "is_working_age",
    "is_new_customer",
    "total_sessions",
    "avg_page_clicks_per_session",
    "avg_session_duration",
    "booking_rate",
    "avg_seats_per_flight",
    "avg_bags_per_flight",
    "weekday_travel_rate",
    "booking_success_rate",
    "discount_usage_rate",
    "avg_hotel_cost_per_trip",
    "avg_flight_cost_per_trip",
    "is_frequent_flyer",
]

def _not_cancelling():
    return C.is_false("cancellation")


def browsing_measures() -> list[Column]:
    return [F.sum("page_clicks").alias("clicks"), F.sum(C.micros_between("session_start", "session_end")).alias("micros")]


def booking_measures() -> list[Column]:
    return [
        F.count_if(F.col("flight_booked") & _not_cancelling()).alias("flight_bk"),
        F.count_if(F.col("hotel_booked") & _not_cancelling()).alias("hotel_bk"),
        F.sum(C.combined_booking("flight_booked", "hotel_booked", "cancellation")).alias("combined"),
    ]


def session_totals(sessions: DataFrame, config: SegmentationConfig, *measures: Column) -> DataFrame:
    """``user_id``, ``total_sessions`` and ``measures`` of every cohort user, for measures of sessions alone."""
    since = cohort_plan.distinct_sessions_since(sessions, config).where(F.col("user_id").isNotNull())
    totals = since.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_sessions"), *measures)
    return totals.where(F.col("total_sessions") > config.min_sessions)


def user_trip_groups(since: DataFrame) -> DataFrame:
    """One row per (user, trip) of distinct sessions; all browsing of a user is its NULL-trip row.

    Every later step of the user totals starts from this one aggregate, so the sessions are read
    and de-duplicated once. Partial aggregation keeps the heaviest account's browsing group to one
    row per input partition in the shuffle.
    """
    return (
        since.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "trip_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            *browsing_measures(),
            *booking_measures(),
            F.count_if(_not_cancelling()).alias("n_kept"),
            F.sum(F.when(_not_cancelling(), C.discount_factor("flight_discount_amount"))).alias("flight_factor"),
            F.sum(F.when(_not_cancelling(), C.discount_factor("hotel_discount_amount"))).alias("hotel_factor"),
            F.max(C.flag(F.col("flight_discount") | F.col("hotel_discount"))).alias("discount_any"),
            F.max(C.flag(F.col("cancellation") == F.lit(True))).alias("has_cancel"),
            F.max(F.to_date("session_start")).alias("last_date"),
        )
    )


def active_from_groups(groups: DataFrame, config: SegmentationConfig) -> DataFrame:
    """``user_id, num_sessions`` of the cohort, summed from the (user, trip) groups."""
    return (
        groups.groupBy("user_id")
        .agg(F.sum("n_rows").alias("num_sessions"))
        .where(F.col("num_sessions") > config.min_sessions)
    )


def cohort_cancelled_trips(groups: DataFrame, active: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Trip ids cancelled by a session of an active user."""
    cancelling = groups.where(F.col("trip_id").isNotNull() & (F.col("has_cancel") == 1)).select("user_id", "trip_id")
    return (
        lookup_join(
            cancelling,
            active,
            "user_id",
            ["num_sessions"],
            how="inner",
            hot_keys=cohort_plan.hot_users(active, config),
            spread_by=["trip_id"],
        )
        .select("trip_id")
        .distinct()
    )


def _trip_contributions(groups: DataFrame, config: SegmentationConfig, with_distance: bool) -> DataFrame:
    n = F.col("n_rows")
    kept = F.col("n_kept")
    seats = F.col("seats")
    cols = [
        "user_id",
        "trip_id",
        "n_rows",
        "clicks",
        "micros",
        "flight_bk",
        "hotel_bk",
        "combined",
        (seats.cast("bigint") * n).alias("seats_sum"),
        (F.col("checked_bags").cast("bigint") * n).alias("bags_sum"),
        (F.col("rooms").cast("bigint") * n).alias("rooms_sum"),
        (F.col("nights_cleaned").cast("bigint") * n).alias("nights_sum"),
        F.when(
            seats > 0,
            # narrow enough that the quotient keeps 11 places: rounding must not decide a segment
            (F.col("base_fare_usd") * F.col("flight_factor")).cast("decimal(24,6)") / seats.cast("decimal(10,0)"),
        ).alias("flight_cost_sum"),
        (
            F.col("hotel_per_room_usd")
            * F.col("rooms").cast("decimal(10,0)")
            * F.col("nights_cleaned").cast("decimal(10,0)")
            * F.col("hotel_factor")
        ).alias("hotel_cost_sum"),
        F.coalesce(F.col("is_weekday_trip"), F.lit(0)).alias("weekday"),
        "discount_any",
        F.coalesce(F.col("trip_cancelled"), F.lit(0)).alias("cancelled"),
        "last_date",
    ]
    if with_distance:
        distance = C.haversine_km(
            "home_airport_lat",
            "home_airport_lon",
            "destination_airport_lat",
            "destination_airport_lon",
            config.earth_radius_km,
        )
        cols.append(F.when(kept > 0, distance.cast("decimal(17,12)") * kept.cast("decimal(10,0)")).alias("distance_sum"))
    else:
        cols.append(F.lit(None).cast("decimal(28,12)").alias("distance_sum"))
    return groups.select(*cols)


# Session columns the (user, trip) groups read.
GROUP_INPUT_COLUMNS = [
    "session_id",
    "user_id",
    "trip_id",
    "session_start",
    "session_end",
    "flight_discount",
    "hotel_discount",
    "flight_discount_amount",
    "hotel_discount_amount",
    "flight_booked",
    "hotel_booked",
    "page_clicks",
    "cancellation",
]


def user_totals(
    tables: TravelTables,
    config: SegmentationConfig,
    with_distance: bool = True,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Per-user totals of the cohort, before demographics (see ``user_metrics``).

    ``groups`` is an already materialised ``user_trip_groups`` of the distinct sessions since the
    cutoff (a streaming job keeps it in state); without it the groups are computed from
    ``tables.sessions``.
    """
    if groups is None:
        since = cohort_plan.distinct_sessions_since(tables.sessions.select(*GROUP_INPUT_COLUMNS), config)
        # Written once: the sessions are scanned and de-duplicated a single time, and the cohort,
        # the cancellations, the trip join and the browsing totals all read this much smaller table.
        groups = write_table(user_trip_groups(since), "user_trip_groups")
    # The cohort feeds several joins and their hot-key lists; written once, it is aggregated once
    # (pruned copies of one aggregate do not share an exchange).
    active = write_table(active_from_groups(groups, config), "cohort_users")
    # Only the cohort's trips go on to the trip join.
    trip_groups = lookup_join(
        groups.where(F.col("trip_id").isNotNull()),
        active,
        "user_id",
        ["num_sessions"],
        how="inner",
        hot_keys=cohort_plan.hot_users(active, config),
        spread_by=["trip_id"],
    )
    trip_groups = write_table(trip_groups.drop("num_sessions"), "cohort_trips")
    cancelled = trip_groups.where("has_cancel = 1").select("trip_id").distinct()
    trips = trip_table(tables.flights, tables.hotels, cancelled)
    enriched = lookup_join(
        trip_groups,
        trips,
        "trip_id",
        [*TRIP_FEATURES, "trip_cancelled"],
        how="left",
        hot_keys=hot_keys_by_count(trip_groups, "trip_id", config.hot_trip_sessions),
        spread_by=["user_id"],
    )
    if with_distance:
        enriched = lookup_join(
            enriched,
            tables.users,
            "user_id",
            ["home_airport_lat", "home_airport_lon"],
            how="left",
            hot_keys=cohort_plan.hot_users(active, config),
            spread_by=["trip_id"],
        )
    contributions = _trip_contributions(enriched, config, with_distance)
    browsing = groups.where(F.col("trip_id").isNull()).select(
        "user_id",
        F.lit(None).cast("string").alias("trip_id"),
        "n_rows",
        "clicks",
        "micros",
        "flight_bk",
        "hotel_bk",
        "combined",
        *[F.lit(None).cast(contributions.schema[c].dataType).alias(c) for c in contributions.columns[8:]],
    )
    rows = contributions.unionByName(browsing)
    has_trip = F.col("trip_id").isNotNull()
    kept_trip = has_trip & (F.col("cancelled") == 0)
    totals = rows.groupBy("user_id").agg(
        F.sum("n_rows").alias("total_sessions"),
        F.sum("clicks").alias("total_page_clicks"),
        (F.sum("micros") / F.lit(float(C.MICROS_PER_MINUTE))).alias("total_session_minutes"),
        F.count("trip_id").alias("total_bookings"),
        F.count_if(kept_trip).alias("successful_bookings"),
        F.sum("flight_bk").alias("flight_bookings"),
        F.sum("hotel_bk").alias("hotel_bookings"),
        F.sum("seats_sum").alias("total_seats"),
        F.sum("bags_sum").alias("total_bags"),
        F.sum("rooms_sum").alias("total_rooms"),
        F.sum("nights_sum").alias("total_nights"),
        F.count_if(has_trip & (F.col("weekday") == 1)).alias("weekday_trips"),
        F.sum("distance_sum").cast("double").alias("total_travel_distance"),
        F.count_if(has_trip & (F.col("discount_any") == 1)).alias("discount_bookings"),
        F.sum("hotel_cost_sum").cast("double").alias("total_hotel_cost"),
        F.sum("flight_cost_sum").cast("double").alias("total_flight_cost"),
        F.sum("combined").alias("combined_bookings"),
        F.max(F.when(kept_trip, F.col("last_date"))).alias("last_kept_booking"),
    )
    return totals.where(F.col("total_sessions") > config.min_sessions)


def demographics(config: SegmentationConfig) -> list[Column]:
    """``is_married``, ``has_children`` and ``age`` of rows joined to their user."""
    return [
        C.flag(F.col("married")).alias("is_married"),
        C.flag(F.col("has_children")).alias("has_children"),
        C.age_on("birthdate", config.age_as_of).alias("age"),
    ]


def is_working_age(age: Column, config: SegmentationConfig) -> Column:
    return C.flag(age.between(config.working_age_min, config.working_age_max)).alias("is_working_age")


def user_metrics(
    tables: TravelTables,
    config: SegmentationConfig,
    with_distance: bool = True,
    groups: DataFrame | None = None,
) -> DataFrame:
    """One row per cohort user: browsing, booking, volume, spend and demographic totals.

    Demographics join at user grain, where both sides are unique on ``user_id``. ``groups`` is
    passed on to ``user_totals``.
    """
    totals = user_totals(tables, config, with_distance, groups)
    people = tables.users.select("user_id", "birthdate", "married", "has_children", "sign_up_date")
    joined = totals.join(people, "user_id", "left")
    return joined.select(
        "user_id",
        "total_sessions",
        "total_page_clicks",
        "total_session_minutes",
        "total_bookings",
        "successful_bookings",
        "flight_bookings",
        "hotel_bookings",
        "total_seats",
        "total_bags",
        "total_rooms",
        "total_nights",
        "weekday_trips",
        "total_travel_distance",
        "discount_bookings",
        "total_hotel_cost",
        "total_flight_cost",
        "combined_bookings",
        F.datediff(F.col("last_kept_booking"), F.col("sign_up_date")).alias("days_since_signup_to_last_booking"),
        *demographics(config),
    ).select(*METRIC_COLUMNS)


def user_features(metrics: DataFrame, frequent_flyer_threshold: float | None, config: SegmentationConfig) -> DataFrame:
    """Rates, averages and lifecycle flags of each cohort user.

    ``frequent_flyer_threshold`` is the cohort's discrete upper percentile of ``flight_bookings``
    (``None`` for an empty cohort). ``flight_bookings`` is carried at the end for the population
    statistics; ``FEATURE_COLUMNS`` lists the published columns.
    """
    ff = F.lit(frequent_flyer_threshold).cast("double")
    return metrics.select(
        "user_id",
        "age",
        "has_children",
        "is_married",
        "total_nights",
        is_working_age(F.col("age"), config),
        C.flag(F.col("days_since_signup_to_last_booking") <= config.new_customer_days).alias("is_new_customer"),
        "total_sessions",
        C.ratio("total_page_clicks", "total_sessions").alias("avg_page_clicks_per_session"),
        C.ratio("total_session_minutes", "total_sessions").alias("avg_session_duration"),
        C.ratio("total_bookings", "total_sessions").alias("booking_rate"),
        C.ratio("total_seats", "flight_bookings").alias("avg_seats_per_flight"),
        C.ratio("total_bags", "flight_bookings").alias("avg_bags_per_flight"),
        C.ratio("weekday_trips", "total_bookings").alias("weekday_travel_rate"),
        C.ratio("successful_bookings", "total_bookings").alias("booking_success_rate"),
        C.ratio("discount_bookings", "total_bookings").alias("discount_usage_rate"),
        C.ratio("total_hotel_cost", "total_bookings").alias("avg_hotel_cost_per_trip"),
        C.ratio("total_flight_cost", "total_bookings").alias("avg_flight_cost_per_trip"),
        C.flag(
            C.compare_value(F.col("flight_bookings").cast("double"), config.compare_places)
            > C.compare_value(ff, config.compare_places)
        ).alias("is_frequent_flyer"),
        "flight_bookings",
    )
