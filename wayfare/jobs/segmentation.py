"""The segmentation jobs. Each takes a SparkSession and a folder of Parquet tables
(``users``, ``sessions``, ``flights``, ``hotels``) and returns a DataFrame.

Jobs that share steps share their code: the user-grain jobs project columns from the written user
totals or user features; the label jobs from the written labelled users.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.config import DEFAULT_CONFIG, SegmentationConfig
from wayfare.functions import columns as C
from wayfare.operators.joins import frequent_keys, frequent_keys_together, lookup_join
from wayfare.plans import checks, report, scoring
from wayfare.plans import cohort as cohort_plan
from wayfare.plans import sessions as session_plan
from wayfare.plans.population import SCALED, THRESHOLD_COLUMNS
from wayfare.plans.trips import flight_features, stay_features
from wayfare.plans.users import (
    FEATURE_COLUMNS,
    METRIC_COLUMNS,
    booking_measures,
    browsing_measures,
    demographics,
    is_working_age,
    session_totals,
    user_metrics,
)
from wayfare.sources.schemas import REPORT
from wayfare.sources.sinks import new_table_path, write_csv_report, write_table
from wayfare.sources.tables import distinct_sessions, read_table, read_travel_tables

CONFIG = DEFAULT_CONFIG


# --- Reading ---------------------------------------------------------------------------------


def scan_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session table under its declared schema, one row per distinct session."""
    return distinct_sessions(read_table(spark, base_dir, "sessions"))


def scan_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer table under its declared schema, values unchanged."""
    return read_table(spark, base_dir, "users")


def scan_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """The flight table under its declared schema, values unchanged."""
    return read_table(spark, base_dir, "flights")


def scan_hotels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hotel-stay table under its declared schema, values unchanged."""
    return read_table(spark, base_dir, "hotels")


def travel_data_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the raw tables that break each key, reference or plausibility rule."""
    return checks.travel_data_checks(read_travel_tables(spark, base_dir))


# --- Session grain ---------------------------------------------------------------------------


def _sessions(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    sessions = read_table(spark, base_dir, "sessions")
    return distinct_sessions(sessions.select(*columns) if columns else sessions)


def _hot(spark: SparkSession, base_dir: str, key: str) -> DataFrame:
    """Keys of the raw session table holding more than ``hot_key_share`` of its rows."""
    return frequent_keys(read_table(spark, base_dir, "sessions"), key, CONFIG.hot_key_share)


def _session_columns(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, base_dir, "sessions").select(*columns)


def sessions_since(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sessions starting at or after the cutoff."""
    sessions = _session_columns(spark, base_dir, "session_id", "user_id", "session_start")
    return cohort_plan.distinct_sessions_since(sessions, CONFIG)


def active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """The active cohort: users with more than the minimum of sessions since the cutoff."""
    sessions = _session_columns(spark, base_dir, "session_id", "user_id", "session_start")
    since = cohort_plan.distinct_sessions_since(sessions, CONFIG)
    return cohort_plan.active_users(since, CONFIG)


def cohort_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions of the active cohort with each user's session count."""
    sessions = _session_columns(spark, base_dir, "session_id", "user_id", "trip_id", "session_start")
    since = cohort_plan.distinct_sessions_since(sessions, CONFIG)
    active = cohort_plan.active_users(since, CONFIG)
    rows = cohort_plan.cohort_sessions(since, active, CONFIG)
    return rows.select("session_id", "user_id", "trip_id", "session_start", "num_sessions")


def join_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session with its customer's demographics (NULL for unknown customers)."""
    sessions = _sessions(spark, base_dir, "session_id", "user_id")
    users = read_table(spark, base_dir, "users")
    cols = ["birthdate", "married", "has_children", "home_airport", "home_airport_lat", "home_airport_lon", "sign_up_date"]
    return lookup_join(
        sessions,
        users,
        "user_id",
        cols,
        how="left",
        hot_keys=_hot(spark, base_dir, "user_id"),
        spread_by=["session_id"],
    )


def _join_trip_table(spark: SparkSession, base_dir: str, table: str, cols: list[str]) -> DataFrame:
    sessions = _sessions(spark, base_dir, "session_id", "trip_id")
    keyed = read_table(spark, base_dir, table)
    return lookup_join(
        sessions,
        keyed,
        "trip_id",
        cols,
        how="left",
        hot_keys=_hot(spark, base_dir, "trip_id"),
        spread_by=["session_id"],
    )


def join_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session with the flight of its trip (booking and cancelling sessions alike)."""
    cols = [
        "origin_airport",
        "destination_airport",
        "seats",
        "departure_time",
        "return_time",
        "checked_bags",
        "destination_airport_lat",
        "destination_airport_lon",
        "base_fare_usd",
    ]
    return _join_trip_table(spark, base_dir, "flights", cols)


def join_hotels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session with the hotel stay of its trip."""
    return _join_trip_table(
        spark, base_dir, "hotels", ["nights", "rooms", "check_in_time", "check_out_time", "hotel_per_room_usd"]
    )


def trip_cancelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort sessions whose trip is cancelled by any cohort session."""
    return session_plan.trip_cancelled(read_table(spark, base_dir, "sessions"), CONFIG)


def clean_nights(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repaired number of nights of every stay."""
    return stay_features(read_table(spark, base_dir, "hotels")).select(
        "trip_id", F.col("nights_cleaned").cast("int").alias("nights_cleaned")
    )


def session_minutes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of every session in fractional minutes."""
    return _sessions(spark, base_dir, "session_id", "session_start", "session_end").select(
        "session_id", C.minutes_between("session_start", "session_end").alias("minutes_in_session")
    )


def weekday_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights whose outbound and return fall on weekdays of one week."""
    return flight_features(read_table(spark, base_dir, "flights")).select(
        "trip_id", F.col("is_weekday_trip").cast("int").alias("is_weekday_trip")
    )


def age_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every customer's age in completed years on the analysis date."""
    return read_table(spark, base_dir, "users").select(
        "user_id", C.age_on("birthdate", CONFIG.age_as_of).alias("age")
    )


def _trip_sessions(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return _sessions(spark, base_dir, *columns).where(F.col("trip_id").isNotNull())


def trip_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Great-circle distance from home airport to destination of each non-cancelling trip session."""
    trips = _trip_sessions(spark, base_dir, "session_id", "user_id", "trip_id", "cancellation")
    booked = read_table(spark, base_dir, "sessions").where(F.col("trip_id").isNotNull())
    hot = frequent_keys_together(booked, ["user_id", "trip_id"], CONFIG.hot_key_share)
    with_home = lookup_join(
        trips,
        read_table(spark, base_dir, "users"),
        "user_id",
        ["home_airport_lat", "home_airport_lon"],
        hot_keys=hot["user_id"],
        spread_by=["session_id"],
    )
    with_dest = lookup_join(
        with_home,
        read_table(spark, base_dir, "flights"),
        "trip_id",
        ["destination_airport_lat", "destination_airport_lon"],
        hot_keys=hot["trip_id"],
        spread_by=["session_id"],
    )
    return with_dest.select(
        "session_id",
        F.when(
            C.is_false("cancellation"),
            C.haversine_km(
                "home_airport_lat",
                "home_airport_lon",
                "destination_airport_lat",
                "destination_airport_lon",
                CONFIG.earth_radius_km,
            ),
        ).alias("travel_distance_km"),
    )


def flight_cost_per_person(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discounted airfare per seat of each non-cancelling trip session."""
    trips = _trip_sessions(spark, base_dir, "session_id", "trip_id", "cancellation", "flight_discount_amount")
    joined = lookup_join(
        trips,
        read_table(spark, base_dir, "flights"),
        "trip_id",
        ["seats", "base_fare_usd"],
        hot_keys=_hot(spark, base_dir, "trip_id"),
        spread_by=["session_id"],
    )
    return joined.select(
        "session_id",
        C.flight_cost_per_person("base_fare_usd", "flight_discount_amount", "seats", "cancellation")
        .cast("double")
        .alias("flight_cost_per_person"),
    )


def combined_booking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions that booked a flight and a hotel together without cancelling."""
    return _sessions(spark, base_dir, "session_id", "flight_booked", "hotel_booked", "cancellation").select(
        "session_id",
        C.combined_booking("flight_booked", "hotel_booked", "cancellation").alias("has_combined_booking"),
    )


def hotel_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discounted cost of the whole stay of each non-cancelling trip session."""
    trips = _trip_sessions(spark, base_dir, "session_id", "trip_id", "cancellation", "hotel_discount_amount")
    joined = lookup_join(
        trips,
        stay_features(read_table(spark, base_dir, "hotels")),
        "trip_id",
        ["rooms", "hotel_per_room_usd", "nights_cleaned"],
        hot_keys=_hot(spark, base_dir, "trip_id"),
        spread_by=["session_id"],
    )
    return joined.select(
        "session_id",
        C.hotel_cost("hotel_per_room_usd", "rooms", "nights_cleaned", "hotel_discount_amount", "cancellation")
        .cast("double")
        .alias("hotel_cost"),
    )


def session_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cohort session with its user, flight and stay features, written as a table."""
    feats = session_plan.session_features(read_travel_tables(spark, base_dir), CONFIG)
    return write_table(feats, "session_features")


# --- User grain ------------------------------------------------------------------------------


def _metrics(spark: SparkSession, base_dir: str, with_distance: bool = False) -> DataFrame:
    return user_metrics(read_travel_tables(spark, base_dir), CONFIG, with_distance=with_distance)


def user_metrics_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user browsing, booking, volume, spend and demographic totals, written as a table."""
    return write_table(_metrics(spark, base_dir, with_distance=True).select(*METRIC_COLUMNS), "user_metrics")


def browsing_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's sessions, page clicks and minutes since the cutoff."""
    sessions = _session_columns(spark, base_dir, "session_id", "user_id", "session_start", "session_end", "page_clicks")
    minutes = (F.col("micros") / F.lit(float(C.MICROS_PER_MINUTE))).alias("total_session_minutes")
    found = session_totals(sessions, CONFIG, *browsing_measures())
    return found.select("user_id", "total_sessions", F.col("clicks").alias("total_page_clicks"), minutes)


def trip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's distinct trips and those never cancelled."""
    return _metrics(spark, base_dir).select("user_id", "total_bookings", "successful_bookings")


def product_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's non-cancelling sessions that booked a flight, a hotel or both."""
    sessions = _session_columns(spark, base_dir, "session_id", "user_id", "session_start", "flight_booked", "hotel_booked", "cancellation")
    names = {"flight_bk": "flight_bookings", "hotel_bk": "hotel_bookings", "combined": "combined_bookings"}
    found = session_totals(sessions, CONFIG, *booking_measures())
    return found.select("user_id", *(F.col(c).alias(name) for c, name in names.items()))


def travel_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's seats, bags, rooms, nights and distance over trip sessions."""
    return _metrics(spark, base_dir, with_distance=True).select(
        "user_id", "total_seats", "total_bags", "total_rooms", "total_nights", "total_travel_distance"
    )


def conditional_trip_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's distinct weekday trips and trips offered a discount."""
    return _metrics(spark, base_dir).select("user_id", "weekday_trips", "discount_bookings")


def spend_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's discounted hotel and per-person flight spend."""
    return _metrics(spark, base_dir).select("user_id", "total_hotel_cost", "total_flight_cost")


def user_demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's marital, family and age attributes."""
    people = read_table(spark, base_dir, "users").select("user_id", "married", "has_children", "birthdate")
    return active_users(spark, base_dir).join(people, "user_id", "left").select("user_id", *demographics(CONFIG))


def signup_to_last_booking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from each cohort user's sign-up to their last booking never cancelled."""
    return _metrics(spark, base_dir).select("user_id", "days_since_signup_to_last_booking")


def _features(spark: SparkSession, base_dir: str, approximate: bool = False) -> DataFrame:
    _, features = report.user_feature_tables(read_travel_tables(spark, base_dir), CONFIG, approximate)
    return features


def user_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user rates, averages and lifecycle flags, from the written user-features table."""
    return _features(spark, base_dir).select(*FEATURE_COLUMNS)


def working_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort users of working age."""
    return user_demographics(spark, base_dir).select("user_id", is_working_age(F.col("age"), CONFIG))


def new_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort users whose last kept booking came within four weeks of signing up."""
    return _features(spark, base_dir).select("user_id", "is_new_customer")


def engagement_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's page clicks and minutes per session."""
    return _features(spark, base_dir).select("user_id", "avg_page_clicks_per_session", "avg_session_duration")


def booking_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's distinct trips per session."""
    return _features(spark, base_dir).select("user_id", "booking_rate")


def flight_party_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's seats and checked bags per flight booking."""
    return _features(spark, base_dir).select("user_id", "avg_seats_per_flight", "avg_bags_per_flight")


def trip_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's shares of weekday, never-cancelled and discounted trips."""
    return _features(spark, base_dir).select(
        "user_id", "weekday_travel_rate", "booking_success_rate", "discount_usage_rate"
    )


def spend_per_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's hotel and flight spend over all trips."""
    return _features(spark, base_dir).select("user_id", "avg_hotel_cost_per_trip", "avg_flight_cost_per_trip")


def frequent_flyer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort users whose flight bookings exceed the cohort's discrete upper percentile."""
    return _features(spark, base_dir).select("user_id", "is_frequent_flyer")


# --- Population and scores -------------------------------------------------------------------


def population_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cohort's exact percentile thresholds and feature ranges, one row."""
    thresholds, _ = report.score_cohort(_features(spark, base_dir), CONFIG)
    return thresholds.select(*THRESHOLD_COLUMNS)


def approx_population_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same row with sketch-based percentiles of bounded rank error."""
    thresholds, _ = report.score_cohort(_features(spark, base_dir, approximate=True), CONFIG, approximate=True)
    return thresholds.select(*THRESHOLD_COLUMNS)


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    _, scored = report.score_cohort(_features(spark, base_dir), CONFIG)
    return scored


def non_booker(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort users without any trip since the cutoff."""
    return _scored(spark, base_dir).select("user_id", "is_non_booker")


def high_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort users clicking more pages per session than the cohort's upper percentile."""
    return _scored(spark, base_dir).select("user_id", "is_high_engagement")


def long_session_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort users whose average session is above the cohort's upper percentile."""
    return _scored(spark, base_dir).select("user_id", "is_long_session_user")


def short_session_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort users whose average session is below the cohort's lower percentile."""
    return _scored(spark, base_dir).select("user_id", "is_short_session_user")


def long_stay_traveler(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort users whose total nights exceed the cohort's upper percentile."""
    return _scored(spark, base_dir).select("user_id", "is_long_stay_traveler")


def short_stay_traveler(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cohort users whose total nights fall below the cohort's lower percentile."""
    return _scored(spark, base_dir).select("user_id", "is_short_stay_traveler")


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four travel features scaled to [0, 1] over the cohort."""
    return _scored(spark, base_dir).select("user_id", *SCALED)


def business_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's resemblance to a business traveller."""
    return _scored(spark, base_dir).select("user_id", "business_score")


def family_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's resemblance to a family traveller."""
    return _scored(spark, base_dir).select("user_id", "family_score")


def luxury_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's spending level on flights and hotels."""
    return _scored(spark, base_dir).select("user_id", "luxury_score")


def deal_hunter_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's resemblance to a discount-driven bargain hunter."""
    return _scored(spark, base_dir).select("user_id", "deal_hunter_score")


def young_explorer_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cohort user's resemblance to a young, budget, short-stay traveller."""
    return _scored(spark, base_dir).select("user_id", "young_explorer_score")


def scored_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scaled features, population flags and the five scores of every cohort user."""
    return _scored(spark, base_dir).select(*scoring.SCORED_COLUMNS)


# --- Labels and report -----------------------------------------------------------------------


def _labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return report.segment_users(read_travel_tables(spark, base_dir), CONFIG).labelled


def assign_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """One segment label per cohort user, with the five scores, from the written labels."""
    return _labelled(spark, base_dir).select("user_id", "segment", *scoring.SCORE_COLUMNS)


def recommend_action(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cohort user's segment with its recommended perk."""
    return _labelled(spark, base_dir).select(
        "user_id", "segment", scoring.perk_of(F.col("segment")).alias("recommended_action")
    )


def segment_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every cohort user's segment beside the features the report averages."""
    return report.segment_profiles(_labelled(spark, base_dir))


def segment_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users and plain means of spend and booking rates per segment."""
    return report.segment_summary(report.segment_profiles(_labelled(spark, base_dir)))


def segment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The segment report: size, spend, booking behaviour and perk per segment, largest first."""
    return report.segment_report(read_travel_tables(spark, base_dir), CONFIG)


def approx_segment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The segment report with sketch-based cohort percentiles, for very large cohorts."""
    return report.segment_report(read_travel_tables(spark, base_dir), CONFIG, approximate=True)


def segments_by_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """Segments ranked by size, largest first."""
    return report.segments_by_size(segment_report(spark, base_dir))


def segment_report_for_period(
    spark: SparkSession,
    base_dir: str,
    cutoff: dt.datetime = DEFAULT_CONFIG.cutoff,
    min_sessions: int = DEFAULT_CONFIG.min_sessions,
    as_of: dt.date = DEFAULT_CONFIG.age_as_of,
) -> DataFrame:
    """The segment report for another cutoff, activity minimum and age date.

    The parameters are validated before any table is read. The summary is written to a table
    whose name records the parameters.
    """
    config = CONFIG.with_period(cutoff=cutoff, min_sessions=min_sessions, age_as_of=as_of)
    seg = report.segment_users(read_travel_tables(spark, base_dir), config)
    name = f"segment_summary_cutoff={cutoff:%Y%m%dT%H%M%S}_min={min_sessions}_asof={as_of:%Y%m%d}"
    summary = write_table(report.segment_summary(report.segment_profiles(seg.labelled)), name)
    return report.segment_report_rows(summary)


def segment_report_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """The period-parameterised segment report at its default period."""
    return segment_report_for_period(spark, base_dir)


def export_summary_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the segment report as quoted CSV with a header and return the rows read back.

    ``out_dir`` must not exist yet; by default a fresh folder in the work folder is used.
    """
    rows = segment_report(spark, base_dir).select(*REPORT.fieldNames())
    path = out_dir or new_table_path(spark, "segment_report_csv")
    return write_csv_report(rows, os.fspath(path), REPORT)
