"""Declared schemas of the four raw travel tables."""

from __future__ import annotations

from pyspark.sql import types as T

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("birthdate", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("married", T.BooleanType()),
        T.StructField("has_children", T.BooleanType()),
        T.StructField("home_country", T.StringType()),
        T.StructField("home_city", T.StringType()),
        T.StructField("home_airport", T.StringType()),
        T.StructField("home_airport_lat", T.DoubleType()),
        T.StructField("home_airport_lon", T.DoubleType()),
        T.StructField("sign_up_date", T.DateType()),
    ]
)

SESSIONS = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("trip_id", T.StringType()),
        T.StructField("session_start", T.TimestampNTZType()),
        T.StructField("session_end", T.TimestampNTZType()),
        T.StructField("flight_discount", T.BooleanType()),
        T.StructField("hotel_discount", T.BooleanType()),
        T.StructField("flight_discount_amount", T.DecimalType(5, 4)),
        T.StructField("hotel_discount_amount", T.DecimalType(5, 4)),
        T.StructField("flight_booked", T.BooleanType()),
        T.StructField("hotel_booked", T.BooleanType()),
        T.StructField("page_clicks", T.IntegerType()),
        T.StructField("cancellation", T.BooleanType()),
    ]
)

FLIGHTS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("origin_airport", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("destination_airport", T.StringType()),
        T.StructField("seats", T.IntegerType()),
        T.StructField("return_flight_booked", T.BooleanType()),
        T.StructField("departure_time", T.TimestampNTZType()),
        T.StructField("return_time", T.TimestampNTZType()),
        T.StructField("checked_bags", T.IntegerType()),
        T.StructField("trip_airline", T.StringType()),
        T.StructField("destination_airport_lat", T.DoubleType()),
        T.StructField("destination_airport_lon", T.DoubleType()),
        T.StructField("base_fare_usd", T.DecimalType(18, 2)),
    ]
)

HOTELS = T.StructType(
    [
        T.StructField("trip_id", T.StringType()),
        T.StructField("hotel_name", T.StringType()),
        T.StructField("nights", T.IntegerType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("check_in_time", T.TimestampNTZType()),
        T.StructField("check_out_time", T.TimestampNTZType()),
        T.StructField("hotel_per_room_usd", T.DecimalType(18, 2)),
    ]
)

# One delivery of one session: its columns, and when they arrived.
SESSION_DELIVERIES = T.StructType([*SESSIONS.fields, T.StructField("received_at", T.TimestampNTZType())])

TABLES = {
    "users": USERS,
    "sessions": SESSIONS,
    "flights": FLIGHTS,
    "hotels": HOTELS,
    "session_deliveries": SESSION_DELIVERIES,
}

# Key of each table; the key of sessions identifies repeated deliveries of one session.
KEYS = {"users": "user_id", "sessions": "session_id", "flights": "trip_id", "hotels": "trip_id"}

# The segment report as shipped: one row per segment.
REPORT = T.StructType(
    [
        T.StructField("segment", T.StringType()),
        T.StructField("user_count", T.LongType()),
        T.StructField("avg_flight_cost", T.DoubleType()),
        T.StructField("avg_hotel_cost", T.DoubleType()),
        T.StructField("avg_discount_rate", T.DoubleType()),
        T.StructField("avg_success_rate", T.DoubleType()),
        T.StructField("avg_weekday_rate", T.DoubleType()),
        T.StructField("avg_booking_rate", T.DoubleType()),
        T.StructField("recommended_action", T.StringType()),
    ]
)
