"""Trip-level attributes: the flight and the stay of each trip, and whether the cohort cancelled it.

Flights and hotels are both unique on ``trip_id``, so they are merged into one keyed trip table
and every session meets it in a single join instead of one join per table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions import columns as C

FLIGHT_COLUMNS = [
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
HOTEL_COLUMNS = ["nights", "rooms", "check_in_time", "check_out_time", "hotel_per_room_usd"]

# What the segmentation needs of each trip.
TRIP_FEATURES = [
    "seats",
    "checked_bags",
    "destination_airport_lat",
    "destination_airport_lon",
    "base_fare_usd",
    "is_weekday_trip",
    "rooms",
    "hotel_per_room_usd",
    "nights_cleaned",
]


def flight_features(flights: DataFrame) -> DataFrame:
    return flights.select(
        "trip_id",
        "seats",
        "checked_bags",
        "destination_airport_lat",
        "destination_airport_lon",
        "base_fare_usd",
        C.weekday_trip("departure_time", "return_time").alias("is_weekday_trip"),
    )


def stay_features(hotels: DataFrame) -> DataFrame:
    return hotels.select(
        "trip_id",
        "rooms",
        "hotel_per_room_usd",
        C.nights_cleaned("nights", "check_in_time", "check_out_time").alias("nights_cleaned"),
    )


def trip_table(flights: DataFrame, hotels: DataFrame, cancelled: DataFrame | None = None) -> DataFrame:
    """One row per trip with a flight or a stay (or a cancellation), unique on ``trip_id``.

    ``cancelled`` lists trip ids to mark with ``trip_cancelled`` 1; other trips get NULL there.
    """
    trips = flight_features(flights).join(stay_features(hotels), "trip_id", "full")
    if cancelled is not None:
        trips = trips.join(
            cancelled.select("trip_id").distinct().withColumn("trip_cancelled", F.lit(1)),
            "trip_id",
            "full",
        )
    return trips
