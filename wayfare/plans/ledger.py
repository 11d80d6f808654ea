"""Trips put together from sessions: who booked each one, when, at what price, and whether it was cancelled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions import columns as C
from wayfare.operators.timeline import running
from wayfare.plans.trips import stay_features


def booked_trips(sessions: DataFrame) -> DataFrame:
    """(trip_id, booking, is_cancelled, cancelled_at) for every trip of ``sessions``.

    The booking is the trip's earliest session that isn't a cancellation (no start comes last, then the smallest
    id counts); it is picked as the minimum of a struct, so a trip with many sessions is combined before it
    is shuffled, and repeated rows change nothing.
    """
    start = F.col("session_start")
    carried = ("user_id", "flight_discount_amount", "hotel_discount_amount")
    booking = F.struct(start.isNull().alias("undated"), start.alias("booked_at"), "session_id", *carried)
    trips = sessions.where(F.col("trip_id").isNotNull()).groupBy("trip_id")
    return trips.agg(
        F.min(F.when(C.is_false("cancellation"), booking)).alias("booking"),
        F.coalesce(F.max("cancellation"), F.lit(False)).alias("is_cancelled"),
        F.min(F.when(F.col("cancellation"), start)).alias("cancelled_at"),
    )


def trip_ledger(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """One row per trip with its booking, cancellation, prices after discount, and revenue (0 once cancelled)."""
    trips = booked_trips(sessions)
    fares = flights.select("trip_id", "base_fare_usd")
    stays = stay_features(hotels)
    booked = F.col("booking").isNotNull()
    flight_usd = F.when(booked, F.col("base_fare_usd") * C.discount_factor("booking.flight_discount_amount"))
    hotel_usd = C.hotel_cost("hotel_per_room_usd", "rooms", "nights_cleaned", "booking.hotel_discount_amount", ~booked)
    priced = trips.join(fares, "trip_id", "left").join(stays, "trip_id", "left")
    priced = priced.withColumns({"flight_usd": flight_usd.cast("double"), "hotel_usd": hotel_usd.cast("double")})
    revenue = F.when(F.col("is_cancelled"), 0.0).otherwise(C.zero_if_null("flight_usd") + C.zero_if_null("hotel_usd"))
    return priced.select(
        "trip_id",
        F.col("booking.user_id").alias("user_id"),
        F.col("booking.booked_at").alias("booked_at"),
        "is_cancelled",
        "cancelled_at",
        "flight_usd",
        "hotel_usd",
        revenue.alias("revenue_usd"),
    )


def trip_times(trips: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Add ``starts_at`` and ``ends_at`` to ``trips``: those of the flight, or else of the stay; trips without either go."""
    times = trips.join(flights.select("trip_id", "departure_time", "return_time"), "trip_id", "left")
    times = times.join(hotels.select("trip_id", "check_in_time", "check_out_time"), "trip_id", "left")
    flown, stayed = F.col("return_time") > F.col("departure_time"), F.col("check_out_time") > F.col("check_in_time")
    return times.select(
        *trips.columns,
        F.when(flown, F.col("departure_time")).when(stayed, F.col("check_in_time")).alias("starts_at"),
        F.when(flown, F.col("return_time")).when(stayed, F.col("check_out_time")).alias("ends_at"),
    ).where(F.col("starts_at").isNotNull())


def overlapping_trips(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """Trips that overlap others of their customer, with the number of those; cancelled trips don't count.

    No trips are paired: a trip overlaps those that start before its end, less those that end by its start,
    less itself. Both numbers are running counts over the customer's starts and ends.
    """
    trips = booked_trips(sessions).where(~F.col("is_cancelled")).select("trip_id", F.col("booking.user_id").alias("user_id"))
    trips = trip_times(trips.where(F.col("user_id").isNotNull()), flights, hotels)
    # at one moment ends come before starts, so trips that only touch don't overlap
    ends = F.struct(F.col("ends_at").alias("at"), F.lit(0).alias("is_start"))
    starts = F.struct(F.col("starts_at").alias("at"), F.lit(1).alias("is_start"))
    moments = trips.select(*trips.columns, F.inline(F.array(ends, starts)))
    counts = {"started": F.col("is_start"), "ended": 1 - F.col("is_start")}
    counted = running(moments, "user_id", "at", counts, F.sum, lambda a, b: a + b, then_by=["is_start"])
    others = F.sum(F.when(F.col("is_start") == 0, F.col("started")).otherwise(-F.col("ended"))) - 1
    found = counted.groupBy(*trips.columns).agg(others.alias("overlapping_trips"))
    return found.where(F.col("overlapping_trips") > 0).select("trip_id", "user_id", "starts_at", "ends_at", "overlapping_trips")


def discount_before_booking(sessions: DataFrame) -> DataFrame:
    """Every booked trip with the last discount that its customer was offered before the booking, if any."""
    bookings = booked_trips(sessions).where(F.col("booking").isNotNull())
    bookings = bookings.select("trip_id", F.col("booking.user_id").alias("user_id"), F.col("booking.booked_at").alias("booked_at"))
    dated = F.col("user_id").isNotNull() & F.col("booked_at").isNotNull()
    start = F.col("session_start")
    offered = sessions.where((F.col("flight_discount") | F.col("hotel_discount")) & F.col("user_id").isNotNull() & start.isNotNull())
    offer = F.struct(start.alias("offered_at"), F.col("session_id").alias("offer_session_id"), "flight_discount_amount", "hotel_discount_amount")
    # one offer per moment, the one with the smallest session id; this drops repeated rows too
    offers = offered.groupBy("user_id", start.alias("at")).agg(F.min(offer).alias("offer"))
    # a booking comes before the offers of its own moment, so only earlier ones reach it
    moments = offers.select("user_id", "at", F.lit(1).alias("is_offer"), F.lit(None).cast("string").alias("trip_id"), "offer")
    asked = bookings.where(dated).select("user_id", F.col("booked_at").alias("at"), F.lit(0).alias("is_offer"), "trip_id", F.lit(None).cast(offers.schema["offer"].dataType).alias("offer"))
    latest = running(moments.unionByName(asked), "user_id", "at", {"last_offer": F.col("offer")}, F.max, lambda a, b: b, then_by=["is_offer"])
    found = latest.where(F.col("is_offer") == 0).select("trip_id", "user_id", F.col("at").alias("booked_at"), "last_offer")
    without = bookings.where(~dated).withColumn("last_offer", F.lit(None).cast(offers.schema["offer"].dataType))
    columns = ("offer_session_id", "offered_at", "flight_discount_amount", "hotel_discount_amount")
    return found.unionByName(without).select("trip_id", "user_id", "booked_at", *(F.col(f"last_offer.{c}").alias(c) for c in columns))
