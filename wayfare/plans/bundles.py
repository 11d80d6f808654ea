"""Trips that lack a hotel or a flight, which the customer has not booked for those days in another trip either."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.operators.timeline import running
from wayfare.plans.ledger import booked_trips


def _days(start: str, end: str) -> Column:
    """The first and last day that a part of a trip covers; NULL without a start."""
    first, last = F.to_date(start), F.to_date(end)
    return F.when(first.isNotNull(), F.struct(first.alias("starts_on"), F.when(last > first, last).otherwise(first).alias("ends_on")))


def trip_parts(sessions: DataFrame, flights: DataFrame, hotels: DataFrame) -> DataFrame:
    """(trip_id, user_id, part, other, days): each booked flight and hotel of trips that aren't cancelled, and what the trip has besides."""
    trips = booked_trips(sessions).where(~F.col("is_cancelled")).select("trip_id", F.col("booking.user_id").alias("user_id"))
    trips = trips.where(F.col("user_id").isNotNull())
    trips = trips.join(flights.select("trip_id", _days("departure_time", "return_time").alias("flight_days"), F.lit("flight").alias("flight")), "trip_id", "left")
    trips = trips.join(hotels.select("trip_id", _days("check_in_time", "check_out_time").alias("hotel_days"), F.lit("hotel").alias("hotel")), "trip_id", "left")
    part = lambda one, other: F.struct(F.col(one).alias("part"), F.col(other).alias("other"), F.col(f"{one}_days").alias("days"))
    return trips.select("trip_id", "user_id", F.inline(F.array(part("flight", "hotel"), part("hotel", "flight")))).where(F.col("part").isNotNull())


def bundle_offers(sessions: DataFrame, flights: DataFrame, hotels: DataFrame, since: dt.date) -> DataFrame:
    """(trip_id, user_id, missing, starts_on, ends_on) of trips from ``since`` on to which the missing part can be offered.

    A trip is left out if the customer has the missing part in another trip on one of its days. Trips aren't
    paired for this: parts begun by the trip's last day, less those over before its first, are on its days.
    """
    parts = trip_parts(sessions, flights, hotels)
    parts = parts.select("trip_id", "user_id", "part", "other", "days.*").where(F.col("ends_on") >= F.lit(since))
    missing = F.when(F.col("part") == "flight", "hotel").otherwise("flight")
    wanted = F.when(F.col("other").isNull() & (F.col("starts_on") >= F.lit(since)), missing)
    # on one day parts begin first, then trips ask, then parts end
    moment = lambda kind, day, rank, begun=0, over=0, asks=0: F.struct(
        F.concat_ws(" ", "user_id", kind).alias("who"), F.col(day).alias("day"), F.lit(rank).alias("rank"), F.lit(begun).alias("begun"), F.lit(over).alias("over"), F.lit(asks).alias("asks")
    )
    own = F.array(moment("part", "starts_on", 0, begun=1), moment("part", "ends_on", 2, over=1))
    asked = F.array(moment("missing", "ends_on", 1, asks=1), moment("missing", "starts_on", 1, asks=-1))
    moments = parts.withColumn("missing", wanted)
    moments = moments.select("trip_id", "user_id", "missing", "starts_on", "ends_on", F.inline(F.when(wanted.isNull(), own).otherwise(F.concat(own, asked))))
    counts = {"parts_begun": F.col("begun"), "parts_over": F.col("over")}
    met = running(moments, "who", "day", counts, F.sum, lambda a, b: a + b, then_by=["rank"]).where(F.col("asks") != 0)
    there = F.sum(F.when(F.col("asks") == 1, F.col("parts_begun")).otherwise(-F.col("parts_over")))
    return met.groupBy("trip_id", "user_id", "missing", "starts_on", "ends_on").agg(there.alias("there")).where(F.col("there") == 0).drop("there")
