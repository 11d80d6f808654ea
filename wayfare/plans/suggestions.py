"""Destinations to suggest to customers, by what is popular and what others booked beside the customer's own choices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import is_false, ntz
from wayfare.sources.sinks import write_table


def booked_destinations(sessions: DataFrame, flights: DataFrame, before: dt.datetime) -> DataFrame:
    """(user_id, destination, times): what customers booked before a moment, cancelled later or not."""
    booked = sessions.where(is_false("cancellation") & F.col("trip_id").isNotNull() & (F.col("session_start") < ntz(before)))
    booked = booked.select("user_id", "trip_id").distinct().join(flights.select("trip_id", F.col("destination_airport").alias("destination")), "trip_id")
    return booked.where(F.col("destination").isNotNull()).groupBy("user_id", "destination").agg(F.count("*").alias("times"))


def _related(booked: DataFrame, prior: float, most: int) -> DataFrame:
    """(destination, rest, others): what else a destination's customers book, as shares that are drawn towards nothing by ``prior`` customers.

    ``rest`` is the share left for general popularity. A customer's pairs are no more than the airports squared.
    """
    sizes = booked.groupBy("destination").agg(F.count("*").alias("customers"))
    sets = booked.groupBy("user_id").agg(F.collect_set("destination").alias("all")).where(F.size("all") > 1)
    pairs = sets.select("all", F.explode("all").alias("destination")).select("destination", F.explode("all").alias("other")).where("destination <> other")
    pairs = pairs.groupBy("destination", "other").agg(F.count("*").alias("both")).join(F.broadcast(sizes), "destination")
    shared = F.struct((-F.col("both") / (F.col("customers") + prior)).alias("share"), "other")
    others = pairs.groupBy("destination").agg(F.slice(F.sort_array(F.collect_list(shared)), 1, most).alias("others"))
    return sizes.join(others, "destination", "left").select("destination", (prior / (F.col("customers") + prior)).alias("rest"), "others")


def suggest_destinations(
    users: DataFrame, sessions: DataFrame, flights: DataFrame, at: dt.datetime, since: dt.datetime, number: int = 5, prior: float = 200.0, related: int = 50
) -> DataFrame:
    """(user_id, rank, destination_airport) for users with sessions from ``since`` to before ``at``; later sessions play no part.

    Suggested are destinations that someone booked before, but not the user, nor the user's home airport. Those
    booked by customers with the same destinations come forward the more such customers there are; popularity decides otherwise.
    Lists by airport, of which there are some thousands, are sent to all tasks.
    """
    booked = write_table(booked_destinations(sessions, flights, at), "booked-destinations")
    own = booked.where(F.col("user_id").isNotNull())
    totals = booked.groupBy("destination").agg(F.sum("times").alias("times"))
    ordered = F.sort_array(F.collect_list(F.struct((-F.col("times")).alias("times"), "destination")))
    popular = totals.agg(ordered.alias("popular"), F.sum("times").alias("all_times"))

    def follow(name: str) -> Column:
        return F.col(f"other.{name}")

    near = write_table(_related(own, prior, related), "related-destinations")
    rests = own.join(F.broadcast(near), "destination")
    drawn = rests.select("user_id", F.explode("others").alias("other")).groupBy("user_id", follow("other").alias("destination")).agg((-F.sum(follow("share"))).alias("share"))
    drawn = drawn.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("destination", "share"))).alias("drawn"))
    taste = rests.groupBy("user_id").agg(F.collect_set("destination").alias("booked"), F.sum("rest").alias("rest")).join(drawn, "user_id", "left")

    recent = sessions.where((F.col("session_start") >= ntz(since)) & (F.col("session_start") < ntz(at)) & F.col("user_id").isNotNull())
    asked = recent.select("user_id").distinct().join(users.select("user_id", "home_airport"), "user_id", "left").join(taste, "user_id", "left")
    no_text, no_map = F.array().cast("array<string>"), F.create_map().cast("map<string,double>")
    asked = asked.withColumns({"booked": F.coalesce("booked", no_text), "drawn": F.coalesce("drawn", no_map), "rest": F.coalesce("rest", F.lit(1.0))})
    asked = asked.withColumn("barred", F.array_append("booked", F.coalesce("home_airport", F.lit("")))).crossJoin(F.broadcast(popular))

    # as many popular ones as are left when all barred ones are taken out, and all that others draw near
    top = F.slice("popular", F.lit(1), F.size("barred") + number)
    near_by = F.filter("popular", lambda p: F.map_contains_key("drawn", p["destination"]))
    candidates = F.filter(F.when(F.size("drawn") == 0, top).otherwise(F.array_union(top, near_by)), lambda p: ~F.array_contains("barred", p["destination"]))
    score = lambda p: F.col("rest") * p["times"] / F.col("all_times") - F.coalesce(F.try_element_at("drawn", p["destination"]), F.lit(0.0))
    best = F.slice(F.sort_array(F.transform(candidates, lambda p: F.struct(score(p).alias("score"), p["destination"].alias("destination")))), 1, number)
    return asked.select("user_id", F.posexplode(best).alias("place", "best")).select("user_id", (F.col("place") + 1).alias("rank"), F.col("best.destination").alias("destination_airport"))
