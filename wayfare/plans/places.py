"""Places within reach of each other, found through a grid in space."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import haversine_km
from wayfare.sources.sinks import write_table


def _cell(lat: str, lon: str, size: float) -> list[Column]:
    """The cube of a grid through the globe (of radius 1) in which a point lies.

    In space there is no date line and no pole, where cells of degrees would break off or shrink.
    """
    phi, theta = F.radians(lat), F.radians(lon)
    at = (F.cos(phi) * F.cos(theta), F.cos(phi) * F.sin(theta), F.sin(phi))
    return [F.floor(x / size) for x in at]


def _places(rows: DataFrame, code: str, lat: str, lon: str) -> DataFrame:
    """(code, lat, lon, rows) for every different position that rows give a code, NULL ones included."""
    found = rows.where(F.col(code).isNotNull()).groupBy(F.col(code).alias("code"), F.col(lat).alias("lat"), F.col(lon).alias("lon"))
    return write_table(found.agg(F.count("*").alias("rows")), "places")


def nearby_destinations(users: DataFrame, flights: DataFrame, reach_km: float, radius_km: float) -> DataFrame:
    """Pairs of a home airport and a booked destination at most ``reach_km`` apart, with their customers and bookings.

    Of several positions of a code, the nearest counts. Only places in the same or adjoining cells are compared.
    """
    if not reach_km >= 0:
        raise ValueError("the reach must not be negative")
    homes = _places(users, "home_airport", "home_airport_lat", "home_airport_lon")
    ends = _places(flights, "destination_airport", "destination_airport_lat", "destination_airport_lon")
    # the straight line through the globe between points at the reach; a little more, for rounding
    line = 2 * math.sin(min(reach_km / radius_km, math.pi) / 2)
    size = max(line * 1.000001, 1e-6)
    placed = lambda places: places.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    around = [F.explode(F.sequence(c - 1, c + 1)).alias(name) for c, name in zip(_cell("lat", "lon", size), "xyz")]
    near = placed(homes).select(F.col("code").alias("home_airport"), "lat", "lon")
    for cell in around:
        near = near.select("*", cell)
    there = placed(ends).select(F.col("code").alias("destination_airport"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), *(c.alias(n) for c, n in zip(_cell("lat", "lon", size), "xyz")))
    pairs = near.join(there, ["x", "y", "z"]).where(F.col("home_airport") != F.col("destination_airport"))
    pairs = pairs.select("home_airport", "destination_airport", haversine_km("lat", "lon", "to_lat", "to_lon", radius_km).alias("distance_km"))
    pairs = pairs.where(F.col("distance_km") <= reach_km).groupBy("home_airport", "destination_airport").agg(F.min("distance_km").alias("distance_km"))
    customers = homes.groupBy(F.col("code").alias("home_airport")).agg(F.sum("rows").alias("customers"))
    bookings = ends.groupBy(F.col("code").alias("destination_airport")).agg(F.sum("rows").alias("bookings"))
    return pairs.join(customers, "home_airport").join(bookings, "destination_airport").select("home_airport", "destination_airport", "distance_km", "customers", "bookings")
