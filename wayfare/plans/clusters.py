"""Natural groups of customers by behaviour, beside the segments that rules assign."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.sources.sinks import write_table

BEHAVIOUR = [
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
]


def customer_clusters(features: DataFrame, k: int = 8, starts: int = 8) -> DataFrame:
    """(user_id, cluster): ``k`` groups by the ``BEHAVIOUR`` columns, each scaled to its range over all customers.

    The best of several k-means runs counts, as each ends in a local optimum. Fewer different customers than ``k`` give
    as many groups. Customers with equal behaviour are one weighted point.
    """
    if k < 1:
        raise ValueError("at least one group is needed")
    ranges = features.agg(*(f(c).alias(f"{f.__name__}_{c}") for c in BEHAVIOUR for f in (F.min, F.max)))
    scaled = lambda c: F.coalesce(F.try_divide(F.col(c) - F.col(f"min_{c}"), F.col(f"max_{c}") - F.col(f"min_{c}")), F.lit(0.0)).alias(c)
    users = write_table(features.crossJoin(F.broadcast(ranges)).select("user_id", *(scaled(c) for c in BEHAVIOUR)), "scaled-behaviour")
    points = write_table(users.groupBy(*BEHAVIOUR).agg(F.count("*").cast("double").alias("users")), "behaviours")
    found = points.count()
    if found <= k:
        numbered = points.select(*BEHAVIOUR, F.monotonically_increasing_id().alias("id"))
        ids = [r["id"] for r in numbered.select("id").collect()]
        cluster = F.array_position(F.array(*map(F.lit, ids)), F.col("id")).cast("int") - 1 if ids else F.lit(0)
        return users.join(numbered.select(*BEHAVIOUR, cluster.alias("cluster")), BEHAVIOUR).select("user_id", "cluster")
    assembler = VectorAssembler(inputCols=BEHAVIOUR, outputCol="behaviour")
    vectors = assembler.transform(points).persist()
    try:
        models = [KMeans(featuresCol="behaviour", weightCol="users", k=k, seed=seed, maxIter=100, tol=1e-6).fit(vectors) for seed in range(starts)]
    finally:
        vectors.unpersist()
    best = min(models, key=lambda m: (-len([n for n in m.summary.clusterSizes if n]), m.summary.trainingCost))
    return best.setPredictionCol("cluster").transform(assembler.transform(users)).select("user_id", "cluster")
