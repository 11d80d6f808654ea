"""Cohort-wide statistics: percentile thresholds and feature ranges, as one row.

Every user's flags and scaled features are measured against these values, so they form a barrier
in the plan: the row is computed once over the written user features and attached to every user
through a broadcast of that single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.config import SegmentationConfig
from wayfare.operators.percentiles import (
    CONTINUOUS,
    DISCRETE,
    PercentileRequest,
    approx_percentiles,
    exact_percentiles,
    non_null_counts,
)

# Scaled feature name -> unscaled user feature, in output order.
SCALED = {
    "bags_per_flight_norm": "avg_bags_per_flight",
    "seats_per_flight_norm": "avg_seats_per_flight",
    "flight_cost_norm": "avg_flight_cost_per_trip",
    "hotel_cost_norm": "avg_hotel_cost_per_trip",
}
RANGE_PREFIX = {
    "avg_bags_per_flight": "bags",
    "avg_seats_per_flight": "seats",
    "avg_flight_cost_per_trip": "flight_cost",
    "avg_hotel_cost_per_trip": "hotel_cost",
}

THRESHOLD_COLUMNS = [
    "ff_threshold",
    "clicks_p90",
    "duration_p90",
    "duration_p10",
    "nights_p90",
    "nights_p10",
    "bags_min",
    "bags_max",
    "seats_min",
    "seats_max",
    "flight_cost_min",
    "flight_cost_max",
    "hotel_cost_min",
    "hotel_cost_max",
]
THRESHOLD_SCHEMA = T.StructType([T.StructField(c, T.DoubleType()) for c in THRESHOLD_COLUMNS])


def frequent_flyer_request(config: SegmentationConfig) -> PercentileRequest:
    return PercentileRequest("ff_threshold", "flight_bookings", config.upper_fraction, DISCRETE)


def percentile_requests(config: SegmentationConfig) -> list[PercentileRequest]:
    up, low = config.upper_fraction, config.lower_fraction
    return [
        frequent_flyer_request(config),
        PercentileRequest("clicks_p90", "avg_page_clicks_per_session", up, CONTINUOUS),
        PercentileRequest("duration_p90", "avg_session_duration", up, CONTINUOUS),
        PercentileRequest("duration_p10", "avg_session_duration", low, CONTINUOUS),
        PercentileRequest("nights_p90", "total_nights", up, CONTINUOUS),
        PercentileRequest("nights_p10", "total_nights", low, CONTINUOUS),
    ]


def frequent_flyer_threshold(metrics: DataFrame, config: SegmentationConfig) -> float | None:
    """Discrete upper percentile of ``flight_bookings`` over the cohort (exact)."""
    req = frequent_flyer_request(config)
    return exact_percentiles(metrics, [req], config.percentile_candidates)[req.name]


def _range_aggregates() -> list:
    out = []
    for feature, prefix in RANGE_PREFIX.items():
        out.append(F.min(feature).cast("double").alias(f"{prefix}_min"))
        out.append(F.max(feature).cast("double").alias(f"{prefix}_max"))
    return out


def population_thresholds(features: DataFrame, config: SegmentationConfig) -> DataFrame:
    """One row of exact thresholds and ranges over the cohort's user features.

    ``features`` should be a written table: the statistics take a few passes over it.
    """
    requests = percentile_requests(config)
    columns = [r.column for r in requests]
    # One pass gives the ranges and the non-NULL counts the percentile selection starts from.
    first = features.agg(*_range_aggregates(), *non_null_counts(columns)).first().asDict()
    counts = {c: first[f"n:{c}"] for c in columns}
    values = exact_percentiles(features, requests, config.percentile_candidates, counts=counts)
    values.update({c: first[c] for c in THRESHOLD_COLUMNS if c in first})
    return one_row(features.sparkSession, values)


def one_row(spark: SparkSession, values: dict[str, float | None]) -> DataFrame:
    """The statistics row as literals of a JVM-side one-row relation.

    A row built from a Python list would be scanned from an RDD by Python workers on every task
    of its broadcast; literals keep the row inside the query plan.
    """
    return spark.range(1).select(
        *[F.lit(values[c]).cast(field.dataType).alias(c) for c, field in zip(THRESHOLD_COLUMNS, THRESHOLD_SCHEMA)]
    )


def approx_population_thresholds(features: DataFrame, config: SegmentationConfig) -> DataFrame:
    """The same row with sketch-based percentiles (rank error at most 1 / ``approx_accuracy``).

    Ranges stay exact. Everything is one aggregate pass: each task keeps a bounded sketch.
    """
    pct = approx_percentiles(features, percentile_requests(config), config.approx_accuracy)
    ranges = features.agg(*_range_aggregates())
    return pct.crossJoin(ranges).select(*[F.col(c).cast("double").alias(c) for c in THRESHOLD_COLUMNS])
