"""The segmentation end to end: cohort, features, statistics, labels and the segment report.

Tables are written along the way, each to the shared work folder: the (user, trip) groups of
distinct sessions, the cohort, the user totals, the user features, the labelled users and the
summary. Each later step reads a written table instead of recomputing the session-level plan, the
population statistics take their passes over a small user-grain table, and a lost executor never
forces a recomputation from the raw sessions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.config import SegmentationConfig
from wayfare.operators.percentiles import approx_percentiles
from wayfare.plans import population, scoring
from wayfare.plans.users import FEATURE_COLUMNS, user_features, user_metrics
from wayfare.sources.sinks import write_table
from wayfare.sources.tables import TravelTables

PROFILE_COLUMNS = [
    "user_id",
    "segment",
    "avg_flight_cost_per_trip",
    "avg_hotel_cost_per_trip",
    "discount_usage_rate",
    "booking_success_rate",
    "weekday_travel_rate",
    "booking_rate",
]
SUMMARY_COLUMNS = [
    "segment",
    "user_count",
    "avg_flight_cost",
    "avg_hotel_cost",
    "avg_discount_rate",
    "avg_success_rate",
    "avg_weekday_rate",
    "avg_booking_rate",
]
REPORT_COLUMNS = [*SUMMARY_COLUMNS, "recommended_action"]

# Summary column -> per-user feature it averages.
AVERAGED = {
    "avg_flight_cost": "avg_flight_cost_per_trip",
    "avg_hotel_cost": "avg_hotel_cost_per_trip",
    "avg_discount_rate": "discount_usage_rate",
    "avg_success_rate": "booking_success_rate",
    "avg_weekday_rate": "weekday_travel_rate",
    "avg_booking_rate": "booking_rate",
}


@dataclass(frozen=True)
class Segmentation:
    """Written tables of one run: user totals, user features, statistics row, labelled users."""

    metrics: DataFrame
    features: DataFrame
    thresholds: DataFrame
    labelled: DataFrame


def segment_users(
    tables: TravelTables,
    config: SegmentationConfig,
    approximate: bool = False,
    with_distance: bool = False,
    groups: DataFrame | None = None,
) -> Segmentation:
    """Run the segmentation up to one label per cohort user.

    With ``approximate`` the six percentile thresholds come from bounded sketches
    (``percentile_approx``) instead of exact selection; labels may then differ for users within
    the sketch's rank error of a threshold. ``groups`` is an already materialised
    ``user_trip_groups`` table (see ``user_totals``).
    """
    metrics, features = user_feature_tables(tables, config, approximate, with_distance, groups)
    thresholds, scored = score_cohort(features, config, approximate)
    labelled = write_table(scoring.assign_segments(scored, config), "segment_labels")
    return Segmentation(metrics, features, thresholds, labelled)


def user_feature_tables(
    tables: TravelTables,
    config: SegmentationConfig,
    approximate: bool = False,
    with_distance: bool = False,
    groups: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Written user totals and user features (features carry ``flight_bookings`` at the end)."""
    metrics = write_table(user_metrics(tables, config, with_distance=with_distance, groups=groups), "user_metrics")
    if approximate:
        req = population.frequent_flyer_request(config)
        ff = approx_percentiles(metrics, [req], config.approx_accuracy).first()[req.name]
    else:
        ff = population.frequent_flyer_threshold(metrics, config)
    features = write_table(user_features(metrics, ff, config), "user_features")
    return metrics, features


def score_cohort(
    features: DataFrame, config: SegmentationConfig, approximate: bool = False
) -> tuple[DataFrame, DataFrame]:
    """The cohort's statistics row and every user's scaled features, flags and scores."""
    if approximate:
        thresholds = population.approx_population_thresholds(features, config)
    else:
        thresholds = population.population_thresholds(features, config)
    return thresholds, scoring.scored_users(features, thresholds, config)


def published_features(features: DataFrame) -> DataFrame:
    return features.select(*FEATURE_COLUMNS)


def segment_profiles(labelled: DataFrame) -> DataFrame:
    """Each cohort user with the segment and the unscaled features the report averages."""
    return labelled.select(*PROFILE_COLUMNS)


def segment_summary(profiles: DataFrame, *within: str) -> DataFrame:
    """Users and plain per-user means per segment, within each value of the columns ``within`` if any are given.

    Means are taken over fixed-point decimals, so they do not depend on the order in which
    partial sums meet.
    """
    return profiles.groupBy(*within, "segment").agg(
        F.count(F.lit(1)).alias("user_count"),
        *[
            F.avg(F.col(src).cast("decimal(30,12)")).cast("double").alias(name)
            for name, src in AVERAGED.items()
        ],
    )


def segment_report_rows(summary: DataFrame) -> DataFrame:
    """Summary rows with their perk, largest segment first (ties by label)."""
    return summary.select(*SUMMARY_COLUMNS, scoring.perk_of(F.col("segment")).alias("recommended_action")).orderBy(
        F.col("user_count").desc(), F.col("segment")
    )


def segment_report(
    tables: TravelTables,
    config: SegmentationConfig,
    approximate: bool = False,
    groups: DataFrame | None = None,
) -> DataFrame:
    """One row per non-empty segment: size, spend and booking means, recommended perk.

    The summary is written as a table; the returned rows read it back, largest segment first.
    With ``groups`` (a materialised ``user_trip_groups``) the raw sessions are not read.
    """
    seg = segment_users(tables, config, approximate=approximate, groups=groups)
    summary = write_table(segment_summary(segment_profiles(seg.labelled)), "segment_summary")
    return segment_report_rows(summary)


def segments_by_size(report: DataFrame) -> DataFrame:
    """Position of each segment by size, 1 for the largest.

    The report has at most one row per segment label (eight), so ordering it in one task is
    bounded.
    """
    order = Window.orderBy(F.col("user_count").desc(), F.col("segment"))
    return report.select(
        "segment",
        F.row_number().over(order).cast("int").alias("position"),
        "user_count",
        "recommended_action",
    ).orderBy("position")
