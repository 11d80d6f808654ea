"""Scaling, population flags, the five behavioural scores and the segment rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare import config as cfg
from wayfare.config import SegmentationConfig
from wayfare.functions import columns as C
from wayfare.plans.population import RANGE_PREFIX, SCALED, THRESHOLD_COLUMNS

SCORE_COLUMNS = ["business_score", "family_score", "luxury_score", "deal_hunter_score", "young_explorer_score"]
FLAG_COLUMNS = [
    "is_high_engagement",
    "is_long_session_user",
    "is_short_session_user",
    "is_long_stay_traveler",
    "is_short_stay_traveler",
]
SCORED_COLUMNS = ["user_id", "is_non_booker", *SCALED, *FLAG_COLUMNS, *SCORE_COLUMNS]


def _above(x: str, threshold: str, config: SegmentationConfig) -> Column:
    return C.flag(
        C.compare_value(F.col(x).cast("double"), config.compare_places)
        > C.compare_value(F.col(threshold), config.compare_places)
    )


def _below(x: str, threshold: str, config: SegmentationConfig) -> Column:
    return C.flag(
        C.compare_value(F.col(x).cast("double"), config.compare_places)
        < C.compare_value(F.col(threshold), config.compare_places)
    )


def min_max(feature: str) -> Column:
    """``(x - min) / (max - min)``; NULL when the feature is constant over the cohort."""
    prefix = RANGE_PREFIX[feature]
    lo, hi = F.col(f"{prefix}_min"), F.col(f"{prefix}_max")
    return F.try_divide(F.col(feature) - lo, hi - lo)


def with_population(features: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Attach the one-row statistics to every user (a broadcast of one row)."""
    return features.crossJoin(F.broadcast(thresholds.select(*THRESHOLD_COLUMNS)))


def scored_users(features: DataFrame, thresholds: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Scaled features, population flags and scores of every cohort user.

    Keeps every column of ``features`` and adds ``SCORED_COLUMNS``.
    """
    w = config.weights
    z = C.zero_if_null
    staged = with_population(features, thresholds).select(
        *features.columns,
        C.flag(F.col("booking_rate") == 0).alias("is_non_booker"),
        *[min_max(src).alias(name) for name, src in SCALED.items()],
        _above("avg_page_clicks_per_session", "clicks_p90", config).alias("is_high_engagement"),
        _above("avg_session_duration", "duration_p90", config).alias("is_long_session_user"),
        _below("avg_session_duration", "duration_p10", config).alias("is_short_session_user"),
        _above("total_nights", "nights_p90", config).alias("is_long_stay_traveler"),
        _below("total_nights", "nights_p10", config).alias("is_short_stay_traveler"),
    )
    bags, seats = z("bags_per_flight_norm"), z("seats_per_flight_norm")
    flight, hotel = z("flight_cost_norm"), z("hotel_cost_norm")
    return staged.select(
        "*",
        (
            F.col("is_short_session_user") * w.business_short_session
            + (1 - bags) * w.business_few_bags
            + (1 - seats) * w.business_few_seats
            + F.col("weekday_travel_rate") * w.business_weekday
        ).alias("business_score"),
        (
            seats * w.family_seats
            + F.col("has_children") * w.family_children
            + bags * w.family_bags
            + F.col("is_married") * w.family_married
        ).alias("family_score"),
        (flight * w.luxury_flight + hotel * w.luxury_hotel).alias("luxury_score"),
        (
            F.col("is_long_session_user") * w.deal_long_session
            + F.col("is_high_engagement") * w.deal_engagement
            + F.col("discount_usage_rate") * w.deal_discount
        ).alias("deal_hunter_score"),
        (
            C.flag(F.col("age") < config.young_age_below) * w.young_age
            + F.col("is_short_stay_traveler") * w.young_short_stay
            + (1 - hotel) * w.young_cheap_hotel
            + (1 - flight) * w.young_cheap_flight
        ).alias("young_explorer_score"),
    )


def segment_label(config: SegmentationConfig) -> Column:
    """The first rule that holds names the segment; scores compare at fixed decimal places."""
    places = config.compare_places

    def q(c: str) -> Column:
        return C.compare_value(c, places)

    business, family, deal, young = q("business_score"), q("family_score"), q("deal_hunter_score"), q("young_explorer_score")
    return (
        F.when(F.col("is_non_booker") == 1, F.lit(cfg.WINDOW_SHOPPER))
        .when(F.col("is_frequent_flyer") == 1, F.lit(cfg.FREQUENT_FLYER))
        .when(F.col("is_new_customer") == 1, F.lit(cfg.FRESH_EXPLORER))
        .when(young > F.lit(config.young_score_above), F.lit(cfg.YOUNG_ESCAPER))
        .when(family >= F.greatest(deal, business), F.lit(cfg.FAMILY))
        .when(deal >= business, F.lit(cfg.BARGAIN_SEEKER))
        .when(business >= F.lit(config.business_score_min), F.lit(cfg.BUSINESS_TRAVELLER))
        .otherwise(F.lit(cfg.LEISURE_EXPLORER))
    )


def assign_segments(scored: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Keeps every column of ``scored`` and adds ``segment``."""
    return scored.withColumn("segment", segment_label(config))


def perk_of(segment: Column) -> Column:
    """Recommended perk of a segment label; NULL for a label outside the eight."""
    pairs = []
    for label, perk in cfg.PERKS.items():
        pairs.extend([F.lit(label), F.lit(perk)])
    return F.try_element_at(F.create_map(*pairs), segment)
