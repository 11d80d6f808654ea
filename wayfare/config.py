"""Settings of the segmentation: cohort window, thresholds, score weights, rules and perks.

Every constant the segmentation depends on lives in one frozen object so that a team can run the
same jobs for another period or another weighting without touching the transforms.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Segment labels, in the order the assignment rules try them (first match wins).
WINDOW_SHOPPER = "Window Shopper"
FREQUENT_FLYER = "Frequent Flyer"
FRESH_EXPLORER = "Fresh Explorer"
YOUNG_ESCAPER = "Young Escaper"
FAMILY = "Family"
BARGAIN_SEEKER = "Bargain Seeker"
BUSINESS_TRAVELLER = "Business Traveller"
LEISURE_EXPLORER = "Leisure Explorer"

SEGMENTS = (
    WINDOW_SHOPPER,
    FREQUENT_FLYER,
    FRESH_EXPLORER,
    YOUNG_ESCAPER,
    FAMILY,
    BARGAIN_SEEKER,
    BUSINESS_TRAVELLER,
    LEISURE_EXPLORER,
)

# Recommended perk of each segment, as shipped with the segment report.
PERKS = {
    "Window Shopper": "Wishlist feature with price alerts",
    "Frequent Flyer": "Loyalty program",
    "Fresh Explorer": "Welcome voucher",
    "Young Escaper": "Last-minute deal offers",
    "Family": "Extra baggage allowance",
    "Bargain Seeker": "Personalized discount alerts",
    "Business Traveller": "Priority boarding",
    "Leisure Explorer": "Seasonal promotions",
}


@dataclass(frozen=True)
class ScoreWeights:
    """Weights of the five behavioural scores; each score's weights sum to 1."""

    # business: short sessions, light luggage, small parties, weekday trips
    business_short_session: float = 0.15
    business_few_bags: float = 0.2
    business_few_seats: float = 0.2
    business_weekday: float = 0.45
    # family: big parties, much luggage, children, marriage
    family_seats: float = 0.25
    family_children: float = 0.45
    family_bags: float = 0.25
    family_married: float = 0.05
    # luxury: spend on flights and hotels
    luxury_flight: float = 0.6
    luxury_hotel: float = 0.4
    # deal hunter: long sessions, many clicks, discounts
    deal_long_session: float = 0.2
    deal_engagement: float = 0.1
    deal_discount: float = 0.7
    # young explorer: age, short stays, low spend
    young_age: float = 0.3
    young_short_stay: float = 0.3
    young_cheap_hotel: float = 0.2
    young_cheap_flight: float = 0.2


@dataclass(frozen=True)
class SegmentationConfig:
    """All parameters of the cohort, the features and the segment rules.

    ``min_sessions`` is exclusive: a user needs strictly more sessions than it.
    """

    cutoff: dt.datetime = dt.datetime(2023, 1, 5, 0, 0, 0)
    min_sessions: int = 7
    age_as_of: dt.date = dt.date(2023, 6, 1)
    working_age_min: int = 20
    working_age_max: int = 67
    new_customer_days: int = 28
    upper_fraction: float = 0.9
    lower_fraction: float = 0.1
    young_age_below: int = 30
    young_score_above: float = 0.5
    business_score_min: float = 0.4
    earth_radius_km: float = 6371.0
    weights: ScoreWeights = field(default_factory=ScoreWeights)
    # Decimal places at which scores and thresholds are compared, so that floating-point noise
    # never decides a tie between weights that are exact decimals.
    compare_places: int = 9
    # Users with more cohort sessions than this are joined through a broadcast of their own
    # (at most total_sessions / hot_user_sessions of them) instead of the shuffle, so that one
    # very heavy account cannot pile its rows into a single task.
    hot_user_sessions: int = 1_000_000
    # Rows per join key above which a trip is treated the same way.
    hot_trip_sessions: int = 100_000
    # Share of all rows above which a key of a raw session scan is joined by broadcast; at most
    # 1 / hot_key_share keys qualify (the smallest share frequent-item counting accepts is 1e-4).
    hot_key_share: float = 1e-4
    # Exact percentiles select among at most this many candidate values per threshold.
    percentile_candidates: int = 200_000
    # Rank accuracy of percentile_approx in the approximate variant (error <= 1 / accuracy).
    approx_accuracy: int = 10_000

    def with_period(
        self,
        cutoff: dt.datetime | None = None,
        min_sessions: int | None = None,
        age_as_of: dt.date | None = None,
    ) -> "SegmentationConfig":
        """Copy with another cohort cutoff, activity minimum or age date, validated."""
        new = replace(
            self,
            cutoff=self.cutoff if cutoff is None else cutoff,
            min_sessions=self.min_sessions if min_sessions is None else min_sessions,
            age_as_of=self.age_as_of if age_as_of is None else age_as_of,
        )
        new.validate()
        return new

    def validate(self) -> None:
        if not isinstance(self.cutoff, dt.datetime):
            raise TypeError(f"cutoff must be a datetime, got {type(self.cutoff).__name__}")
        if self.cutoff.tzinfo is not None:
            raise ValueError("cutoff is compared with wall-clock times and must carry no time zone")
        if isinstance(self.age_as_of, dt.datetime) or not isinstance(self.age_as_of, dt.date):
            raise TypeError("age_as_of must be a date")
        if isinstance(self.min_sessions, bool) or not isinstance(self.min_sessions, int):
            raise TypeError("min_sessions must be an integer")
        if self.min_sessions < 0:
            raise ValueError("min_sessions must not be negative")
        if not 0.0 <= self.lower_fraction <= self.upper_fraction <= 1.0:
            raise ValueError("percentile fractions must satisfy 0 <= lower <= upper <= 1")
        if self.hot_user_sessions < 1 or self.hot_trip_sessions < 1:
            raise ValueError("hot-key thresholds must be positive")


DEFAULT_CONFIG = SegmentationConfig()


# Session settings for large clusters, applied by the command-line runner where the submitter
# left them unset. Adaptive execution re-plans every shuffle from its real sizes: it merges small
# shuffle partitions toward the advisory size, splits skewed join partitions, and turns a join
# into a broadcast only when the measured side is small. The initial shuffle width is generous
# so that the merged partitions, not the initial ones, decide the task size.
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "8000",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def apply_cluster_settings(spark, settings: dict[str, str] = CLUSTER_SETTINGS) -> dict[str, str]:
    """Set each of ``settings`` the application was not submitted with; return those set."""
    submitted = spark.sparkContext.getConf()
    applied = {}
    for key, value in settings.items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied
