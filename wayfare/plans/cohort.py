"""The active cohort: users with enough distinct sessions since the cutoff, and their sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.config import SegmentationConfig
from wayfare.functions.columns import ntz
from wayfare.operators.joins import lookup_join
from wayfare.sources.tables import distinct_sessions


def sessions_since(sessions: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Sessions starting at or after the cutoff (wall clock, no end date).

    The comparison is on the raw column, so Parquet receives it as a pushed filter and skips row
    groups that end before the cutoff. NULL starts are dropped.
    """
    return sessions.where(F.col("session_start") >= ntz(config.cutoff))


def distinct_sessions_since(sessions: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Distinct sessions since the cutoff; filtering first keeps old rows out of the shuffle."""
    return distinct_sessions(sessions_since(sessions, config))


def active_users(since: DataFrame, config: SegmentationConfig) -> DataFrame:
    """``user_id, num_sessions`` of users with more than ``min_sessions`` distinct sessions.

    ``since`` must already hold one row per session. The count is a partial aggregate, so the
    heaviest account sends one row per input partition through the shuffle.
    """
    return (
        since.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("num_sessions"))
        .where(F.col("num_sessions") > config.min_sessions)
    )


def hot_users(active: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Cohort users heavy enough to be joined by broadcast (fewer than N / hot_user_sessions)."""
    return active.where(F.col("num_sessions") > config.hot_user_sessions).select("user_id")


def cohort_sessions(since: DataFrame, active: DataFrame, config: SegmentationConfig) -> DataFrame:
    """Sessions of active users, each with its user's ``num_sessions``."""
    return lookup_join(
        since,
        active,
        "user_id",
        ["num_sessions"],
        how="inner",
        hot_keys=hot_users(active, config),
        spread_by=["session_id"],
    )
