"""Jobs that put the customer segments to use: by country, by revenue, over time, and against natural groups.

Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.config import DEFAULT_CONFIG
from wayfare.functions.columns import exact_sum_double, ntz
from wayfare.jobs.customers import merge_session_deliveries, stored_sessions
from wayfare.plans import bundles, clusters, ledger, report, scoring
from wayfare.plans.cohort import sessions_since
from wayfare.plans.deliveries import each_once
from wayfare.plans.users import user_trip_groups
from wayfare.sources.sinks import new_table_path, write_table
from wayfare.sources.tables import TravelTables, read_travel_tables

CONFIG = DEFAULT_CONFIG

Period = tuple[dt.datetime, dt.datetime | None]
#: Name of the segment of users who are in the cohort of another period only.
INACTIVE = "Inactive"


def _labels(tables: TravelTables) -> DataFrame:
    return report.segment_users(tables, CONFIG).labelled


def segment_report_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """The segment report split by home country; segments are those of the whole cohort."""
    tables = read_travel_tables(spark, base_dir)
    profiles = report.segment_profiles(_labels(tables)).join(tables.users.select("user_id", "home_country"), "user_id", "left")
    summary = report.segment_summary(profiles, "home_country")
    return summary.select("home_country", *report.SUMMARY_COLUMNS, scoring.perk_of(F.col("segment")).alias("recommended_action"))


def segment_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each segment's trips since the cutoff bring in, and what cancellations cost."""
    tables = read_travel_tables(spark, base_dir)
    trips = ledger.trip_ledger(tables.sessions, tables.flights, tables.hotels)
    trips = trips.where(F.col("user_id").isNotNull() & (F.col("booked_at") >= ntz(CONFIG.cutoff)))
    lost = F.when(F.col("is_cancelled"), F.coalesce("flight_usd", F.lit(0.0)) + F.coalesce("hotel_usd", F.lit(0.0)))
    # trips are summed per customer first, so that a busy account reaches the join as one row
    totals = trips.groupBy("user_id").agg(
        F.count_if(~F.col("is_cancelled")).alias("kept_trips"),
        F.sum(exact_sum_double("revenue_usd", 6)).alias("revenue_usd"),
        F.sum(exact_sum_double(lost, 6)).alias("cancelled_usd"),
    )
    sums = ("kept_trips", "revenue_usd", "cancelled_usd")
    found = _labels(tables).select("user_id", "segment").join(totals, "user_id", "left").groupBy("segment")
    found = found.agg(F.count("*").alias("user_count"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums))
    found = found.select("segment", "user_count", "kept_trips", *(F.col(c).cast("double").alias(c) for c in sums[1:]))
    # one row per segment, so one window over all of them is small
    total = F.sum("revenue_usd").over(Window.partitionBy())
    return found.select("*", F.try_divide("revenue_usd", total).alias("revenue_share"), (F.col("revenue_usd") / F.col("user_count")).alias("revenue_per_user"))


def segment_migration(
    spark: SparkSession,
    base_dir: str,
    earlier: Period = (dt.datetime(2022, 6, 5), CONFIG.cutoff),
    later: Period = (CONFIG.cutoff, None),
) -> DataFrame:
    """How many customers moved from each segment in one period to each in another.

    A period is its start and its end (not included; or None). Each has its own cohort and thresholds, from its own sessions.
    """
    tables = read_travel_tables(spark, base_dir)

    def labels(period: Period, name: str) -> DataFrame:
        start, end = period
        if end is not None and end <= start:
            raise ValueError("a period ends before it starts")
        sessions = tables.sessions if end is None else tables.sessions.where(F.col("session_start") < ntz(end))
        found = report.segment_users(tables._replace(sessions=sessions), CONFIG.with_period(cutoff=start)).labelled
        return found.select("user_id", F.col("segment").alias(name))

    moves = labels(earlier, "from_segment").join(labels(later, "to_segment"), "user_id", "full")
    moves = moves.fillna(INACTIVE, ["from_segment", "to_segment"]).groupBy("from_segment", "to_segment").agg(F.count("*").alias("user_count"))
    share = F.col("user_count") / F.sum("user_count").over(Window.partitionBy("from_segment"))
    return moves.withColumn("from_share", share)


def perk_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers whose segment changes once the delivered sessions are merged, with the old and new perk, written as a table."""
    tables, store = read_travel_tables(spark, base_dir), new_table_path(spark, "current-sessions")

    def labels(stored: DataFrame, name: str) -> DataFrame:
        # the table holds each session once, so whole sessions needn't be shuffled again to find copies
        groups = write_table(user_trip_groups(sessions_since(each_once(stored), CONFIG)), "user_trip_groups")
        return report.segment_users(tables, CONFIG, groups=groups).labelled.select("user_id", F.col("segment").alias(name))

    old = labels(stored_sessions(spark, base_dir, store), "old_segment")
    new = labels(merge_session_deliveries(spark, base_dir, store), "new_segment")
    changed = old.join(new, "user_id", "full").where(~F.col("old_segment").eqNullSafe(F.col("new_segment")))
    perks = (scoring.perk_of(F.col(f"{side}_segment")).alias(f"{side}_action") for side in ("old", "new"))
    return write_table(changed.select("user_id", "old_segment", "new_segment", *perks), "perk-updates")


def bundle_offers(spark: SparkSession, base_dir: str, since: dt.date = dt.date(2023, 8, 1)) -> DataFrame:
    """Trips from ``since`` on that lack a hotel or a flight, with the customer's segment, to offer the missing part."""
    tables = read_travel_tables(spark, base_dir)
    offers = bundles.bundle_offers(tables.sessions, tables.flights, tables.hotels, since)
    offers = offers.join(_labels(tables).select("user_id", "segment"), "user_id", "left")
    return offers.select("trip_id", "user_id", "segment", "missing", "starts_on", "ends_on")


def customer_clusters(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Each cohort customer's segment beside the natural group of their behaviour."""
    found = report.segment_users(read_travel_tables(spark, base_dir), CONFIG)
    groups = clusters.customer_clusters(found.features, k)
    return found.labelled.select("user_id", "segment").join(groups, "user_id")
