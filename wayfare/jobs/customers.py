"""Jobs on customers' sessions and trips beside the segmentation. Each takes a SparkSession and a
folder of Parquet tables and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wayfare.config import DEFAULT_CONFIG
from wayfare.plans import deliveries, inactivity, ledger, places, suggestions, visits
from wayfare.sources.sinks import new_table_path, write_table
from wayfare.sources.tables import distinct_sessions, read_table

CONFIG = DEFAULT_CONFIG

log = logging.getLogger(__name__)


def stored_sessions(spark: SparkSession, base_dir: str, store: str) -> DataFrame:
    """The sessions in the stored table at ``store`` as it stands; a new table starts from ``sessions``."""
    table = deliveries.session_store(spark, store)
    if not table.versions():
        table.merge(distinct_sessions(read_table(spark, base_dir, "sessions")))
    return table.read()


def merge_session_deliveries(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """The sessions with new ones added and corrections applied from the delivery log, as a stored table.

    ``store``: folder of a table from an earlier run, which the log is merged into; without one, a new
    table starts from ``sessions``. Only the months that change are rewritten.
    """
    store = store or new_table_path(spark, "current-sessions")
    stored_sessions(spark, base_dir, store)
    table = deliveries.session_store(spark, store)
    changed = table.merge(deliveries.latest_versions(read_table(spark, base_dir, "session_deliveries")))
    log.info("months rewritten: %s", ", ".join(changed) or "none")
    return table.read()


def conflicting_session_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions whose rows share a ``session_id`` but differ, in the session table or in the delivery log.

    The number of such sessions of each table is logged as a warning, also when there are none.
    """
    names = ("sessions", "session_deliveries")
    found = write_table(deliveries.conflicting_copies({n: read_table(spark, base_dir, n) for n in names}), "conflicting-copies")
    counts = {r["tbl"]: r["count"] for r in found.groupBy("tbl").count().collect()}
    for name in names:
        log.warning("%s: %d sessions with rows that differ", name, counts.get(name, 0))
    return found


def trip_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip's customer, booking, cancellation and revenue, written as a table."""
    return write_table(ledger.trip_ledger(*(read_table(spark, base_dir, n) for n in ("sessions", "flights", "hotels"))), "trips")


def overlapping_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips of one customer that overlap in time, for support to clear up double bookings."""
    return ledger.overlapping_trips(*(read_table(spark, base_dir, n) for n in ("sessions", "flights", "hotels")))


def discount_before_booking(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last discount each customer was offered before a booking, to learn which offers lead to trips."""
    return ledger.discount_before_booking(read_table(spark, base_dir, "sessions"))


def signup_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """What share of each month's new customers is active in each month after."""
    return visits.signup_retention(read_table(spark, base_dir, "users"), read_table(spark, base_dir, "sessions"))


def audience_sketches(spark: SparkSession, base_dir: str, periods: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Different visitors per country in each period (by default, month), told from a written table of daily sketches."""
    daily = visits.daily_visitors(read_table(spark, base_dir, "users"), read_table(spark, base_dir, "sessions"))
    return visits.visitors_of_periods(write_table(daily, "daily-visitors"), periods)


def nearby_destinations(spark: SparkSession, base_dir: str, reach_km: float = 1000.0) -> DataFrame:
    """Booked destinations within reach of each home airport, for last-minute deals."""
    return places.nearby_destinations(read_table(spark, base_dir, "users"), read_table(spark, base_dir, "flights"), reach_km, CONFIG.earth_radius_km)


def inactivity_risk(spark: SparkSession, base_dir: str, at: dt.datetime = dt.datetime(2023, 5, 1)) -> DataFrame:
    """How likely each recent customer is to start no session in the 90 days from ``at``."""
    return inactivity.inactivity_risk(read_table(spark, base_dir, "sessions"), at, CONFIG.cutoff)


def destination_suggestions(spark: SparkSession, base_dir: str, at: dt.datetime = dt.datetime(2023, 5, 1)) -> DataFrame:
    """Five destinations for each recent customer who hasn't booked them yet, for deal offers and price alerts."""
    tables = (read_table(spark, base_dir, n) for n in ("users", "sessions", "flights"))
    return suggestions.suggest_destinations(*tables, at, CONFIG.cutoff)
