"""Physical plans: filters reach the scan, no Python runs per row, no window gathers a table."""

from __future__ import annotations

import contextlib
import io
import os

from wayfare.config import DEFAULT_CONFIG
from wayfare.jobs import segmentation as jobs
from wayfare.plans import cohort
from wayfare.plans.sessions import session_features
from wayfare.plans.users import user_metrics, user_trip_groups
from wayfare.sources.tables import read_travel_tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_user_metrics_plan(spark, data_dir):
    tables = read_travel_tables(spark, os.path.join(data_dir, "sf0.01"))
    groups = user_trip_groups(cohort.distinct_sessions_since(tables.sessions, DEFAULT_CONFIG))
    assert "PushedFilters: [IsNotNull(session_start), GreaterThanOrEqual(session_start" in plan_of(groups)
    plan = plan_of(user_metrics(tables, DEFAULT_CONFIG)) + plan_of(groups)
    for slow in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert slow not in plan
    # No window at all: cancellation flags and scaling use joins and one-row statistics instead.
    assert "Window" not in plan


def test_cohort_scan_reads_only_needed_columns(spark, data_dir):
    plan = plan_of(jobs.active_users(spark, os.path.join(data_dir, "sf0.01")))
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("page_clicks" not in line for line in read_schema)


def test_user_metrics_reads_sessions_once_and_aggregates_the_cohort_once(spark, data_dir):
    """The raw sessions are read by the written (user, trip) table only, and the cohort is a
    written table too, so no consumer re-aggregates either of them."""
    tables = read_travel_tables(spark, os.path.join(data_dir, "sf0.01"))
    plan = plan_of(user_metrics(tables, DEFAULT_CONFIG))
    locations = [line for line in plan.splitlines() if line.strip().startswith("Location:")]
    assert not any("sessions.parquet" in line for line in locations)
    assert any("cohort_users" in line for line in locations)
    # Consumers of the groups table: trip rows, hot trips, cancelling rows, browsing rows.
    assert sum("user_trip_groups" in line for line in locations) <= 5


def test_demographics_read_sessions_and_users_only(spark, data_dir):
    for job in (jobs.working_age, jobs.user_demographics):
        plan = plan_of(job(spark, os.path.join(data_dir, "sf0.01")))
        assert "users.parquet" in plan and "flights.parquet" not in plan and "hotels.parquet" not in plan


def test_only_trips_of_the_cohort_meet_the_trip_table(spark, data_dir):
    tables = read_travel_tables(spark, os.path.join(data_dir, "sf0.01"))
    metrics = user_metrics(tables, DEFAULT_CONFIG)
    (folder,) = {f.rsplit("/", 1)[0] for f in metrics.inputFiles() if "/cohort_trips-" in f}
    trips = spark.read.parquet(folder)
    assert trips.count() > 0
    assert trips.join(metrics, "user_id", "left_anti").count() == 0


def test_features_of_stored_sessions_search_for_no_copies(spark, data_dir):
    tables = read_travel_tables(spark, os.path.join(data_dir, "sf0.001"))

    def finds_copies(**given) -> bool:
        plan = plan_of(session_features(tables, DEFAULT_CONFIG, **given))
        return any(line.startswith("Keys") and "session_id" in line for line in plan.splitlines())

    assert finds_copies()
    assert not finds_copies(repeated=False)
