"""Reading with declared schemas, and repeated deliveries of a session."""

from __future__ import annotations

import datetime as dt

import pytest
from travel_fixtures import daily_sessions, user, write_tables

from wayfare.jobs import segmentation as jobs
from wayfare.sources.tables import SchemaMismatch, read_table


def test_missing_and_mistyped_columns_fail(spark, scratch):
    spark.createDataFrame([(1, "x")], "user_id int, gender string").write.parquet(f"{scratch}/users.parquet")
    with pytest.raises(SchemaMismatch) as err:
        read_table(spark, scratch, "users")
    assert "user_id is int, expected bigint" in str(err.value)
    assert "missing column birthdate" in str(err.value)


def test_repeated_deliveries_count_once(spark, scratch):
    sessions = daily_sessions(1, 8)
    folder = write_tables(spark, scratch, users=[user(1)], sessions=sessions + sessions[:3] + sessions[:1])
    assert jobs.scan_sessions(spark, folder).count() == 8
    [row] = jobs.active_users(spark, folder).collect()
    assert (row.user_id, row.num_sessions) == (1, 8)


def test_cutoff_is_inclusive(spark, scratch):
    s = daily_sessions(1, 8, first=dt.datetime(2023, 1, 5, 0, 0, 0))
    early = daily_sessions(2, 1, first=dt.datetime(2023, 1, 4, 23, 59, 59))
    early[0]["session_id"] = "early"
    folder = write_tables(spark, scratch, users=[user(1)], sessions=s + early)
    ids = {r.session_id for r in jobs.sessions_since(spark, folder).collect()}
    assert "early" not in ids and "u1-s1" in ids
    assert [r.num_sessions for r in jobs.active_users(spark, folder).collect()] == [8]


def test_seven_sessions_are_not_enough(spark, scratch):
    seven = daily_sessions(1, 7)
    eight_one_early = daily_sessions(2, 8, first=dt.datetime(2023, 1, 4, 12))
    folder = write_tables(spark, scratch, users=[user(1), user(2)], sessions=seven + eight_one_early)
    assert jobs.active_users(spark, folder).collect() == []
