"""Merging session deliveries into a stored table, and copies of a session that differ."""

from __future__ import annotations

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from travel_fixtures import session, table, write_tables

from wayfare.jobs import customers as jobs
from wayfare.plans import deliveries
from wayfare.sources import keyed

DAY = dt.datetime(2023, 6, 10, 9)


def delivered(row, received, **changes):
    return {**row, **changes, "received_at": received}


def values(df):
    return {r.session_id: tuple(r) for r in df.collect()}


@pytest.fixture()
def rows():
    return [session(f"s{i}", i, dt.datetime(2023, month, 3, 8)) for i, month in enumerate((1, 2, 6, 7), 1)] + [session("undated", 5, None)]


def stored_files(path):
    return {f: os.path.getmtime(f) for f in glob.glob(f"{path}/rows/**/*.parquet", recursive=True)}


def test_last_delivery_counts_whole(spark, scratch, rows):
    s3 = rows[2]
    log = [
        delivered(s3, DAY, page_clicks=99, hotel_discount_amount=Decimal("0.1000")),
        delivered(s3, DAY + dt.timedelta(hours=2), page_clicks=None),
        delivered(s3, DAY + dt.timedelta(hours=1), page_clicks=50, cancellation=True),
        delivered(session("New ", 9, DAY), DAY),
        delivered(session("New ", 9, DAY), DAY),
    ]
    folder = write_tables(spark, scratch, sessions=rows + rows[:2], session_deliveries=log)
    found = values(jobs.merge_session_deliveries(spark, folder))
    expected = values(table(spark, "sessions", [rows[0], rows[1], {**s3, "page_clicks": None}, *rows[3:], session("New ", 9, DAY)]))
    assert found == expected


def test_merge_rewrites_only_months_that_change(spark, scratch, rows):
    store = deliveries.session_store(spark, f"{scratch}/store")
    assert store.read().count() == 0
    assert store.merge(table(spark, "sessions", rows)) == ["2023-01", "2023-02", "2023-06", "2023-07", "none"]
    before = stored_files(store.path)
    # one row changes, one is as it was
    news = table(spark, "sessions", [{**rows[2], "page_clicks": 1}, rows[3]])
    assert store.merge(news) == ["2023-06"]
    assert store.merge(news) == []
    assert store.merge(news.limit(0)) == []
    after = stored_files(store.path)
    assert before.items() <= after.items() and len(after) == len(before) + 1
    assert values(store.read()) == values(table(spark, "sessions", [*rows[:2], {**rows[2], "page_clicks": 1}, *rows[3:]]))
    assert [r.session_id for r in store.read({"2023-06"}).collect()] == ["s3"]


def test_a_session_moves_to_another_month(spark, scratch, rows):
    store = deliveries.session_store(spark, f"{scratch}/store")
    store.merge(table(spark, "sessions", rows))
    moved = {**rows[0], "session_start": DAY}
    dated = {**rows[4], "session_start": dt.datetime(2024, 1, 1)}
    assert store.merge(table(spark, "sessions", [moved, dated])) == ["2023-01", "2023-06", "2024-01", "none"]
    assert values(store.read()) == values(table(spark, "sessions", [moved, *rows[1:4], dated]))


def test_a_merge_that_was_cut_off_changes_nothing(spark, scratch, rows):
    store = deliveries.session_store(spark, f"{scratch}/store")
    store.merge(table(spark, "sessions", rows))
    lost = table(spark, "sessions", [{**rows[0], "page_clicks": 7}]).withColumns({"version": F.lit("000000002-cut-off"), "part": F.lit("2023-01")})
    lost.write.mode("append").partitionBy("version", "part").parquet(f"{store.path}/rows")
    assert values(store.read()) == values(table(spark, "sessions", rows))
    store.merge(table(spark, "sessions", [{**rows[0], "page_clicks": 8}]))
    assert values(store.read())["s1"][11] == 8


def test_a_stored_table_is_kept_between_runs(spark, scratch, rows):
    first = write_tables(spark, f"{scratch}/a", sessions=rows, session_deliveries=[delivered(rows[0], DAY, page_clicks=1)])
    later = write_tables(spark, f"{scratch}/b", sessions=[], session_deliveries=[delivered(rows[1], DAY, page_clicks=2)])
    jobs.merge_session_deliveries(spark, first, f"{scratch}/store")
    found = values(jobs.merge_session_deliveries(spark, later, f"{scratch}/store"))
    assert len(found) == 5 and found["s1"][11] == 1 and found["s2"][11] == 2


def test_conflicting_copies(spark, scratch, caplog):
    one, two, three = (session(f"s{i}", i, DAY, trip_id="T") for i in range(3))
    log = [delivered(one, DAY), delivered(one, DAY, page_clicks=None, trip_id="t"), delivered(one, DAY + dt.timedelta(1))]
    log += [delivered(two, DAY, page_clicks=n) for n in (1, 2, 3)] + [delivered(three, DAY), delivered(three, DAY + dt.timedelta(1))]
    folder = write_tables(spark, scratch, sessions=[one, one, two], session_deliveries=log)
    found = sorted(tuple(r) for r in jobs.conflicting_session_copies(spark, folder).collect())
    assert found == [("session_deliveries", "s0", 2, ["trip_id", "page_clicks"]), ("session_deliveries", "s1", 3, ["page_clicks"])]
    assert "sessions: 0 sessions" in caplog.text and "session_deliveries: 2 sessions" in caplog.text


def test_a_new_table_is_written_without_a_copy(spark, scratch, rows, monkeypatch):
    copies = []
    monkeypatch.setattr(keyed, "write_table", lambda df, name: copies.append(name) or df)
    store = deliveries.session_store(spark, f"{scratch}/store")
    assert store.merge(table(spark, "sessions", [])) == []
    assert store.merge(table(spark, "sessions", rows)) == ["2023-01", "2023-02", "2023-06", "2023-07", "none"]
    assert copies == []
    assert values(store.read()) == values(table(spark, "sessions", rows))
    store.merge(table(spark, "sessions", rows[:1]))
    assert copies
