"""Streams resume from their checkpoint and end equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F
from travel_fixtures import daily_sessions, user, write_tables

from wayfare.jobs import segmentation as jobs
from wayfare.sources import schemas
from wayfare.streaming import jobs as streams


def _write_sessions(spark, path, rows):
    names = schemas.SESSIONS.fieldNames()
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.SESSIONS).coalesce(1).write.parquet(path)


def test_active_users_resume_with_late_and_repeated_rows(spark, scratch):
    incoming = os.path.join(scratch, "incoming")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    u1 = daily_sessions(1, 9)
    u2 = daily_sessions(2, 8, first=dt.datetime(2023, 3, 1))
    _write_sessions(spark, os.path.join(incoming, "sessions-1.parquet"), u1[:5] + u2[:4])
    streams.run_active_users_stream(spark, os.path.join(incoming, "sessions*.parquet"), out, ckpt, max_files_per_trigger=1)
    counts = lambda: sorted(tuple(r) for r in streams.user_counts(spark, out).read().collect())
    assert counts() == [(1, 5), (2, 4)]

    # Later files: the rest, every earlier row again, and a session from before the cutoff.
    late = daily_sessions(2, 1, first=dt.datetime(2022, 12, 1))
    late[0]["session_id"] = "late-old"
    _write_sessions(spark, os.path.join(incoming, "sessions-2.parquet"), u1[5:] + u1[:5])
    _write_sessions(spark, os.path.join(incoming, "sessions-3.parquet"), u2[4:] + u2[:4] + late)
    streams.run_active_users_stream(spark, os.path.join(incoming, "sessions*.parquet"), out, ckpt, max_files_per_trigger=1)
    assert counts() == [(1, 9), (2, 8)]


def test_segment_report_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    stream = sorted(tuple(r) for r in streams.segment_report_stream(spark, folder).collect())
    batch = sorted(tuple(r) for r in jobs.segment_report(spark, folder).collect())
    assert [r[:2] for r in stream] == [r[:2] for r in batch]


def test_segment_report_stream_resumes_over_split_and_repeated_files(spark, data_dir, scratch):
    """Sessions split over files, one file delivered twice, the stream stopped and resumed."""
    folder = os.path.join(data_dir, "sf0.001")
    sessions = spark.read.parquet(os.path.join(folder, "sessions.parquet"))
    part = F.pmod(F.xxhash64("session_id"), F.lit(3))
    incoming = os.path.join(scratch, "incoming")
    for i in range(3):
        sessions.where(part == i).coalesce(1).write.parquet(os.path.join(incoming, f"sessions-{i}.parquet"))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    files = os.path.join(incoming, "sessions*.parquet")
    streams.run_segment_report_stream(spark, files, folder, out, ckpt, max_files_per_trigger=1)
    sessions.where(part == 1).coalesce(1).write.parquet(os.path.join(incoming, "sessions-again.parquet"))
    streams.run_segment_report_stream(spark, files, folder, out, ckpt, max_files_per_trigger=1)

    got = {r.segment: r for r in streams.read_current(spark, out, schemas.REPORT).collect()}
    want = {r.segment: r for r in jobs.segment_report(spark, folder).collect()}
    assert set(got) == set(want)
    for segment, row in want.items():
        for name, value in row.asDict().items():
            other = got[segment][name]
            if isinstance(value, float):
                assert math.isclose(value, other, rel_tol=1e-12), (segment, name)
            else:
                assert value == other, (segment, name)


def test_session_features_stream_updates_earlier_rows(spark, scratch):
    """A cancelling session arriving later changes the booking row already written."""
    static = write_tables(spark, os.path.join(scratch, "static"), users=[user(1)])
    incoming = os.path.join(scratch, "incoming")
    rows = daily_sessions(1, 9)
    rows[0].update(trip_id="T1", flight_booked=True)
    rows[8].update(trip_id="T1", cancellation=True)
    _write_sessions(spark, os.path.join(incoming, "sessions-1.parquet"), rows[:8])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    files = os.path.join(incoming, "sessions*.parquet")
    written = lambda: {r.session_id: r for r in streams.feature_store(spark, out).read().collect()}
    streams.run_session_features_stream(spark, files, static, out, ckpt)
    before = written()
    assert before["u1-s1"].trip_was_cancelled == 0 and before["u1-s1"].num_sessions == 8
    _write_sessions(spark, os.path.join(incoming, "sessions-2.parquet"), rows[8:])
    streams.run_session_features_stream(spark, files, static, out, ckpt)
    after = written()
    assert after["u1-s1"].trip_was_cancelled == 1 and after["u1-s1"].num_sessions == 9
    assert len(after) == 9


def test_session_features_stream_equals_batch_in_any_order(spark, scratch):
    """Users share trips, enter the cohort late, and one cancels without a trip, which marks all browsing."""
    users = [user(i) for i in range(1, 5)]
    rows = {i: daily_sessions(i, 9) for i in range(1, 5)}
    rows[1][0].update(trip_id="A", flight_booked=True)
    rows[2][0].update(trip_id="A", cancellation=True)
    rows[2][1].update(trip_id="B", hotel_booked=True)
    rows[3][0].update(trip_id="B", cancellation=True)
    rows[4][8].update(cancellation=True)
    static = write_tables(spark, os.path.join(scratch, "static"), users=users, sessions=[r for i in rows for r in rows[i]])
    batches = [rows[1] + rows[2][:7], rows[2][7:] + rows[3][:7], rows[3][7:] + rows[1][:2], rows[4][:8], rows[4][8:]]
    incoming, out, ckpt = (os.path.join(scratch, name) for name in ("incoming", "out", "ckpt"))
    for i, batch in enumerate(batches):
        _write_sessions(spark, os.path.join(incoming, f"sessions-{i}.parquet"), batch)
        streams.run_session_features_stream(spark, os.path.join(incoming, "sessions*.parquet"), static, out, ckpt)
        if i == 3:
            assert not any(r.trip_was_cancelled for r in streams.feature_store(spark, out).read().collect() if r.trip_id is None)
    found = streams.feature_store(spark, out).read()
    assert sorted(map(str, found.collect())) == sorted(map(str, jobs.session_features(spark, static).select(*found.columns).collect()))
    # another session of one user leaves the parts of the others alone
    before = streams.feature_store(spark, out).versions()
    _write_sessions(spark, os.path.join(incoming, "sessions-9.parquet"), [{**daily_sessions(4, 1, dt.datetime(2023, 4, 1))[0], "session_id": "one more"}])
    streams.run_session_features_stream(spark, os.path.join(incoming, "sessions*.parquet"), static, out, ckpt)
    after = streams.feature_store(spark, out).versions()
    assert sum(after[part] != version for part, version in before.items()) == 1
