"""Jobs that put segments to use, on the sample tables and on small ones worked by hand."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from travel_fixtures import daily_sessions, flight, hotel, session, table, user, write_tables

from wayfare.jobs import customers, segmentation
from wayfare.jobs import segments as jobs
from wayfare.plans import bundles, clusters, report, suggestions
from wayfare.sources.tables import read_table


@pytest.fixture(scope="module")
def sample(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    return folder, {r.user_id: r.segment for r in segmentation.assign_segments(spark, folder).collect()}


def sizes(labels):
    return {segment: list(labels).count(segment) for segment in set(labels)}


def test_report_by_country_adds_up(spark, sample):
    folder, labels = sample
    rows = jobs.segment_report_by_country(spark, folder).collect()
    whole = {r.segment: r for r in segmentation.segment_report(spark, folder).collect()}
    homes = {r.user_id: r.home_country for r in read_table(spark, folder, "users").collect()}
    for segment, all_users in whole.items():
        own = [r for r in rows if r.segment == segment]
        assert sum(r.user_count for r in own) == all_users.user_count
        assert {r.recommended_action for r in own} == {all_users.recommended_action}
        for mean in report.AVERAGED:
            assert sum(r[mean] * r.user_count for r in own) / all_users.user_count == pytest.approx(all_users[mean])
    assert {(r.home_country, r.segment): r.user_count for r in rows} == sizes([(homes.get(u), s) for u, s in labels.items()])


def test_segment_revenue(spark, sample):
    folder, labels = sample
    trips = [t for t in customers.trip_ledger(spark, folder).collect() if t.user_id in labels and t.booked_at and t.booked_at >= dt.datetime(2023, 1, 5)]
    rows = jobs.segment_revenue(spark, folder).collect()
    assert {r.segment: r.user_count for r in rows} == sizes(labels.values())
    total = sum(t.revenue_usd for t in trips)
    for r in rows:
        own = [t for t in trips if labels[t.user_id] == r.segment]
        revenue = sum(t.revenue_usd for t in own)
        assert r.kept_trips == sum(not t.is_cancelled for t in own)
        assert (r.revenue_usd, r.revenue_share, r.revenue_per_user) == pytest.approx((revenue, revenue / total, revenue / r.user_count))
        assert r.cancelled_usd == pytest.approx(sum((t.flight_usd or 0) + (t.hotel_usd or 0) for t in own if t.is_cancelled))


def test_migration(spark, scratch):
    early, late = dt.datetime(2022, 7, 1), dt.datetime(2023, 2, 1)
    booked = daily_sessions(3, 8, late)
    booked[0].update(trip_id="T", hotel_booked=True)
    again = [{**s, "session_id": "again" + s["session_id"]} for s in daily_sessions(1, 8, late) + booked]
    sessions = daily_sessions(1, 8, early) + daily_sessions(2, 8, early) + daily_sessions(3, 8, early) + again + daily_sessions(4, 7, early)
    folder = write_tables(spark, scratch, users=[user(i) for i in range(1, 5)], sessions=sessions, hotels=[hotel("T")])
    rows = {(r.from_segment, r.to_segment): (r.user_count, r.from_share) for r in jobs.segment_migration(spark, folder).collect()}
    kept = {r.user_id: r.segment for r in segmentation.assign_segments(spark, folder).collect()}
    assert kept[1] == "Window Shopper" and kept[3] != "Window Shopper"
    third = pytest.approx(1 / 3)
    assert rows == {("Window Shopper", "Window Shopper"): (1, third), ("Window Shopper", "Inactive"): (1, third), ("Window Shopper", kept[3]): (1, third)}
    with pytest.raises(ValueError):
        jobs.segment_migration(spark, folder, earlier=(late, early))


def test_perk_updates_lead_from_the_old_labels_to_the_new(spark, sample, scratch):
    folder, old = sample
    updates = jobs.perk_updates(spark, folder).collect()
    assert updates
    for r in updates:
        assert old.get(r.user_id) == r.old_segment != r.new_segment
        assert (r.old_action is None, r.new_action is None) == (r.old_segment is None, r.new_segment is None)
    for name in ("users", "flights", "hotels", "session_deliveries"):
        read_table(spark, folder, name).write.parquet(f"{scratch}/{name}.parquet")
    customers.merge_session_deliveries(spark, folder).write.parquet(f"{scratch}/sessions.parquet")
    new = {r.user_id: r.segment for r in segmentation.assign_segments(spark, scratch).collect()}
    applied = old | {r.user_id: r.new_segment for r in updates}
    assert {u: s for u, s in applied.items() if s} == new
    assert jobs.perk_updates(spark, scratch).count() == 0


def test_bundle_offers_equal_brute_force(spark):
    draw = random.Random(4)
    since, first = dt.date(2023, 8, 1), dt.datetime(2023, 7, 25, 20)
    sessions, fares, stays, parts = [], [], [], []
    for i in range(240):
        who = 1 if i % 3 == 0 else draw.choice([None, *range(2, 30)])
        sessions.append(session(f"s{i}", who, first, trip_id=f"t{i}"))
        if i % 10 == 0:
            sessions.append(session(f"c{i}", who, first, trip_id=f"t{i}", cancellation=True))
        for kind, rows, make, names in (("flight", fares, flight, ("departure_time", "return_time")), ("hotel", stays, hotel, ("check_in_time", "check_out_time"))):
            if draw.random() < 0.55:
                start = draw.choice([None, *(first + dt.timedelta(hours=draw.randrange(2500)) for _ in range(9))])
                end = draw.choice([None, start and start + dt.timedelta(hours=draw.randrange(-50, 200))])
                rows.append(make(f"t{i}", **dict(zip(names, (start, end)))))
                if who and i % 10:
                    a = start and start.date()
                    parts.append((f"t{i}", who, kind, a, max(a, end.date()) if a and end else a))
    expected = []
    for trip, who, kind, a, b in parts:
        missing = "hotel" if kind == "flight" else "flight"
        other = [p for p in parts if p[2] == missing and (p[0] == trip or (p[1] == who and a and p[3] and p[3] <= b and p[4] >= a))]
        if a and a >= since and not other:
            expected.append((trip, who, missing, a, b))
    found = bundles.bundle_offers(table(spark, "sessions", sessions), table(spark, "flights", fares), table(spark, "hotels", stays), since)
    assert len(expected) > 20
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_clusters_of_clear_groups(spark):
    draw = random.Random(5)
    rows = [(i, *(float(i % 4 == k) + draw.random() / 20 for k in range(4)), *[1.0] * 6) for i in range(400)]
    rows += [(400, *rows[0][1:])]
    features = spark.createDataFrame(rows, ["user_id", *clusters.BEHAVIOUR])
    found = {r.user_id: r.cluster for r in clusters.customer_clusters(features, 4).collect()}
    assert len(found) == 401 and found[400] == found[0]
    assert len({(i % 4, c) for i, c in found.items()}) == 4
    # fewer different customers than groups
    few = {r.user_id: r.cluster for r in clusters.customer_clusters(features.where("user_id % 100 = 0"), 8).collect()}
    assert len(set(few.values())) == 4 and few[0] == few[400]
    assert clusters.customer_clusters(features.limit(0), 3).count() == 0


def test_every_cohort_customer_has_a_cluster(spark, sample):
    folder, labels = sample
    assert {r.user_id: r.segment for r in jobs.customer_clusters(spark, folder, 3).collect()} == labels


def test_suggestions(spark):
    """Customers 0-19 book A and B together, 20-39 C and D; E is the most popular, F was booked later only."""
    at, since = dt.datetime(2023, 5, 1), dt.datetime(2023, 1, 5)
    trips = [(u, c) for u in range(20) for c in "AB"] + [(u, c) for u in range(20, 40) for c in "CD"] + [(u, "E") for u in range(50, 90)]
    trips += [(100, "A"), (101, "C"), (None, "G")]
    sessions = [session(f"s{i}", u, dt.datetime(2023, 2, 1), trip_id=f"t{i}") for i, (u, _) in enumerate(trips)]
    sessions += [session(f"v{u}", u, dt.datetime(2023, 3, 1)) for u in (102, 103, None)] + [session("old", 104, dt.datetime(2022, 3, 1)), session("next", 105, at)]
    later = [session("later", 102, at, trip_id="later"), session("cancel", 102, dt.datetime(2023, 3, 1), trip_id="cancelled", cancellation=True)]
    fares = [flight(f"t{i}", destination_airport=c) for i, (_, c) in enumerate(trips)] + [flight("later", destination_airport="F"), flight("cancelled", destination_airport="H")]
    users = [user(102, home_airport="E"), user(103, home_airport=None)]
    found = suggestions.suggest_destinations(table(spark, "users", users), table(spark, "sessions", sessions + later), table(spark, "flights", fares), at, since, prior=5.0)
    best = {}
    for r in found.orderBy("user_id", "rank").collect():
        best.setdefault(r.user_id, []).append(r.destination_airport)
    assert best[100][:2] == ["B", "E"] and best[101][:2] == ["D", "E"]
    assert best[102] == ["A", "C", "B", "D", "G"] and best[103] == ["E", "A", "C", "B", "D"]
    assert sorted(best[0]) == ["C", "D", "E", "G"]
    assert not {104, 105, None} & best.keys()
    assert found.agg(F.max("rank")).first()[0] == 5
