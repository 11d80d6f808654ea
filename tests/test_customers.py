"""Jobs on trips, visits, places and inactivity, on small tables worked by hand or by brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from travel_fixtures import flight, hotel, session, table, user, write_tables

from wayfare.jobs import customers as jobs
from wayfare.plans import ledger, visits

DAY = dt.datetime(2023, 3, 1, 12)


def at(day, hour=12):
    return DAY + dt.timedelta(days=day - 1, hours=hour - 12)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_trip_ledger(spark, scratch):
    sessions = [
        # two sessions book at the same moment: the smaller id counts; a repeated row changes nothing
        session("b", 2, at(1), trip_id="tied", flight_discount_amount=Decimal("0.5000")),
        session("a", 1, at(1), trip_id="tied", flight_discount_amount=Decimal("0.1000")),
        session("a", 1, at(1), trip_id="tied", flight_discount_amount=Decimal("0.1000")),
        session("0", 3, None, trip_id="tied"),
        session("c", 4, at(2), trip_id="cancelled"),
        session("d", 4, at(5), trip_id="cancelled", cancellation=True),
        session("e", 4, at(4), trip_id="cancelled", cancellation=True),
        session("f", 5, at(4), trip_id="no booking", cancellation=None),
        session("g", None, None, trip_id="undated", hotel_discount_amount=Decimal("0.2500")),
        session("h", 5, at(4)),
    ]
    fares = [flight(t, base_fare_usd=Decimal(300)) for t in ("tied", "cancelled", "no booking")]
    stays = [hotel("undated", nights=-3, rooms=2), hotel("tied", nights=2), hotel("cancelled", nights=-1, hotel_per_room_usd=None)]
    folder = write_tables(spark, scratch, sessions=sessions, flights=fares, hotels=stays)
    assert rows_of(jobs.trip_ledger(spark, folder)) == [
        ("cancelled", 4, at(2), True, at(4), 300.0, None, 0.0),
        ("no booking", None, None, False, None, None, None, 0.0),
        ("tied", 1, at(1), False, None, 270.0, None, 270.0),
        ("undated", None, None, False, None, None, 450.0, 450.0),
    ]


def overlaps(trips):
    found = []
    for trip, who, start, end in trips:
        n = sum(w == who and t != trip and s < end and start < e for t, w, s, e in trips)
        found += [(trip, who, start, end, n)] if n else []
    return sorted(found, key=str)


def test_overlapping_trips_touching_at_a_moment(spark):
    days = {"a": (1, 5), "b": (4, 9), "c": (9, 12)}
    sessions = [session(f"s{t}", 1, at(1), trip_id=t) for t in "abc"] + [session("x", 2, at(1), trip_id="alone")]
    fares = [flight(t, departure_time=at(a), return_time=at(b)) for t, (a, b) in (days | {"alone": (1, 9)}).items()]
    found = ledger.overlapping_trips(*(table(spark, n, r) for n, r in (("sessions", sessions), ("flights", fares), ("hotels", []))))
    assert rows_of(found) == [("a", 1, at(1), at(5), 1), ("b", 1, at(4), at(9), 1)]


def test_overlapping_trips_equal_brute_force(spark):
    """Half of all trips belong to one customer; many start or end at equal times; some have only a stay, or no usable times."""
    draw = random.Random(1)
    sessions, fares, stays, trips = [], [], [], []
    for i in range(300):
        who = 1 if i % 2 else draw.randrange(2, 20)
        a, b, c, d = (at(draw.randrange(1, 90), 6 * draw.randrange(4)) for _ in range(4))
        b = draw.choice([a + dt.timedelta(hours=6 * draw.randrange(1, 20)), a + dt.timedelta(hours=6), b])
        sessions.append(session(f"s{i}", who, at(1), trip_id=f"t{i}"))
        fares += [flight(f"t{i}", departure_time=a, return_time=draw.choice([b, b, None]))] if i % 5 else []
        stays += [hotel(f"t{i}", check_in_time=c, check_out_time=d)] if i % 3 else []
        flown = i % 5 and fares[-1]["return_time"] and b > a
        if flown or (i % 3 and d > c):
            trips.append((f"t{i}", who, *((a, b) if flown else (c, d))))
    sessions += sessions[:40] + [session("cancel", 1, at(2), trip_id="t1", cancellation=True), session("nobody", None, at(2), trip_id="t300")]
    trips = [t for t in trips if t[0] != "t1"]
    found = ledger.overlapping_trips(*(table(spark, n, r) for n, r in (("sessions", sessions), ("flights", fares), ("hotels", stays))))
    assert rows_of(found) == overlaps(trips)


def test_last_discount_before_booking(spark):
    """Against a search of all sessions; one account has half of them, and many share a moment."""
    draw = random.Random(2)
    sessions = []
    for i in range(400):
        amounts = {f"{kind}_discount_amount": draw.choice([None, Decimal("0.1000"), Decimal("0.2000")]) for kind in ("flight", "hotel")}
        who = 1 if i % 2 else draw.choice([None, *range(2, 9)])
        when = None if i % 50 == 0 else at(draw.randrange(1, 30), 6 * draw.randrange(4))
        offer = dict(flight_discount=draw.choice([True, False, None]), hotel_discount=draw.random() < 0.1)
        sessions.append(session(f"s{i:03}", who, when, trip_id=f"t{i}" if i % 3 == 0 else None, cancellation=draw.random() < 0.1, **offer, **amounts))
    expected = []
    for b in sessions:
        if b["trip_id"] and not b["cancellation"]:
            who, when = b["user_id"], b["session_start"]
            offers = [o for o in sessions if who and when and o["user_id"] == who and o["session_start"] and o["session_start"] < when and (o["flight_discount"] or o["hotel_discount"])]
            last = min(offers, key=lambda o: (-o["session_start"].timestamp(), o["session_id"]), default={})
            expected.append((b["trip_id"], who, when, *(last.get(c) for c in ("session_id", "session_start", "flight_discount_amount", "hotel_discount_amount"))))
    found = ledger.discount_before_booking(table(spark, "sessions", sessions + sessions[:99]))
    assert rows_of(found) == sorted(expected, key=str)


def test_signup_retention(spark, scratch):
    users = [user(1, sign_up_date=dt.date(2022, 3, 31)), user(2, sign_up_date=dt.date(2022, 3, 1)), user(3, sign_up_date=None), user(4, sign_up_date=dt.date(2015, 1, 9))]
    days = [(1, 2022, 4, 1), (1, 2022, 4, 9), (1, 2022, 3, 1), (2, 2022, 4, 5), (2, 2022, 2, 28), (3, 2022, 4, 5), (4, 2023, 1, 1), (9, 2022, 4, 5), (None, 2022, 4, 5)]
    sessions = [session(f"s{i}", who, dt.datetime(*day)) for i, (who, *day) in enumerate(days)] + [session("none", 1, None)]
    found = jobs.signup_retention(spark, write_tables(spark, scratch, users=users, sessions=sessions * 2))
    march = dt.date(2022, 3, 1)
    # the last user comes back after more months than one bitmap holds
    assert rows_of(found) == [(dt.date(2015, 1, 1), 96, 1, 1, 1.0), (march, 0, 2, 1, 0.5), (march, 1, 2, 2, 1.0)]


def test_visitors_of_any_period(spark):
    draw = random.Random(3)
    users = [user(i, home_country=draw.choice(["A", "a", None])) for i in range(3000)]
    sessions = [session(f"s{i}", draw.randrange(3300), dt.datetime(2023, 1, 1) + dt.timedelta(hours=draw.randrange(24 * 80))) for i in range(9000)]
    sessions += [session("x", None, DAY), session("y", 1, None)]
    daily = visits.daily_visitors(table(spark, "users", users), table(spark, "sessions", sessions)).persist()
    country = {u["user_id"]: u["home_country"] for u in users}

    def exact(first, last):
        seen = {s["user_id"] for s in sessions if s["user_id"] is not None and s["session_start"] and first <= s["session_start"].date() <= last}
        return {(first, last, where): n for where, n in Counter(country.get(u) for u in seen).items()}

    months = [(dt.date(2023, 1, 1), dt.date(2023, 1, 31)), (dt.date(2023, 2, 1), dt.date(2023, 2, 28)), (dt.date(2023, 3, 1), dt.date(2023, 3, 31))]
    chosen = [(dt.date(2023, 1, 5), dt.date(2023, 1, 5)), (dt.date(2023, 1, 20), dt.date(2023, 3, 2)), (dt.date(2022, 1, 1), dt.date(2022, 2, 1))]
    for asked, periods in ((None, months), (chosen, chosen)):
        found = {tuple(r)[:3]: r.visitors for r in visits.visitors_of_periods(daily, asked).collect()}
        expected = {k: n for period in periods for k, n in exact(*period).items()}
        assert found.keys() == expected.keys()
        assert all(abs(found[k] - n) <= max(1, 0.05 * n) for k, n in expected.items())
    assert visits.visitors_of_periods(daily, []).count() == 0
    with pytest.raises(ValueError):
        visits.visitors_of_periods(daily, [(dt.date(2023, 1, 2), dt.date(2023, 1, 1))])


def test_nearby_destinations(spark, scratch):
    place = lambda code, lat, lon: dict(home_airport=code, home_airport_lat=lat, home_airport_lon=lon)
    to = lambda code, lat, lon: dict(destination_airport=code, destination_airport_lat=lat, destination_airport_lon=lon)
    users = [user(1, **place("EAST", 0.0, 179.5)), user(2, **place("EAST", None, None)), user(3, **place("POLE", 89.5, 10.0)), user(4, **place(None, 0.0, 0.0)), user(5, **place("TWO", 50.0, 0.0)), user(6, **place("TWO", 20.0, 0.0))]
    flights = [flight("a", **to("WEST", 0.0, -179.5)), flight("b", **to("WEST", 0.0, None)), flight("c", **to("OVER", 89.5, -170.0)), flight("d", **to("EAST", 0.0, 179.5)), flight("e", **to("SOUTH", 21.0, 0.0)), flight("f", **to(None, 0.0, 0.0))]
    folder = write_tables(spark, scratch, users=users, flights=flights)
    degree = pytest.approx(111.194927, abs=1e-6)
    assert rows_of(jobs.nearby_destinations(spark, folder)) == [("EAST", "WEST", degree, 2, 2), ("POLE", "OVER", degree, 1, 1), ("TWO", "SOUTH", degree, 2, 1)]
    assert jobs.nearby_destinations(spark, folder, 111.0).count() == 0
    assert jobs.nearby_destinations(spark, folder, 30_000.0).count() == 3 * 4 - 1


def test_inactivity_risk_orders_customers_and_ignores_the_future(spark, scratch, data_dir):
    day = dt.datetime(2023, 5, 1)
    sessions = spark.read.parquet(f"{data_dir}/sf0.1/sessions.parquet")
    later = sessions.where((F.col("session_start") >= F.lit(day)) & (F.col("session_start") < F.lit(day + dt.timedelta(90))))
    back = {r.user_id for r in later.select("user_id").distinct().collect()}
    risk = {r.user_id: r.inactivity_risk for r in jobs.inactivity_risk(spark, f"{data_dir}/sf0.1").collect()}
    assert all(0 <= p <= 1 for p in risk.values())
    away, came = (sorted(p for u, p in risk.items() if (u in back) == known) for known in (False, True))
    right = sum((a > c) + (a == c) / 2 for a in away[::7] for c in came[::7]) / len(away[::7]) / len(came[::7])
    assert right > 0.74
    sessions.where(F.col("session_start") < F.lit(day)).repartition(3).write.parquet(f"{scratch}/sessions.parquet")
    assert {r.user_id: r.inactivity_risk for r in jobs.inactivity_risk(spark, scratch).collect()} == risk


def test_inactivity_risk_without_a_past(spark, scratch):
    folder = write_tables(spark, scratch, sessions=[session("a", 1, dt.datetime(2023, 4, 30)), session("b", None, dt.datetime(2023, 4, 30)), session("c", 2, dt.datetime(2023, 5, 1))])
    (row,) = jobs.inactivity_risk(spark, folder).collect()
    assert row.user_id == 1 and 0 <= row.inactivity_risk <= 1
