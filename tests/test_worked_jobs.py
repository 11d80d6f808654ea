"""Jobs on made-up tables small enough to work out every value by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from travel_fixtures import daily_sessions, flight, hotel, session, user, write_tables

from wayfare.jobs import segmentation as jobs

DEGREE_KM = 111.194927
#: Cohort users without trips, all alike, so that the others stand out from them.
QUIET = [6, 7, 8, 9, 10, 11]
USERS = [
    user(1),
    user(2, birthdate=dt.date(2004, 6, 2), sign_up_date=dt.date(2023, 1, 20), married=True),
    user(3, birthdate=dt.date(1955, 6, 1), has_children=True, home_airport_lat=None),
    user(5),
    *map(user, QUIET),
]
FLIGHTS = [
    flight("T1", checked_bags=1, departure_time=dt.datetime(2023, 3, 6, 8), return_time=dt.datetime(2023, 3, 8, 18)),
    flight("T2", seats=2, base_fare_usd=Decimal("300.00"), destination_airport_lon=2.0),
    flight("T3", seats=0, base_fare_usd=Decimal("50.00")),
    flight("T5"),
]
HOTELS = [
    hotel("T1", nights=-3),
    hotel("T4", nights=5, rooms=2, hotel_per_room_usd=Decimal("50.00"), check_in_time=dt.datetime(2023, 3, 1, 15), check_out_time=dt.datetime(2023, 3, 11, 10)),
]


def sessions():
    one, two, three = daily_sessions(1, 8), daily_sessions(2, 10, minutes=2, page_clicks=5), daily_sessions(3, 9, minutes=60, page_clicks=30)
    one[0].update(trip_id="T1", flight_booked=True, hotel_booked=True, hotel_discount_amount=Decimal("0.1000"))
    two[0].update(trip_id="T2", flight_booked=True, flight_discount_amount=Decimal("0.2000"))
    two[1].update(trip_id="T3", flight_booked=True)
    three[0].update(trip_id="T4", hotel_booked=True)
    three[2].update(trip_id="T4", hotel_booked=True, cancellation=True)
    outside = daily_sessions(5, 7)
    outside[0].update(trip_id="T5", flight_booked=True)
    early = session("old", 1, dt.datetime(2023, 1, 4, 23, 59))
    unknown = daily_sessions(4, 8)
    # one session is delivered twice
    return [*one, one[0], *two, *three, *unknown, *outside, early, *(s for u in QUIET for s in daily_sessions(u, 8))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("jobs")), users=USERS, sessions=sessions(), flights=FLIGHTS, hotels=HOTELS)


def rows(df, key="user_id"):
    """The rows by key, without it; of a single column, its value."""
    found = {r[key]: tuple(v for c, v in r.asDict().items() if c != key) for r in df.collect()}
    assert len(found) == df.count()
    return {k: v[0] if len(v) == 1 else v for k, v in found.items()}


@pytest.mark.parametrize("name, given", [("users", USERS), ("flights", FLIGHTS), ("hotels", HOTELS)])
def test_scans_change_nothing(spark, folder, name, given):
    found = getattr(jobs, f"scan_{name}")(spark, folder)
    order = lambda found: sorted(map(repr, found))
    assert order(r.asDict() for r in found.collect()) == order({c: row.get(c) for c in found.columns} for row in given)


def test_cohort_sessions(spark, folder):
    found = rows(jobs.cohort_sessions(spark, folder), "session_id")
    counts = {1: 8, 2: 10, 3: 9, 4: 8, **dict.fromkeys(QUIET, 8)}
    assert len(found) == sum(counts.values())
    assert all(n == counts[user_id] for user_id, _, _, n in found.values())
    assert found["u2-s1"] == (2, "T2", dt.datetime(2023, 2, 1, 9), 10)


def test_joins_keep_every_session(spark, folder):
    ids = {s["session_id"] for s in sessions()}
    people, flown, stayed = (rows(job(spark, folder), "session_id") for job in (jobs.join_users, jobs.join_flights, jobs.join_hotels))
    assert people.keys() == flown.keys() == stayed.keys() == ids
    assert people["u2-s5"] == (2, dt.date(2004, 6, 2), True, False, "AAA", 0.0, 0.0, dt.date(2023, 1, 20))
    assert people["u4-s1"] == (4, *[None] * 7)
    assert flown["u2-s1"] == ("T2", "AAA", "BBB", 2, None, None, 0, 0.0, 2.0, Decimal("300.00"))
    assert flown["u3-s1"] == ("T4", *[None] * 9)
    stay = ("T4", 5, 2, dt.datetime(2023, 3, 1, 15), dt.datetime(2023, 3, 11, 10), Decimal("50.00"))
    assert stayed["u3-s1"] == stayed["u3-s3"] == stay
    assert flown["u1-s2"] == (None,) * 10 and stayed["u2-s1"] == ("T2", *[None] * 5)


def test_cancelled_trips(spark, folder):
    found = rows(jobs.trip_cancelled(spark, folder), "session_id")
    assert {s for s, (_, cancelled) in found.items() if cancelled} == {"u3-s1", "u3-s3"}
    assert found["u1-s1"] == ("T1", 0) and found["u1-s2"] == (None, 0) and "u5-s1" not in found


def test_trip_sessions(spark, folder):
    far = rows(jobs.trip_distance(spark, folder), "session_id")
    none = {"u3-s1": None, "u3-s3": None}
    assert far == pytest.approx({"u1-s1": DEGREE_KM, "u2-s1": 2 * DEGREE_KM, "u2-s2": DEGREE_KM, "u5-s1": DEGREE_KM, **none})
    assert rows(jobs.flight_cost_per_person(spark, folder), "session_id") == pytest.approx({"u1-s1": 100, "u2-s1": 120, "u2-s2": None, "u5-s1": 100, **none})
    stays = rows(jobs.hotel_cost(spark, folder), "session_id")
    assert stays == pytest.approx({"u1-s1": 270, "u2-s1": None, "u2-s2": None, "u5-s1": None, "u3-s1": 1000, "u3-s3": None})


def expected(usual, **others):
    """``usual`` for every cohort user but those named, as in ``u1=...``."""
    return {**dict.fromkeys([1, 2, 3, 4, *QUIET], usual), **{int(name[1:]): value for name, value in others.items()}}


def test_totals(spark, folder):
    assert rows(jobs.browsing_totals(spark, folder)) == expected((8, 80, 80.0), u2=(10, 50, 20.0), u3=(9, 270, 540.0))
    assert rows(jobs.product_bookings(spark, folder)) == expected((0, 0, 0), u1=(1, 1, 1), u2=(2, 0, 0), u3=(0, 1, 0))
    assert rows(jobs.user_demographics(spark, folder)) == expected((0, 0, 43), u2=(1, 0, 18), u3=(0, 1, 68), u4=(0, 0, None))
    assert rows(jobs.signup_to_last_booking(spark, folder)) == expected(None, u1=396, u2=13)
    assert rows(jobs.engagement_averages(spark, folder)) == expected((10.0, 10.0), u2=(5.0, 2.0), u3=(30.0, 60.0))


def test_flags(spark, folder):
    assert rows(jobs.working_age(spark, folder)) == expected(1, u2=0, u3=0, u4=0)
    assert rows(jobs.new_customer(spark, folder)) == expected(0, u2=1)
    assert rows(jobs.frequent_flyer(spark, folder)) == expected(0, u2=1)
    assert rows(jobs.high_engagement(spark, folder)) == expected(0, u3=1)
    assert rows(jobs.long_session_user(spark, folder)) == expected(0, u3=1)
    assert rows(jobs.short_session_user(spark, folder)) == expected(0, u2=1)
    assert rows(jobs.long_stay_traveler(spark, folder)) == expected(0, u3=1)
    assert rows(jobs.short_stay_traveler(spark, folder)) == expected(0, u1=1)


def test_thresholds(spark, folder):
    ranges = dict(bags_min=0, bags_max=1, seats_min=0, seats_max=1, flight_cost_min=0, flight_cost_max=100, hotel_cost_min=0, hotel_cost_max=1000)
    exact = jobs.population_thresholds(spark, folder).first().asDict()
    # nights are 3 and, over both sessions of the cancelled trip, 20
    assert exact == pytest.approx(dict(ff_threshold=1, clicks_p90=12, duration_p90=15, duration_p10=9.2, nights_p90=18.3, nights_p10=4.7, **ranges))
    near = jobs.approx_population_thresholds(spark, folder).first().asDict()
    assert {c: near[c] for c in ranges} == pytest.approx(ranges)
    between = dict(ff_threshold=(1, 2), clicks_p90=(10, 30), duration_p90=(10, 60), duration_p10=(2, 10), nights_p90=(3, 20), nights_p10=(3, 20))
    assert all(low <= near[c] <= high for c, (low, high) in between.items())


def test_reports(spark, folder):
    report = [tuple(r) for r in jobs.segment_report(spark, folder).collect()]
    sizes = {segment: n for segment, n, *_ in report}
    assert sizes == {"Window Shopper": 7, "Family": 2, "Frequent Flyer": 1}
    assert [tuple(r) for r in jobs.segment_report_params(spark, folder).collect()] == report
    assert {r.segment: r.user_count for r in jobs.approx_segment_report(spark, folder).collect()} == sizes
    ranked = [r.user_count for r in jobs.segments_by_size(spark, folder).collect()]
    assert ranked == [7, 2, 1]
    # from the second day on, only two users have more than seven sessions, and one trip each
    later = jobs.segment_report_for_period(spark, folder, cutoff=dt.datetime(2023, 2, 2))
    assert sum(r.user_count for r in later.collect()) == 2


def test_data_checks(spark, scratch):
    told = session("s1", 1, dt.datetime(2023, 2, 1), trip_id="T1")
    given = [told, told, told, session("s2", None, dt.datetime(2023, 2, 1)), session("s3", 9, dt.datetime(2023, 2, 1), minutes=-5, trip_id="T9")]
    given += [session("s4", 9, dt.datetime(2023, 2, 2), trip_id="T9"), session("s5", 1, dt.datetime(2023, 2, 2), trip_id="T2")]
    stays = [hotel("T2", nights=-1), hotel("T3", nights=None, check_in_time=dt.datetime(2023, 3, 2), check_out_time=dt.datetime(2023, 3, 1)), hotel("T3")]
    folder = write_tables(spark, scratch, users=[user(1), user(1), user(2)], sessions=given, flights=[flight("T1", seats=0), flight("T1", return_time=dt.datetime(2023, 3, 1))], hotels=stays)
    assert rows(jobs.travel_data_checks(spark, folder).drop("tbl"), "check") == {
        "repeated_session_rows": 2, "session_without_user": 1, "session_unknown_user": 2, "session_ends_before_start": 1, "trip_without_product": 1,
        "flight_zero_seats": 1, "flight_one_way": 1, "stay_negative_nights": 1, "stay_null_nights": 1, "stay_checkout_before_checkin": 1,
        "duplicate_user_id": 1, "duplicate_flight_trip": 1, "duplicate_hotel_trip": 1,
    }
    empty = write_tables(spark, f"{scratch}/empty")
    assert set(rows(jobs.travel_data_checks(spark, empty).drop("tbl"), "check").values()) == {0}


def test_session_totals_read_sessions_alone(spark, folder):
    for job in (jobs.browsing_totals, jobs.product_bookings):
        assert all(name.endswith("sessions.parquet") for path in job(spark, folder).inputFiles() for name in [path.rsplit("/", 1)[0]])
