"""A worked example small enough to follow by hand, plus the segment rules and their ties."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from travel_fixtures import daily_sessions, flight, hotel, user, write_tables

from wayfare.config import DEFAULT_CONFIG
from wayfare.jobs import segmentation as jobs
from wayfare.plans import scoring
from wayfare.plans.population import THRESHOLD_COLUMNS, THRESHOLD_SCHEMA


@pytest.fixture(scope="module")
def worked_example(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("worked"))
    s2 = daily_sessions(2, 8)
    s2[0].update(trip_id="T2", flight_booked=True, hotel_booked=True)
    s3 = daily_sessions(3, 8)
    s3[0].update(trip_id="T3", flight_booked=True, flight_discount=True, flight_discount_amount=Decimal("0.2000"))
    s3[1].update(trip_id="T3", cancellation=True)
    return write_tables(
        spark,
        folder,
        users=[user(1), user(2), user(3, married=True, has_children=True), user(4)],
        sessions=daily_sessions(1, 8) + s2 + s3 + daily_sessions(4, 7),
        flights=[
            flight("T2", seats=1, checked_bags=0, base_fare_usd=Decimal("200.00"),
                   departure_time=dt.datetime(2023, 3, 6, 8), return_time=dt.datetime(2023, 3, 8, 18)),
            flight("T3", seats=2, checked_bags=1, base_fare_usd=Decimal("1000.00"),
                   departure_time=dt.datetime(2023, 3, 11, 8), return_time=dt.datetime(2023, 3, 12, 18)),
        ],
        hotels=[
            hotel("T2", nights=2, rooms=1, hotel_per_room_usd=Decimal("100.00"),
                  check_in_time=dt.datetime(2023, 3, 6, 15), check_out_time=dt.datetime(2023, 3, 8, 11)),
        ],
    )


def test_user_totals(spark, worked_example):
    rows = {r.user_id: r for r in jobs.user_metrics_job(spark, worked_example).collect()}
    assert sorted(rows) == [1, 2, 3]
    u1, u2, u3 = rows[1], rows[2], rows[3]
    assert (u1.total_bookings, u1.successful_bookings, u1.flight_bookings) == (0, 0, 0)
    assert (u2.total_bookings, u2.successful_bookings, u2.flight_bookings) == (1, 1, 1)
    assert (u3.total_bookings, u3.successful_bookings, u3.flight_bookings) == (1, 0, 1)
    assert (u1.total_seats, u1.total_bags, u1.total_nights) == (None, None, None)
    assert (u2.total_seats, u2.total_bags, u2.total_nights) == (1, 0, 2)
    # The booked-then-cancelled flight counts once per session.
    assert (u3.total_seats, u3.total_bags, u3.total_nights) == (4, 2, None)
    assert u3.total_flight_cost == pytest.approx(400.0)
    assert u3.total_hotel_cost is None
    assert u2.total_session_minutes == pytest.approx(80.0)


def test_scores(spark, worked_example):
    rows = {r.user_id: r for r in jobs.scored_users(spark, worked_example).collect()}
    expect = {
        1: (0.4, 0.0, 0.0, 0.0, 0.4, (0, 0, 0, 0)),
        2: (0.8, 0.0625, 0.7, 0.0, 0.1, (0, 0.25, 0.5, 1)),
        3: (0.0, 1.0, 0.6, 0.7, 0.2, (1, 1, 1, 0)),
    }
    for uid, (business, family, luxury, deal, young, norms) in expect.items():
        r = rows[uid]
        assert r.business_score == pytest.approx(business)
        assert r.family_score == pytest.approx(family)
        assert r.luxury_score == pytest.approx(luxury)
        assert r.deal_hunter_score == pytest.approx(deal)
        assert r.young_explorer_score == pytest.approx(young)
        got = (r.bags_per_flight_norm, r.seats_per_flight_norm, r.flight_cost_norm, r.hotel_cost_norm)
        assert got == pytest.approx(norms)
        flags = (r.is_high_engagement, r.is_long_session_user, r.is_short_session_user,
                 r.is_long_stay_traveler, r.is_short_stay_traveler)
        assert flags == (0, 0, 0, 0, 0)


def test_report(spark, worked_example):
    rows = jobs.segment_report(spark, worked_example).collect()
    got = {r.segment: tuple(r)[1:] for r in rows}
    assert got["Business Traveller"] == pytest.approx((1, 200.0, 200.0, 0.0, 1.0, 1.0, 0.125, "Priority boarding"))
    assert got["Family"] == pytest.approx((1, 400.0, 0.0, 1.0, 0.0, 0.0, 0.125, "Extra baggage allowance"))
    assert got["Window Shopper"] == pytest.approx((1, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, "Wishlist feature with price alerts"))
    assert len(rows) == 3


def test_csv_export_round_trip(spark, worked_example, scratch):
    out = f"{scratch}/report"
    back = jobs.export_summary_csv(spark, worked_example, out_dir=out)
    assert [tuple(r) for r in back.collect()] == [tuple(r) for r in jobs.segment_report(spark, worked_example).collect()]
    import glob

    text = "".join(open(p).read() for p in sorted(glob.glob(f"{out}/part-*.csv")))
    lines = text.strip().splitlines()
    assert lines[0] == ('"segment","user_count","avg_flight_cost","avg_hotel_cost","avg_discount_rate",'
                        '"avg_success_rate","avg_weekday_rate","avg_booking_rate","recommended_action"')
    assert all(line.startswith('"') and line.endswith('"') for line in lines)


def test_empty_cohort_gives_no_rows(spark, scratch):
    folder = write_tables(spark, scratch, users=[user(1)], sessions=daily_sessions(1, 7))
    report = jobs.segment_report(spark, folder)
    assert report.collect() == []
    assert len(report.columns) == 9
    thresholds = jobs.population_thresholds(spark, folder).collect()
    assert len(thresholds) == 1 and all(v is None for v in thresholds[0])


def _label(spark, **values):
    cols = dict(is_non_booker=0, is_frequent_flyer=0, is_new_customer=0, young_explorer_score=0.0,
                family_score=0.0, deal_hunter_score=0.0, business_score=0.0)
    cols.update(values)
    df = spark.createDataFrame([tuple(cols.values())], list(cols))
    return df.select(scoring.segment_label(DEFAULT_CONFIG)).first()[0]


@pytest.mark.parametrize(
    "values, segment",
    [
        (dict(is_non_booker=1, young_explorer_score=0.7), "Window Shopper"),
        (dict(is_frequent_flyer=1, is_new_customer=1), "Frequent Flyer"),
        (dict(is_new_customer=1, young_explorer_score=0.7), "Fresh Explorer"),
        (dict(young_explorer_score=0.51, family_score=0.9), "Young Escaper"),
        (dict(young_explorer_score=0.5, family_score=0.45, deal_hunter_score=0.45, business_score=0.45), "Family"),
        (dict(deal_hunter_score=0.35, business_score=0.35), "Bargain Seeker"),
        (dict(business_score=0.4), "Business Traveller"),
        (dict(business_score=0.39), "Leisure Explorer"),
    ],
)
def test_rules(spark, values, segment):
    assert _label(spark, **values) == segment


def test_floating_point_tie_goes_to_bargain_seeker(spark):
    """Deal and business scores are both exactly 0.45 in decimal arithmetic."""
    features = spark.createDataFrame(
        [(1, 40, 0, 0, 5, 0, 0, 10, 50.0, 1.0, 0.5, 1.0, 1.0, 0.0, 1.0, 0.5, 0.0, 0.0, 0, 1)],
        "user_id bigint, age int, has_children int, is_married int, total_nights bigint, is_working_age int, "
        "is_new_customer int, total_sessions bigint, avg_page_clicks_per_session double, avg_session_duration double, "
        "booking_rate double, avg_seats_per_flight double, avg_bags_per_flight double, weekday_travel_rate double, "
        "booking_success_rate double, discount_usage_rate double, avg_hotel_cost_per_trip double, "
        "avg_flight_cost_per_trip double, is_frequent_flyer int, flight_bookings bigint",
    )
    stats = dict(ff_threshold=5.0, clicks_p90=20.0, duration_p90=100.0, duration_p10=2.0, nights_p90=100.0,
                 nights_p10=0.0, bags_min=0.0, bags_max=4.0, seats_min=0.0, seats_max=4.0, flight_cost_min=0.0,
                 flight_cost_max=0.0, hotel_cost_min=0.0, hotel_cost_max=0.0)
    thresholds = spark.createDataFrame([tuple(stats[c] for c in THRESHOLD_COLUMNS)], THRESHOLD_SCHEMA)
    scored = scoring.assign_segments(scoring.scored_users(features, thresholds, DEFAULT_CONFIG), DEFAULT_CONFIG)
    r = scored.first()
    assert (r.is_short_session_user, r.is_high_engagement) == (1, 1)
    assert r.business_score == pytest.approx(0.45) and r.deal_hunter_score == pytest.approx(0.45)
    assert r.segment == "Bargain Seeker"


def test_every_cohort_user_labelled_once(spark, data_dir):
    labels = jobs.assign_segments(spark, f"{data_dir}/sf0.01")
    cohort = jobs.active_users(spark, f"{data_dir}/sf0.01")
    assert labels.count() == cohort.count() == labels.select("user_id").distinct().count()
    scores = labels.select(*scoring.SCORE_COLUMNS).agg(
        *[F.min(c).alias(f"lo_{c}") for c in scoring.SCORE_COLUMNS],
        *[F.max(c).alias(f"hi_{c}") for c in scoring.SCORE_COLUMNS],
    ).first()
    assert all(v is not None and -1e-12 <= v <= 1 + 1e-12 for v in scores)


def test_costs_per_seat_keep_their_precision(spark, scratch):
    """Scores compare at nine places, so costs must not be rounded before them, whatever thirds fares divide into."""
    second, third = daily_sessions(2, 8), daily_sessions(3, 8)
    second[0].update(trip_id="T2", flight_booked=True, hotel_booked=True)
    third[0].update(trip_id="T3", flight_booked=True, hotel_booked=True)
    folder = write_tables(
        spark,
        scratch,
        users=[user(1), user(2), user(3, birthdate=dt.date(2000, 1, 1))],
        sessions=daily_sessions(1, 8) + second + third,
        flights=[flight("T2", seats=3, base_fare_usd=Decimal("200.00")), flight("T3", seats=3, base_fare_usd=Decimal("100.00"))],
        hotels=[hotel("T2", hotel_per_room_usd=Decimal("200.00")), hotel("T3", hotel_per_room_usd=Decimal("100.00"))],
    )
    rows = {r.user_id: r for r in jobs.user_metrics_job(spark, folder).collect()}
    assert float(rows[2].total_flight_cost) == pytest.approx(200 / 3, rel=1e-12)
    assert float(rows[3].total_flight_cost) == pytest.approx(100 / 3, rel=1e-12)
