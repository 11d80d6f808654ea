"""Per-row expressions on hand-picked edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from wayfare.functions import columns as C

D = dt.datetime


def one(spark, expr, schema, *values):
    return [r[0] for r in spark.createDataFrame([v for v in values], schema).select(expr).collect()]


def test_nights_cleaned(spark):
    schema = "nights int, cin timestamp_ntz, cout timestamp_ntz"
    cin, cout = D(2023, 3, 6, 15), D(2023, 3, 9, 11)
    got = one(spark, C.nights_cleaned("nights", "cin", "cout"), schema,
              (-2, cin, cout), (5, cin, cout), (None, cin, cout), (0, D(2023, 3, 6, 9), D(2023, 3, 5, 20)), (3, None, cout))
    assert got == [2, 3, 3, -1, None]


def test_minutes(spark):
    got = one(spark, C.minutes_between("a", "b"), "a timestamp_ntz, b timestamp_ntz",
              (D(2023, 1, 1, 0, 0, 0), D(2023, 1, 1, 0, 1, 30)), (D(2023, 1, 1, 0, 1, 30), D(2023, 1, 1)),
              (D(2023, 1, 1), None))
    assert got == [1.5, -1.5, None]


def test_weekday_trip(spark):
    got = one(spark, C.weekday_trip("d", "r"), "d timestamp_ntz, r timestamp_ntz",
              (D(2023, 3, 6, 8), D(2023, 3, 10, 18)), (D(2023, 3, 10, 8), D(2023, 3, 13, 8)),
              (D(2023, 3, 6, 8), None), (D(2023, 3, 8, 8), D(2023, 3, 6, 8)), (D(2023, 3, 11), D(2023, 3, 12)))
    assert got == [1, 0, 0, 1, 0]


def test_age(spark):
    as_of = dt.date(2023, 6, 1)
    got = one(spark, C.age_on("b", as_of), "b date",
              (dt.date(1993, 6, 1),), (dt.date(1993, 6, 2),), (None,), (dt.date(1900, 1, 1),),
              (dt.date(2024, 1, 1),), (dt.date(2024, 6, 2),), (dt.date(1992, 2, 29),))
    assert got == [30, 29, None, 123, 0, -1, 31]
    leap = one(spark, C.age_on("b", dt.date(2023, 2, 28)), "b date", (dt.date(1992, 2, 29),))
    assert leap == [30]


def test_haversine(spark):
    expr = C.haversine_km("a", "b", "c", "d", 6371.0)
    got = one(spark, expr, "a double, b double, c double, d double",
              (0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 0.0, 180.0), (0.0, 0.0, None, 1.0), (10.0, 20.0, 10.0, 20.0))
    assert got[0] == pytest.approx(111.194927, abs=1e-6)
    assert got[1] == pytest.approx(20015.086796, abs=1e-6)
    assert got[2] is None
    assert got[3] == 0.0


def test_flight_cost(spark):
    expr = C.flight_cost_per_person("fare", "amt", "seats", "cancel").cast("double")
    got = one(spark, expr, "fare decimal(18,2), amt decimal(5,4), seats int, cancel boolean",
              (Decimal("300"), Decimal("0.1"), 2, False), (Decimal("300"), None, 2, False),
              (Decimal("300"), None, 0, False), (Decimal("300"), None, 2, True), (Decimal("300"), None, 2, None))
    assert got == [135.0, 150.0, None, None, None]


def test_combined_booking(spark):
    expr = C.combined_booking("f", "h", "c")
    got = one(spark, expr, "f boolean, h boolean, c boolean",
              (True, True, False), (True, True, True), (True, True, None), (True, None, False))
    assert got == [1, 0, 0, 0]


def test_hotel_cost(spark):
    expr = C.hotel_cost("rate", "rooms", "nights", "amt", "cancel").cast("double")
    got = one(spark, expr, "rate decimal(18,2), rooms int, nights int, amt decimal(5,4), cancel boolean",
              (Decimal("100"), 2, 3, Decimal("0.25"), False), (Decimal("100"), 2, -1, None, False),
              (Decimal("100"), None, 3, None, False), (Decimal("100"), 2, 3, None, True))
    assert got == [450.0, -200.0, None, None]


def test_ratio_and_flag(spark):
    got = spark.createDataFrame([(None, 3), (3, 0), (3, 4)], "a int, b int").select(
        C.ratio("a", "b"), C.flag(F.col("a") > 2)
    ).collect()
    assert [tuple(r) for r in got] == [(0.0, 0), (0.0, 1), (0.75, 1)]


def test_compare_value_keeps_decimal_ties(spark):
    got = spark.range(1).select(
        (C.compare_value(F.lit(0.1) + F.lit(0.7) * F.lit(0.5), 9) >= C.compare_value(F.lit(0.45), 9))
    ).first()[0]
    assert got is True
