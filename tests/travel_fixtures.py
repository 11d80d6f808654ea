"""Build small travel tables row by row for tests and write them as Parquet.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from wayfare.sources import schemas

USER_DEFAULTS = dict(
    birthdate=dt.date(1980, 1, 1),
    gender="F",
    married=False,
    has_children=False,
    home_country="Nowhere",
    home_city="Town",
    home_airport="AAA",
    home_airport_lat=0.0,
    home_airport_lon=0.0,
    sign_up_date=dt.date(2022, 1, 1),
)
SESSION_DEFAULTS = dict(
    trip_id=None,
    flight_discount=False,
    hotel_discount=False,
    flight_discount_amount=None,
    hotel_discount_amount=None,
    flight_booked=False,
    hotel_booked=False,
    page_clicks=10,
    cancellation=False,
)


def user(user_id, **kw):
    return {"user_id": user_id, **USER_DEFAULTS, **kw}


def session(session_id, user_id, start, minutes=10, **kw):
    end = start and start + dt.timedelta(minutes=minutes)
    return {"session_id": session_id, "user_id": user_id, "session_start": start, "session_end": end, **SESSION_DEFAULTS, **kw}


def daily_sessions(user_id, n, first=dt.datetime(2023, 2, 1, 9, 0), minutes=10, **kw):
    """``n`` sessions of ``minutes`` minutes, one a day from ``first``."""
    out = []
    for i in range(n):
        start = first + dt.timedelta(days=i)
        out.append(
            {
                "session_id": f"u{user_id}-s{i + 1}",
                "user_id": user_id,
                "session_start": start,
                "session_end": start + dt.timedelta(minutes=minutes),
                **SESSION_DEFAULTS,
                **kw,
            }
        )
    return out


def flight(trip_id, **kw):
    row = dict(
        trip_id=trip_id,
        origin_airport="AAA",
        destination="City",
        destination_airport="BBB",
        seats=1,
        return_flight_booked=True,
        departure_time=None,
        return_time=None,
        checked_bags=0,
        trip_airline="Air",
        destination_airport_lat=0.0,
        destination_airport_lon=1.0,
        base_fare_usd=Decimal("100.00"),
    )
    row.update(kw)
    return row


def hotel(trip_id, **kw):
    row = dict(
        trip_id=trip_id,
        hotel_name="Brand - City",
        nights=1,
        rooms=1,
        check_in_time=None,
        check_out_time=None,
        hotel_per_room_usd=Decimal("100.00"),
    )
    row.update(kw)
    return row


def _frame(spark: SparkSession, rows, schema):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    """One of the raw tables, made of ``rows``."""
    return _frame(spark, list(rows), schemas.TABLES[name])


def write_tables(spark: SparkSession, folder: str, users=(), sessions=(), flights=(), hotels=(), session_deliveries=()) -> str:
    """Write the tables into ``folder`` as ``<name>.parquet``; return ``folder``."""
    given = dict(users=users, sessions=sessions, flights=flights, hotels=hotels, session_deliveries=session_deliveries)
    for name, rows in given.items():
        table(spark, name, rows).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
