"""Column expressions of the segmentation, all built from native Spark functions.

Each function returns a ``Column`` and stays inside whole-stage code generation; none of them runs
Python per row. NULL handling follows SQL three-valued logic: a predicate that is NULL is not true.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """1 when ``predicate`` is true, else 0; a NULL predicate gives 0."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as a double; 0 when the numerator is NULL or the divisor 0."""
    return F.coalesce(
        F.try_divide(col(numerator).cast("double"), col(denominator).cast("double")),
        F.lit(0.0),
    )


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col(c), F.lit(0.0))


def compare_value(c: str | Column, places: int) -> Column:
    """``c`` rounded half-up at ``places`` decimals, the form in which scores are compared.

    Scores are sums of exact decimal weights times features; in binary floating point two equal
    sums can differ in the last bit (0.1 + 0.7 * 0.5 gives 0.44999999999999996). Comparing at a
    fixed number of places keeps such ties tied.
    """
    return F.round(col(c), places)


def is_false(c: str | Column) -> Column:
    """True only for a false value; NULL stays not-false."""
    return col(c) == F.lit(False)


def ntz(ts: dt.datetime) -> Column:
    """A wall-clock timestamp literal without time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


def minutes_between(start: str | Column, end: str | Column) -> Column:
    """Exact fractional minutes from ``start`` to ``end`` (negative when end comes first)."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(float(MICROS_PER_MINUTE))


def micros_between(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end``; sums of these are exact in any order."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end))


def nights_cleaned(nights: str | Column, check_in: str | Column, check_out: str | Column) -> Column:
    """Repaired number of nights of a stay.

    A negative entry changes sign; any other entry (zero, positive or NULL) is replaced by the
    number of calendar days from check-in date to check-out date.
    """
    return F.when(col(nights) < 0, -col(nights)).otherwise(
        F.datediff(F.to_date(col(check_out)), F.to_date(col(check_in)))
    )


def weekday_trip(departure: str | Column, ret: str | Column) -> Column:
    """1 when departure and return dates fall Monday to Friday of one week, at most 5 days apart.

    Weeks start on Monday. A NULL departure or return gives 0.
    """
    dep = F.to_date(col(departure))
    back = F.to_date(col(ret))
    return flag(
        (F.weekday(dep) <= 4)
        & (F.weekday(back) <= 4)
        & (F.trunc(dep, "week") == F.trunc(back, "week"))
        & (F.datediff(back, dep) <= 5)
    )


def age_on(birthdate: str | Column, as_of: dt.date) -> Column:
    """Completed years from ``birthdate`` to ``as_of``; NULL for a NULL birthdate.

    A birthdate after ``as_of`` gives minus the completed years the other way round, so the age
    moves toward zero as interval arithmetic does: one day later gives 0, a year and a day -1.
    """
    b = col(birthdate)
    birthday_later = (F.month(b) > as_of.month) | (
        (F.month(b) == as_of.month) & (F.dayofmonth(b) > as_of.day)
    )
    birthday_earlier = (F.month(b) < as_of.month) | (
        (F.month(b) == as_of.month) & (F.dayofmonth(b) < as_of.day)
    )
    forward = F.lit(as_of.year) - F.year(b) - flag(birthday_later)
    backward = -(F.year(b) - F.lit(as_of.year) - flag(birthday_earlier))
    return F.when(b <= F.lit(as_of), forward).otherwise(backward).cast("int")


def haversine_km(
    lat1: str | Column,
    lon1: str | Column,
    lat2: str | Column,
    lon2: str | Column,
    radius_km: float,
) -> Column:
    """Great-circle distance in kilometres between two points given in degrees.

    The haversine term is clamped at 1 so that rounding can never push ``asin`` past its domain;
    the clamp uses ``when`` so that a NULL coordinate still gives NULL.
    """
    p1 = F.radians(col(lat1))
    p2 = F.radians(col(lat2))
    dlat = F.radians(col(lat2) - col(lat1))
    dlon = F.radians(col(lon2) - col(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(h))


def discount_factor(amount: str | Column) -> Column:
    """``1 - amount`` with a NULL amount meaning no discount."""
    return F.coalesce(F.lit(1) - col(amount), F.lit(1))


def flight_cost_per_person(
    fare: str | Column, amount: str | Column, seats: str | Column, cancellation: str | Column
) -> Column:
    """Discounted fare per seat of a non-cancelling session; NULL otherwise or with no seats.

    Computed in decimals so that sums over many sessions are exact and order-independent.
    """
    return F.when(
        is_false(cancellation) & (col(seats) > 0),
        col(fare) * discount_factor(amount) / col(seats).cast("decimal(10,0)"),
    )


def hotel_cost(
    rate: str | Column,
    rooms: str | Column,
    nights: str | Column,
    amount: str | Column,
    cancellation: str | Column,
) -> Column:
    """Discounted cost of the whole stay for a non-cancelling session, as an exact decimal."""
    return F.when(
        is_false(cancellation),
        col(rate)
        * col(rooms).cast("decimal(10,0)")
        * col(nights).cast("decimal(10,0)")
        * discount_factor(amount),
    )


def combined_booking(flight: str | Column, hotel: str | Column, cancellation: str | Column) -> Column:
    """1 when a non-cancelling session booked both a flight and a hotel."""
    return flag(is_false(cancellation) & col(flight) & col(hotel))


def exact_sum_double(c: str | Column, scale: int = 9) -> Column:
    """Value ``c`` fixed at ``scale`` decimals so that its sums do not depend on row order."""
    return col(c).cast(f"decimal(38,{scale})")
