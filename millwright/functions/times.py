"""Timestamp arithmetic and calendar features, independent of the session time zone."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from millwright.functions.values import column

MICROSECOND = timedelta(microseconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Period of each calendar part, used for cyclical encoding.
CYCLE_LENGTHS = {"hour": 24, "day_of_week": 7, "day_of_month": 31, "month": 12}

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def span(duration: timedelta) -> Column:
    """Return an interval literal with microsecond precision."""
    return F.expr(f"INTERVAL '{duration // MICROSECOND}' MICROSECOND")


def _micros_between(start: Column | str, end: Column | str) -> Column:
    return F.call_function("div", column(end) - column(start), span(MICROSECOND))


def to_micros(time: Column | str) -> Column:
    return _micros_between(F.expr(_EPOCH), time)


def from_micros(micros: int | None) -> Column:
    return F.expr(_EPOCH) + span(MICROSECOND) * F.lit(micros).cast("bigint")


def elapsed_time(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the time from ``start`` to ``end`` as a fractional multiple of ``unit``."""
    return _micros_between(start, end) / (unit / MICROSECOND)


def to_date(time: Column | str) -> Column:
    return column(time).cast("date")


def week_start(time: Column | str) -> Column:
    """Truncate a timestamp to the Monday of its week."""
    return F.trunc(to_date(time), "week")


def calendar_parts(time: Column | str) -> dict[str, Column]:
    """Extract the hour, weekday (Monday is 0), day of month, month, quarter and year."""
    date = to_date(time)
    return {
        "hour": F.hour(column(time)),
        "day_of_week": F.weekday(date),
        "day_of_month": F.dayofmonth(date),
        "month": F.month(date),
        "quarter": F.quarter(date),
        "year": F.year(date),
    }


def off_hours_flags(
    time: Column | str, night_hours: tuple[int, int]
) -> dict[str, Column]:
    """Return 0/1 night and weekend flags. ``night_hours`` is the first and last hour of the night, inclusive."""
    hour = F.hour(column(time))
    first_hour, last_hour = night_hours
    return {
        "is_night": ((hour >= first_hour) | (hour <= last_hour)).cast("int"),
        "is_weekend": (F.weekday(to_date(time)) >= 5).cast("int"),
    }


def cyclical_features(parts: Iterable[str] = CYCLE_LENGTHS) -> dict[str, Column]:
    """Encode existing :func:`calendar_parts` columns as sine/cosine pairs, so 23:00 is adjacent to midnight."""
    encoded = {}
    for name in parts:
        angle = column(name) * (2 * math.pi) / CYCLE_LENGTHS[name]
        encoded |= {f"{name}_sin": F.sin(angle), f"{name}_cos": F.cos(angle)}
    return encoded
