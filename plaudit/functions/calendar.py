"""Calendar columns: UTC days, Monday weeks, months and report periods.

All expressions are independent of the session time zone: timestamps are first turned into
wall-clock time of the configured zone, then truncated.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(moment: datetime) -> Column:
    """A timestamp literal for an aware datetime, exact to the microsecond in any session zone."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def local_date(moment: datetime, zone: str = "UTC") -> date:
    """Calendar date of an aware datetime in ``zone``."""
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(ZoneInfo(zone)).date()


def previous_monday(moment: datetime, zone: str = "UTC") -> date:
    """The Monday seven days before the Monday on or before the date of ``moment``."""
    day = local_date(moment, zone)
    return day - timedelta(days=day.weekday() + 7)


def previous_month(moment: datetime, zone: str = "UTC") -> tuple[int, int]:
    """(year, month) of the calendar month before the month of ``moment``."""
    day = local_date(moment, zone)
    return (day.year - 1, 12) if day.month == 1 else (day.year, day.month - 1)


def wall_clock(ts: Column, zone: str = "UTC") -> Column:
    """The local date-time of ``ts`` in ``zone``, as a timestamp without time zone."""
    return F.convert_timezone(None, F.lit(zone), ts.cast("timestamp_ntz"))


def day_of(ts: Column, zone: str = "UTC") -> Column:
    return F.to_date(wall_clock(ts, zone))


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.trunc(day, "week")


def month_start(day: Column) -> Column:
    return F.trunc(day, "month")


def previous_month_start(day: Column) -> Column:
    """First day of the calendar month before the month of ``day``."""
    return F.add_months(F.trunc(day, "month"), -1)


def previous_week_start(day: Column) -> Column:
    """The Monday seven days before the Monday on or before ``day``."""
    return F.date_sub(F.trunc(day, "week"), 7)


def time_slice(ts: Column, seconds: int) -> Column:
    """Index of the fixed-width time slice holding ``ts``; slices follow (ts, seq) order."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def calendar_columns(ts: Column, zone: str = "UTC") -> dict[str, Column]:
    """Day, Monday week start, year and month of ``ts``."""
    day = day_of(ts, zone)
    return {
        "day": day,
        "week_start": week_start(day),
        "year": F.year(day),
        "month": F.month(day),
    }
