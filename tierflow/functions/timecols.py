"""Time expressions.

Instants are UTC ``TIMESTAMP`` values; the session time zone is pinned to UTC
by every job (``tierflow.session.use_utc``). Run statistics and log files use
US/Eastern wall-clock text, converted here.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the wall-clock texts written by the loaders.
LOCAL_ZONE = "US/Eastern"
# Format of wall-clock texts in step metrics and log records.
WALL_FORMAT = "yyyy-MM-dd HH:mm:ss"


def utc(value: str | _dt.datetime) -> _dt.datetime:
    """A run parameter as an aware UTC datetime ('2024-01-01' or '2024-01-01 06:00')."""
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=_dt.timezone.utc)
    return _dt.datetime.fromisoformat(value).replace(tzinfo=_dt.timezone.utc)


def clock(now: str | _dt.datetime | None = None) -> _dt.datetime:
    """The run's instant, read once: the given one, or the current time in UTC.

    Jobs take it as a literal so that every statement of a run sees the same now.
    """
    return utc(now) if now is not None else _dt.datetime.now(_dt.timezone.utc)


def ts_lit(value: str | _dt.datetime) -> Column:
    """A UTC instant as a ``TIMESTAMP`` literal."""
    return F.lit(utc(value)).cast("timestamp")


def days_before(ts: Column, days: float) -> Column:
    """``ts`` minus a number of days, as an interval expression."""
    return ts - F.expr(f"make_dt_interval(0, 0, 0, {float(days) * 86400.0})")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in fractional seconds, microseconds kept."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)


def local_text(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Render an instant as wall-clock text in ``zone``."""
    return F.date_format(F.from_utc_timestamp(ts, zone), WALL_FORMAT)


def local_date(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Calendar date of an instant in ``zone``, daylight saving included."""
    return F.to_date(F.from_utc_timestamp(ts, zone))


def from_local_text(text: Column, zone: str = LOCAL_ZONE) -> Column:
    """Read wall-clock text of ``zone`` as an instant.

    A wall time that occurs twice when clocks go back maps to the earlier
    instant (the earlier offset), as java.time resolves overlaps. Text that
    is not in the format reads as NULL instead of failing the job.
    """
    return F.to_utc_timestamp(F.try_to_timestamp(text, F.lit(WALL_FORMAT)), zone)


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(F.to_date(ts), "month")
