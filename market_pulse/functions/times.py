"""Time columns: epoch conversion, feed time parsing, minutes and business days.

Every expression here is independent of the session and machine time
zone.  Instants are Spark ``timestamp`` values (true instants); local
calendar values are computed with explicit zone arithmetic
(``from_utc_timestamp`` is a pure shift) instead of casts, which would
read the session zone.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from market_pulse import DEFAULT_ZONE

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Shape of the feed's time strings: 'Thu Mar 07 14:00:05 +0000 2024'.
FEED_TIME_SHAPE = r"^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"
# Pattern for the part after the weekday name, which is not checked.
FEED_TIME_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_to(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def epoch_millis_to_instant(ms: Column | str) -> Column:
    """Epoch milliseconds as an instant, exact to the millisecond."""
    return F.timestamp_millis(_col(ms))


def epoch_millis_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds as an instant cut to the whole second (toward the past)."""
    ms = _col(ms)
    return F.timestamp_seconds(F.floor(ms / F.lit(1000)).cast("bigint"))


def minute_of(ts: Column | str) -> Column:
    """The start of the UTC minute holding an instant.

    Equal to the local minute in every zone whose offset is whole minutes.
    """
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(_floor_to(micros, MICROS_PER_MINUTE))


def epoch_millis_minute(ms: Column | str) -> Column:
    """The start of the minute of an epoch-millisecond time."""
    ms = _col(ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(60_000)))


def parse_feed_time(s: Column | str) -> Column:
    """Parse 'Thu Mar 07 14:00:05 +0000 2024' into an instant; null when unreadable.

    The numeric offset is applied.  The weekday name is not checked against
    the date.  Any other shape (ISO text, empty, null) gives null, never an
    error.
    """
    s = _col(s)
    parsed = F.try_to_timestamp(F.substring(s, 5, 1 << 20), F.lit(FEED_TIME_PATTERN))
    return F.when(s.rlike(FEED_TIME_SHAPE), parsed)


def local_micros(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """Microseconds of the local wall-clock time of an instant, counted like epoch micros."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), zone))


def local_date(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """The calendar date of an instant in ``zone``."""
    micros = local_micros(ts, zone)
    days = F.floor(_floor_to(micros, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def local_wall_clock(ts: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """The wall-clock time of an instant in ``zone``, as ``timestamp_ntz``."""
    micros = local_micros(ts, zone)
    midnight = F.date_from_unix_date(
        F.floor(_floor_to(micros, MICROS_PER_DAY) / F.lit(MICROS_PER_DAY)).cast("int")
    ).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.pmod(micros, F.lit(MICROS_PER_DAY)), midnight)


def day_start(day: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """The instant of local midnight starting a calendar date."""
    d = _col(day)
    return F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d),
                            F.lit(0), F.lit(0), F.lit(0), F.lit(zone))


def day_end(day: Column | str, zone: str = DEFAULT_ZONE) -> Column:
    """The instant of the local midnight that ends a calendar date (23, 24 or 25 hours later)."""
    return day_start(F.date_add(_col(day), 1), zone)


def business_day_columns(ts: Column | str, zone: str = DEFAULT_ZONE) -> dict[str, Column]:
    """Local day of an instant with its text parts, the day before and its bounds."""
    day = local_date(ts, zone)
    return {
        "day": day,
        "year_text": F.lpad(F.year(day).cast("string"), 4, "0"),
        "month_text": F.lpad(F.month(day).cast("string"), 2, "0"),
        "day_text": F.lpad(F.dayofmonth(day).cast("string"), 2, "0"),
        "day_before": F.date_sub(day, 1),
        "day_start": day_start(day, zone),
        "day_end": day_end(day, zone),
    }


# Bounds of a fixed day, computed once in Python so they reach the scan as
# literal filters (and are pushed into Parquet).

def as_date(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def local_midnight(day: dt.date | str, zone: str = DEFAULT_ZONE) -> dt.datetime:
    """Aware UTC datetime of local midnight starting ``day``."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=ZoneInfo(zone)).astimezone(dt.timezone.utc)


def day_bounds(day: dt.date | str, zone: str = DEFAULT_ZONE, days: int = 1) -> tuple[dt.datetime, dt.datetime]:
    """[start, end) instants covering ``days`` local calendar days from ``day``."""
    d = as_date(day)
    return local_midnight(d, zone), local_midnight(d + dt.timedelta(days=days), zone)


def instant_lit(value: dt.datetime) -> Column:
    """A timestamp literal for an aware datetime, independent of the session zone."""
    text = value.astimezone(dt.timezone.utc).isoformat()
    return F.lit(text).cast("timestamp")


def within(ts: Column | str, bounds: tuple[dt.datetime, dt.datetime]) -> Column:
    """start <= ts < end, with literal bounds."""
    ts = _col(ts)
    return (ts >= instant_lit(bounds[0])) & (ts < instant_lit(bounds[1]))


def epoch_millis_within(ms: Column | str, bounds: tuple[dt.datetime, dt.datetime]) -> Column:
    """start <= ms < end on the raw epoch-millisecond column (prunable by Parquet statistics)."""
    ms = _col(ms)
    lo = int(bounds[0].timestamp() * 1000)
    hi = int(bounds[1].timestamp() * 1000)
    return (ms >= F.lit(lo)) & (ms < F.lit(hi))


def yesterday(zone: str = DEFAULT_ZONE) -> dt.date:
    """The local calendar day before today in ``zone``."""
    return dt.datetime.now(ZoneInfo(zone)).date() - dt.timedelta(days=1)


def range_bounds(start: str | dt.datetime | dt.date | None, end: str | dt.datetime | dt.date | None,
                 zone: str = DEFAULT_ZONE) -> tuple[dt.datetime | None, dt.datetime | None]:
    """Inclusive [start, end] instants for local date-times given as text.

    An end given as a date alone covers that whole day, so its bound is the
    last microsecond before the next local midnight.  ``None`` leaves a side open.
    """

    def parse(value, is_end):
        if value is None:
            return None
        if isinstance(value, dt.datetime):
            naive = value
            date_only = False
        elif isinstance(value, dt.date):
            naive = dt.datetime(value.year, value.month, value.day)
            date_only = True
        else:
            text = str(value).strip()
            date_only = len(text) == 10
            naive = dt.datetime.fromisoformat(text)
        if naive.tzinfo is None:
            aware = naive.replace(tzinfo=ZoneInfo(zone))
        else:
            aware = naive
        if is_end and date_only:
            return local_midnight(naive.date() + dt.timedelta(days=1), zone) - dt.timedelta(microseconds=1)
        return aware.astimezone(dt.timezone.utc)

    return parse(start, False), parse(end, True)


def between_inclusive(ts: Column | str, bounds: tuple[dt.datetime | None, dt.datetime | None]) -> Column:
    """start <= ts <= end; an open side is unbounded."""
    ts = _col(ts)
    cond = F.lit(True)
    if bounds[0] is not None:
        cond = cond & (ts >= instant_lit(bounds[0]))
    if bounds[1] is not None:
        cond = cond & (ts <= instant_lit(bounds[1]))
    return cond
