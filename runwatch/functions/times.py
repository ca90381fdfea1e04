"""Helpers for timestamps, local dates and poll schedules.

Spark's casts and ``date_trunc`` depend on the session time zone. These expressions use epoch
microseconds and an explicit time zone, so their results are the same in every session.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from runwatch.functions import ColumnOrName, as_column

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

WALL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d\.\d{3}"


def micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def to_utc(dt: datetime) -> datetime:
    """Convert to UTC. Naive datetimes are rejected because they would depend on the system time zone."""
    if dt.utcoffset() is None:
        raise ValueError(f"{dt} has no time zone")
    return dt.astimezone(timezone.utc)


def date_in(dt: datetime, zone: str) -> date:
    return to_utc(dt).astimezone(ZoneInfo(zone)).date()


def start_of_day(day: date, zone: str) -> datetime:
    return to_utc(datetime.combine(day, time.min, ZoneInfo(zone)))


def instant(dt: datetime) -> Column:
    return F.lit(to_utc(dt))


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )


def local_date(timestamp: ColumnOrName, zone: str) -> Column:
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def local_midnight(day: ColumnOrName, zone: str) -> Column:
    """Return the timestamp at which a date begins in ``zone``."""
    return F.to_utc_timestamp(F.timestamp_micros(F.unix_date(day) * micros(DAY)), zone)


def truncate_to_millisecond(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to milliseconds, the precision used by the ledgers."""
    return F.timestamp_millis(F.unix_millis(timestamp))


def floor_time(timestamp: ColumnOrName, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(micros(interval)))
    )


def ceil_time(
    timestamp: ColumnOrName, interval: timedelta, offset: timedelta = timedelta()
) -> Column:
    """Round a timestamp up to an ``interval`` boundary, with boundaries shifted from the epoch by ``offset``."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros + F.pmod(micros(offset) - epoch_micros, F.lit(micros(interval)))
    )


def next_poll(timestamp: ColumnOrName, utc_hours: Sequence[int]) -> Column:
    """Return the first poll time in a daily schedule at or after ``timestamp``."""
    poll_times = [ceil_time(timestamp, DAY, hour * HOUR) for hour in utc_hours]
    return F.least(*poll_times) if len(poll_times) > 1 else poll_times[0]


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return micros_between(start, end) / micros(SECOND)


def parse_date(text: ColumnOrName) -> Column:
    """Parse a date in strict ``yyyy-MM-dd`` format. Return null for invalid dates and other formats."""
    text = as_column(text)
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def format_wall_time(timestamp: ColumnOrName, zone: str) -> Column:
    """Format a timestamp as local time in ``zone``, with millisecond precision."""
    timestamp = as_column(timestamp)
    # Unlike date_format, to_csv accepts an explicit time zone.
    options = {"timeZone": zone, "timestampFormat": WALL_TIME_FORMAT}
    return F.when(timestamp.isNotNull(), F.to_csv(F.struct(timestamp), options))


def parse_wall_time(text: ColumnOrName, zone: str) -> Column:
    """Parse the output of :func:`format_wall_time`. Return null for any other format.

    Ambiguous times in a DST overlap resolve to the earlier instant; times in a DST gap shift forward.
    """
    text = as_column(text)
    return F.when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        F.concat(text, F.lit(f" {zone}")).try_cast("timestamp"),
    )
