"""Time arithmetic on UTC timestamps.

These expressions operate on epoch time, so the minute, hour or date a row falls in does not depend on
the session or system time zone.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickpulse.functions.columns import ColumnOrName, as_column
from tickpulse.market import EXCHANGE_ZONE

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def floor_time(timestamp: ColumnOrName, period_seconds: int | Column) -> Column:
    """Truncate ``timestamp`` to the start of its epoch-aligned period."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(period_seconds))
    )


def period_number(timestamp: ColumnOrName, period_seconds: int) -> Column:
    """Return the number of whole periods between the epoch and ``timestamp``."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(period: ColumnOrName, period_seconds: int) -> Column:
    """Convert a :func:`period_number` to the start timestamp of that period."""
    return F.timestamp_seconds(as_column(period) * period_seconds)


def shift_time(timestamp: ColumnOrName, seconds: int | Column) -> Column:
    """Add elapsed seconds to ``timestamp``, regardless of DST transitions."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` is before ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def utc_date(timestamp: ColumnOrName) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    return F.pmod(period_number(timestamp, HOUR), F.lit(24)).cast("int")


def utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


def on_utc_dates(timestamp: ColumnOrName, dates: Iterable[date]) -> Column:
    """Check whether ``timestamp`` is on one of ``dates``, using contiguous ranges for Parquet predicate pushdown."""
    starts = set(map(utc_midnight, dates))
    ends = {start + timedelta(days=1) for start in starts}
    ranges = zip(sorted(starts - ends), sorted(ends - starts), strict=True)
    timestamp = as_column(timestamp)
    return reduce(
        operator.or_,
        ((timestamp >= start) & (timestamp < end) for start, end in ranges),
        F.lit(False),
    )


def local_date(timestamp: ColumnOrName, zone: str = EXCHANGE_ZONE) -> Column:
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def local_minute_of_day(timestamp: ColumnOrName, zone: str = EXCHANGE_ZONE) -> Column:
    """Return the local time in ``zone`` as minutes after midnight."""
    return F.pmod(
        period_number(F.from_utc_timestamp(timestamp, zone), MINUTE),
        F.lit(DAY // MINUTE),
    )


def market_session(timestamp: ColumnOrName, zone: str = EXCHANGE_ZONE) -> Column:
    """Return the session by local time in ``zone``: pre_market 4:00-9:00, regular 9:00-16:00, else after_hours."""
    local_hour = utc_hour(F.from_utc_timestamp(timestamp, zone))
    return (
        F.when(local_hour.between(9, 15), "regular")
        .when(local_hour.between(4, 8), "pre_market")
        .when(local_hour.isNotNull(), "after_hours")
    )
