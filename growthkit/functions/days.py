"""Calendar-day arithmetic for report days.

Reports compare a report day ``as_of`` with the day before.  Registration
times are epoch seconds and load times are timestamps; both are bucketed
into UTC calendar days.  Predicates are written as raw ranges on the stored
column (``lo <= created_at < hi``) rather than as functions of it, so that
Catalyst pushes them into the Parquet scan and row groups outside the window
are skipped.  Day numbers are computed with integer arithmetic on the epoch,
which keeps every result independent of ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
EPOCH = dt.date(1970, 1, 1)


def to_date(value: dt.date | dt.datetime | str) -> dt.date:
    """Accept a ``date``, a ``datetime`` or ISO text and return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def to_timestamp(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Accept a datetime (naive means UTC), a date or ISO text; return an aware UTC datetime."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def unix_day(day: dt.date) -> int:
    """Days since 1970-01-01 for a date."""
    return (to_date(day) - EPOCH).days


def day_start_epoch(day: dt.date) -> int:
    """Epoch second at which the UTC day begins."""
    return unix_day(day) * SECONDS_PER_DAY


def day_start_ts(day: dt.date) -> dt.datetime:
    """Aware UTC datetime at which the day begins."""
    d = to_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Inclusive list of days from start to end."""
    s, e = to_date(start), to_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


# --- column expressions -----------------------------------------------------

def epoch_day_number(epoch_seconds: Column | str) -> Column:
    """UTC day number (days since epoch) of an epoch-seconds column, as bigint."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.floor(c / F.lit(SECONDS_PER_DAY)).cast("bigint")


def epoch_utc_day(epoch_seconds: Column | str) -> Column:
    """UTC calendar day of an epoch-seconds column; NULL for NULL.

    Values outside the years 1..9999 (such as milliseconds stored by mistake
    far in the future) give NULL instead of an error.
    """
    n = epoch_day_number(epoch_seconds)
    return F.when(n.between(-719162, 2932896), F.date_from_unix_date(n.cast("int")))


def ts_utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp column, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def epoch_before_day(epoch_seconds: Column | str, day: dt.date) -> Column:
    """True when the epoch falls on a UTC day strictly before ``day``."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return c < F.lit(day_start_epoch(day))


def epoch_on_or_before(epoch_seconds: Column | str, day: dt.date) -> Column:
    """True when the epoch falls on ``day`` or earlier (UTC)."""
    return epoch_before_day(epoch_seconds, to_date(day) + dt.timedelta(days=1))


def epoch_on_day(epoch_seconds: Column | str, day: dt.date) -> Column:
    """True when the epoch falls on the UTC day ``day``."""
    c = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    lo = day_start_epoch(day)
    return (c >= F.lit(lo)) & (c < F.lit(lo + SECONDS_PER_DAY))


def ts_on_day(ts: Column | str, day: dt.date) -> Column:
    """True when a timestamp falls on the UTC day ``day`` (a pushable range)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    lo = day_start_ts(day)
    return (c >= F.lit(lo)) & (c < F.lit(lo + dt.timedelta(days=1)))


def ts_in_days(ts: Column | str, first: dt.date, last: dt.date) -> Column:
    """True when a timestamp falls on a UTC day from ``first`` to ``last`` inclusive."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (c >= F.lit(day_start_ts(first))) & (c < F.lit(day_start_ts(to_date(last) + dt.timedelta(days=1))))


MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def report_label_date(day: dt.date) -> str:
    """Header text of a report day, such as ``30 Jan 2024`` (English month, whatever the locale)."""
    d = to_date(day)
    return f"{d.day:02d} {MONTHS[d.month - 1]} {d.year:04d}"


def date_label(day: Column) -> Column:
    """Column form of :func:`report_label_date` for a date column."""
    return F.date_format(day, "dd MMM yyyy")
