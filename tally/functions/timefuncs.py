"""Date and time expressions. All assume a UTC session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date (UTC) of a timestamp."""
    return F.to_date(_col(ts))


def epoch_seconds_date(seconds: Column | str) -> Column:
    """UTC date of whole epoch seconds."""
    return F.to_date(F.timestamp_seconds(_col(seconds).cast("long")))


def bucket_start(ts: Column | str, minutes: int = 15) -> Column:
    """Start of the fixed-width bucket holding ``ts``; buckets start at multiples of the width.

    Exact to the microsecond: an event on a boundary belongs to the bucket it starts.
    """
    micros = F.unix_micros(_col(ts).cast("timestamp"))
    width = F.lit(minutes * MICROS_PER_MINUTE)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def hour_minute(ts: Column | str) -> Column:
    """``HH:mm`` text of a timestamp."""
    return F.date_format(_col(ts), "HH:mm")


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def as_timestamp(value: str | dt.datetime) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def instant(moment: dt.datetime) -> Column:
    """A moment in UTC as a timestamp, whatever the time zone of the machine or the session.

    A plain datetime is taken as UTC. The expression folds to a literal, so filters on
    it reach the scan.
    """
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=dt.timezone.utc)
    micros = (moment - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros).cast("long"))


def day_start(day: str | dt.date) -> Column:
    """Midnight (UTC) starting ``day``, as a timestamp."""
    d = as_date(day)
    return instant(dt.datetime(d.year, d.month, d.day))


def day_end(day: str | dt.date) -> Column:
    """Midnight (UTC) ending ``day``: the exclusive upper bound of its rows."""
    return day_start(as_date(day) + dt.timedelta(days=1))


def date_lit(day: str | dt.date) -> Column:
    return F.lit(as_date(day))


def date_grid(start: str | dt.date, end: str | dt.date, name: str = "day") -> Column:
    """Exploded inclusive sequence of dates; use in a select on a one-row DataFrame."""
    return F.explode(F.sequence(date_lit(start), date_lit(end))).alias(name)


def parse_timestamp(text: Column | str, pattern: str | None = None, strict: bool = True) -> Column:
    """Parse timestamp text (ISO by default, else ``pattern``).

    ``strict`` raises on malformed text, as an export loader should; ``strict=False``
    turns malformed text into null instead. Without a pattern, the text must begin
    with a date: a time of day alone isn't a moment.
    """
    col = _col(text)
    parsed = F.try_to_timestamp(col, F.lit(pattern)) if pattern else F.when(col.rlike(r"^\s*\d{4,}-\d"), F.try_to_timestamp(col))
    if not strict:
        return parsed
    return F.when(col.isNull() | parsed.isNotNull(), parsed).otherwise(F.raise_error(F.concat(F.lit("not a timestamp: "), col)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """end - start in seconds, with microsecond fractions."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))).cast("double") / 1e6
