"""Time parsing and time-zone-free time arithmetic."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# ISO-8601 (RFC 3339) date and time with seconds, optional fraction and a
# mandatory UTC offset or 'Z'. Years have exactly four digits: text such as
# '58135-06-05T05:23:18.000Z' is not a valid ISO-8601 time and falls back.
ISO_WITH_OFFSET = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                   r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})$")

MICROS_PER_SECOND = 1_000_000


def parse_iso_offset(text: Column) -> Column:
    """Parse ISO-8601 text with an offset or 'Z'; anything else gives null.

    Invalid calendar values (hour 25, day 31 of February) also give null,
    because ``try_cast`` rejects them.
    """
    return F.when(text.rlike(ISO_WITH_OFFSET), text.try_cast("timestamp"))


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_floor(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch (UTC)."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / step) * step)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / (86_400 * MICROS_PER_SECOND)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Seconds from ``start`` to ``end`` as a double, exact to the microsecond."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND
