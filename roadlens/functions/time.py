"""Calendar and duration expressions on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp text as exported: no zone, optional fraction of 1 to 9 digits.
TIMESTAMP_TEXT = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_year(c: Column | str) -> Column:
    """Calendar year of a zone-less timestamp, as written; null stays null."""
    return F.year(_col(c)).cast("long")


def month_start(c: Column | str) -> Column:
    """First day of the timestamp's calendar month."""
    return F.trunc(F.to_date(_col(c)), "month")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole microseconds, signed, with no zone involved."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in minutes, fractions kept to the microsecond, signed."""
    return micros_between(start, end).cast("double") / F.lit(60_000_000.0)


def days_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in days, fractions kept to the microsecond, signed."""
    return micros_between(start, end).cast("double") / F.lit(86_400_000_000.0)


def epoch_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c)


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction]`` text to a zone-less timestamp.

    Returns null for text that does not have that exact shape or names an
    impossible date or time. The fraction may have 1 to 9 digits and is kept to
    microseconds (digits past the sixth are cut off).
    """
    t = _col(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, TIMESTAMP_TEXT, i)

    fraction = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    seconds = F.concat(part(6), F.lit("."), fraction).try_cast("decimal(8,6)")
    stamp = F.try_make_timestamp_ntz(
        part(1).try_cast("int"),
        part(2).try_cast("int"),
        part(3).try_cast("int"),
        part(4).try_cast("int"),
        part(5).try_cast("int"),
        seconds,
    )
    return F.when(t.rlike(TIMESTAMP_TEXT), stamp)


def as_event_time(c: Column | str) -> Column:
    """A zone-less timestamp as an instant (read as UTC), for watermarks and windows.

    Structured Streaming watermarks need instants; this conversion does not depend
    on the session time zone.
    """
    return F.timestamp_micros(epoch_micros(c))


def from_event_time(c: Column | str) -> Column:
    """Back from an instant to the zone-less wall-clock time it was made from."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), epoch)
