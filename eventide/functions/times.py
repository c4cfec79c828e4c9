"""Event time text and epoch conversions.

Event timestamps arrive as ISO 8601 text.  Accepted forms are ``YYYY-MM-DD``
alone, or followed by ``T`` or one space and ``HH:MM``, ``HH:MM:SS`` or
``HH:MM:SS.f`` (1 to 6 fraction digits), optionally followed by ``Z`` or an
offset ``+HH:MM`` / ``-HH:MM``.  Text without a zone is UTC.  Everything else --
epoch numbers, a bare year or time, junk, out-of-range fields -- gives null.

All rendering is done in UTC independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted ISO 8601 shapes, checked before any cast.
ISO_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)
# Arrival times are written with six fraction digits and an explicit UTC offset.
UTC_ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"


def _to_utc_wall(ts: Column) -> Column:
    return F.convert_timezone(None, F.lit("UTC"), ts)


def utc_iso_text(ts: Column) -> Column:
    """Render a timestamp as ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00`` in UTC."""
    return F.date_format(_to_utc_wall(ts), UTC_ISO_FORMAT)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(_to_utc_wall(ts))


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of an instant, rounded down (also before 1970)."""
    us = F.unix_micros(ts)
    return ((us - F.pmod(us, F.lit(1000))) / F.lit(1000)).cast("long")


def iso_to_timestamp(text: Column) -> Column:
    """Parse accepted ISO text to a timestamp; null when the text is not accepted."""
    t = text
    with_time = F.when(F.length(t) == 10, F.concat(t, F.lit("T00:00:00"))).otherwise(t)
    sep = F.regexp_replace(with_time, "^([0-9]{4}-[0-9]{2}-[0-9]{2}) ", "$1T")
    seconds = F.regexp_replace(sep, "^([0-9-]{10}T[0-9]{2}:[0-9]{2})(?!:)", "$1:00")
    zoned = F.when(seconds.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})$"), seconds).otherwise(
        F.concat(seconds, F.lit("Z"))
    )
    return F.when(t.rlike(ISO_PATTERN), zoned.try_cast("timestamp"))


def iso_to_epoch_ms(text: Column) -> Column:
    """ISO text to epoch milliseconds (rounded down); null when not accepted."""
    return epoch_ms(iso_to_timestamp(text))


def utc_wall_text(ts: Column) -> Column:
    """Zoneless ISO text of an instant in UTC, the fraction left out when zero.

    This is the layout of the stored readings table (``YYYY-MM-DDTHH:MM:SS``
    or ``YYYY-MM-DDTHH:MM:SS.ffffff``).
    """
    wall = _to_utc_wall(ts)
    whole = F.pmod(F.unix_micros(ts), F.lit(1_000_000)) == 0
    return F.when(whole, F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
        F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    )
