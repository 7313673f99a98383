"""Text clean-up and date parsing for control data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace removed around locations: space, tab, newline, carriage return,
# vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only; tabs stay)."""
    return F.trim(_col(c))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind in ``WHITESPACE``."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def file_stem(c: Column | str) -> Column:
    """The space-trimmed name up to its first dot (``'a.b.csv'`` gives ``'a'``,
    ``'.h'`` the empty string, a name without dot itself); NULL stays NULL."""
    return F.substring_index(trim_spaces(c), ".", 1)


def batch_date(c: Column | str) -> Column:
    """The date in the first eight characters of a batch id (``yyyymmdd``);
    NULL when the id is NULL or does not start with a valid date."""
    head = F.substring(_col(c), 1, 8)
    return F.when(head.rlike("^[0-9]{8}$"), F.try_to_date(head, "yyyyMMdd"))


def utc_date(c: Column | str) -> Column:
    """Calendar date of a timestamp without time zone (stored as UTC)."""
    return F.to_date(_col(c))


def _ntz_epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ntz_micros(c: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp without time zone.

    Built from its date and time-of-day fields, which never depend on the
    session time zone.
    """
    ts = _col(c)
    day = F.unix_date(F.to_date(ts)).cast("long") * F.lit(86_400_000_000)
    clock = (F.hour(ts).cast("long") * F.lit(3_600_000_000)
             + F.minute(ts).cast("long") * F.lit(60_000_000)
             + (F.extract(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long"))
    return day + clock


def ntz_to_instant(c: Column | str) -> Column:
    """The instant of a UTC wall-clock timestamp, whatever the session time
    zone (event-time watermarks need time-zone-aware timestamps)."""
    return F.timestamp_micros(ntz_micros(c))


def instant_to_ntz(c: Column | str) -> Column:
    """The UTC wall-clock timestamp of an instant, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(c)), _ntz_epoch())
