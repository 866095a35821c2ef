"""Column expressions for standardising raw text, built from Spark built-ins.

Every function returns a ``Column`` so that it stays inside whole-stage codegen.
Time handling does not depend on the session time zone: instants are parsed
with their own offset (UTC when the text has none) and calendar fields are
taken in UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO 8601 date-time accepted for event times: date, 'T' or one space,
# hh:mm:ss, an optional fraction, and an optional 'Z' or +hh:mm / -hh:mm offset.
ISO_DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?$"
_HAS_ZONE_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove ASCII spaces at both ends; other whitespace is kept and '' stays ''."""
    return F.trim(_col(c))


def parse_event_time(text: str | Column) -> Column:
    """The instant an ISO 8601 date-time text denotes, or NULL.

    Text without an offset is read as UTC.  Impossible dates, other shapes and
    NULL give NULL; nothing throws under ANSI mode.
    """
    t = _col(text)
    zoned = F.when(t.rlike(_HAS_ZONE_PATTERN), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME_PATTERN), zoned.try_cast("timestamp"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros, day = F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def utc_month_start(ts: str | Column) -> Column:
    """First day of the instant's UTC month, as a date."""
    return F.trunc(utc_date(ts), "month")


def utc_month_start_ts(ts: str | Column) -> Column:
    """Start of the instant's UTC month, as a timestamp (UTC midnight)."""
    return date_start_instant(utc_month_start(ts))


def date_start_instant(d: str | Column) -> Column:
    """The instant of UTC midnight at the start of a date."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))
