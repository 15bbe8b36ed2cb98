"""Text-to-value parsing for the feed and the stored detected table.

Each function maps one column to one column with built-in expressions, so the
work stays inside whole-stage code generation and never throws on dirty text:
text that does not fit gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed event time: date, one space, time, optional fraction of 1 to 6 digits.
FEED_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Stored detected time: as above, but the separator may also be 'T'.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Integer text: ASCII digits, optionally led by a minus sign.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _gated_timestamp(text: Column, pattern: str) -> Column:
    # The pattern fixes the layout; try_cast then rejects impossible dates and times.
    return F.when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_feed_timestamp(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss[.f{1,6}]' as a zone-free timestamp, else null."""
    return _gated_timestamp(text, FEED_TIMESTAMP_PATTERN)


def parse_iso_timestamp(text: Column) -> Column:
    """ISO date-time text with 'T' or a space as a zone-free timestamp, else null."""
    return _gated_timestamp(text, ISO_TIMESTAMP_PATTERN)


def parse_severity(text: Column) -> Column:
    """Severity text as a 32-bit int; padded, decimal or out-of-range text gives null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def iso_text(ts: Column) -> Column:
    """Zone-free timestamp as ISO text, with '.ffffff' only when microseconds are not 0."""
    # The plain text of a zone-free timestamp holds its own fields; formatting by pattern
    # would pass through the session's time zone.
    text = ts.cast("string")
    whole = F.concat(F.substring(text, 1, 10), F.lit("T"), F.substring(text, 12, 8))
    fraction = F.rpad(F.substring(text, 21, 6), 6, "0")
    return F.when(F.length(text) <= 19, whole).otherwise(F.concat(whole, F.lit("."), fraction))


def wall_clock_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a zone-free timestamp by its own clock, so that differences are exact in any session."""
    seconds = (F.unix_date(F.to_date(ts)) * F.lit(86_400).cast("long")) + F.hour(ts) * 3600 + F.minute(ts) * 60
    return (seconds * 1_000_000 + F.extract(F.lit("SECONDS"), ts) * 1_000_000).cast("long")
