"""From the raw violation feed to the canonical clean table.

All steps are narrow (per-row) transformations: cleaning the feed never
shuffles, whatever its size or skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.functions.parsing import parse_feed_timestamp, parse_severity


def ingest_violation_feed(raw: DataFrame) -> DataFrame:
    """Types the raw text feed: Severity becomes int (null when it is not integer text).

    Every row is kept and every other cell is copied unchanged.
    """
    return raw.withColumn("Severity", parse_severity(F.col("Severity")))


def fill_defaults(df: DataFrame) -> DataFrame:
    """A missing Violation_Type becomes 'Unknown', a missing Severity 0; nothing else changes."""
    return df.na.fill({"Violation_Type": schemas.UNKNOWN_TYPE, "Severity": schemas.MISSING_SEVERITY})


def parse_timestamps(df: DataFrame) -> DataFrame:
    """Feed timestamp text to a zone-free timestamp; text that does not fit gives null."""
    return df.withColumn("Timestamp", parse_feed_timestamp(F.col("Timestamp")))


def keep_valid_types(
    df: DataFrame, allowed: Sequence[str] = schemas.VALID_VIOLATION_TYPES
) -> DataFrame:
    """Rows whose Violation_Type equals an allowed value exactly; an empty list keeps none."""
    return df.filter(F.col("Violation_Type").isin(list(allowed)))


def clean_violations(
    ingested: DataFrame, allowed: Sequence[str] = schemas.VALID_VIOLATION_TYPES
) -> DataFrame:
    """Typed feed rows to the canonical clean table.

    Defaults a missing type and severity, parses event times (unparsable text
    gives a null time and the row stays), then keeps the allowed types.
    Repeated rows and repeated ids are kept.
    """
    if schemas.UNKNOWN_TYPE not in allowed:
        # Same rows either way; testing the stored column first lets the
        # Parquet reader apply the test itself.
        ingested = keep_valid_types(ingested, allowed)
    return (
        ingested.transform(fill_defaults)
        .transform(parse_timestamps)
        .transform(keep_valid_types, allowed)
        .select(*schemas.VIOLATION_COLUMNS)
    )


def drop_untimed(df: DataFrame) -> DataFrame:
    """Rows that have an event time."""
    return df.filter(F.col("Timestamp").isNotNull())


def rejected_feed_rows(
    raw: DataFrame, allowed: Sequence[str] = schemas.VALID_VIOLATION_TYPES
) -> DataFrame:
    """Raw feed rows that cleaning drops or damages, with the first reason that applies.

    'type': the type is not allowed (the row is dropped); 'timestamp': the
    time is missing or does not parse (kept with a null time); 'severity':
    the severity is missing or not integer text (kept as 0).
    """
    bad_type = ~F.coalesce(F.col("Violation_Type").isin(list(allowed)), F.lit(False))
    bad_time = parse_feed_timestamp(F.col("Timestamp")).isNull()
    bad_severity = parse_severity(F.col("Severity")).isNull()
    reason = (
        F.when(bad_type, F.lit("type"))
        .when(bad_time, F.lit("timestamp"))
        .when(bad_severity, F.lit("severity"))
    )
    return (
        raw.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(
            "Violation_ID",
            "Timestamp",
            "Location",
            "Violation_Type",
            "Vehicle_Type",
            "Severity",
            "source_file",
            "reason",
        )
    )


def preview(df: DataFrame, n: int = 5, order_by: str = "Violation_ID") -> DataFrame:
    """The first n rows in `order_by` order: a repeatable read-back sample."""
    return df.orderBy(F.col(order_by).asc_nulls_last()).limit(n)
