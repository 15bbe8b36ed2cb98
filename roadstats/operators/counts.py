"""Grouped counts behind the core, hotspot and dashboard reports.

Every count is a hash aggregate with a map-side partial step, so a location
holding a large share of the rows costs no more than any other: each task
sends at most one partial count per group to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


TOTAL = "Total_Violations"
HOURS = list(range(24))


def _count(df: DataFrame, *keys: str, name: str = TOTAL) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def largest_first(df: DataFrame, key: str, count: str = TOTAL) -> DataFrame:
    """Descending count, ties by key ascending with null last: a repeatable order."""
    return df.orderBy(F.col(count).desc(), F.col(key).asc_nulls_last())


def count_by_hour(features: DataFrame) -> DataFrame:
    """Rows per Hour, by hour; untimed rows form a null group, first as Spark sorts nulls."""
    return _count(features, "Hour").orderBy("Hour")


def count_by_weekday(features: DataFrame) -> DataFrame:
    """Rows per short day name, Sunday to Saturday; untimed rows form a null group, first."""
    return _count(features, "DayOfWeek", "DowNum").orderBy("DowNum").drop("DowNum")


def count_by_day_name(filtered: DataFrame) -> DataFrame:
    """Filtered rows per full day name, alphabetically."""
    return _count(filtered, "DayOfWeek", name="Count").orderBy("DayOfWeek")


def count_by_type(df: DataFrame) -> DataFrame:
    """Rows per Violation_Type, largest first."""
    return largest_first(_count(df, "Violation_Type"), "Violation_Type")


def count_by_location(df: DataFrame) -> DataFrame:
    """Rows per exact Location text, null being a group, largest first."""
    return largest_first(_count(df, "Location"), "Location")


def type_by_hour(features: DataFrame) -> DataFrame:
    """One row per type, columns '0'..'23' counting its rows in each hour, zeros filled.

    The hour values are listed, so the pivot needs no pass to discover them;
    rows without an hour count in no column.
    """
    wide = (
        features.groupBy("Violation_Type")
        .pivot("Hour", HOURS)
        .agg(F.count(F.lit(1)))
        .na.fill(0, subset=[str(h) for h in HOURS])
    )
    return wide.select(
        "Violation_Type", *[F.col(str(h)).cast("bigint").alias(str(h)) for h in HOURS]
    ).orderBy("Violation_Type")


def count_by_hour_window(windowed: DataFrame) -> DataFrame:
    """Rows per Hour_Window, ascending."""
    return _count(windowed, "Hour_Window").orderBy("Hour_Window")


def count_by_day_type(typed: DataFrame) -> DataFrame:
    """Raw row totals for 'Weekday' and 'Weekend'."""
    return _count(typed, "Day_Type")


def type_by_hour_window(windowed: DataFrame) -> DataFrame:
    """Rows per (Violation_Type, Hour_Window) pair that has rows, in long form."""
    return _count(windowed, "Violation_Type", "Hour_Window").orderBy("Violation_Type", "Hour_Window")


def total_violations(df: DataFrame) -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(TOTAL))


def daily_location_counts(timed: DataFrame) -> DataFrame:
    """Rows per (Location, calendar Date)."""
    return _count(timed.withColumn("Date", F.to_date("Timestamp")), "Location", "Date").orderBy(
        F.col("Location").asc_nulls_last(), "Date"
    )


def location_hour_counts(timed: DataFrame) -> DataFrame:
    """Rows per (Location, Hour of day)."""
    return _count(timed.withColumn("Hour", F.hour("Timestamp")), "Location", "Hour").orderBy(
        F.col("Location").asc_nulls_last(), "Hour"
    )
