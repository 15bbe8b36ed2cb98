"""Feed health: resent offences and late arrivals.

Both are grouped aggregates with map-side steps, so an id sent many times or
a day with a flood of rows costs no more than any other group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.functions.parsing import parse_feed_timestamp, wall_clock_micros
from roadstats.operators import cleaning

MICROS_PER_HOUR = 3_600_000_000
LATE_AFTER_HOURS = 24


def resent_violations(raw: DataFrame) -> DataFrame:
    """Violation_IDs that arrive more than once, with when they arrived and how
    many different severity texts their copies carry."""
    return (
        raw.groupBy("Violation_ID")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.countDistinct("Severity").alias("n_severities"),
        )
        .filter(F.col("n_rows") > 1)
        .orderBy(F.col("n_rows").desc(), "Violation_ID")
    )


def late_arrivals_by_day(raw: DataFrame, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per arrival date: rows received, rows without a usable event time, rows
    received more than `late_after_hours` after their event time, and the
    longest delay in hours."""
    event = parse_feed_timestamp(F.col("Timestamp"))
    delay = wall_clock_micros(F.col("received_at").cast("timestamp_ntz")) - wall_clock_micros(F.col("_event"))
    return (
        raw.withColumn("_event", event)
        .withColumn("_delay", delay)
        .groupBy(F.to_date("received_at").alias("arrival_date"))
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("_event").isNull()).alias("n_untimed"),
            F.count_if(F.col("_delay") > F.lit(late_after_hours * MICROS_PER_HOUR)).alias("n_late"),
            (F.max("_delay") / F.lit(float(MICROS_PER_HOUR))).alias("max_delay_hours"),
        )
        .orderBy("arrival_date")
    )


def location_type_mix(combined: DataFrame) -> DataFrame:
    """Per location and violation type: the count and its share of the location's rows.

    The share's denominator is a window over the aggregated rows of one
    location, which hold at most one row per type.
    """
    counts = combined.groupBy("Location", "Violation_Type").agg(F.count(F.lit(1)).alias("Count"))
    per_location = Window.partitionBy("Location")
    return counts.withColumn(
        "Share", F.col("Count") / F.sum("Count").over(per_location)
    ).orderBy(F.col("Location").asc_nulls_last(), F.col("Count").desc(), "Violation_Type")


def current_violations(raw: DataFrame) -> DataFrame:
    """One cleaned row for each Violation_ID: the feed row that arrived last.

    Of rows that arrived together the greatest by their other cells is taken, so
    the feed's order and repeated rows don't matter.  The row is taken whole and
    cleaned afterwards: a violation whose last row has no valid type is left out.
    """
    cells = ["Timestamp", "Location", "Violation_Type", "Vehicle_Type", "Severity", "Latitude", "Longitude", "source_file"]
    latest = raw.groupBy("Violation_ID").agg(F.max(F.struct("received_at", *cells)).alias("row")).select("Violation_ID", "row.*")
    typed = cleaning.ingest_violation_feed(latest)
    return cleaning.keep_valid_types(cleaning.parse_timestamps(cleaning.fill_defaults(typed))).select(*schemas.VIOLATION_COLUMNS, "received_at")


def location_spellings(combined: DataFrame) -> DataFrame:
    """Each spelling of a location with its site: the most used of the spellings that
    differ only in the case of A to Z and in blanks at either end."""
    counts = combined.where(F.col("Location").isNotNull()).groupBy("Location").agg(F.count("*").alias("n_rows"))
    bare = F.regexp_replace("Location", r"^[ \t\r\n]+|[ \t\r\n]+\z", "")
    keyed = counts.withColumn("key", F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    sites = keyed.groupBy("key").agg(F.min(F.struct((-F.col("n_rows")).alias("less"), "Location")).alias("first"), F.sum("n_rows").alias("site_rows"))
    return keyed.join(sites, "key").select("Location", F.col("first.Location").alias("site"), "n_rows", "site_rows")
