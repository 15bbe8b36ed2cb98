"""Feed-health and location-mix jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.jobs.violations import COMBINED_VIOLATIONS_CTE, combined
from roadstats.operators import feed_quality
from roadstats.sources.tables import Tables


def resent_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.resent_violations(Tables(spark, data_dir).violation_feed())


def late_arrivals_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.late_arrivals_by_day(Tables(spark, data_dir).violation_feed())


def location_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quality.location_type_mix(combined(spark, data_dir))


def current_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resent and repeated feed rows folded into one current record per violation."""
    return feed_quality.current_violations(Tables(spark, data_dir).violation_feed())


def location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a location mapped to one site."""
    return feed_quality.location_spellings(combined(spark, data_dir))


# --- the same results in SQL, for DuckDB over the same tables --------------

RESENT_VIOLATIONS_SQL = """
SELECT Violation_ID, COUNT(*) AS n_rows, MIN(received_at) AS first_received_at,
       MAX(received_at) AS last_received_at, COUNT(DISTINCT Severity) AS n_severities
FROM violation_feed GROUP BY 1 HAVING COUNT(*) > 1
"""

LATE_ARRIVALS_BY_DAY_SQL = r"""
WITH timed AS (
    SELECT received_at,
           CASE WHEN regexp_full_match(Timestamp,
                   '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN TRY_CAST(Timestamp AS TIMESTAMP) END AS event
    FROM violation_feed
)
SELECT CAST(received_at AS DATE) AS arrival_date, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE event IS NULL) AS n_untimed,
       COUNT(*) FILTER (WHERE date_diff('microsecond', event, received_at) > 86400000000) AS n_late,
       MAX(date_diff('microsecond', event, received_at)) / 3600000000.0 AS max_delay_hours
FROM timed GROUP BY 1
"""

LOCATION_TYPE_MIX_SQL = COMBINED_VIOLATIONS_CTE + """
, counts AS (SELECT Location, Violation_Type, COUNT(*) AS Count FROM combined GROUP BY 1, 2)
SELECT Location, Violation_Type, Count, Count / SUM(Count) OVER (PARTITION BY Location) AS Share FROM counts
"""
