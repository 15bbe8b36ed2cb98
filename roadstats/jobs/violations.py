"""Jobs over the violation feed and the combined violation table.

Each job reads the tables under `data_dir` and returns a lazy DataFrame; the
caller decides when to run it.  SQL constants beside some jobs state the same
result for DuckDB over the same tables, as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.functions import calendar
from roadstats.functions.parsing import parse_feed_timestamp, parse_iso_timestamp
from roadstats.operators import cleaning, combine, counts, explore, filters, hotspots as hot, matching, patterns, sites, zones
from roadstats.sinks.files import write_verified_parquet
from roadstats.sources.tables import Tables, scan_csv
from roadstats.workspace import run_folder

# The six columns of the feed as the source CSV declares them.
RAW_SIX = ["Violation_ID", "Timestamp", "Location", "Violation_Type", "Vehicle_Type", "Severity"]

# --- building blocks -------------------------------------------------------


def ingested_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.ingest_violation_feed(Tables(spark, data_dir).violation_feed())


def clean_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_violations(ingested_feed(spark, data_dir))


def timed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.drop_untimed(clean_feed(spark, data_dir))


def combined(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return combine.load_violations(clean_feed(spark, data_dir), tables.detected_log())


def combined_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.time_features(combined(spark, data_dir))


def dashboard_rows(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    """The rows a dashboard user chose by `types`, `lo` and `hi` severity, `start` and `end` date."""
    return filters.filter_violations(combined(spark, data_dir), **chosen)


# --- ingest and cleaning ---------------------------------------------------


def ingest_violation_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingested_feed(spark, data_dir)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = Tables(spark, data_dir).violation_feed()
    return feed.select(
        "Violation_ID",
        F.col("Timestamp").alias("raw_timestamp"),
        parse_feed_timestamp(F.col("Timestamp")).alias("Timestamp"),
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.fill_defaults(ingested_feed(spark, data_dir)).select(*RAW_SIX)


def keep_valid_types(spark: SparkSession, data_dir: str) -> DataFrame:
    filled = cleaning.fill_defaults(ingested_feed(spark, data_dir))
    return cleaning.keep_valid_types(filled).select(*RAW_SIX)


def clean_violations(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cleans the feed into the table `clean` in `out`, replacing an earlier one, and returns it as read back and verified."""
    out = out or run_folder(spark, "clean_violations")
    return write_verified_parquet(clean_feed(spark, data_dir), f"{out}/clean", mode="overwrite")


def clean_csv_feed(spark: SparkSession, csv_path: str, out: str, multi_line: bool = False) -> DataFrame:
    """Cleans a feed kept as headed CSV files and writes it to `out`, replacing any earlier table there."""
    feed = cleaning.ingest_violation_feed(scan_csv(spark, csv_path, multi_line=multi_line))
    return write_verified_parquet(cleaning.clean_violations(feed), out, mode="overwrite")


def rejected_feed_rows(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the quarantined feed rows to the table `rejected` in `out`, beside the clean table, and returns them."""
    out = out or run_folder(spark, "clean_violations")
    rejected = cleaning.rejected_feed_rows(Tables(spark, data_dir).violation_feed())
    return write_verified_parquet(rejected, f"{out}/rejected", mode="overwrite")


def preview_violations(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return cleaning.preview(clean_feed(spark, data_dir), n)


def drop_untimed(spark: SparkSession, data_dir: str) -> DataFrame:
    return timed_clean(spark, data_dir)


# --- detected table and the combined table --------------------------------


def read_detected_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine.conform_detected(Tables(spark, data_dir).detected_log())


def normalize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    detected = Tables(spark, data_dir).detected_log()
    return detected.select(
        "Violation_ID",
        F.col("Timestamp").alias("raw_timestamp"),
        parse_iso_timestamp(F.col("Timestamp")).alias("Timestamp"),
    )


def match_camera_to_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest feed report of each camera-derived violation, to judge what is counted twice."""
    return matching.match_camera_to_feed(read_detected_log(spark, data_dir), clean_feed(spark, data_dir))


def load_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined(spark, data_dir)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return combined_features(spark, data_dir)


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.calendar_features(combined(spark, data_dir))


def hour_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.hour_window(timed_clean(spark, data_dir))


def day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.day_type(timed_clean(spark, data_dir))


# --- core reports ------------------------------------------------------------


def count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_hour(combined_features(spark, data_dir))


def count_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_weekday(combined_features(spark, data_dir))


def count_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_type(combined(spark, data_dir))


def type_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.type_by_hour(combined_features(spark, data_dir))


def count_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_location(combined(spark, data_dir))


def top_locations(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return explore.top_locations(combined(spark, data_dir), n)


# --- hotspot reports ---------------------------------------------------------


def count_by_hour_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_hour_window(hour_window(spark, data_dir))


def count_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by_day_type(day_type(spark, data_dir))


def type_by_hour_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.type_by_hour_window(hour_window(spark, data_dir))


def total_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.total_violations(timed_clean(spark, data_dir))


def mean_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot.mean_per_location(timed_clean(spark, data_dir))


def hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot.hotspots(timed_clean(spark, data_dir))


def hotspots_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot.hotspots(cleaning.drop_untimed(combined(spark, data_dir)))


def hotspots_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot.hotspots_by_window(hour_window(spark, data_dir))


def hotspot_changes(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    """Which locations became hotspots, stayed or ceased to be, against the period before."""
    return hot.hotspot_changes(combined(spark, data_dir), **chosen)


def approx_location_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot.approx_location_count_quantiles(timed_clean(spark, data_dir))


def approx_distinct_locations_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot.approx_distinct_locations_per_day(cleaning.drop_untimed(combined(spark, data_dir)))


def daily_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.daily_location_counts(cleaning.drop_untimed(combined(spark, data_dir)))


def location_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.location_hour_counts(cleaning.drop_untimed(combined(spark, data_dir)))


# --- dashboard ---------------------------------------------------------------


def filter_by_type(spark: SparkSession, data_dir: str, types=None) -> DataFrame:
    return filters.filter_by_type(combined(spark, data_dir), types)


def filter_by_severity(spark: SparkSession, data_dir: str, lo: int = 1, hi: int = 5) -> DataFrame:
    return filters.filter_by_severity(combined(spark, data_dir), lo, hi)


def filter_by_date(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    return filters.filter_by_date(combined(spark, data_dir), start, end)


def filter_violations(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return dashboard_rows(spark, data_dir, **chosen)


def count_by_day_name(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return counts.count_by_day_name(dashboard_rows(spark, data_dir, **chosen))


def type_share(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return explore.type_share(dashboard_rows(spark, data_dir, **chosen))


def top_locations_filtered(spark: SparkSession, data_dir: str, n: int = 5, **chosen) -> DataFrame:
    return explore.top_locations_filtered(dashboard_rows(spark, data_dir, **chosen), n)


def distinct_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.distinct_types(combined(spark, data_dir))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.date_bounds(combined(spark, data_dir))


def geo_center(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.geo_center(combined(spark, data_dir))


def geo_density(spark: SparkSession, data_dir: str, cell: float = 0.01, **chosen) -> DataFrame:
    rows = combined(spark, data_dir).filter(filters.filter_test(**chosen))
    return explore.geo_density(rows, cell)


def _cells_on_map(spark: SparkSession, data_dir: str, cell: float, **chosen) -> DataFrame:
    """The density map of rows whose coordinates are numbers."""
    rows = combined(spark, data_dir).filter(filters.filter_test(**chosen))
    finite = [F.abs(F.col(c)) < float("inf") for c in ("Latitude", "Longitude")]
    return explore.geo_density(rows.filter(finite[0] & finite[1]), cell)


def hotspot_zones(spark: SparkSession, data_dir: str, cell: float = 0.01, **chosen) -> DataFrame:
    """Dense cells of the density map, joined into zones where they touch."""
    return zones.hotspot_zones(_cells_on_map(spark, data_dir, cell, **chosen))


def patrol_posts(spark: SparkSession, data_dir: str, n: int = 5, cell: float = 0.01, **chosen) -> DataFrame:
    """The few places from which patrols would cover the most violations, counting none twice."""
    return zones.patrol_posts(_cells_on_map(spark, data_dir, cell, **chosen), n)


def locate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean violations, each with its site and, where it has none, its site's position."""
    return sites.locate_violations(clean_feed(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The days on which a site had far more violations than in the four weeks before."""
    return sites.unusual_days(locate_violations(spark, data_dir))


def violation_patterns(spark: SparkSession, data_dir: str, min_share: float = 0.01, **chosen) -> DataFrame:
    """Offences, vehicles, severities, places and times that occur together often."""
    return patterns.violation_patterns(combined(spark, data_dir).filter(filters.filter_test(**chosen)), min_share)


# --- the same results in SQL, for DuckDB over the same tables --------------

# Clean feed rows and the stored detected rows, combined; shared by the checks below.
COMBINED_VIOLATIONS_CTE = r"""
WITH clean AS (
    SELECT
        Violation_ID,
        CASE WHEN regexp_full_match(Timestamp,
                '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             THEN TRY_CAST(Timestamp AS TIMESTAMP) END AS Timestamp,
        Location,
        COALESCE(Violation_Type, 'Unknown') AS Violation_Type,
        Vehicle_Type,
        COALESCE(CASE WHEN regexp_full_match(Severity, '-?[0-9]+')
                      THEN TRY_CAST(Severity AS INTEGER) END, 0) AS Severity,
        Latitude,
        Longitude
    FROM violation_feed
    WHERE COALESCE(Violation_Type, 'Unknown') IN ('Speeding', 'Red Light', 'No Helmet', 'Wrong Lane')
),
detected AS (
    SELECT
        Violation_ID,
        CASE WHEN regexp_full_match(Timestamp,
                '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             THEN TRY_CAST(Timestamp AS TIMESTAMP) END AS Timestamp,
        Location,
        Violation_Type,
        Vehicle_Type,
        CAST(Severity AS INTEGER) AS Severity,
        CAST(NULL AS DOUBLE) AS Latitude,
        CAST(NULL AS DOUBLE) AS Longitude
    FROM detected_log
),
combined AS (SELECT * FROM clean UNION ALL SELECT * FROM detected),
timed AS (SELECT * FROM clean WHERE Timestamp IS NOT NULL),
filtered AS (
    SELECT * FROM combined
    WHERE Violation_Type IS NOT NULL AND Severity BETWEEN 1 AND 5 AND Timestamp IS NOT NULL
)
"""

CLEAN_VIOLATIONS_SQL = COMBINED_VIOLATIONS_CTE + "SELECT * FROM clean"
DROP_UNTIMED_SQL = COMBINED_VIOLATIONS_CTE + "SELECT * FROM timed"
READ_DETECTED_LOG_SQL = COMBINED_VIOLATIONS_CTE + "SELECT * FROM detected"
LOAD_VIOLATIONS_SQL = COMBINED_VIOLATIONS_CTE + "SELECT * FROM combined"

INGEST_VIOLATION_FEED_SQL = r"""
SELECT Violation_ID, Timestamp, Location, Violation_Type, Vehicle_Type,
       CASE WHEN regexp_full_match(Severity, '-?[0-9]+') THEN TRY_CAST(Severity AS INTEGER) END AS Severity,
       Latitude, Longitude, received_at, source_file
FROM violation_feed
"""

PARSE_TIMESTAMPS_SQL = r"""
SELECT Violation_ID, Timestamp AS raw_timestamp,
       CASE WHEN regexp_full_match(Timestamp,
               '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN TRY_CAST(Timestamp AS TIMESTAMP) END AS Timestamp
FROM violation_feed
"""

NORMALIZE_TIMESTAMPS_SQL = r"""
SELECT Violation_ID, Timestamp AS raw_timestamp,
       CASE WHEN regexp_full_match(Timestamp,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            THEN TRY_CAST(Timestamp AS TIMESTAMP) END AS Timestamp
FROM detected_log
"""

FILL_DEFAULTS_SQL = r"""
SELECT Violation_ID, Timestamp, Location, COALESCE(Violation_Type, 'Unknown') AS Violation_Type,
       Vehicle_Type,
       COALESCE(CASE WHEN regexp_full_match(Severity, '-?[0-9]+')
                     THEN TRY_CAST(Severity AS INTEGER) END, 0) AS Severity
FROM violation_feed
"""

KEEP_VALID_TYPES_SQL = (
    "SELECT * FROM (" + FILL_DEFAULTS_SQL + ") "
    "WHERE Violation_Type IN ('Speeding', 'Red Light', 'No Helmet', 'Wrong Lane')"
)

REJECTED_FEED_ROWS_SQL = r"""
SELECT * FROM (
    SELECT Violation_ID, Timestamp, Location, Violation_Type, Vehicle_Type, Severity, source_file,
        CASE
            WHEN Violation_Type IS NULL
                 OR Violation_Type NOT IN ('Speeding', 'Red Light', 'No Helmet', 'Wrong Lane') THEN 'type'
            WHEN NOT COALESCE(regexp_full_match(Timestamp,
                     '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?'), FALSE)
                 OR TRY_CAST(Timestamp AS TIMESTAMP) IS NULL THEN 'timestamp'
            WHEN NOT COALESCE(regexp_full_match(Severity, '-?[0-9]+'), FALSE)
                 OR TRY_CAST(Severity AS INTEGER) IS NULL THEN 'severity'
        END AS reason
    FROM violation_feed
) WHERE reason IS NOT NULL
"""

TIME_FEATURES_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT *, CAST(hour(Timestamp) AS INTEGER) AS Hour, CAST(dayofweek(Timestamp) + 1 AS INTEGER) AS DowNum,
       strftime(Timestamp, '%a') AS DayOfWeek, CAST(month(Timestamp) AS INTEGER) AS Month,
       CAST(year(Timestamp) AS INTEGER) AS Year
FROM combined
"""

CALENDAR_FEATURES_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT *, CAST(Timestamp AS DATE) AS Date, CAST(hour(Timestamp) AS INTEGER) AS Hour,
       dayname(Timestamp) AS DayOfWeek
FROM combined
"""

HOUR_WINDOW_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT *, CAST(hour(Timestamp) AS INTEGER) AS Hour, CAST(hour(Timestamp) // 3 * 3 AS INTEGER) AS Hour_Window
FROM timed
"""

DAY_TYPE_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT *, CAST(dayofweek(Timestamp) + 1 AS INTEGER) AS DowNum,
       CASE WHEN dayofweek(Timestamp) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS Day_Type
FROM timed
"""

COUNT_BY_HOUR_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT CAST(hour(Timestamp) AS INTEGER) AS Hour, COUNT(*) AS Total_Violations FROM combined GROUP BY 1
"""

COUNT_BY_WEEKDAY_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT strftime(Timestamp, '%a') AS DayOfWeek, COUNT(*) AS Total_Violations FROM combined GROUP BY 1
"""

COUNT_BY_TYPE_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT Violation_Type, COUNT(*) AS Total_Violations FROM combined GROUP BY 1
"""

TYPE_BY_HOUR_SQL = COMBINED_VIOLATIONS_CTE + "SELECT Violation_Type, " + ", ".join(
    f"COUNT(*) FILTER (WHERE hour(Timestamp) = {h}) AS \"{h}\"" for h in range(24)
) + " FROM combined GROUP BY 1"

COUNT_BY_LOCATION_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT Location, COUNT(*) AS Total_Violations FROM combined GROUP BY 1
"""

TOP_LOCATIONS_SQL = COUNT_BY_LOCATION_SQL + " ORDER BY Total_Violations DESC, Location ASC NULLS LAST LIMIT 5"

COUNT_BY_HOUR_WINDOW_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT CAST(hour(Timestamp) // 3 * 3 AS INTEGER) AS Hour_Window, COUNT(*) AS Total_Violations FROM timed GROUP BY 1
"""

COUNT_BY_DAY_TYPE_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT CASE WHEN dayofweek(Timestamp) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS Day_Type,
       COUNT(*) AS Total_Violations
FROM timed GROUP BY 1
"""

TYPE_BY_HOUR_WINDOW_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT Violation_Type, CAST(hour(Timestamp) // 3 * 3 AS INTEGER) AS Hour_Window, COUNT(*) AS Total_Violations
FROM timed GROUP BY 1, 2
"""

TOTAL_VIOLATIONS_SQL = COMBINED_VIOLATIONS_CTE + "SELECT COUNT(*) AS Total_Violations FROM timed"

MEAN_PER_LOCATION_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT CAST(AVG(n) AS DOUBLE) AS Mean_Per_Location FROM (SELECT Location, COUNT(*) AS n FROM timed GROUP BY 1)
"""

HOTSPOTS_SQL = COMBINED_VIOLATIONS_CTE + """
, counts AS (SELECT Location, COUNT(*) AS Total_Violations FROM timed GROUP BY 1)
SELECT * FROM counts WHERE Total_Violations > (SELECT AVG(Total_Violations) FROM counts)
"""

HOTSPOTS_COMBINED_SQL = COMBINED_VIOLATIONS_CTE + """
, counts AS (SELECT Location, COUNT(*) AS Total_Violations FROM combined WHERE Timestamp IS NOT NULL GROUP BY 1)
SELECT * FROM counts WHERE Total_Violations > (SELECT AVG(Total_Violations) FROM counts)
"""

HOTSPOTS_BY_WINDOW_SQL = COMBINED_VIOLATIONS_CTE + """
, counts AS (
    SELECT CAST(hour(Timestamp) // 3 * 3 AS INTEGER) AS Hour_Window, Location, COUNT(*) AS Total_Violations
    FROM timed GROUP BY 1, 2
)
SELECT c.Hour_Window, c.Location, c.Total_Violations FROM counts c
WHERE c.Total_Violations > (SELECT AVG(Total_Violations) FROM counts m WHERE m.Hour_Window = c.Hour_Window)
"""

DAILY_LOCATION_COUNTS_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT Location, CAST(Timestamp AS DATE) AS Date, COUNT(*) AS Total_Violations
FROM combined WHERE Timestamp IS NOT NULL GROUP BY 1, 2
"""

LOCATION_HOUR_COUNTS_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT Location, CAST(hour(Timestamp) AS INTEGER) AS Hour, COUNT(*) AS Total_Violations
FROM combined WHERE Timestamp IS NOT NULL GROUP BY 1, 2
"""

FILTER_BY_TYPE_SQL = COMBINED_VIOLATIONS_CTE + "SELECT * FROM combined WHERE Violation_Type IS NOT NULL"
FILTER_BY_SEVERITY_SQL = COMBINED_VIOLATIONS_CTE + "SELECT * FROM combined WHERE Severity BETWEEN 1 AND 5"
FILTER_BY_DATE_SQL = COMBINED_VIOLATIONS_CTE + "SELECT * FROM combined WHERE Timestamp IS NOT NULL"

FILTER_VIOLATIONS_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT Violation_ID, Timestamp, Location, Violation_Type, Vehicle_Type, Severity,
       CAST(Timestamp AS DATE) AS Date, CAST(hour(Timestamp) AS INTEGER) AS Hour, dayname(Timestamp) AS DayOfWeek
FROM filtered
"""

COUNT_BY_DAY_NAME_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT dayname(Timestamp) AS DayOfWeek, COUNT(*) AS Count FROM filtered GROUP BY 1
"""

TYPE_SHARE_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT Violation_Type, COUNT(*) AS Count, COUNT(*) / (SELECT COUNT(*) FROM filtered) AS Share
FROM filtered GROUP BY 1
"""

TOP_LOCATIONS_FILTERED_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT Location, COUNT(*) AS Count FROM filtered WHERE Location IS NOT NULL
GROUP BY 1 ORDER BY Count DESC, Location ASC LIMIT 5
"""

DISTINCT_TYPES_SQL = COMBINED_VIOLATIONS_CTE + "SELECT DISTINCT Violation_Type FROM combined"

DATE_BOUNDS_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT MIN(CAST(Timestamp AS DATE)) AS min_date, MAX(CAST(Timestamp AS DATE)) AS max_date FROM combined
"""

GEO_CENTER_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT AVG(Latitude) AS Latitude, AVG(Longitude) AS Longitude FROM combined
"""

GEO_DENSITY_SQL = COMBINED_VIOLATIONS_CTE + """
SELECT CAST(floor(Latitude / 0.01) AS BIGINT) AS lat_cell, CAST(floor(Longitude / 0.01) AS BIGINT) AS lon_cell,
       COUNT(*) AS Count
FROM filtered WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL GROUP BY 1, 2
"""

HOTSPOT_CHANGES_SQL = COMBINED_VIOLATIONS_CTE + """
, last AS (SELECT MAX(CAST(Timestamp AS DATE)) AS day FROM combined),
periods AS (
    SELECT Location, COUNT(*) FILTER (CAST(Timestamp AS DATE) > day - 28) AS now, COUNT(*) FILTER (CAST(Timestamp AS DATE) <= day - 28) AS before
    FROM filtered, last WHERE CAST(Timestamp AS DATE) > day - 56 GROUP BY 1
),
judged AS (
    SELECT *, now > (SELECT AVG(now) FROM periods WHERE now > 0) AS hot, before > (SELECT AVG(before) FROM periods WHERE before > 0) AS was_hot
    FROM periods
)
SELECT Location, now AS current_count, before AS previous_count, now - before AS change,
       CASE WHEN hot AND was_hot THEN 'lasting' WHEN hot THEN 'new' WHEN was_hot THEN 'ended' ELSE 'none' END AS status
FROM judged
"""

HOTSPOT_ZONES_SQL = COMBINED_VIOLATIONS_CTE.replace("WITH", "WITH RECURSIVE", 1) + """
, cells AS (
    SELECT CAST(floor(Latitude / 0.01) AS BIGINT) AS y, CAST(floor(Longitude / 0.01) AS BIGINT) AS x, COUNT(*) AS n
    FROM filtered WHERE isfinite(Latitude) AND isfinite(Longitude) GROUP BY 1, 2
),
dense AS (SELECT * FROM cells WHERE n > (SELECT AVG(n) FROM cells)),
reached AS (
    SELECT y, x, y AS fy, x AS fx FROM dense
    UNION
    SELECT d.y, d.x, r.fy, r.fx FROM reached r JOIN dense d ON abs(d.y - r.y) <= 1 AND abs(d.x - r.x) <= 1
),
zones AS (SELECT y, x, MIN((fy, fx)) AS zone FROM reached GROUP BY 1, 2)
SELECT zone[1] AS lat_cell, zone[2] AS lon_cell, COUNT(*) AS n_cells, CAST(SUM(n) AS BIGINT) AS Total_Violations
FROM zones JOIN dense USING (y, x) GROUP BY zone
"""

MATCH_CAMERA_TO_FEED_SQL = COMBINED_VIOLATIONS_CTE + """
, numbered AS (SELECT row_number() OVER () AS i, * FROM detected),
fits AS (
    SELECT i, MIN((abs(epoch_us(c.Timestamp) - epoch_us(d.Timestamp)), c.Timestamp, c.Violation_ID)) AS best
    FROM numbered d JOIN timed c ON c.Location = d.Location
     AND (c.Violation_Type, d.Violation_Type) IN (('No Helmet', 'No Helmet'), ('Red Light', 'Red Light Jumping'))
    WHERE d.Timestamp IS NOT NULL GROUP BY 1
)
SELECT Violation_ID, Timestamp, Location, Violation_Type, best[3] AS feed_id, best[2] AS feed_time, best[1] / 1000000 AS gap_seconds
FROM numbered LEFT JOIN fits USING (i)
"""

LOCATED_CTE = COMBINED_VIOLATIONS_CTE + r"""
, read AS (
    SELECT *, 'Intersection_' || regexp_extract(trim(Location, E' \t\r\n'), '^(?i:Intersection_)([0-9]+)$', 1) AS named,
           coalesce(isfinite(Latitude) AND isfinite(Longitude) AND abs(Latitude) <= 90 AND abs(Longitude) <= 180
                    AND (Latitude <> 0 OR Longitude <> 0), false) AS usable
    FROM (SELECT row_number() OVER () AS i, * FROM clean)
),
rows AS (SELECT * REPLACE (CASE WHEN named <> 'Intersection_' THEN named END AS named) FROM read),
centres AS (SELECT named AS place, median(Latitude) AS lat, median(Longitude) AS lon FROM rows WHERE named IS NOT NULL AND usable GROUP BY 1),
reached AS (
    SELECT i, place, 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(lat - Latitude) / 2), 2)
           + cos(radians(Latitude)) * cos(radians(lat)) * pow(sin(radians(lon - Longitude) / 2), 2)))) AS metres
    FROM rows, centres WHERE named IS NULL AND usable
),
nearest AS (SELECT i, MIN((metres, place))[2] AS place FROM reached WHERE metres <= 500 GROUP BY 1),
located AS (
    SELECT Violation_ID, Timestamp, Location, Violation_Type, Vehicle_Type, Severity, CASE WHEN usable THEN Latitude ELSE lat END AS Latitude,
           CASE WHEN usable THEN Longitude ELSE lon END AS Longitude, coalesce(named, nearest.place) AS site
    FROM rows LEFT JOIN nearest USING (i) LEFT JOIN centres ON centres.place = named
)
"""
LOCATE_VIOLATIONS_SQL = LOCATED_CTE + "SELECT * FROM located"

UNUSUAL_DAYS_SQL = LOCATED_CTE + """
, days AS (
    SELECT site, CAST(Timestamp AS DATE) AS Date, COUNT(*) AS n FROM located WHERE site IS NOT NULL AND Timestamp IS NOT NULL GROUP BY 1, 2
),
histories AS (
    SELECT d.site, d.Date, d.n, coalesce(SUM(h.n), 0)::HUGEINT AS s, coalesce(SUM(h.n * h.n), 0)::HUGEINT AS q
    FROM days d LEFT JOIN days h ON h.site = d.site AND h.Date BETWEEN d.Date - 28 AND d.Date - 1 GROUP BY ALL
)
SELECT site, Date, n AS Total_Violations, s / 28.0 AS usual FROM histories
WHERE 28 * n > s AND (28 * n - s) * (28 * n - s) > 9 * (28 * q - s * s) AND Date >= (SELECT MIN(Date) FROM days) + 28
"""

PATROL_POSTS_SQL = COMBINED_VIOLATIONS_CTE.replace("WITH", "WITH RECURSIVE", 1) + """
, cells AS (
    SELECT CAST(floor(Latitude / 0.01) AS BIGINT) AS y, CAST(floor(Longitude / 0.01) AS BIGINT) AS x, COUNT(*) AS n
    FROM filtered WHERE isfinite(Latitude) AND isfinite(Longitude) GROUP BY 1, 2
),
posts AS (
    SELECT 0 AS post, CAST(NULL AS BIGINT) AS y, CAST(NULL AS BIGINT) AS x, 0::BIGINT AS n_new, 0::BIGINT AS covered, []::STRUCT(y BIGINT, x BIGINT)[] AS taken
    UNION ALL
    SELECT * FROM (
        SELECT p.post + 1, c.y, c.x, SUM(o.n)::BIGINT AS n_new, (p.covered + SUM(o.n))::BIGINT, list_append(p.taken, {'y': c.y, 'x': c.x})
        FROM posts p, cells c JOIN cells o ON abs(o.y - c.y) <= 1 AND abs(o.x - c.x) <= 1
        WHERE p.post < 5 AND len(list_filter(p.taken, lambda t: abs(t.y - o.y) <= 1 AND abs(t.x - o.x) <= 1)) = 0
        GROUP BY p.post, p.covered, p.taken, c.y, c.x ORDER BY n_new DESC, c.y, c.x LIMIT 1
    )
)
SELECT post, y AS lat_cell, x AS lon_cell, n_new, covered / (SELECT SUM(n) FROM cells) AS covered_share FROM posts WHERE post > 0
"""

VIOLATION_PATTERNS_SQL = COMBINED_VIOLATIONS_CTE + """
, six AS (
    SELECT Violation_Type AS a, Vehicle_Type AS b, Severity AS c, Location AS d,
           CASE WHEN dayofweek(Timestamp) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS e, CAST(hour(Timestamp) // 3 * 3 AS INTEGER) AS f
    FROM filtered
),
cubed AS (
    SELECT a, b, c, d, e, f, GROUPING(a, b, c, d, e, f) AS open, COUNT(*) AS n FROM six GROUP BY CUBE (a, b, c, d, e, f)
),
fit AS (
    SELECT * FROM cubed WHERE (a IS NOT NULL OR open & 32 > 0) AND (b IS NOT NULL OR open & 16 > 0) AND (c IS NOT NULL OR open & 8 > 0)
       AND (d IS NOT NULL OR open & 4 > 0) AND (e IS NOT NULL OR open & 2 > 0) AND (f IS NOT NULL OR open & 1 > 0)
),
total AS (SELECT COUNT(*) AS rows FROM six),
one AS (SELECT fit.*, n / rows AS share FROM fit, total WHERE bit_count(open) = 5)
SELECT fit.a AS Violation_Type, fit.b AS Vehicle_Type, fit.c AS Severity, fit.d AS Location, fit.e AS Day_Type, fit.f AS Hour_Window, fit.n AS n_rows,
       fit.n / rows / (coalesce(o1.share, 1) * coalesce(o2.share, 1) * coalesce(o3.share, 1) * coalesce(o4.share, 1) * coalesce(o5.share, 1) * coalesce(o6.share, 1)) AS lift
FROM fit CROSS JOIN total
LEFT JOIN one o1 ON o1.a = fit.a LEFT JOIN one o2 ON o2.b = fit.b LEFT JOIN one o3 ON o3.c = fit.c
LEFT JOIN one o4 ON o4.d = fit.d LEFT JOIN one o5 ON o5.e = fit.e LEFT JOIN one o6 ON o6.f = fit.f
WHERE bit_count(fit.open) <= 4 AND fit.n * 100 >= rows
"""
