"""Report-set jobs: core reports, hotspot reports and the dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.jobs.violations import COMBINED_VIOLATIONS_CTE, combined, timed_clean
from roadstats.plans import dashboard, reports
from roadstats.workspace import run_folder


def core_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Six core reports over the combined table, each written to its own folder in `out`, replacing earlier ones."""
    stacked = reports.core_report_rows(combined(spark, data_dir))
    return reports.write_report_set(stacked, out or run_folder(spark, "core_reports"), mode="overwrite")


def hotspot_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Five hotspot reports over timed clean rows, each written to its own folder in `out`, replacing earlier ones."""
    stacked = reports.hotspot_report_rows(timed_clean(spark, data_dir))
    return reports.write_report_set(stacked, out or run_folder(spark, "hotspot_reports"), mode="overwrite")


def dashboard_tables(spark: SparkSession, data_dir: str, n: int = 5, cell: float = 0.01, **chosen) -> DataFrame:
    """Every table of the dashboard for one choice of rows, `n` top locations and map cells of `cell` degrees."""
    return dashboard.dashboard_tables(combined(spark, data_dir), n=n, cell=cell, **chosen)


# --- the same results in SQL, for DuckDB over the same tables --------------

CORE_REPORTS_SQL = COMBINED_VIOLATIONS_CTE + """
, by_location AS (SELECT Location AS k1, COUNT(*) AS n FROM combined GROUP BY 1),
types AS (SELECT DISTINCT Violation_Type FROM combined),
hours AS (SELECT CAST(h AS VARCHAR) AS k2, h FROM range(24) t(h))
SELECT 'agg_by_hour' AS report, CAST(hour(Timestamp) AS VARCHAR) AS k1, NULL AS k2, COUNT(*) AS Total_Violations
FROM combined GROUP BY 2
UNION ALL
SELECT 'agg_by_dow', strftime(Timestamp, '%a'), NULL, COUNT(*) FROM combined GROUP BY 2
UNION ALL
SELECT 'agg_by_type', Violation_Type, NULL, COUNT(*) FROM combined GROUP BY 2
UNION ALL
SELECT 'xtab_type_by_hour', t.Violation_Type, hours.k2,
       (SELECT COUNT(*) FROM combined c WHERE c.Violation_Type = t.Violation_Type AND hour(c.Timestamp) = hours.h)
FROM types t, hours
UNION ALL
SELECT 'agg_by_location', k1, NULL, n FROM by_location
UNION ALL
SELECT 'top_locations', k1, NULL, n FROM (SELECT * FROM by_location ORDER BY n DESC, k1 ASC NULLS LAST LIMIT 5)
"""

HOTSPOT_REPORTS_SQL = COMBINED_VIOLATIONS_CTE + """
, by_location AS (SELECT Location AS k1, COUNT(*) AS n FROM timed GROUP BY 1)
SELECT 'violations_by_3hr_window' AS report, CAST(hour(Timestamp) // 3 * 3 AS VARCHAR) AS k1, NULL AS k2,
       COUNT(*) AS Total_Violations
FROM timed GROUP BY 2
UNION ALL
SELECT 'violations_by_daytype', CASE WHEN dayofweek(Timestamp) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END,
       NULL, COUNT(*)
FROM timed GROUP BY 2
UNION ALL
SELECT 'type_vs_timewindow', Violation_Type, CAST(hour(Timestamp) // 3 * 3 AS VARCHAR), COUNT(*)
FROM timed GROUP BY 2, 3
UNION ALL
SELECT 'violations_by_location', k1, NULL, n FROM by_location
UNION ALL
SELECT 'hotspots', k1, NULL, n FROM by_location WHERE n > (SELECT AVG(n) FROM by_location)
"""

DASHBOARD_TABLES_SQL = COMBINED_VIOLATIONS_CTE + """
, loc AS (SELECT Location AS k1, COUNT(*) AS n FROM filtered WHERE Location IS NOT NULL GROUP BY 1)
SELECT 'hour' AS report, CAST(hour(Timestamp) AS VARCHAR) AS k1, CAST(NULL AS VARCHAR) AS k2,
       CAST(COUNT(*) AS DOUBLE) AS value
FROM filtered GROUP BY 2
UNION ALL SELECT 'day', dayname(Timestamp), NULL, COUNT(*) FROM filtered GROUP BY 2
UNION ALL SELECT 'type', Violation_Type, NULL, COUNT(*) FROM filtered GROUP BY 2
UNION ALL SELECT 'share', Violation_Type, NULL, COUNT(*) / (SELECT COUNT(*) FROM filtered) FROM filtered GROUP BY 2
UNION ALL SELECT 'top', k1, NULL, n FROM (SELECT * FROM loc ORDER BY n DESC, k1 ASC LIMIT 5)
UNION ALL
SELECT 'density', CAST(CAST(floor(Latitude / 0.01) AS BIGINT) AS VARCHAR),
       CAST(CAST(floor(Longitude / 0.01) AS BIGINT) AS VARCHAR), COUNT(*)
FROM filtered WHERE Latitude IS NOT NULL AND Longitude IS NOT NULL GROUP BY 2, 3
UNION ALL SELECT DISTINCT 'types', Violation_Type, NULL, NULL FROM combined
UNION ALL SELECT 'bounds', 'min', CAST(MIN(CAST(Timestamp AS DATE)) AS VARCHAR), NULL FROM combined
UNION ALL SELECT 'bounds', 'max', CAST(MAX(CAST(Timestamp AS DATE)) AS VARCHAR), NULL FROM combined
UNION ALL SELECT 'center', 'lat', NULL, AVG(Latitude) FROM combined
UNION ALL SELECT 'center', 'lon', NULL, AVG(Longitude) FROM combined
"""
