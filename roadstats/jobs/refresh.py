"""The reporting chain in one run: clean table, rejected rows and every report from the stored table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.jobs.violations import COMBINED_VIOLATIONS_CTE, clean_feed, read_detected_log
from roadstats.operators import cleaning, combine
from roadstats.operators.counts import TOTAL
from roadstats.plans import reports, updates
from roadstats.sinks.files import write_verified_parquet
from roadstats.sources.tables import Tables
from roadstats.workspace import latest_version, new_version, run_folder

CORE_REPORTS = ["agg_by_hour", "agg_by_dow", "agg_by_type", "xtab_type_by_hour", "agg_by_location", "top_locations"]
HOTSPOT_REPORTS = ["violations_by_3hr_window", "violations_by_daytype", "type_vs_timewindow", "violations_by_location", "hotspots"]
SUMMARY = "summary"


def refresh_all_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the clean and rejected rows side by side, build all reports from the stored
    clean table, and list each stored table with its rows and its total.

    `out` keeps one version for each run; `stored_table` reads the newest complete
    one, so a second run replaces the first at once.
    """
    tables = Tables(spark, data_dir)
    root = new_version(out or run_folder(spark, "refresh_all_reports"))
    clean = write_verified_parquet(clean_feed(spark, data_dir), f"{root}/clean")
    rejected = write_verified_parquet(cleaning.rejected_feed_rows(tables.violation_feed()), f"{root}/rejected")
    core = reports.core_report_rows(combine.load_violations(clean, tables.detected_log()))
    hot = reports.hotspot_report_rows(cleaning.drop_untimed(clean))
    written = reports.write_report_set(core, f"{root}/core").union(reports.write_report_set(hot, f"{root}/hotspots"))

    names = spark.createDataFrame([(n,) for n in CORE_REPORTS + HOTSPOT_REPORTS], "table_name string")
    sums = written.groupBy(F.col("report").alias("table_name")).agg(F.count("*").alias("n_rows"), F.sum(TOTAL).alias("total"))
    listed = names.join(sums, "table_name", "left").na.fill(0)
    plain = [t.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"), F.count("*").alias("total")) for name, t in (("clean", clean), ("rejected", rejected))]
    return write_verified_parquet(reduce(DataFrame.union, [listed, *plain]).coalesce(1), f"{root}/{SUMMARY}")


def stored_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table of the newest complete run in `out`: clean, rejected, core, hotspots or summary."""
    version = latest_version(spark, out, SUMMARY)
    if version is None:
        raise FileNotFoundError(f"no complete run in {out}")
    return spark.read.parquet(f"{version}/{name}")


def update_reports(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Bring the reports kept in `out` up to date with the feed, and return how the hotspot figures moved by date."""
    return updates.update_reports(Tables(spark, data_dir).violation_feed(), read_detected_log(spark, data_dir), out or run_folder(spark, "update_reports"))


UPDATE_REPORTS_SQL = COMBINED_VIOLATIONS_CTE.replace("FROM violation_feed", ", received_at FROM violation_feed", 1).replace(
    "SELECT * FROM clean UNION ALL", "SELECT * EXCLUDE received_at FROM clean UNION ALL", 1
) + """
, dates AS (SELECT CAST(received_at AS DATE) AS landed_on, COUNT(*) AS n_new FROM violation_feed GROUP BY 1),
history AS (
    SELECT landed_on, Location, COUNT(*) AS n FROM dates JOIN timed ON CAST(received_at AS DATE) <= landed_on GROUP BY 1, 2
),
totals AS (
    SELECT landed_on, SUM(n) AS total, COUNT(*) AS places, AVG(n) AS mean, MIN((-n, Location IS NULL, Location))[3] AS top_location
    FROM history GROUP BY 1
)
SELECT landed_on, n_new, CAST(COALESCE(total, 0) AS BIGINT) AS Total_Violations, COALESCE(places, 0) AS n_locations,
       (SELECT COUNT(*) FROM history h WHERE h.landed_on = dates.landed_on AND n > mean) AS n_hotspots, top_location
FROM dates LEFT JOIN totals USING (landed_on)
"""
