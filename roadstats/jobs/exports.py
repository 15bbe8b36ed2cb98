"""Export jobs: the dashboard's filtered rows as CSV and as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.jobs.violations import FILTER_VIOLATIONS_SQL, dashboard_rows
from roadstats.sinks import files
from roadstats.workspace import run_folder


def export_violations_csv(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return files.export_csv(dashboard_rows(spark, data_dir, **chosen), run_folder(spark, "export_csv"))


def export_violations_json(spark: SparkSession, data_dir: str, **chosen) -> DataFrame:
    return files.export_json(dashboard_rows(spark, data_dir, **chosen), run_folder(spark, "export_json"))

# The exported rows are the dashboard's filtered rows.
EXPORT_VIOLATIONS_CSV_SQL = FILTER_VIOLATIONS_SQL
EXPORT_VIOLATIONS_JSON_SQL = FILTER_VIOLATIONS_SQL
