"""The violation feed as a stream: incremental cleaning and running hourly counts.

The feed lands as Parquet files in a folder; the file source picks them up
oldest first.  Progress and state live in the checkpoint folder, so a query
stopped at any point resumes where it left off.  Late rows are never dropped:
neither query sets a watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstats import schemas
from roadstats.operators import cleaning
from roadstats.batches import read_batches, write_batch
from roadstats.sources.tables import scan_optional, stream_csv
from roadstats.workspace import latest_version, matching_paths, new_version

WHOLE = "whole"  # marks a table that holds all files of its first run

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("Location", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("Total_Violations", T.LongType()),
    ]
)


def hour_start(ts: F.Column) -> F.Column:
    """The zone-free timestamp truncated to its hour, built from its own fields so the
    session time zone never enters (date_trunc would pass through it)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def read_feed_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.RAW_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def stream_clean_violations(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Cleans every feed file that has landed and appends the rows to the clean table.

    Runs until all available input is processed.  The Parquet file sink
    records each committed batch in its own log, so output is exactly once.
    """
    _append_clean(read_feed_stream(spark, landing, max_files_per_trigger), table, checkpoint)


def clean_csv_feed(
    spark: SparkSession, landing: str, out: str, from_start: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Cleans the feed's CSV files that have landed since the last run; returns the whole clean table.

    A run that stopped goes on where it was, and no file is read twice.
    `from_start` cleans all files again into a new table, which takes the place of
    the earlier one once it holds them all.  `out` keeps the tables and progress;
    `stored_csv_feed` reads the table that holds.
    """
    started = sorted(p.toString() for p in matching_paths(spark, f"{out.rstrip('/')}/version=*"))
    version = started[-1] if started and not from_start else new_version(out)
    _append_clean(stream_csv(spark, landing, max_files_per_trigger=max_files_per_trigger), f"{version}/clean", f"{version}/progress")
    if not matching_paths(spark, f"{version}/{WHOLE}/_SUCCESS"):
        spark.range(0).write.mode("overwrite").parquet(f"{version}/{WHOLE}")
    return stored_csv_feed(spark, out)


def stored_csv_feed(spark: SparkSession, out: str) -> DataFrame:
    """The clean table that `clean_csv_feed` keeps in `out`; empty before its first run ended."""
    version = latest_version(spark, out, WHOLE)
    return scan_optional(spark, f"{version or out}/clean", schemas.VIOLATION_SCHEMA)


def _append_clean(feed: DataFrame, table: str, checkpoint: str) -> None:
    query = (
        cleaning.clean_violations(cleaning.ingest_violation_feed(feed))
        .writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_hourly_location_counts(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Keeps running counts per (Location, clock hour) as feed files land.

    The streaming aggregate holds the counts in the state store; each batch
    emits only the groups it changed, written as that batch's folder.
    """
    timed = cleaning.drop_untimed(
        cleaning.clean_violations(
            cleaning.ingest_violation_feed(read_feed_stream(spark, landing, max_files_per_trigger))
        )
    )
    counts = timed.groupBy("Location", hour_start(F.col("Timestamp")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("Total_Violations")
    )
    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_batch(batch, table, batch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_hourly_location_counts(spark: SparkSession, table: str) -> DataFrame:
    """The latest running count of every (Location, hour_start) group."""
    updates = read_batches(spark, table, COUNT_SCHEMA)
    return updates.groupBy("Location", "hour_start").agg(
        F.max_by("Total_Violations", "batch_id").alias("Total_Violations")
    )
