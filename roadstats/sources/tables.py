"""Reading the tables: Parquet by name, CSV with a declared schema, optional tables."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstats import schemas
from roadstats.batches import read_batches
from roadstats.sources.buckets import read_bucketed
from roadstats.workspace import matching_paths


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet file or folder; with a schema, columns are read by name as declared."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_optional(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like scan_parquet, but a path that does not exist reads as an empty table.

    Only a missing path is forgiven; any other read error still fails the job.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_detected_log(spark: SparkSession, path: str) -> DataFrame:
    """The stored detected table, if there is one: a plain Parquet table and all batches appended to it."""
    if not matching_paths(spark, f"{path}/batch_id=*"):
        return scan_optional(spark, path, schemas.DETECTED_LOG_SCHEMA)
    appended = read_batches(spark, path, schemas.DETECTED_LOG_SCHEMA).select(*schemas.DETECTED_LOG_COLUMNS)
    if not matching_paths(spark, f"{path}/*.parquet"):
        return appended
    return scan_parquet(spark, f"{path}/*.parquet").select(*schemas.DETECTED_LOG_COLUMNS).union(appended)


def _csv_options(reader, schema: T.StructType, multi_line: bool):
    return reader.schema(schema).option("header", True).option("mode", "PERMISSIVE").option("multiLine", multi_line).option("escape", '"')


def scan_csv(
    spark: SparkSession, path: str, schema: T.StructType = schemas.RAW_FEED_SCHEMA, multi_line: bool = False
) -> DataFrame:
    """Headed CSV bound by position to a declared schema; malformed cells become null.

    `multi_line` allows line breaks inside quoted cells, at the price of one task for each file.
    """
    return _csv_options(spark.read, schema, multi_line).csv(path)


def stream_csv(
    spark: SparkSession, landing: str, schema: T.StructType = schemas.RAW_FEED_SCHEMA, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Headed CSV files as they land in a folder, read as by `scan_csv` with line breaks inside quoted cells.

    Files land whole, so each can be read by a task of its own.  Empty text is null, quoted or not.
    """
    reader = _csv_options(spark.readStream, schema, multi_line=True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    return reader.csv(landing).withColumns({c: F.nullif(F.col(c), F.lit("")) for c in text})


class Tables:
    """The project's tables under one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def violation_feed(self) -> DataFrame:
        return scan_parquet(self.spark, self.path("violation_feed"), schemas.RAW_FEED_SCHEMA)

    def detected_log(self) -> DataFrame:
        return scan_detected_log(self.spark, self.path("detected_log"))

    def frames(self) -> DataFrame:
        """The frames; as stored in buckets of image_id, if the folder has them so (`frames.buckets`)."""
        return read_bucketed(self.spark, f"{self.root.rstrip('/')}/frames.buckets") or scan_parquet(self.spark, self.path("frames"), schemas.FRAME_SCHEMA)

    def detections(self) -> DataFrame:
        return scan_parquet(self.spark, self.path("detections"), schemas.DETECTION_SCHEMA)

    def class_names(self) -> DataFrame:
        return scan_parquet(self.spark, self.path("class_names"), schemas.CLASS_NAME_SCHEMA)
