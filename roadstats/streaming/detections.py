"""The violation rules over a stream of detector output.

Rules need all of an image's detections: a helmet that arrives late clears its
rider.  So arrived detections are kept in a table, and when a batch brings rows
of an image, that image is judged again from all its rows.  Each verdict holds
all of the image's violations, or says that it has none, and readers take the
latest verdict of each image.  A list logged twice only repeats a verdict.

Arrived detections are kept in parts by a hash of their image, so a batch reads
again only the parts that hold its own images, however long the history is.
Each batch adds a folder for every part it touches, and folders cost far more
time than rows to write and to list, so the parts are few.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstats import schemas
from roadstats.plans import images
from roadstats.batches import read_batches, write_batch
from roadstats.workspace import checkpointed

PARTS = 32  # a divisor of the 512 parts in which earlier tables were kept
ARRIVED_SCHEMA = T.StructType([*schemas.DETECTION_SCHEMA.fields, T.StructField("part", T.IntegerType())])
VERDICT_SCHEMA = T.StructType(
    [T.StructField("image_id", T.StringType()), T.StructField("violation", schemas.DETECTED_LOG_SCHEMA)]
)


def stream_detect_violations(
    spark: SparkSession,
    landing: str,
    frames: DataFrame,
    class_names: DataFrame,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Judges every image that newly landed detections belong to, in `table`/verdicts."""
    reader = spark.readStream.schema(schemas.DETECTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    arrived, verdicts = f"{table}/arrived", f"{table}/verdicts"

    def judge(batch: DataFrame, batch_id: int) -> None:
        part = F.pmod(F.xxhash64("image_id"), F.lit(PARTS)).cast("int")
        write_batch(batch.withColumn("part", part).hint("rebalance", F.col("part")), arrived, batch_id, partition_by=["part"])
        known = read_batches(batch.sparkSession, arrived, ARRIVED_SCHEMA)
        new = known.where(F.col("batch_id") == batch_id)
        touched = checkpointed(new.select("image_id").distinct(), "touched_images")
        parts = [r["part"] for r in new.select("part").distinct().collect()]  # PARTS at most
        held = known.where(F.pmod("part", F.lit(PARTS)).isin(parts) | F.col("part").isNull())  # null: stored before there were parts
        whole = held.join(touched, "image_id", "left_semi").select(*schemas.DETECTION_COLUMNS)
        found = images.violations_by_image(frames.join(touched, "image_id", "left_semi"), whole, class_names)
        write_batch(touched.join(found, "image_id", "left").select(*VERDICT_SCHEMA.names), verdicts, batch_id)

    query = (
        reader.parquet(landing)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(judge)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_detected_stream_table(spark: SparkSession, table: str) -> DataFrame:
    """The violations of each image's latest verdict, in the stored detected table's columns."""
    verdicts = read_batches(spark, f"{table}/verdicts", VERDICT_SCHEMA)
    latest = verdicts.groupBy("image_id").agg(F.max("batch_id").alias("batch_id"))
    return verdicts.where(F.col("violation").isNotNull()).join(latest, ["image_id", "batch_id"]).select("violation.*")
