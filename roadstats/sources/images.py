"""Camera images as a frames table, through Spark's image data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.schemas import DEFAULT_IMAGE_LOCATION
from roadstats.workspace import path_on_storage

IMAGE_FILES = "*.{jpg,jpeg,png,JPG,JPEG,PNG}"


def scan_images(
    spark: SparkSession,
    path: str,
    location: str = DEFAULT_IMAGE_LOCATION,
    pattern: str = IMAGE_FILES,
) -> DataFrame:
    """Decodes a folder of jpg/jpeg/png files into the frames layout.

    Pixels come row by row from the top left as blue, green, red (and alpha)
    bytes, or one grey byte; files that do not decode are left out.  The
    capture time is the file's modification time.
    """
    raw = (
        spark.read.format("image")
        .option("dropInvalid", True)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .load(path)
    )
    return raw.select(
        F.col("image.origin").alias("image_id"),
        F.lit(location).alias("Location"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("captured_at"),
        F.col("image.width").alias("width"),
        F.col("image.height").alias("height"),
        F.col("image.nChannels").alias("nChannels"),
        F.col("image.data").alias("data"),
    )


def scan_image_files(spark: SparkSession, folder: str, pattern: str = IMAGE_FILES) -> DataFrame:
    """Every image file below `folder` in the frames layout, also those that do not decode.

    image_id is the file's path within `folder`.  A file that does not decode has
    null size and pixels; files without a single byte are passed over, as in all of
    Spark's file sources.  Location is the default one, captured_at the file's
    modification time; join what is known of the images to replace them.
    """
    raw = (
        spark.read.format("image")
        .option("dropInvalid", False)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .load(folder)
    )
    # The origin is an address whose path is escaped; a plus sign in it stands for itself.
    path = F.url_decode(F.replace(F.regexp_replace("image.origin", "^[^:/]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    decoded = F.col("image.nChannels") > 0
    return raw.select(
        F.substr(path, F.lit(len(path_on_storage(spark, folder).rstrip("/")) + 2)).alias("image_id"),
        F.lit(DEFAULT_IMAGE_LOCATION).alias("Location"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("captured_at"),
        *[F.when(decoded, F.col(f"image.{c}")).alias(c) for c in ("width", "height", "nChannels", "data")],
    )
