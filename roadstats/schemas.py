"""Table schemas and the fixed vocabularies the jobs share."""

from __future__ import annotations

from pyspark.sql import types as T

# The feed as it lands: every cell is text, as in the source CSV.
RAW_FEED_SCHEMA = T.StructType(
    [
        T.StructField("Violation_ID", T.StringType()),
        T.StructField("Timestamp", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Violation_Type", T.StringType()),
        T.StructField("Vehicle_Type", T.StringType()),
        T.StructField("Severity", T.StringType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# The canonical violation record: the clean table and every combined table.
VIOLATION_SCHEMA = T.StructType(
    [
        T.StructField("Violation_ID", T.StringType()),
        T.StructField("Timestamp", T.TimestampNTZType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Violation_Type", T.StringType()),
        T.StructField("Vehicle_Type", T.StringType()),
        T.StructField("Severity", T.IntegerType()),
        T.StructField("Latitude", T.DoubleType()),
        T.StructField("Longitude", T.DoubleType()),
    ]
)
VIOLATION_COLUMNS = VIOLATION_SCHEMA.fieldNames()

# The stored table of violations derived from images, as the detector tool keeps it.
DETECTED_LOG_SCHEMA = T.StructType(
    [
        T.StructField("Violation_ID", T.StringType()),
        T.StructField("Timestamp", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Violation_Type", T.StringType()),
        T.StructField("Vehicle_Type", T.StringType()),
        T.StructField("Severity", T.LongType()),
    ]
)
DETECTED_LOG_COLUMNS = DETECTED_LOG_SCHEMA.fieldNames()

FRAME_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("Location", T.StringType()),
        T.StructField("captured_at", T.TimestampNTZType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("nChannels", T.IntegerType()),
        T.StructField("data", T.BinaryType()),
    ]
)

DETECTION_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("det_idx", T.IntegerType()),
        T.StructField("cls", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("conf", T.DoubleType()),
        T.StructField("x1", T.DoubleType()),
        T.StructField("y1", T.DoubleType()),
        T.StructField("x2", T.DoubleType()),
        T.StructField("y2", T.DoubleType()),
    ]
)
DETECTION_COLUMNS = DETECTION_SCHEMA.fieldNames()

CLASS_NAME_SCHEMA = T.StructType(
    [T.StructField("cls", T.IntegerType()), T.StructField("name", T.StringType())]
)

# Rule output: the six stored columns plus where the row came from.
RULE_OUTPUT_SCHEMA = T.StructType(
    [
        T.StructField("image_id", T.StringType()),
        T.StructField("det_idx", T.IntegerType()),
        T.StructField("Violation_ID", T.StringType()),
        T.StructField("Timestamp", T.TimestampNTZType()),
        T.StructField("Location", T.StringType()),
        T.StructField("Violation_Type", T.StringType()),
        T.StructField("Vehicle_Type", T.StringType()),
        T.StructField("Severity", T.IntegerType()),
        T.StructField("Source", T.StringType()),
        T.StructField("Label", T.StringType()),
        T.StructField("Confidence", T.DoubleType()),
    ]
)

# Violation types the cleaning step keeps, matched exactly.
VALID_VIOLATION_TYPES = ("Speeding", "Red Light", "No Helmet", "Wrong Lane")

# Defaults that cleaning writes into missing cells.
UNKNOWN_TYPE = "Unknown"
MISSING_SEVERITY = 0

# Detector confidence below which detections are discarded.
DETECTION_THRESHOLD = 0.35

# Location typed in when the uploader gives none.
DEFAULT_IMAGE_LOCATION = "Intersection_demo"
