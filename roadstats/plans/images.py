"""From frames and detections to rows for the stored detected table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.batches import append_rows
from roadstats.functions.parsing import iso_text
from roadstats.operators import detections as det
from roadstats.operators.inference import detect_objects, explode_detections
from roadstats.operators import frames as fr
from roadstats.operators import rules
from roadstats.sources.images import scan_image_files
from roadstats.workspace import checkpointed


def object_table(detections: DataFrame, class_names: DataFrame, threshold: float = schemas.DETECTION_THRESHOLD) -> DataFrame:
    """Named, de-duplicated detections at or above the threshold with complete boxes."""
    return det.filter_confidence(det.name_detections(detections, class_names), threshold)


def materialized_objects(objects: DataFrame) -> DataFrame:
    """The object table with each object's kind, computed once and saved.

    Every rule reads the object table several times (persons, helmets,
    motorcycles, lights, vehicles); saving it once cuts the lineage, so the
    detections are scanned and de-duplicated once instead of once per use,
    and a lost executor never forces that work again.
    """
    return checkpointed(det.with_kind(objects))


def log_columns() -> list[Column]:
    """The stored table's columns from a rule row: ISO time text and a 64-bit severity."""
    return [
        F.col("Violation_ID"),
        iso_text(F.col("Timestamp")).alias("Timestamp"),
        F.col("Location"),
        F.col("Violation_Type"),
        F.col("Vehicle_Type"),
        F.col("Severity").cast("bigint").alias("Severity"),
    ]


def to_detected_log(violations: DataFrame) -> DataFrame:
    """Rule rows in the stored table's layout."""
    return violations.select(*log_columns())


def images_to_violations(frames: DataFrame, detections: DataFrame, class_names: DataFrame) -> DataFrame:
    """Violation rows derived from detections by the three rules, ready to append."""
    objects = materialized_objects(object_table(detections, class_names))
    return to_detected_log(rules.detect_violations(objects, frames))


def violations_by_image(frames: DataFrame, detections: DataFrame, class_names: DataFrame) -> DataFrame:
    """The rows of `images_to_violations`, each as one struct beside its image_id."""
    objects = materialized_objects(object_table(detections, class_names))
    row = F.struct(*log_columns()).alias("violation")
    return rules.detect_violations(objects, frames).select("image_id", row)


def frames_to_violations(
    frames: DataFrame,
    make_detector,
    class_names: DataFrame,
    threshold: float = schemas.DETECTION_THRESHOLD,
) -> DataFrame:
    """Camera frames to stored-table rows: run the model, then the three rules.

    The model's detections, with the colour at each box centre sampled in the
    same task, are saved once (checkpointed) before the rules read them, so
    inference runs exactly once per frame and the pixels are read once.
    """
    detections = checkpointed(detect_objects(frames, make_detector, threshold, sample_colors=True))
    objects = materialized_objects(object_table(detections.select(*schemas.DETECTION_COLUMNS), class_names, threshold))
    # Light colours were read by the model's task; the pixels are not read again.
    first = checkpointed(fr.first_red_from_colors(objects, detections))
    return to_detected_log(rules.detect_violations(objects, frames, first))


def append_detected_violations(batch: DataFrame, table_path: str, batch_id: int | None = None) -> bool:
    """Appends a batch of derived rows to the stored detected table.

    Creates the table when absent, writes nothing for an empty batch, and
    never rewrites earlier rows.  The batch is wholly in or wholly out, and is
    stored once however often it is repeated with the same `batch_id`.
    `sources.tables.scan_detected_log` reads the table.
    """
    return append_rows(batch.select(*schemas.DETECTED_LOG_COLUMNS), table_path, batch_id)


def process_image_folder(
    spark: SparkSession,
    folder: str,
    detect: Callable[[DataFrame], DataFrame],
    class_names: DataFrame,
    table: str,
    captures: DataFrame | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """From a folder of image files to appended violations, with a row on what came of each file.

    `detect` gets every file in the frames layout (`data` is null where it does
    not decode) and adds the column `detections`, the model's list for each image;
    `inference.list_detections` does so for a detector function.  `captures`
    (image_id, Location, captured_at) tells where and when images were taken;
    others have the default Location and their file's time.

    The violations of all readable images are appended to the detected table at
    `table` together or not at all.  Returns image_id, status ('unreadable',
    'violations' or 'none'), n_objects and n_violations for every file.

    Each file is decoded once: the colours of the lights are read where its pixels
    are, and only the lists are kept.
    """
    readable = F.col("data").isNotNull()
    found = fr.with_listed_colors(detect(scan_image_files(spark, folder)))
    seen = found.select("image_id", "Location", "captured_at", readable.alias("readable"), F.when(readable, F.col("detections")).alias("detections"))
    seen = checkpointed(seen, "seen-images")
    if captures is not None:
        known = captures.select("image_id", F.struct("Location", "captured_at").alias("known"))
        place = [F.when(F.col("known").isNull(), F.col(c)).otherwise(F.col(f"known.{c}")).alias(c) for c in ("Location", "captured_at")]
        seen = seen.join(known, "image_id", "left").select("image_id", *place, "readable", "detections")

    detections = explode_detections(seen)
    objects = materialized_objects(object_table(detections.select(*schemas.DETECTION_COLUMNS), class_names))
    first = checkpointed(fr.first_red_from_colors(objects, detections))
    row = F.struct(*log_columns()).alias("violation")
    violations = checkpointed(rules.detect_violations(objects, seen, first).select("image_id", row), "image-violations")
    append_detected_violations(violations.select("violation.*"), table, batch_id)

    counted = violations.groupBy("image_id").agg(F.count("*").alias("n"))
    n_violations = F.coalesce("n", F.lit(0).cast("bigint"))
    status = F.when(~F.col("readable"), "unreadable").when(n_violations > 0, "violations").otherwise("none")
    n_objects = F.when(F.col("detections").isNull(), 0).otherwise(F.size("detections"))
    return seen.join(counted, "image_id", "left").select(
        "image_id", status.alias("status"), n_objects.cast("bigint").alias("n_objects"), n_violations.alias("n_violations")
    )
