"""The object table the rules read: named, de-duplicated, filtered detections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.functions import geometry as geo
from roadstats.functions.labels import class_label, object_kind, vehicle_name

KEY = ["image_id", "det_idx"]


def name_detections(detections: DataFrame, class_names: DataFrame) -> DataFrame:
    """One row per (image_id, det_idx), with the label filled from the class map.

    Rows repeated by a double upload are equal in every column, so a plain
    distinct drops exactly the copies (a hash aggregate on all columns, with
    a map-side step).  The class map is the detector's fixed list of class
    names (one row per class the model can output), so it is broadcast
    rather than shuffled.
    """
    names = F.broadcast(class_names.select("cls", F.col("name").alias("_class_name")))
    return (
        detections.select(*schemas.DETECTION_COLUMNS)
        .distinct()
        .join(names, "cls", "left")
        .withColumn("label", class_label(F.col("label"), F.col("_class_name"), F.col("cls")))
        .select(*schemas.DETECTION_COLUMNS)
    )


def filter_confidence(named: DataFrame, threshold: float = schemas.DETECTION_THRESHOLD) -> DataFrame:
    """Detections at or above the threshold with a complete box: the rules' input."""
    complete = F.col("conf").isNotNull()
    for c in ("x1", "y1", "x2", "y2"):
        complete = complete & F.col(c).isNotNull()
    return named.filter(complete & (F.col("conf") >= F.lit(float(threshold))))


def with_kind(objects: DataFrame) -> DataFrame:
    """Adds `kind` from the label, unless the table already carries it."""
    if "kind" in objects.columns:
        return objects
    return objects.withColumn("kind", object_kind(F.col("label")))


def classify_labels(objects: DataFrame) -> DataFrame:
    """image_id, det_idx, label and kind (person, helmet, motorcycle, car, light or null)."""
    return with_kind(objects).select(*KEY, "label", "kind")


def box_geometry(objects: DataFrame) -> DataFrame:
    """Box centre (cx, cy) and area, unrounded."""
    x1, y1, x2, y2 = (F.col(c) for c in ("x1", "y1", "x2", "y2"))
    return objects.select(
        *KEY,
        geo.center_x(x1, x2).alias("cx"),
        geo.center_x(y1, y2).alias("cy"),
        geo.area(x1, y1, x2, y2).alias("area"),
    )


def round_boxes(objects: DataFrame) -> DataFrame:
    """Box edges rounded to whole pixels, halves to the even neighbour."""
    return objects.select(
        *KEY, *[geo.round_half_even(F.col(c)).alias("b" + c) for c in ("x1", "y1", "x2", "y2")]
    )


def vehicle_names(objects: DataFrame) -> DataFrame:
    """Vehicle_Type for motorcycle and car detections: the label, first letter upper case."""
    vehicles = with_kind(objects).filter(F.col("kind").isin("motorcycle", "car"))
    return vehicles.select(*KEY, "label", vehicle_name(F.col("label")).alias("Vehicle_Type"))


def kind_rows(objects: DataFrame, kind: str) -> DataFrame:
    return with_kind(objects).filter(F.col("kind") == kind).drop("kind")
