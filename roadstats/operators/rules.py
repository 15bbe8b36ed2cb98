"""The three violation rules over the object table, and what is drawn for them.

Rules are independent: one motorcycle can be both a triple-riding and a
red-light violation.  Each rule yields hits keyed by (image_id, det_idx) of
its subject; `stamp` then adds the frame's time and place and a stable id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions.labels import vehicle_name
from roadstats.operators import frames as fr
from roadstats.operators import spatial
from roadstats.operators.detections import round_boxes, with_kind
from roadstats.workspace import checkpointed

SOURCE = "yolo"

# Rule constants: label, stored type, vehicle, severity, confidence gate, caption.
NO_HELMET = ("no_helmet", "No Helmet", "Motorbike", 3, 0.35, "No Helmet")
TRIPLE_RIDING = ("triple_riding", "Triple Riding", "Motorbike", 4, 0.3, "Triple Riding")
RED_LIGHT_JUMP = ("red_light_jump", "Red Light Jumping", None, 5, 0.25, "Red Light Jump")
RED_LIGHT_CAPTION = "Traffic Light (Red)"
MIN_RIDERS = 3

HIT_COLUMNS = ["image_id", "det_idx", "Label", "Violation_Type", "Vehicle_Type", "Severity", "Confidence"]


def _hits(rows: DataFrame, rule: tuple, vehicle: F.Column | None = None) -> DataFrame:
    label, vtype, fixed_vehicle, severity, gate, _ = rule
    return rows.filter(F.col("conf") >= F.lit(gate)).select(
        "image_id",
        "det_idx",
        F.lit(label).alias("Label"),
        F.lit(vtype).alias("Violation_Type"),
        (vehicle if vehicle is not None else F.lit(fixed_vehicle)).alias("Vehicle_Type"),
        F.lit(severity).cast("int").alias("Severity"),
        F.col("conf").alias("Confidence"),
    )


def no_helmet_hits(objects: DataFrame, levels: dict | None = None) -> DataFrame:
    return _hits(spatial.unhelmeted_riders(objects, levels=levels), NO_HELMET)


def triple_riding_hits(objects: DataFrame, levels: dict | None = None) -> DataFrame:
    loaded = spatial.riders_per_motorcycle(objects, levels).filter(F.col("n_riders") >= MIN_RIDERS)
    return _hits(loaded, TRIPLE_RIDING)


def first_red(objects: DataFrame, frames: DataFrame) -> DataFrame:
    """Each image's first red light, computed now and saved (at most one row per image).

    Finding it reads frame pixels, the costliest input; saving the small
    result means no later branch of a job reads the pixels again.
    """
    return checkpointed(fr.first_red_lights(objects, frames))


def red_light_hits(objects: DataFrame, frames: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Vehicles past the first red light; `first` may be passed in when already built."""
    first = first if first is not None else first_red(objects, frames)
    past = fr.vehicles_past_light(objects, first)
    return _hits(past, RED_LIGHT_JUMP, vehicle_name(F.col("label")))


def stamp(hits: DataFrame, frames: DataFrame) -> DataFrame:
    """Adds the frame's capture time and Location, the source, and a stable Violation_ID.

    The id is the MD5 of image, rule label and detection index, so a rerun
    gives the same ids and different subjects never share one.  Only the
    frames' small columns are read for this join; pixels stay in place.
    """
    meta = frames.select("image_id", F.col("captured_at").alias("Timestamp"), "Location")
    vid = F.md5(F.concat_ws("|", F.col("image_id"), F.col("Label"), F.col("det_idx").cast("string")))
    return hits.join(meta, "image_id", "left").select(
        "image_id",
        "det_idx",
        vid.alias("Violation_ID"),
        "Timestamp",
        "Location",
        "Violation_Type",
        "Vehicle_Type",
        "Severity",
        F.lit(SOURCE).alias("Source"),
        "Label",
        "Confidence",
    )


def all_hits(objects: DataFrame, frames: DataFrame, first: DataFrame | None = None) -> DataFrame:
    levels = spatial.object_levels(objects)
    return (
        no_helmet_hits(objects, levels)
        .unionByName(triple_riding_hits(objects, levels))
        .unionByName(red_light_hits(objects, frames, first))
    )


def detect_violations(objects: DataFrame, frames: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Rows of all three rules, each stamped; one image's rows depend on that image alone.

    `first` (each image's first red light) may be passed in when it was
    found without reading the frames, as when colours come with the detections.
    """
    return stamp(all_hits(objects, frames, first), frames)


def violation_annotations(objects: DataFrame, frames: DataFrame) -> DataFrame:
    """A rounded box and caption per violation, and per image's chosen red light."""
    captions = F.create_map(
        F.lit(NO_HELMET[0]), F.lit(NO_HELMET[5]),
        F.lit(TRIPLE_RIDING[0]), F.lit(TRIPLE_RIDING[5]),
        F.lit(RED_LIGHT_JUMP[0]), F.lit(RED_LIGHT_JUMP[5]),
    )
    # The red lights are found once: they feed both the rule and their own captions.
    first = first_red(objects, frames)
    subjects = all_hits(objects, frames, first).select(
        "image_id", "det_idx", captions[F.col("Label")].alias("caption_label"), F.col("Confidence").alias("conf")
    )
    confs = objects.select("image_id", "det_idx", "conf")
    lights = first.select(
        "image_id", "det_idx", F.lit(RED_LIGHT_CAPTION).alias("caption_label")
    ).join(confs, ["image_id", "det_idx"])
    marked = subjects.unionByName(lights)
    return marked.join(round_boxes(objects), ["image_id", "det_idx"]).select(
        "image_id",
        "det_idx",
        "caption_label",
        "bx1",
        "by1",
        "bx2",
        "by2",
        "conf",
        F.format_string("%s %.2f", F.col("caption_label"), F.col("conf")).alias("caption"),
    )


def detection_summary(objects: DataFrame, frames: DataFrame) -> DataFrame:
    """Per image with objects: counts by kind and whether a red light was found."""
    kinds = with_kind(objects)

    def n(kind: str) -> F.Column:
        return F.count_if(F.col("kind") == kind).alias(f"n_{kind}s")

    per_image = kinds.groupBy("image_id").agg(
        F.count(F.lit(1)).alias("n_objects"),
        n("person"),
        n("helmet"),
        n("motorcycle"),
        n("car"),
        n("light"),
    )
    seen = first_red(objects, frames).select("image_id", F.lit(True).alias("_red"))
    return per_image.join(seen, "image_id", "left").select(
        "image_id",
        "n_objects",
        "n_persons",
        "n_helmets",
        "n_motorcycles",
        "n_cars",
        "n_lights",
        F.coalesce(F.col("_red"), F.lit(False)).alias("has_red_light"),
    )
