"""Jobs over camera frames and detector output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.operators import detections as det
from roadstats.operators import frames as fr
from roadstats.operators import rules, spatial
from roadstats.plans import images
from roadstats.schemas import DEFAULT_IMAGE_LOCATION, FRAME_SCHEMA
from roadstats.sources.buckets import read_bucketed, write_bucketed
from roadstats.sources.images import scan_images
from roadstats.sources.tables import Tables, scan_detected_log, scan_parquet, table_path
from roadstats.workspace import run_folder


def objects(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return images.object_table(t.detections(), t.class_names())


def saved_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The object table, computed once, for jobs that read it several times."""
    return images.materialized_objects(objects(spark, data_dir))


def store_image_violations(
    spark: SparkSession,
    image_folder: str,
    make_detector,
    class_names: DataFrame,
    table: str,
    location: str = DEFAULT_IMAGE_LOCATION,
    batch_id: int | None = None,
) -> DataFrame:
    """From a folder of images to the stored detected table: run the model and the rules, append, return the table."""
    found = images.frames_to_violations(scan_images(spark, image_folder, location), make_detector, class_names)
    images.append_detected_violations(found, table, batch_id)
    return scan_detected_log(spark, table)


def name_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return det.name_detections(t.detections(), t.class_names())


def filter_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return objects(spark, data_dir)


def classify_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.classify_labels(objects(spark, data_dir))


def box_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.box_geometry(objects(spark, data_dir))


def round_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.round_boxes(objects(spark, data_dir))


def vehicle_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return det.vehicle_names(objects(spark, data_dir))


def box_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.box_overlaps(saved_objects(spark, data_dir))


def riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.riders(saved_objects(spark, data_dir))


def unhelmeted_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.unhelmeted_riders(saved_objects(spark, data_dir))


def riders_per_motorcycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return spatial.riders_per_motorcycle(saved_objects(spark, data_dir))


def validate_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.validate_frames(Tables(spark, data_dir).frames())


def sample_box_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.sample_box_colors(saved_objects(spark, data_dir), Tables(spark, data_dir).frames())


def stored_frame_colors(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stores the frames in buckets of their image and samples the light colours there, without moving pixels.

    With `out` as <folder>/frames.buckets, all jobs over that folder use the stored frames.
    """
    out = out or run_folder(spark, "stored_frame_colors") + "/frames.buckets"
    if read_bucketed(spark, out) is None:
        write_bucketed(scan_parquet(spark, table_path(data_dir, "frames"), FRAME_SCHEMA), out, "image_id")
    return fr.sample_box_colors(saved_objects(spark, data_dir), read_bucketed(spark, out))


def red_lights(spark: SparkSession, data_dir: str) -> DataFrame:
    return fr.red_lights(sample_box_colors(spark, data_dir))


def first_red_light(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.first_red(saved_objects(spark, data_dir), Tables(spark, data_dir).frames())


def vehicles_past_light(spark: SparkSession, data_dir: str) -> DataFrame:
    objs = saved_objects(spark, data_dir)
    return fr.vehicles_past_light(objs, rules.first_red(objs, Tables(spark, data_dir).frames()))


def _stamped(spark: SparkSession, data_dir: str, hits) -> DataFrame:
    objs = saved_objects(spark, data_dir)
    frames = Tables(spark, data_dir).frames()
    return rules.stamp(hits(objs, frames), frames)


def no_helmet(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stamped(spark, data_dir, lambda o, f: rules.no_helmet_hits(o))


def triple_riding(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stamped(spark, data_dir, lambda o, f: rules.triple_riding_hits(o))


def red_light_jumping(spark: SparkSession, data_dir: str) -> DataFrame:
    return _stamped(spark, data_dir, rules.red_light_hits)


def detect_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.detect_violations(saved_objects(spark, data_dir), Tables(spark, data_dir).frames())


def violation_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.violation_annotations(saved_objects(spark, data_dir), Tables(spark, data_dir).frames())


def detection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.detection_summary(saved_objects(spark, data_dir), Tables(spark, data_dir).frames())


def images_to_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return images.images_to_violations(t.frames(), t.detections(), t.class_names())


def violations_per_frame_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per frame Location: frames captured, violations derived, violations per frame."""
    frames = Tables(spark, data_dir).frames()
    found = detect_violations(spark, data_dir).groupBy("image_id").agg(F.count(F.lit(1)).alias("_n"))
    per_frame = frames.select("image_id", "Location").join(found, "image_id", "left")
    return (
        per_frame.groupBy("Location")
        .agg(
            F.count(F.lit(1)).alias("n_frames"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_violations"),
        )
        .withColumn("per_frame", F.col("n_violations") / F.col("n_frames"))
        .orderBy(F.col("n_violations").desc(), F.col("Location").asc_nulls_last())
    )


CAMERA_PATTERN = r"^(cam[0-9]+)/"  # image ids start with the camera's folder, camNN/


def camera_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per camera and capture date: frames, frames with broken pixels, violations derived.

    The camera is the camNN folder at the start of image_id.
    """
    frames = Tables(spark, data_dir).frames()
    found = detect_violations(spark, data_dir).groupBy("image_id").agg(F.count(F.lit(1)).alias("_n"))
    per_frame = frames.select(
        "image_id",
        F.nullif(F.regexp_extract("image_id", CAMERA_PATTERN, 1), F.lit("")).alias("camera"),
        F.to_date("captured_at").alias("Date"),
        fr.frame_is_valid().alias("_valid"),
    ).join(found, "image_id", "left")
    return (
        per_frame.groupBy("camera", "Date")
        .agg(
            F.count(F.lit(1)).alias("n_frames"),
            F.count_if(~F.col("_valid")).alias("n_broken"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_violations"),
        )
        .orderBy(F.col("camera").asc_nulls_last(), "Date")
    )


# --- the same results in SQL, for DuckDB over the same tables --------------
# These pair objects within each image directly, which is plain to read and
# fine for checking; the jobs above use the grid joins instead.

_HEX_DIGITS = "'0123456789ABCDEF'"


def _byte_sql(offset: str) -> str:
    """SQL for the byte at 0-based `offset` of frame pixels held as hex text `hx`."""
    hi = f"(instr({_HEX_DIGITS}, substr(hx, 2 * ({offset}) + 1, 1)) - 1)"
    lo = f"(instr({_HEX_DIGITS}, substr(hx, 2 * ({offset}) + 2, 1)) - 1)"
    return f"({hi} * 16 + {lo})"


_PIXEL = "((py * width + px) * nChannels)"

# Named, filtered, classified detections and every rule, over whole images.
DETECTION_RULES_CTE = f"""
WITH named AS (
    SELECT d.image_id, d.det_idx, d.cls, COALESCE(d.label, c.name, CAST(d.cls AS VARCHAR)) AS label,
           d.conf, d.x1, d.y1, d.x2, d.y2
    FROM (SELECT DISTINCT * FROM detections) d LEFT JOIN class_names c ON d.cls = c.cls
),
objects AS (
    SELECT * FROM named
    WHERE conf >= 0.35 AND x1 IS NOT NULL AND y1 IS NOT NULL AND x2 IS NOT NULL AND y2 IS NOT NULL
),
kinds AS (
    SELECT *, CASE
        WHEN lower(label) = 'person' THEN 'person'
        WHEN lower(label) = 'helmet' THEN 'helmet'
        WHEN lower(label) IN ('motorbike', 'motorcycle', 'scooter', 'moped') THEN 'motorcycle'
        WHEN lower(label) IN ('car', 'bus', 'truck', 'van') THEN 'car'
        WHEN contains(lower(label), 'traffic') THEN 'light' END AS kind
    FROM objects
),
persons AS (
    SELECT *, (x1 + x2) / 2 AS cx, (y1 + y2) / 2 AS cy, greatest(x2 - x1, 0) * greatest(y2 - y1, 0) AS area
    FROM kinds WHERE kind = 'person'
),
helmets AS (SELECT * FROM kinds WHERE kind = 'helmet'),
motos AS (SELECT * FROM kinds WHERE kind = 'motorcycle'),
helmet_overlaps AS (
    SELECT image_id, person_idx, helmet_idx, overlap, overlap / greatest(area, 1) AS ratio FROM (
        SELECT p.image_id, p.det_idx AS person_idx, h.det_idx AS helmet_idx, p.area,
               greatest(least(p.x2, h.x2) - greatest(p.x1, h.x1), 0)
               * greatest(least(p.y2, h.y2) - greatest(p.y1, h.y1), 0) AS overlap
        FROM persons p JOIN helmets h ON p.image_id = h.image_id
    ) WHERE overlap > 0
),
riders AS (
    SELECT p.image_id, p.det_idx, p.conf FROM persons p
    WHERE EXISTS (SELECT 1 FROM motos m WHERE m.image_id = p.image_id
                  AND m.x1 <= p.cx AND p.cx <= m.x2 AND m.y1 <= p.cy AND p.cy <= m.y2)
),
unhelmeted AS (
    SELECT r.* FROM riders r
    WHERE NOT EXISTS (SELECT 1 FROM helmet_overlaps o WHERE o.image_id = r.image_id
                      AND o.person_idx = r.det_idx AND o.ratio > 0.02)
),
per_moto AS (
    SELECT m.image_id, m.det_idx, m.conf, COUNT(p.det_idx) AS n_riders
    FROM motos m LEFT JOIN persons p ON p.image_id = m.image_id
         AND m.x1 <= p.cx AND p.cx <= m.x2 AND m.y1 <= p.cy AND p.cy <= m.y2
    GROUP BY 1, 2, 3
),
frame_pixels AS (
    SELECT image_id, width, height, nChannels, hex(data) AS hx,
           COALESCE(data IS NOT NULL AND width > 0 AND height > 0 AND nChannels IN (1, 3, 4)
                    AND octet_length(data) = CAST(width AS BIGINT) * height * nChannels, FALSE) AS valid
    FROM frames
),
light_centres AS (
    SELECT image_id, det_idx,
           CAST(trunc((round_even(x1, 0) + round_even(x2, 0)) / 2) AS INTEGER) AS px0,
           CAST(trunc((round_even(y1, 0) + round_even(y2, 0)) / 2) AS INTEGER) AS py0
    FROM kinds WHERE kind = 'light'
),
light_pixels AS (
    SELECT l.image_id, l.det_idx,
           CASE WHEN f.image_id IS NULL THEN l.px0 ELSE least(greatest(l.px0, 0), f.width - 1) END AS px,
           CASE WHEN f.image_id IS NULL THEN l.py0 ELSE least(greatest(l.py0, 0), f.height - 1) END AS py,
           f.valid, f.hx, f.width, f.nChannels
    FROM light_centres l LEFT JOIN frame_pixels f ON l.image_id = f.image_id
),
colors AS (
    SELECT image_id, det_idx, px, py,
           CAST(CASE WHEN valid THEN {_byte_sql(_PIXEL + " + CASE WHEN nChannels = 1 THEN 0 ELSE 2 END")} END AS INTEGER) AS r,
           CAST(CASE WHEN valid THEN {_byte_sql(_PIXEL + " + CASE WHEN nChannels = 1 THEN 0 ELSE 1 END")} END AS INTEGER) AS g,
           CAST(CASE WHEN valid THEN {_byte_sql(_PIXEL)} END AS INTEGER) AS b
    FROM light_pixels
),
reds AS (SELECT * FROM colors WHERE r > 120 AND r > g + 30 AND r > b + 30),
first_red AS (
    SELECT k.image_id, k.det_idx, k.x1, k.y1, k.x2, k.y2, (k.y1 + k.y2) / 2 AS light_cy
    FROM (SELECT image_id, MIN(det_idx) AS det_idx FROM reds GROUP BY 1) f
    JOIN kinds k ON k.image_id = f.image_id AND k.det_idx = f.det_idx
),
past_light AS (
    SELECT v.image_id, v.det_idx, v.label, v.conf
    FROM kinds v JOIN first_red f ON v.image_id = f.image_id
    WHERE v.kind IN ('motorcycle', 'car') AND v.y2 > f.light_cy
),
hits AS (
    SELECT image_id, det_idx, 'no_helmet' AS Label, 'No Helmet' AS Violation_Type,
           'Motorbike' AS Vehicle_Type, 3 AS Severity, conf AS Confidence
    FROM unhelmeted WHERE conf >= 0.35
    UNION ALL
    SELECT image_id, det_idx, 'triple_riding', 'Triple Riding', 'Motorbike', 4, conf
    FROM per_moto WHERE n_riders >= 3 AND conf >= 0.3
    UNION ALL
    SELECT image_id, det_idx, 'red_light_jump', 'Red Light Jumping',
           upper(substr(label, 1, 1)) || lower(substr(label, 2)), 5, conf
    FROM past_light WHERE conf >= 0.25
),
violations AS (
    SELECT h.image_id, h.det_idx,
           md5(h.image_id || '|' || h.Label || '|' || CAST(h.det_idx AS VARCHAR)) AS Violation_ID,
           f.captured_at AS Timestamp, f.Location, h.Violation_Type, h.Vehicle_Type,
           CAST(h.Severity AS INTEGER) AS Severity, 'yolo' AS Source, h.Label, h.Confidence
    FROM hits h LEFT JOIN frames f ON h.image_id = f.image_id
)
"""

NAME_DETECTIONS_SQL = DETECTION_RULES_CTE + "SELECT * FROM named"
FILTER_CONFIDENCE_SQL = DETECTION_RULES_CTE + "SELECT * FROM objects"
CLASSIFY_LABELS_SQL = DETECTION_RULES_CTE + "SELECT image_id, det_idx, label, kind FROM kinds"
BOX_GEOMETRY_SQL = DETECTION_RULES_CTE + """
SELECT image_id, det_idx, (x1 + x2) / 2 AS cx, (y1 + y2) / 2 AS cy,
       greatest(x2 - x1, 0) * greatest(y2 - y1, 0) AS area
FROM objects
"""
ROUND_BOXES_SQL = DETECTION_RULES_CTE + """
SELECT image_id, det_idx, CAST(round_even(x1, 0) AS INTEGER) AS bx1, CAST(round_even(y1, 0) AS INTEGER) AS by1,
       CAST(round_even(x2, 0) AS INTEGER) AS bx2, CAST(round_even(y2, 0) AS INTEGER) AS by2
FROM objects
"""
VEHICLE_NAMES_SQL = DETECTION_RULES_CTE + """
SELECT image_id, det_idx, label, upper(substr(label, 1, 1)) || lower(substr(label, 2)) AS Vehicle_Type
FROM kinds WHERE kind IN ('motorcycle', 'car')
"""
BOX_OVERLAPS_SQL = DETECTION_RULES_CTE + "SELECT * FROM helmet_overlaps"
RIDERS_SQL = DETECTION_RULES_CTE + "SELECT * FROM riders"
UNHELMETED_RIDERS_SQL = DETECTION_RULES_CTE + "SELECT * FROM unhelmeted"
RIDERS_PER_MOTORCYCLE_SQL = DETECTION_RULES_CTE + "SELECT * FROM per_moto"
VALIDATE_FRAMES_SQL = """
SELECT image_id, Location, captured_at, width, height, nChannels, CAST(octet_length(data) AS INTEGER) AS n_bytes,
       COALESCE(data IS NOT NULL AND width > 0 AND height > 0 AND nChannels IN (1, 3, 4)
                AND octet_length(data) = CAST(width AS BIGINT) * height * nChannels, FALSE) AS valid
FROM frames
"""
SAMPLE_BOX_COLORS_SQL = DETECTION_RULES_CTE + "SELECT * FROM colors"
RED_LIGHTS_SQL = DETECTION_RULES_CTE + "SELECT * FROM reds"
FIRST_RED_LIGHT_SQL = DETECTION_RULES_CTE + "SELECT * FROM first_red"
VEHICLES_PAST_LIGHT_SQL = DETECTION_RULES_CTE + "SELECT * FROM past_light"
NO_HELMET_SQL = DETECTION_RULES_CTE + "SELECT * FROM violations WHERE Label = 'no_helmet'"
TRIPLE_RIDING_SQL = DETECTION_RULES_CTE + "SELECT * FROM violations WHERE Label = 'triple_riding'"
RED_LIGHT_JUMPING_SQL = DETECTION_RULES_CTE + "SELECT * FROM violations WHERE Label = 'red_light_jump'"
DETECT_VIOLATIONS_SQL = DETECTION_RULES_CTE + "SELECT * FROM violations"
IMAGES_TO_VIOLATIONS_SQL = DETECTION_RULES_CTE + """
SELECT Violation_ID,
       CASE WHEN strftime(Timestamp, '%f') = '000000' THEN strftime(Timestamp, '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(Timestamp, '%Y-%m-%dT%H:%M:%S.%f') END AS Timestamp,
       Location, Violation_Type, Vehicle_Type, CAST(Severity AS BIGINT) AS Severity
FROM violations
"""
DETECTION_SUMMARY_SQL = DETECTION_RULES_CTE + """
SELECT k.image_id, COUNT(*) AS n_objects,
       COUNT(*) FILTER (WHERE kind = 'person') AS n_persons,
       COUNT(*) FILTER (WHERE kind = 'helmet') AS n_helmets,
       COUNT(*) FILTER (WHERE kind = 'motorcycle') AS n_motorcycles,
       COUNT(*) FILTER (WHERE kind = 'car') AS n_cars,
       COUNT(*) FILTER (WHERE kind = 'light') AS n_lights,
       bool_or(f.image_id IS NOT NULL) AS has_red_light
FROM kinds k LEFT JOIN first_red f ON k.image_id = f.image_id
GROUP BY 1
"""
VIOLATIONS_PER_FRAME_BY_LOCATION_SQL = DETECTION_RULES_CTE + """
, found AS (SELECT image_id, COUNT(*) AS n FROM violations GROUP BY 1)
SELECT f.Location, COUNT(*) AS n_frames, CAST(COALESCE(SUM(found.n), 0) AS BIGINT) AS n_violations,
       CAST(COALESCE(SUM(found.n), 0) AS DOUBLE) / COUNT(*) AS per_frame
FROM frames f LEFT JOIN found ON f.image_id = found.image_id
GROUP BY 1
"""
VIOLATION_ANNOTATIONS_SQL = DETECTION_RULES_CTE + """
, marked AS (
    SELECT image_id, det_idx,
           CASE Label WHEN 'no_helmet' THEN 'No Helmet' WHEN 'triple_riding' THEN 'Triple Riding'
                ELSE 'Red Light Jump' END AS caption_label,
           Confidence AS conf
    FROM hits
    UNION ALL
    SELECT f.image_id, f.det_idx, 'Traffic Light (Red)', k.conf
    FROM first_red f JOIN kinds k ON k.image_id = f.image_id AND k.det_idx = f.det_idx
)
SELECT m.image_id, m.det_idx, m.caption_label,
       CAST(round_even(k.x1, 0) AS INTEGER) AS bx1, CAST(round_even(k.y1, 0) AS INTEGER) AS by1,
       CAST(round_even(k.x2, 0) AS INTEGER) AS bx2, CAST(round_even(k.y2, 0) AS INTEGER) AS by2,
       m.conf, printf('%s %.2f', m.caption_label, m.conf) AS caption
FROM marked m JOIN kinds k ON k.image_id = m.image_id AND k.det_idx = m.det_idx
"""
CAMERA_COVERAGE_SQL = DETECTION_RULES_CTE + r"""
, found AS (SELECT image_id, COUNT(*) AS n FROM violations GROUP BY 1)
SELECT nullif(regexp_extract(f.image_id, '^(cam[0-9]+)/', 1), '') AS camera, CAST(f.captured_at AS DATE) AS Date,
       COUNT(*) AS n_frames,
       COUNT(*) FILTER (WHERE NOT COALESCE(f.data IS NOT NULL AND f.width > 0 AND f.height > 0
           AND f.nChannels IN (1, 3, 4)
           AND octet_length(f.data) = CAST(f.width AS BIGINT) * f.height * f.nChannels, FALSE)) AS n_broken,
       CAST(COALESCE(SUM(found.n), 0) AS BIGINT) AS n_violations
FROM frames f LEFT JOIN found ON f.image_id = found.image_id
GROUP BY 1, 2
"""

STORED_FRAME_COLORS_SQL = SAMPLE_BOX_COLORS_SQL
