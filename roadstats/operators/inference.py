"""Object detection over camera frames with a caller-supplied model.

The model is the one step that cannot be a Spark expression.  It runs inside
`mapInPandas`: frames stream to the Python workers in Arrow batches, the model
is built once per task (not per image), and its output comes back as one row
per detected object in the detections layout, ready for `name_detections`.
Frames whose pixel bytes do not match their size are skipped.

A detector is a callable taking an RGB image (numpy uint8 array, height x
width x 3) and returning an ordered sequence of (cls, conf, x1, y1, x2, y2).
Large frames make large Arrow batches; lower
`spark.sql.execution.arrow.maxRecordsPerBatch` when frames are megapixels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstats import schemas
from roadstats.operators.frames import frame_is_valid

Detection = tuple[int, float, float, float, float, float]
Detector = Callable[[np.ndarray], Sequence[Detection]]

OUTPUT_COLUMNS = schemas.DETECTION_COLUMNS


COLOR_COLUMNS = ["r", "g", "b"]
COLORED_SCHEMA = T.StructType(
    schemas.DETECTION_SCHEMA.fields + [T.StructField(c, T.IntegerType()) for c in COLOR_COLUMNS]
)


def _detect_batches(make_detector: Callable[[], Detector], threshold: float, sample_colors: bool):
    # The returned closure refers only to numpy and pandas, so executors can
    # run it without importing this package.
    columns = list(OUTPUT_COLUMNS) + (list(COLOR_COLUMNS) if sample_colors else [])
    types = {"det_idx": "int32", "cls": "int32", "label": "object"}
    if sample_colors:
        types.update({c: "int32" for c in COLOR_COLUMNS})

    def centre_color(rgb, x1, y1, x2, y2):
        # Box rounded half to even, centre truncated toward zero, clamped into the frame.
        height, width = rgb.shape[0], rgb.shape[1]
        px = min(max(int((round(x1) + round(x2)) / 2.0), 0), width - 1)
        py = min(max(int((round(y1) + round(y2)) / 2.0), 0), height - 1)
        return tuple(int(v) for v in rgb[py, px])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detector = make_detector()
        for frame in batches:
            rows = []
            for image_id, width, height, channels, data in zip(
                frame["image_id"], frame["width"], frame["height"], frame["nChannels"], frame["data"]
            ):
                pixels = np.frombuffer(data, dtype=np.uint8).reshape(int(height), int(width), int(channels))
                rgb = np.repeat(pixels, 3, axis=2) if channels == 1 else pixels[:, :, 2::-1]
                kept = [d for d in detector(rgb) if float(d[1]) >= threshold]
                for idx, (cls, conf, x1, y1, x2, y2) in enumerate(kept):
                    box = (float(x1), float(y1), float(x2), float(y2))
                    row = (image_id, idx, int(cls), None, float(conf), *box)
                    rows.append(row + centre_color(rgb, *box) if sample_colors else row)
            yield pd.DataFrame(rows, columns=columns).astype(types)

    return run


def detect_objects(
    frames: DataFrame,
    make_detector: Callable[[], Detector],
    threshold: float = schemas.DETECTION_THRESHOLD,
    sample_colors: bool = False,
) -> DataFrame:
    """Detections at or above `threshold` for every valid frame, in detector order.

    Labels are left null; `name_detections` fills them from the class map.
    With `sample_colors`, each row also carries r, g, b of the pixel at its
    rounded box centre, read while the frame's pixels are already in memory,
    so the red-light rule never has to read the frames again.
    """
    valid = frames.filter(frame_is_valid()).select("image_id", "width", "height", "nChannels", "data")
    schema = COLORED_SCHEMA if sample_colors else schemas.DETECTION_SCHEMA
    return valid.mapInPandas(_detect_batches(make_detector, float(threshold), sample_colors), schema)


LISTED = T.ArrayType(
    T.StructType([f for f in schemas.DETECTION_SCHEMA.fields if f.name in ("cls", "conf", "x1", "y1", "x2", "y2")])
)


def list_detections(
    frames: DataFrame, make_detector: Callable[[], Detector], threshold: float = schemas.DETECTION_THRESHOLD
) -> DataFrame:
    """`frames` with a column `detections`: the model's list for each image, in its order.

    Only pixels travel to the Python workers and only lists come back, so later
    steps find both in one row.  Invalid frames get an empty list.
    """

    @F.arrow_udf(LISTED)
    def detect(images: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        detector = make_detector()
        for width, height, channels, data in images:
            lists = []
            for w, h, c, d in zip(*(x.to_pylist() for x in (width, height, channels, data)), strict=True):
                if d is None:
                    lists.append([])
                    continue
                pixels = np.frombuffer(d, np.uint8).reshape(h, w, c)
                found = detector(np.repeat(pixels, 3, axis=2) if c == 1 else pixels[:, :, 2::-1])
                lists.append([dict(zip(LISTED.elementType.names, map(float, x), strict=True)) | {"cls": int(x[0])} for x in found if x[1] >= threshold])
            yield pa.array(lists, pa.list_(pa.struct([(f, pa.int32() if f == "cls" else pa.float64()) for f in LISTED.elementType.names])))

    return frames.withColumn("detections", detect("width", "height", "nChannels", F.when(frame_is_valid(), F.col("data"))))


def explode_detections(per_image: DataFrame, column: str = "detections") -> DataFrame:
    """Per-image detection lists as one row per object, in the detections layout.

    `column` holds an array of structs with cls, conf, x1, y1, x2, y2, in the
    model's order; each element's position becomes det_idx.  Elements that carry a
    det_idx or a label of their own keep it; other labels are left null for
    `name_detections` to fill from the class map.
    """
    own = per_image.schema[column].dataType.elementType.names
    exploded = per_image.select("image_id", F.posexplode(column).alias("_position", "_d"))
    return exploded.select(
        "image_id",
        F.col("_d.det_idx" if "det_idx" in own else "_position").cast("int").alias("det_idx"),
        F.col("_d.cls").cast("int").alias("cls"),
        (F.col("_d.label") if "label" in own else F.lit(None)).cast("string").alias("label"),
        *[F.col(f"_d.{c}").cast("double").alias(c) for c in ("conf", "x1", "y1", "x2", "y2")],
        *[F.col(f"_d.{c}").alias(c) for c in COLOR_COLUMNS if c in own],
    )
