"""Frame checks, traffic-light colour sampling and the red-light geometry.

Pixel bytes are the bulk of the frames table, so frames are cut to the columns the
colours need before they meet the light boxes (a few small rows per image).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions import geometry as geo
from roadstats.operators.detections import kind_rows

RED_MIN = 120  # a red light's red channel must exceed this
RED_MARGIN = 30  # ... and exceed green and blue by more than this


def frame_is_valid() -> Column:
    w, h, c = (F.col(n).cast("bigint") for n in ("width", "height", "nChannels"))
    return F.coalesce(
        F.col("data").isNotNull()
        & (w > 0)
        & (h > 0)
        & F.col("nChannels").isin(1, 3, 4)
        & (F.octet_length("data").cast("bigint") == w * h * c),
        F.lit(False),
    )


def validate_frames(frames: DataFrame) -> DataFrame:
    """Every frame with its byte count and whether its pixels match its size."""
    return frames.select(
        "image_id",
        "Location",
        "captured_at",
        "width",
        "height",
        "nChannels",
        F.octet_length("data").alias("n_bytes"),
        frame_is_valid().alias("valid"),
    )


def _byte_at(data: Column, pos: Column) -> Column:
    # pos is 1-based, as for substring.
    return F.conv(F.hex(F.substring(data, pos, 1)), 16, 10).cast("int")


def _lights_to_sample(objects: DataFrame) -> DataFrame:
    lights = kind_rows(objects, "light")
    bx = [geo.round_half_even(F.col(c)) for c in ("x1", "y1", "x2", "y2")]
    return lights.select(
        "image_id",
        "det_idx",
        "x1",
        "y1",
        "x2",
        "y2",
        ((bx[0] + bx[2]) / 2.0).cast("int").alias("_px"),
        ((bx[1] + bx[3]) / 2.0).cast("int").alias("_py"),
    )


def _sampled_lights(lights: DataFrame, frames: DataFrame) -> DataFrame:
    """Lights whose frame exists, with the clamped centre and its colour (null if broken).

    One join on image_id; Spark brings the smaller side to the larger or shuffles
    both, by their measured sizes.
    """
    pixels = frames.select("image_id", "width", "height", "nChannels", "data")
    hits = pixels.join(lights, "image_id")
    sized = hits.withColumns(
        {
            "_valid": frame_is_valid(),
            "_cpx": F.least(F.greatest(F.col("_px"), F.lit(0)), F.col("width") - 1),
            "_cpy": F.least(F.greatest(F.col("_py"), F.lit(0)), F.col("height") - 1),
        }
    )
    start = (F.col("_cpy").cast("bigint") * F.col("width") + F.col("_cpx")) * F.col("nChannels") + 1
    blue = _byte_at(F.col("data"), start)
    grey = F.col("nChannels") == 1
    green = F.when(grey, blue).otherwise(_byte_at(F.col("data"), start + 1))
    red = F.when(grey, blue).otherwise(_byte_at(F.col("data"), start + 2))
    ok = F.col("_valid")
    return sized.select(
        "image_id",
        "det_idx",
        "x1",
        "y1",
        "x2",
        "y2",
        "_cpx",
        "_cpy",
        F.when(ok, red).alias("r"),
        F.when(ok, green).alias("g"),
        F.when(ok, blue).alias("b"),
    )


def with_listed_colors(frames: DataFrame, column: str = "detections") -> DataFrame:
    """`frames` whose detection lists also hold r, g, b of the pixel at each rounded box centre.

    Lists and pixels are in one row, so nothing is joined or moved.  Colours are
    null where the frame is broken or a box edge is missing.
    """
    side = lambda a, b, size: F.least(
        F.greatest(((geo.round_half_even(a) + geo.round_half_even(b)) / 2.0).cast("int"), F.lit(0)), F.col(size) - 1
    )
    whole = frame_is_valid()

    def colored(d: Column) -> Column:
        at = side(d["y1"], d["y2"], "height").cast("bigint") * F.col("width") + side(d["x1"], d["x2"], "width")
        start = at * F.col("nChannels") + 1
        r, g, b = (F.when(whole, _byte_at(F.col("data"), start + F.when(F.col("nChannels") == 1, 0).otherwise(i))) for i in (2, 1, 0))
        return d.withField("r", r).withField("g", g).withField("b", b)

    return frames.withColumn(column, F.transform(column, colored))


def sample_box_colors(objects: DataFrame, frames: DataFrame) -> DataFrame:
    """RGB of the frame pixel at each traffic light's rounded box centre.

    The centre is truncated toward zero and clamped into the frame; frames
    store blue, green, red (then alpha) bytes, or one grey byte.  A missing or
    broken frame gives null colours.
    """
    lights = _lights_to_sample(objects)
    sampled = _sampled_lights(lights, frames).select(
        "image_id", "det_idx", "_cpx", "_cpy", "r", "g", "b"
    )
    # Lights whose frame is missing keep their unclamped centre and no colour.
    return lights.join(sampled, ["image_id", "det_idx"], "left").select(
        "image_id",
        "det_idx",
        F.coalesce("_cpx", "_px").alias("px"),
        F.coalesce("_cpy", "_py").alias("py"),
        "r",
        "g",
        "b",
    )


def _is_red(r: Column, g: Column, b: Column) -> Column:
    return (r > RED_MIN) & (r > g + RED_MARGIN) & (r > b + RED_MARGIN)


def first_red_lights(objects: DataFrame, frames: DataFrame) -> DataFrame:
    """Per image, the red light earliest in detector order, straight from the frames.

    A light whose frame is missing or broken is never red, so only lights
    with a frame are sampled.  The earliest is a grouped minimum of
    (det_idx, box), so each task sends one candidate per image to the
    shuffle and the box comes with it.
    """
    sampled = _sampled_lights(_lights_to_sample(objects), frames)
    reds = sampled.filter(_is_red(F.col("r"), F.col("g"), F.col("b")))
    first = reds.groupBy("image_id").agg(
        F.min(F.struct("det_idx", "x1", "y1", "x2", "y2")).alias("_first")
    )
    return first.select(
        "image_id",
        "_first.det_idx",
        "_first.x1",
        "_first.y1",
        "_first.x2",
        "_first.y2",
        geo.center_x(F.col("_first.y1"), F.col("_first.y2")).alias("light_cy"),
    )


def red_lights(colors: DataFrame) -> DataFrame:
    """Lights whose sampled colour is red: r > 120, r > g + 30 and r > b + 30."""
    return colors.filter(_is_red(F.col("r"), F.col("g"), F.col("b")))


def first_red_from_colors(objects: DataFrame, colors: DataFrame) -> DataFrame:
    """Per image, the first red light, from colours sampled when the objects were detected.

    `colors` holds image_id, det_idx, r, g, b per detection; only small rows
    are joined, and no pixels are read.
    """
    lights = kind_rows(objects, "light").select("image_id", "det_idx", "x1", "y1", "x2", "y2")
    reds = lights.join(colors.select("image_id", "det_idx", "r", "g", "b"), ["image_id", "det_idx"]).filter(
        _is_red(F.col("r"), F.col("g"), F.col("b"))
    )
    first = reds.groupBy("image_id").agg(F.min(F.struct("det_idx", "x1", "y1", "x2", "y2")).alias("_first"))
    return first.select(
        "image_id",
        "_first.det_idx",
        "_first.x1",
        "_first.y1",
        "_first.x2",
        "_first.y2",
        geo.center_x(F.col("_first.y1"), F.col("_first.y2")).alias("light_cy"),
    )


def vehicles_past_light(objects: DataFrame, first_red: DataFrame) -> DataFrame:
    """Motorcycles and cars whose bottom edge lies strictly below the first red light's centre."""
    vehicles = kind_rows(objects, "motorcycle").unionByName(kind_rows(objects, "car"))
    light = first_red.select("image_id", "light_cy")
    return (
        vehicles.join(light, "image_id")
        .filter(F.col("y2") > F.col("light_cy"))
        .select("image_id", "det_idx", "label", "conf")
    )
