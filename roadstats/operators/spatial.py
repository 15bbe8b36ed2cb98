"""Range joins between objects of the same image, on the hierarchical grid.

Instead of pairing every object of an image with every other (quadratic in
the number of objects per image, and unbounded for a crowded image), each join
keys both sides by (image_id, level, gx, gy) cells of `functions.geometry`, so
only objects close to each other meet and the exact geometric test runs on
those candidates.  Each join is an ordinary shuffled equi-join, which adaptive
execution can split when one image is much larger than the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions import geometry as geo
from roadstats.operators.detections import kind_rows, with_kind

MIN_HELMET_RATIO = 0.02


def _prefixed(df: DataFrame, prefix: str, cols: list[str]) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in cols])


def _person_centres(objects: DataFrame) -> DataFrame:
    persons = kind_rows(objects, "person")
    return persons.select(
        "image_id",
        "det_idx",
        "conf",
        "x1",
        "y1",
        "x2",
        "y2",
        geo.center_x(F.col("x1"), F.col("x2")).alias("cx"),
        geo.center_x(F.col("y1"), F.col("y2")).alias("cy"),
    )


def _motorcycles(objects: DataFrame) -> DataFrame:
    return _prefixed(
        kind_rows(objects, "motorcycle"),
        "m_",
        ["image_id", "det_idx", "conf", "x1", "y1", "x2", "y2"],
    )


def object_levels(objects: DataFrame) -> dict[str, list[int]]:
    """Grid levels per object kind; pass the result to several joins to look them up once."""
    return geo.levels_by_kind(with_kind(objects))


def _filed_points_and_motorcycles(objects: DataFrame, levels: dict) -> tuple[DataFrame, DataFrame]:
    """Person centres filed at the levels motorcycles occupy, and the filed motorcycles."""
    motos = _motorcycles(objects)
    points = geo.file_points(
        _person_centres(objects), "cx", "cy", prefix="p_", levels=levels.get("motorcycle", [])
    )
    return points, geo.file_boxes(motos, prefix="m_")


def _same_cell(left: str, right: str) -> F.Column:
    return (
        (F.col(left + "image_id") == F.col(right + "image_id"))
        & (F.col(left + "level") == F.col(right + "level"))
        & (F.col(left + "gx") == F.col(right + "gx"))
        & (F.col(left + "gy") == F.col(right + "gy"))
    )


def _centre_inside_motorcycle() -> F.Column:
    return (
        (F.col("m_x1") <= F.col("cx"))
        & (F.col("cx") <= F.col("m_x2"))
        & (F.col("m_y1") <= F.col("cy"))
        & (F.col("cy") <= F.col("m_y2"))
    )


def _riders_with_boxes(objects: DataFrame, levels: dict) -> DataFrame:
    points, motos = _filed_points_and_motorcycles(objects, levels)
    points = points.withColumnRenamed("image_id", "p_image_id")
    hits = points.join(
        motos,
        _same_cell("p_", "m_") & _centre_inside_motorcycle(),
        "left_semi",
    )
    # A person inside motorcycles of several levels matches once per level.
    return hits.select(
        F.col("p_image_id").alias("image_id"), "det_idx", "conf", "x1", "y1", "x2", "y2"
    ).dropDuplicates(["image_id", "det_idx"])


def riders(objects: DataFrame, levels: dict | None = None) -> DataFrame:
    """Persons whose box centre lies in some motorcycle box of the image, edges included.

    One row per person, however many motorcycles hold its centre.
    """
    levels = levels if levels is not None else object_levels(objects)
    return _riders_with_boxes(objects, levels).select("image_id", "det_idx", "conf")


def riders_per_motorcycle(objects: DataFrame, levels: dict | None = None) -> DataFrame:
    """Every motorcycle with the number of person centres inside its box (0 if none).

    A person counts for every motorcycle that holds its centre.
    """
    levels = levels if levels is not None else object_levels(objects)
    points, motos = _filed_points_and_motorcycles(objects, levels)
    points = points.select(
        F.col("image_id").alias("p_image_id"), F.col("det_idx").alias("p_det_idx"), "cx", "cy",
        "p_level", "p_gx", "p_gy",
    )
    joined = motos.join(
        points, _same_cell("m_", "p_") & _centre_inside_motorcycle(), "left"
    )
    return joined.groupBy(
        F.col("m_image_id").alias("image_id"),
        F.col("m_det_idx").alias("det_idx"),
        F.col("m_conf").alias("conf"),
    ).agg(F.count("p_det_idx").alias("n_riders"))


def _overlap_pairs(persons: DataFrame, helmets: DataFrame, levels: dict) -> DataFrame:
    """Person-helmet pairs of one image whose boxes intersect with positive area.

    The smaller box of a pair (lower level) is filed at every level from its
    own upward, the larger one at its own level only, so each pair meets in
    the larger box's level; of the cells they share there, only the one
    holding the intersection's top-left corner keeps the pair.
    """
    cols = ["image_id", "det_idx", "x1", "y1", "x2", "y2"]
    p = _prefixed(persons, "p_", cols)
    h = _prefixed(helmets, "h_", cols)

    def corner_cell(level: F.Column) -> F.Column:
        return (F.col("p_gx") == geo.cell_of(F.greatest("p_x1", "h_x1"), level)) & (
            F.col("p_gy") == geo.cell_of(F.greatest("p_y1", "h_y1"), level)
        )

    p_box = (F.col("p_x1"), F.col("p_y1"), F.col("p_x2"), F.col("p_y2"))
    h_box = (F.col("h_x1"), F.col("h_y1"), F.col("h_x2"), F.col("h_y2"))
    positive = geo.overlap_area(p_box, h_box) > 0

    # Copies go only to levels where the other side has boxes of its own
    # (for a subset of persons, the levels of all persons still cover it).
    p_levels, h_levels = levels.get("person", []), levels.get("helmet", [])
    # Person no larger than the helmet: person filed upward, helmet at its level.
    small_person = geo.file_boxes_upward(p, "p_", h_levels).join(
        geo.file_boxes(h, "h_"),
        _same_cell("p_", "h_") & (F.col("p_own_level") <= F.col("h_level")) & positive
        & corner_cell(F.col("h_level")),
    )
    # Helmet strictly smaller than the person: helmet filed upward.
    small_helmet = geo.file_boxes(p, "p_").join(
        geo.file_boxes_upward(h, "h_", p_levels),
        _same_cell("p_", "h_") & (F.col("h_own_level") < F.col("p_level")) & positive
        & corner_cell(F.col("p_level")),
    )
    out_cols = [
        F.col("p_image_id").alias("image_id"),
        F.col("p_det_idx").alias("person_idx"),
        F.col("h_det_idx").alias("helmet_idx"),
        geo.overlap_area(p_box, h_box).alias("overlap"),
        (geo.overlap_area(p_box, h_box) / F.greatest(geo.area(*p_box), F.lit(1.0))).alias("ratio"),
    ]
    return small_person.select(*out_cols).unionByName(small_helmet.select(*out_cols))


def box_overlaps(objects: DataFrame, levels: dict | None = None) -> DataFrame:
    """Every intersecting person-helmet pair of an image: overlap area and its
    ratio to the person's area (at least 1 pixel)."""
    levels = levels if levels is not None else object_levels(objects)
    return _overlap_pairs(kind_rows(objects, "person"), kind_rows(objects, "helmet"), levels)


def unhelmeted_riders(
    objects: DataFrame, min_ratio: float = MIN_HELMET_RATIO, levels: dict | None = None
) -> DataFrame:
    """Riders that no helmet covers by more than `min_ratio` of the rider's box."""
    levels = levels if levels is not None else object_levels(objects)
    rider_boxes = _riders_with_boxes(objects, levels)
    covered = _overlap_pairs(rider_boxes, kind_rows(objects, "helmet"), levels).filter(
        F.col("ratio") > F.lit(float(min_ratio))
    )
    return rider_boxes.select("image_id", "det_idx", "conf").join(
        covered.select("image_id", F.col("person_idx").alias("det_idx")),
        ["image_id", "det_idx"],
        "left_anti",
    )
