"""Box geometry and the spatial grid used to join boxes within an image.

Boxes are (x1, y1, x2, y2) in pixels with y pointing down.  Joining every pair
of objects within an image costs the square of the image's object count, so
the range joins use a hierarchical grid instead: a box of side up to
CELL * 2**level is filed under the (at most 2 x 2) cells of that level it
touches, and a point is filed under its one cell at every level.  Equal
(image_id, level, gx, gy) keys then bring together only objects that are near
each other, and the range test runs on those candidates alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL = 16.0  # side of the finest grid cell, in pixels
LEVELS = 12  # levels 0 .. 11: cell sides from 16 px to 32768 px


def center_x(x1: Column, x2: Column) -> Column:
    return (x1 + x2) / F.lit(2.0)


def area(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """max(0, x2 - x1) * max(0, y2 - y1)."""
    return F.greatest(x2 - x1, F.lit(0.0)) * F.greatest(y2 - y1, F.lit(0.0))


def overlap_area(a: tuple, b: tuple) -> Column:
    """Area of the intersection of two boxes given as (x1, y1, x2, y2) column tuples."""
    w = F.least(a[2], b[2]) - F.greatest(a[0], b[0])
    h = F.least(a[3], b[3]) - F.greatest(a[1], b[1])
    return F.greatest(w, F.lit(0.0)) * F.greatest(h, F.lit(0.0))


def round_half_even(v: Column) -> Column:
    """Nearest integer, exact halves to the even neighbour."""
    return F.bround(v, 0).cast("int")


def _cell_side(level: Column) -> Column:
    return F.lit(CELL) * F.pow(F.lit(2.0), level.cast("double"))


def box_level(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Smallest level whose cell side is at least the box's longer side."""
    side = F.greatest(x2 - x1, y2 - y1, F.lit(CELL))
    lvl = F.ceil(F.log2(side / F.lit(CELL)))
    return F.least(F.greatest(lvl, F.lit(0)), F.lit(LEVELS - 1)).cast("int")


def _span(lo: Column, hi: Column, side: Column) -> Column:
    return F.sequence(F.floor(lo / side), F.floor(hi / side))


def file_boxes(df: DataFrame, prefix: str = "") -> DataFrame:
    """One row per grid cell a box touches at its own level: adds level, gx, gy.

    Columns x1 .. y2 are read as `prefix + name`; the output keys are named
    `prefix + 'level'` and so on, so both sides of a self join stay distinct.
    """
    x1, y1, x2, y2 = (F.col(prefix + c) for c in ("x1", "y1", "x2", "y2"))
    lvl = box_level(x1, y1, x2, y2)
    side = _cell_side(lvl)
    return (
        df.withColumn(prefix + "level", lvl)
        .withColumn(prefix + "gx", F.explode(_span(x1, x2, side)))
        .withColumn(prefix + "gy", F.explode(_span(y1, y2, side)))
    )


def levels_by_kind(objects: DataFrame, kind: str = "kind") -> dict[str, list[int]]:
    """Grid levels occupied by each kind of object, from one small aggregate.

    The answer is bounded by kinds x LEVELS integers, so it is collected.
    """
    lvl = box_level(F.col("x1"), F.col("y1"), F.col("x2"), F.col("y2"))
    rows = objects.groupBy(kind).agg(F.collect_set(lvl).alias("levels")).collect()
    return {r[kind]: sorted(r["levels"]) for r in rows if r[kind] is not None}


def _level_list(levels: list[int] | None) -> Column:
    chosen = range(LEVELS) if levels is None else levels
    return F.array(*[F.lit(int(v)) for v in chosen]).cast("array<int>")


def file_boxes_upward(df: DataFrame, prefix: str = "", levels: list[int] | None = None) -> DataFrame:
    """Files a box under the cells it touches at its own level and the levels above.

    A box is never larger than the cells of those levels, so it touches at
    most 2 x 2 cells per level; also adds `prefix + 'own_level'`.  With
    `levels`, only those levels are used (the levels the other side of the
    join occupies), so boxes are not copied to levels nothing else uses.
    """
    x1, y1, x2, y2 = (F.col(prefix + c) for c in ("x1", "y1", "x2", "y2"))
    own = box_level(x1, y1, x2, y2)
    above = F.filter(_level_list(levels), lambda lv: lv >= own)
    out = df.withColumn(prefix + "own_level", own).withColumn(prefix + "level", F.explode(above))
    side = _cell_side(F.col(prefix + "level"))
    return out.withColumn(prefix + "gx", F.explode(_span(x1, x2, side))).withColumn(
        prefix + "gy", F.explode(_span(y1, y2, side))
    )


def file_points(df: DataFrame, x: str, y: str, prefix: str = "", levels: list[int] | None = None) -> DataFrame:
    """One row per level for a point: the cell holding (x, y) at that level.

    With `levels`, only those levels (the ones the boxes on the other side of
    the join occupy) are used.
    """
    out = df.withColumn(prefix + "level", F.explode(_level_list(levels)))
    side = _cell_side(F.col(prefix + "level"))
    return out.withColumns(
        {
            prefix + "gx": F.floor(F.col(x) / side),
            prefix + "gy": F.floor(F.col(y) / side),
        }
    )


def cell_of(v: Column, level: Column) -> Column:
    """Grid index of coordinate v at a level."""
    return F.floor(v / _cell_side(level))
