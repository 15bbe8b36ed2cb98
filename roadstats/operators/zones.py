"""Areas of the density map: zones of dense cells that touch, and posts that cover the most violations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.operators.hotspots import above_mean
from roadstats.workspace import checkpointed


AROUND = [(y, x) for y in (-1, 0, 1) for x in (-1, 0, 1)]


def touching(cells: DataFrame) -> DataFrame:
    """Pairs (a, b) of different cells that share an edge or a corner, each pair both ways."""
    steps = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y, x in AROUND if (y, x) != (0, 0)])
    near = cells.select(F.col("cell").alias("a"), F.explode(steps).alias("step"))
    beside = F.struct((F.col("a.lat_cell") + F.col("step.y")).alias("lat_cell"), (F.col("a.lon_cell") + F.col("step.x")).alias("lon_cell"))
    return near.select("a", beside.alias("cell")).join(cells.select("cell"), "cell").select("a", F.col("cell").alias("b"))


def join_groups(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Each `cell` with a `group` that is the same for all cells chained together by `links` (a, b), given both ways.

    In every round each group joins the neighbour with the smallest hash, or stays
    if its own is smaller, and links within a group go.  Hashes differ from round to
    round, so a constant share of the groups goes each time: a chain of n cells
    takes about log n rounds, however it runs.
    """
    grouped, turn = cells.select("cell", F.col("cell").alias("group")), 0
    while not links.isEmpty():
        hashed = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("hash"), F.col(c).alias("group"))
        nearest = links.groupBy("a").agg(F.min(hashed("b")).alias("b"))
        moves = checkpointed(nearest.select(F.col("a").alias("old"), F.least("b", hashed("a"))["group"].alias("new")), "zone-moves")
        grouped = grouped.join(moves, F.col("group") == F.col("old"), "left").select("cell", F.coalesce("new", "group").alias("group"))
        for end in ("a", "b"):
            links = links.join(moves, F.col(end) == F.col("old")).withColumn(end, F.col("new")).select("a", "b")
        grouped, links = checkpointed(grouped, "zone-cells"), checkpointed(links.where("a != b").distinct(), "zone-links")
        turn += 1
    return grouped


def hotspot_zones(density: DataFrame) -> DataFrame:
    """Zones of touching cells counted above the mean of all occupied cells.

    `density` has lat_cell, lon_cell and Count.  A zone is named by its first cell,
    by latitude and then longitude, and has its number of cells and their rows.
    """
    cells = density.select(F.struct("lat_cell", "lon_cell").alias("cell"), "Count")
    dense = checkpointed(above_mean(checkpointed(cells, "density"), "Count"), "dense-cells")
    zones = dense.join(join_groups(dense, checkpointed(touching(dense), "zone-links")), "cell").groupBy("group")
    found = zones.agg(F.min("cell").alias("first"), F.count("*").alias("n_cells"), F.sum("Count").alias("Total_Violations"))
    return found.select("first.lat_cell", "first.lon_cell", "n_cells", "Total_Violations").orderBy("lat_cell", "lon_cell")


def patrol_posts(density: DataFrame, n: int = 5) -> DataFrame:
    """Up to `n` cells from which patrols cover the most rows, each with the eight cells around it.

    Every post is the one that adds the most rows not covered yet, ties going to
    the smallest latitude and then longitude.  `n_new` is what it adds,
    `covered_share` the part of all rows covered so far.
    """
    cells = checkpointed(density.select("lat_cell", "lon_cell", "Count"), "density")
    total = cells.agg(F.sum("Count")).first()[0]
    steps = F.explode(F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y, x in AROUND])).alias("step")
    open_cells, posts, covered = cells, [], 0
    while len(posts) < n:
        spread = open_cells.select("lat_cell", "lon_cell", "Count", steps)
        post = [(F.col(c) + F.col(f"step.{k}")).alias(c) for c, k in (("lat_cell", "y"), ("lon_cell", "x"))]
        seen = spread.select(*post, "Count").groupBy("lat_cell", "lon_cell").agg(F.sum("Count").alias("n_new"))
        best = seen.join(cells.select("lat_cell", "lon_cell"), ["lat_cell", "lon_cell"], "left_semi").orderBy(F.desc("n_new"), "lat_cell", "lon_cell").first()
        if best is None:
            break
        covered += best["n_new"]
        posts.append((len(posts) + 1, best["lat_cell"], best["lon_cell"], best["n_new"], covered / total))
        near = (F.abs(F.col("lat_cell") - best["lat_cell"]) <= 1) & (F.abs(F.col("lon_cell") - best["lon_cell"]) <= 1)
        open_cells = open_cells.where(~near)
    return density.sparkSession.createDataFrame(posts, "post int, lat_cell long, lon_cell long, n_new long, covered_share double")
