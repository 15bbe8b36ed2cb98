"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.workspace import checkpointed


def _with_smallest(links: DataFrame) -> DataFrame:
    """Each link (a, b) with `m`, the smallest b that its a is linked to."""
    return links.join(links.groupBy("a").agg(F.min("b").alias("m")).hint("merge"), "a")


def _ends(*ends: tuple[str, str]) -> F.Column:
    return F.inline(F.array(*[F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ends]))


def _to_smallest(links: DataFrame) -> DataFrame:
    """Move links (a, b), all with a > b, to the smallest nodes near by.

    First each node's larger neighbours go to the smallest of its neighbours and
    itself (the large star), then its smaller neighbours and itself do (the small star).
    """
    around = _with_smallest(links.select(_ends(("a", "b"), ("b", "a")))).where("b > a")
    moved = _with_smallest(around.select(F.col("b").alias("a"), F.least("a", "m").alias("b")))
    return moved.select(_ends(("b", "m"), ("a", "m"))).where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    `links` has two columns of longs; direction and repeats don't matter, and
    rows with a null or with equal ends link nothing.  Large and small stars
    alternate until nothing moves, which takes a number of passes that grows
    with the logarithm of the longest chain.  Each pass is saved in the shared
    folder, so none is computed twice and a lost executor costs one pass.  Tables
    are joined by shuffles alone: saved links take little room in files but much in
    memory, where Spark would send them whole through the driver.
    """
    a, b = links.columns
    start = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    state, before = checkpointed(start, "links"), None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state, before = checkpointed(_to_smallest(state), "links"), now
