"""Camera-derived violations matched to the nearest feed report of the same offence at the same place.

A busy location may hold a large share of all rows, so no task sorts a whole
location.  Rows meet in blocks of one location, offence and hour.  The last and the
first report of every block, a small table, tell each block what lies before and
after it, at any distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.parsing import wall_clock_micros

# Stored type of a derived violation -> the feed's type for the same offence.
SAME_OFFENCE = {"No Helmet": "No Helmet", "Red Light Jumping": "Red Light"}
BLOCK = 3_600_000_000  # microseconds
PLACE = ["Location", "offence"]


def _last_before(column: str, key: list[str], order: list[Column], but_own: bool = False) -> Column:
    """The last non-null value of `column` so far in `order`."""
    return F.last(column, ignorenulls=True).over(Window.partitionBy(*key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1 if but_own else 0))


def match_camera_to_feed(detected: DataFrame, clean: DataFrame) -> DataFrame:
    """Every row of `detected` with the id and time of its nearest report in `clean` and the seconds between.

    Of reports equally near the earlier is taken, then the smallest Violation_ID.
    Rows without a time or place, of another offence, or without any report to fit have
    nulls.  Repeated rows are all kept, and a report may serve several rows.
    """
    kinds = F.create_map(*[F.lit(x) for pair in SAME_OFFENCE.items() for x in pair])
    own = F.struct("Violation_ID", "Timestamp", "Location", "Violation_Type").alias("row")
    rows = detected.select(own, "Location", kinds[F.col("Violation_Type")].alias("offence"), wall_clock_micros(F.col("Timestamp")).alias("at"))
    can_fit = F.col("Location").isNotNull() & F.col("offence").isNotNull() & F.col("at").isNotNull()

    reports = clean.where(F.col("Violation_Type").isin(*SAME_OFFENCE.values()) & F.col("Timestamp").isNotNull() & F.col("Location").isNotNull())
    reports = reports.groupBy("Location", F.col("Violation_Type").alias("offence"), "Timestamp").agg(F.min("Violation_ID").alias("id"))
    report = F.struct(wall_clock_micros(F.col("Timestamp")).alias("at"), "id", F.col("Timestamp").alias("time")).alias("report")
    both = reports.select(F.lit(None).cast(rows.schema["row"].dataType).alias("row"), *PLACE, report, wall_clock_micros(F.col("Timestamp")).alias("at"))
    both = both.unionByName(rows.where(can_fit), allowMissingColumns=True).withColumn("block", F.floor(F.col("at") / BLOCK))

    # What each block finds before and after it: a row for each block, few beside the reports.
    blocks = both.groupBy(*PLACE, "block").agg(F.min("report").alias("first"), F.max("report").alias("last"))
    blocks = blocks.select(
        *PLACE,
        "block",
        _last_before("last", PLACE, [F.col("block")], but_own=True).alias("earlier"),
        _last_before("first", PLACE, [F.col("block").desc()], but_own=True).alias("later"),
    )
    key = [*PLACE, "block"]
    is_row = F.col("report").isNull()
    near = both.select(
        "*",
        _last_before("report", key, [F.col("at"), is_row]).alias("before"),
        _last_before("report", key, [F.col("at").desc(), is_row]).alias("after"),
    )
    near = near.where(is_row).join(blocks, key, "left")
    before, after = F.coalesce("before", "earlier"), F.coalesce("after", "later")
    earlier_is_nearer = F.coalesce(F.col("at") - before["at"] <= after["at"] - F.col("at"), before.isNotNull())
    taken = near.select("row", "at", F.when(earlier_is_nearer, before).otherwise(after).alias("report"))
    taken = taken.unionByName(rows.where(~can_fit).select("row", "at"), allowMissingColumns=True)
    gap = F.abs(F.col("at") - F.col("report.at")) / 1_000_000
    return taken.select("row.*", F.col("report.id").alias("feed_id"), F.col("report.time").alias("feed_time"), gap.alias("gap_seconds"))
