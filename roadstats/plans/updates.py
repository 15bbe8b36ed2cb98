"""Reports kept up to date as the feed lands, without counting earlier days again.

What is stored is the cube of counts that every report derives from.  An update
counts the rows of the dates that have landed since, adds them to the stored cube
and writes the reports from the sum.  The cube is written last: only then do the
update's reports and log hold, so one that stopped midway is simply done again, and
no date counts twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstats import schemas
from roadstats.batches import complete_batches, read_batches, write_batch
from roadstats.operators import cleaning
from roadstats.operators.counts import TOTAL
from roadstats.plans import reports
from roadstats.workspace import checkpointed

CUBE = T.StructType().add("Location", "string").add("Violation_Type", "string").add("Hour", "integer").add("Weekday", "integer").add("n", "long")
LOG = T.StructType().add("landed_on", "date").add("n_new", "long").add(TOTAL, "long").add("n_locations", "long").add("n_hotspots", "long").add("top_location", "string")
REPORT = T.StructType().add("k1", "string").add("k2", "string").add(TOTAL, "long").add("report", "string")
EPOCH = dt.date(1970, 1, 1)


def committed(spark: SparkSession, out: str) -> list[int]:
    """The updates that hold, by the number of the last day each took in."""
    return sorted(int(path.split("/batch_id=")[1].split("/")[0]) for path in complete_batches(spark, f"{out}/cube"))


def landed_counts(feed: DataFrame, after: dt.date | None, until: dt.date | None) -> DataFrame:
    """Cubes of the feed's dates after `after` and up to `until`; rows that cleaning drops are counted as not `kept`."""
    at, midnight = F.col("received_at"), lambda day: F.lit(dt.datetime.combine(day + dt.timedelta(days=1), dt.time())).cast("timestamp_ntz")
    if after:
        feed = feed.where(at >= midnight(after))
    if until:
        feed = feed.where(at < midnight(until))
    typed = cleaning.parse_timestamps(cleaning.fill_defaults(cleaning.ingest_violation_feed(feed)))
    kept = F.col("Violation_Type").isin(*schemas.VALID_VIOLATION_TYPES)
    columns = [F.when(kept, F.col(c)).alias(c) for c in ("Location", "Violation_Type", "Timestamp")]
    return reports.count_cube(typed.select(F.to_date("received_at").alias("landed_on"), kept.alias("kept"), *columns), "landed_on", "kept")


def hotspot_log(before: DataFrame, landed: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """How the hotspot figures stood at the end of every date from `first` to `last` on which rows landed."""
    timed = F.col("Hour").isNotNull()
    dates = landed.groupBy("landed_on").agg(F.sum("n").alias("n_new"))
    earlier = before.where(timed).select(F.lit(EPOCH).alias("landed_on"), "Location", "n")
    moves = earlier.unionByName(landed.where(F.col("kept") & timed).select("landed_on", "Location", "n"))
    moves = moves.groupBy("Location", "landed_on").agg(F.sum("n").alias("n"))
    by_date = Window.partitionBy("Location").orderBy("landed_on")
    # A location's count holds from one date on which it moved until the day before the next.
    since, to = F.greatest("landed_on", F.lit(first)), F.coalesce(F.date_sub(F.lead("landed_on").over(by_date), 1), F.lit(last))
    held = moves.select("Location", F.sum("n").over(by_date).alias("n"), since.alias("since"), to.alias("to")).where("since <= to")
    known = held.select("Location", "n", F.explode(F.sequence("since", "to")).alias("landed_on")).join(dates, "landed_on")
    known = checkpointed(known.select("landed_on", "Location", "n"), "location-history")
    order = F.struct((-F.col("n")).alias("most"), F.col("Location").isNull().alias("unknown"), "Location")
    totals = known.groupBy("landed_on").agg(F.sum("n").alias(TOTAL), F.count("*").alias("n_locations"), F.min(order)["Location"].alias("top_location"))
    hot = known.join(totals, "landed_on").where(F.col("n") * F.col("n_locations") > F.col(TOTAL)).groupBy("landed_on").agg(F.count("*").alias("n_hotspots"))
    found = dates.join(totals, "landed_on", "left").join(hot, "landed_on", "left")
    return found.na.fill(0, [TOTAL, "n_locations", "n_hotspots"]).select(*LOG.names)


def update_reports(feed: DataFrame, detected: DataFrame, out: str, until: dt.date | None = None) -> DataFrame:
    """Takes in the feed rows of all dates that landed since the last update, and returns the whole log.

    `feed` is the raw feed; only rows of the new dates are read (up to `until`, to
    leave out a day that is still landing).  `detected` is the conformed detected
    table; it is not part of the feed and is counted as it stands.  `out` keeps the
    counts, the log and the reports, which `stored_reports` reads.
    """
    spark = feed.sparkSession
    done = committed(spark, out)
    before = read_batches(spark, f"{out}/cube", CUBE).where(F.col("batch_id") == (done[-1] if done else -1)).select(*CUBE.names)
    landed = checkpointed(landed_counts(feed, EPOCH + dt.timedelta(days=done[-1]) if done else None, until), "landed-counts")
    first, last = landed.agg(F.min("landed_on"), F.max("landed_on")).first()
    if last is not None:
        update = (last - EPOCH).days
        clean = before.unionByName(landed.where("kept").select(*CUBE.names)).groupBy(*CUBE.names[:-1]).agg(F.sum("n").alias("n"))
        clean = checkpointed(clean, "clean-counts")
        write_batch(reports.core_reports_of(clean.unionByName(reports.count_cube(detected))), f"{out}/core", update, ["report"])
        write_batch(reports.hotspot_reports_of(clean.where(F.col("Hour").isNotNull())), f"{out}/hotspots", update, ["report"])
        write_batch(hotspot_log(before, landed, first, last), f"{out}/log", update)
        write_batch(clean, f"{out}/cube", update)
    return read_batches(spark, f"{out}/log", LOG).where(F.col("batch_id").isin(committed(spark, out))).select(*LOG.names).orderBy("landed_on")


def stored_reports(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The 'core' or 'hotspots' reports as of the last update that holds."""
    done = committed(spark, out)
    rows = read_batches(spark, f"{out}/{name}", REPORT)
    return rows.where(F.col("batch_id") == (done[-1] if done else -1)).select(*reports.STACKED_COLUMNS)
