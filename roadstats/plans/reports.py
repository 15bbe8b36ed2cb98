"""The core and hotspot report sets, each computed in one pass over its input.

Rows are counted once by location, type, hour and weekday, with a map-side partial
step.  That small cube holds all that the reports need: each of its cells then feeds
every report, so the rows themselves are scanned and counted once however many
reports there are, and the cubes of separate batches can be added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions.calendar import window_start
from roadstats.operators.counts import HOURS, TOTAL
from roadstats.operators.hotspots import above_mean
from roadstats.sinks.files import write_reports
from roadstats.workspace import checkpointed

DAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
STACKED_COLUMNS = ["report", "k1", "k2", TOTAL]


def _key(report: str, k1: F.Column, k2: F.Column | None = None) -> F.Column:
    return F.struct(
        F.lit(report).alias("report"),
        k1.cast("string").alias("k1"),
        (k2.cast("string") if k2 is not None else F.lit(None).cast("string")).alias("k2"),
    )


def count_cube(violations: DataFrame, *more: str) -> DataFrame:
    """Rows counted as `n` by Location, Violation_Type, Hour and Weekday (1 is Sunday), and by `more` columns."""
    ts = F.col("Timestamp")
    keys = [*more, "Location", "Violation_Type", F.hour(ts).alias("Hour"), F.dayofweek(ts).alias("Weekday")]
    return violations.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def _stacked_counts(cube: DataFrame, keys: list[F.Column]) -> DataFrame:
    counted = (
        cube.select("n", F.explode(F.array(*keys)).alias("_k"))
        .select("n", "_k.report", "_k.k1", "_k.k2")
        .groupBy("report", "k1", "k2")
        .agg(F.sum("n").alias(TOTAL))
    )
    return checkpointed(counted)


def _top(rows: DataFrame, n: int) -> DataFrame:
    return rows.orderBy(F.col(TOTAL).desc(), F.col("k1").asc_nulls_last()).limit(n)


def core_report_rows(combined: DataFrame, top_n: int = 5) -> DataFrame:
    """The six core reports over the combined violations, stacked as (report, k1, k2, count)."""
    return core_reports_of(count_cube(combined), top_n)


def core_reports_of(cube: DataFrame, top_n: int = 5) -> DataFrame:
    """The six core reports from the counts of `count_cube`.

    agg_by_hour, agg_by_dow, agg_by_type, xtab_type_by_hour (every type x 24
    hours, zeros included), agg_by_location and top_locations.
    """
    hour, weekday = F.col("Hour"), F.col("Weekday")
    # Tested first: element_at takes a null position for one that is never null.
    day = F.when(weekday.isNotNull(), F.element_at(F.array(*map(F.lit, DAYS)), weekday))
    counted = _stacked_counts(
        cube,
        [
            _key("agg_by_hour", hour),
            _key("agg_by_dow", day),
            _key("agg_by_type", F.col("Violation_Type")),
            _key("xtab_type_by_hour", F.col("Violation_Type"), hour),
            _key("agg_by_location", F.col("Location")),
        ],
    )
    plain = counted.filter(F.col("report") != "xtab_type_by_hour")
    cells = counted.filter((F.col("report") == "xtab_type_by_hour") & F.col("k2").isNotNull())
    # Every type meets every hour; the grid is types x 24, built from aggregated rows.
    grid = counted.filter(F.col("report") == "agg_by_type").select(
        F.lit("xtab_type_by_hour").alias("report"),
        F.col("k1"),
        F.explode(F.array(*[F.lit(str(h)) for h in HOURS])).alias("k2"),
    )
    xtab = grid.join(cells, ["report", "k1", "k2"], "left").select(
        "report", "k1", "k2", F.coalesce(F.col(TOTAL), F.lit(0)).alias(TOTAL)
    )
    top = _top(counted.filter(F.col("report") == "agg_by_location"), top_n).withColumn(
        "report", F.lit("top_locations")
    )
    return plain.unionByName(xtab).unionByName(top.select(*STACKED_COLUMNS))


def hotspot_report_rows(timed: DataFrame, width: int = 3) -> DataFrame:
    """The five hotspot reports over timed clean violations, stacked."""
    return hotspot_reports_of(count_cube(timed), width)


def hotspot_reports_of(cube: DataFrame, width: int = 3) -> DataFrame:
    """The five hotspot reports from the counts of `count_cube`, of timed rows only.

    violations_by_3hr_window, violations_by_daytype, type_vs_timewindow,
    violations_by_location and hotspots (locations above the mean count).
    """
    window = window_start(F.col("Hour"), width)
    day = F.when(F.col("Weekday").isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))
    counted = _stacked_counts(
        cube,
        [
            _key("violations_by_3hr_window", window),
            _key("violations_by_daytype", day),
            _key("type_vs_timewindow", F.col("Violation_Type"), window),
            _key("violations_by_location", F.col("Location")),
        ],
    )
    by_location = counted.filter(F.col("report") == "violations_by_location")
    hot = above_mean(by_location).withColumn("report", F.lit("hotspots"))
    return counted.unionByName(hot.select(*STACKED_COLUMNS))


def write_report_set(stacked: DataFrame, root: str, mode: str = "errorifexists") -> DataFrame:
    """Writes each report to `root/report=<name>` (with mode="overwrite", replacing
    earlier output); returns them as read back."""
    return write_reports(stacked, root, mode=mode).select(*STACKED_COLUMNS)
