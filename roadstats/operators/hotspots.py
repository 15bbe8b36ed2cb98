"""Hotspots: locations whose count is above the mean count per location.

The mean is a scalar subquery over the per-location counts, so Spark computes
it with a distributed aggregate and the filter runs on the executors; nothing
passes through the driver.  The counts feed both the mean and the filter, so
they are computed once and checkpointed rather than read from the input twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.operators.counts import TOTAL, largest_first
from roadstats.operators.filters import severity_test, type_test
from roadstats.workspace import checkpointed

QUANTILES = (0.5, 0.9, 0.99)
PERIOD = dt.timedelta(days=28)


def location_counts(timed: DataFrame) -> DataFrame:
    return timed.groupBy("Location").agg(F.count(F.lit(1)).alias(TOTAL))


def mean_per_location(timed: DataFrame) -> DataFrame:
    """One row: the mean of the per-location counts (null when there are no rows)."""
    return location_counts(timed).agg(F.avg(TOTAL).cast("double").alias("Mean_Per_Location"))


def above_mean(counts: DataFrame, count: str = TOTAL) -> DataFrame:
    """Rows of a count table strictly above the table's mean count."""
    mean = counts.agg(F.avg(count)).scalar()
    return counts.filter(F.col(count) > mean)


def hotspots(timed: DataFrame) -> DataFrame:
    """Locations with more rows than the mean per location, largest first."""
    return largest_first(above_mean(checkpointed(location_counts(timed))), "Location")


def hotspots_by_window(windowed: DataFrame) -> DataFrame:
    """Per Hour_Window, the locations counted strictly above that window's mean.

    The window means form a table of at most 24 rows (one per window start),
    so joining them back is a broadcast of a fixed, tiny size.
    """
    counts = checkpointed(
        windowed.groupBy("Hour_Window", "Location").agg(F.count(F.lit(1)).alias(TOTAL))
    )
    means = counts.groupBy("Hour_Window").agg(F.avg(TOTAL).alias("_mean"))
    return (
        counts.join(F.broadcast(means), "Hour_Window")
        .filter(F.col(TOTAL) > F.col("_mean"))
        .select("Hour_Window", "Location", TOTAL)
        .orderBy("Hour_Window", F.col(TOTAL).desc(), F.col("Location").asc_nulls_last())
    )


def approx_location_count_quantiles(
    timed: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of the per-location counts.

    percentile_approx keeps a mergeable summary per partition; its rank error
    is at most 1/accuracy of the number of locations, and every answer is one
    of the observed counts.
    """
    qs = [float(q) for q in quantiles]
    summary = location_counts(timed).agg(
        F.percentile_approx(TOTAL, qs, accuracy).alias("values")
    )
    return summary.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("values").alias("value"))
        )
    ).select(F.col("q").cast("double"), F.col("value").cast("bigint"))


def approx_distinct_locations_per_day(timed: DataFrame, rsd: float | None = None) -> DataFrame:
    """Per calendar date, the number of distinct non-null locations.

    By default the count is exact and still cheap: the first aggregate keeps
    one row per (date, location) pair with a map-side step, and dates times
    locations stay few however many rows there are.  A HyperLogLog++ sketch
    (`rsd` given) is smaller again, but on a day with a few dozen locations a
    single register collision already moves it by several percent.
    """
    day = F.to_date("Timestamp").alias("Date")
    if rsd is not None:
        counted = timed.groupBy(day).agg(F.approx_count_distinct("Location", rsd).alias("n_locations"))
    else:
        # count() skips the null location, so a day with only null locations gives 0.
        pairs = timed.select(day, "Location").distinct()
        counted = pairs.groupBy("Date").agg(F.count("Location").alias("n_locations"))
    return counted.orderBy("Date")


def hotspot_changes(
    violations: DataFrame,
    types: Sequence[str] | None = None,
    lo: int = 1,
    hi: int = 5,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
) -> DataFrame:
    """Each location's count from `start` to `end` beside that of the equally long period before.

    `end` is by default the last date of all `violations`, `start` 27 days earlier.
    A location is a hotspot of a period if its count is above the mean of the
    locations with rows in it; `status` says whether it is one now only ('new'),
    was one before only ('ended'), both ('lasting') or neither ('none').  Types and
    severities are chosen as on the dashboard.

    The rows are read once, for a count of each location and day; the last date and
    both periods come from those.
    """
    chosen = F.count_if(type_test(types) & severity_test(lo, hi)).alias("n")
    daily = checkpointed(violations.groupBy("Location", F.to_date("Timestamp").alias("Date")).agg(chosen), "daily-counts")
    start, end = (dt.date.fromisoformat(x) if isinstance(x, str) else x for x in (start, end))
    end = end or daily.agg(F.max("Date")).first()[0]
    start = start or (end and end - PERIOD + dt.timedelta(days=1))
    if end and start > end:
        raise ValueError("the period ends before it starts")
    before = start and start - (end - start) - dt.timedelta(days=1)

    within = lambda a, b: F.col("Date").between(F.lit(a).cast("date"), F.lit(b).cast("date"))
    total = lambda test, name: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0)).alias(name)
    now = within(start, end)
    counts = daily.where((F.col("n") > 0) & within(before, end)).groupBy("Location")
    counts = checkpointed(counts.agg(total(now, "current_count"), total(~now, "previous_count")), "period-counts")
    means = counts.agg(*[F.avg(F.nullif(F.col(c), F.lit(0))).alias(f"mean_{c}") for c in ("current_count", "previous_count")])
    hot, was_hot = (F.coalesce(F.col(c) > F.col(f"mean_{c}"), F.lit(False)) for c in ("current_count", "previous_count"))
    status = F.when(hot & was_hot, "lasting").when(hot, "new").when(was_hot, "ended").otherwise("none")
    change = F.col("current_count") - F.col("previous_count")
    # The means are a single row.
    return counts.crossJoin(F.broadcast(means)).select("Location", "current_count", "previous_count", change.alias("change"), status.alias("status"))
