import math
import os

from pyspark.sql import functions as F

from roadstats.jobs import violations
from roadstats.operators import hotspots


def test_quantiles_within_rank_bound(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    counts = sorted(r.Total_Violations for r in hotspots.location_counts(violations.timed_clean(spark, root)).collect())
    n = len(counts)
    for row in violations.approx_location_count_quantiles(spark, root).collect():
        assert row.value in counts
        target = math.ceil(row.q * n)
        ranks = [i + 1 for i, c in enumerate(counts) if c == row.value]
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_distinct_locations_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "odd")
    timed = violations.combined(spark, root).filter(F.col("Timestamp").isNotNull())
    exact = {
        r.Date: r.n
        for r in timed.groupBy(F.to_date("Timestamp").alias("Date"))
        .agg(F.countDistinct("Location").alias("n"))
        .collect()
    }
    got = {r.Date: r.n_locations for r in violations.approx_distinct_locations_per_day(spark, root).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_report_counts_add_up(spark, data_root):
    root = os.path.join(data_root, "odd")
    total = violations.combined(spark, root).count()
    assert sum(r.Total_Violations for r in violations.count_by_hour(spark, root).collect()) == total
    assert sum(r.Total_Violations for r in violations.count_by_location(spark, root).collect()) == total
    hours = violations.count_by_hour(spark, root).collect()
    assert [r.Hour for r in hours] == [None] + sorted(r.Hour for r in hours if r.Hour is not None)
    days = [r.DayOfWeek for r in violations.count_by_weekday(spark, root).collect()]
    assert days == [None, "Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]
    wide = violations.type_by_hour(spark, root).collect()
    timed = violations.combined(spark, root).filter(F.col("Timestamp").isNotNull()).count()
    assert sum(sum(r[str(h)] for h in range(24)) for r in wide) == timed


def test_hotspots_are_strictly_above_mean(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    mean = violations.mean_per_location(spark, root).first()[0]
    hot = violations.hotspots(spark, root).collect()
    assert hot and all(r.Total_Violations > mean for r in hot)
    counts = [r.Total_Violations for r in hot]
    assert counts == sorted(counts, reverse=True)


def test_preview_is_first_ids(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    ids = sorted(r.Violation_ID for r in violations.clean_feed(spark, root).select("Violation_ID").collect())
    assert [r.Violation_ID for r in violations.preview_violations(spark, root).collect()] == ids[:5]
