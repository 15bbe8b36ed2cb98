import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.batches import complete_batches
from roadstats.jobs import violations
from roadstats.plans import reports, updates
from roadstats.sources.tables import Tables


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_updates_add_up_to_a_full_run(spark, data_root, scratch, scale):
    root = f"{data_root}/{scale}"
    feed, detected = Tables(spark, root).violation_feed(), violations.read_detected_log(spark, root)
    whole = updates.update_reports(feed, detected, f"{scratch}/whole")
    for day in ("2024-03-05", "2024-04-20", "2024-04-20"):  # the last adds nothing
        updates.update_reports(feed, detected, f"{scratch}/parts", until=dt.date.fromisoformat(day))
    parts = updates.update_reports(feed, detected, f"{scratch}/parts")
    assert rows_of(parts) == rows_of(whole)
    assert parts.agg(F.sum("n_new")).first()[0] == feed.count()
    for name, full in (("core", reports.core_report_rows(violations.combined(spark, root))), ("hotspots", reports.hotspot_report_rows(violations.timed_clean(spark, root)))):
        assert rows_of(updates.stored_reports(spark, f"{scratch}/parts", name)) == rows_of(full)


def landed(spark, day, *rows):
    """Made-up feed rows of one landing date: (place, type, event time)."""
    at = dt.datetime(2024, 3, day, 12)
    return spark.createDataFrame([("V", when, place, kind, "Car", "3", None, None, at, "f") for place, kind, when in rows], schemas.RAW_FEED_SCHEMA)


def test_figures_move_date_by_date_and_a_stopped_update_counts_once(spark, scratch, monkeypatch):
    none, t = spark.createDataFrame([], schemas.VIOLATION_SCHEMA), "2024-03-01 10:00:00"
    feed = landed(spark, 2, ("a", "Juggling", t), ("a", "Speeding", None))  # nothing that counts
    feed = feed.union(landed(spark, 3, ("b", "Speeding", t), ("a", "Speeding", t), (None, "Speeding", t), (None, "Speeding", t)))
    first = updates.update_reports(feed, none, scratch)
    assert rows_of(first) == [(dt.date(2024, 3, 2), 2, 0, 0, 0, None), (dt.date(2024, 3, 3), 4, 4, 3, 1, None)]

    feed = feed.union(landed(spark, 6, ("b", "Speeding", t), ("b", "Red Light", t), ("a", "Speeding", t)))
    write = updates.write_batch

    def stop(rows, table, *more):
        if table.endswith("/cube"):
            raise RuntimeError("stopped before the end, for this test")
        write(rows, table, *more)

    monkeypatch.setattr(updates, "write_batch", stop)
    with pytest.raises(RuntimeError):
        updates.update_reports(feed, none, scratch)
    monkeypatch.setattr(updates, "write_batch", write)
    assert updates.stored_reports(spark, scratch, "hotspots").where("report = 'hotspots'").count() == 1 and len(complete_batches(spark, f"{scratch}/log")) == 2

    feed = feed.union(landed(spark, 7, ("a", "Wrong Lane", t), ("a", "Speeding", t)))
    assert rows_of(updates.update_reports(feed, none, scratch))[2:] == [(dt.date(2024, 3, 6), 3, 7, 3, 1, "b"), (dt.date(2024, 3, 7), 2, 9, 3, 1, "a")]


def test_an_update_filters_the_scan_by_landing_time(spark, data_root):
    feed = Tables(spark, f"{data_root}/sf0.001").violation_feed()
    plan = updates.landed_counts(feed, dt.date(2024, 5, 1), None)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(received_at,2024-05-02T00:00)" in plan


def test_an_empty_feed_has_no_log(spark, scratch):
    empty = spark.createDataFrame([], schemas.RAW_FEED_SCHEMA)
    assert updates.update_reports(empty, spark.createDataFrame([], schemas.VIOLATION_SCHEMA), scratch).count() == 0
    assert updates.stored_reports(spark, scratch, "core").count() == 0
