import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.operators.filters import filter_violations
from roadstats.batches import complete_batches
from roadstats.plans.images import append_detected_violations
from roadstats.sinks import files
from roadstats.sources.tables import scan_detected_log, scan_optional

EXPORT_ROWS = [
    # made-up rows with awkward text: commas, quotes, line breaks, blanks, non-ASCII
    ("V1", dt.datetime(2024, 3, 1, 1, 2, 3, 4), 'Main St, "North"', "Speeding", "Car", 3, None, None),
    ("V2", dt.datetime(2024, 3, 2, 0, 0, 0), "Ringstraße\nGate 2 ", "Red Light", "", 1, None, None),
    ("V3", dt.datetime(2024, 3, 2, 23, 59, 59, 999999), None, "No Helmet", None, 5, None, None),
    ("V3", dt.datetime(2024, 3, 2, 23, 59, 59, 999999), None, "No Helmet", None, 5, None, None),
]


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("export", [files.export_csv, files.export_json])
def test_exports_read_back_as_written(spark, scratch, export):
    rows = filter_violations(spark.createDataFrame(EXPORT_ROWS, schemas.VIOLATION_SCHEMA))
    back = export(rows, os.path.join(scratch, "out"))
    assert _rows(back) == _rows(rows)


def test_csv_export_layout(spark, scratch):
    rows = filter_violations(spark.createDataFrame(EXPORT_ROWS[:1], schemas.VIOLATION_SCHEMA))
    path = os.path.join(scratch, "csv")
    files.export_csv(rows, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert text.splitlines()[0] == "Violation_ID,Timestamp,Location,Violation_Type,Vehicle_Type,Severity,Date,Hour,DayOfWeek"
    assert '"Main St, ""North"""' in text and "2024-03-01 01:02:03.000004" in text


def test_json_export_keeps_nulls(spark, scratch):
    rows = filter_violations(spark.createDataFrame(EXPORT_ROWS[2:3], schemas.VIOLATION_SCHEMA))
    path = os.path.join(scratch, "json")
    files.export_json(rows, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in os.listdir(path) if f.endswith(".json"))
    assert '"Location":null' in text and '"Timestamp":"2024-03-02T23:59:59.999999"' in text


def test_verified_write_round_trips(spark, scratch):
    df = spark.createDataFrame(EXPORT_ROWS, schemas.VIOLATION_SCHEMA)
    back = files.write_verified_parquet(df, os.path.join(scratch, "t"))
    assert _rows(back) == _rows(df)
    with pytest.raises(Exception):
        files.write_verified_parquet(df.limit(1), os.path.join(scratch, "t"))
    with pytest.raises(ValueError):
        files.write_verified_parquet(df, os.path.join(scratch, "t"), mode="append")
    again = files.write_verified_parquet(df.limit(1), os.path.join(scratch, "t"), mode="overwrite")
    assert again.count() == 1  # replaced, not added to


def test_append_creates_keeps_and_skips_empty(spark, scratch):
    table = os.path.join(scratch, "detected")
    batch = spark.createDataFrame(
        [("a", "2024-03-01T00:00:00", "L", "No Helmet", "Motorbike", 3)], schemas.DETECTED_LOG_SCHEMA
    )
    assert append_detected_violations(batch.limit(0), table) is False
    assert not os.path.exists(table)
    append_detected_violations(batch, table)
    append_detected_violations(batch, table)
    stored = scan_detected_log(spark, table)
    assert stored.count() == 2 and stored.schema == schemas.DETECTED_LOG_SCHEMA


def test_half_written_batch_is_ignored_and_repeated_once(spark, scratch):
    table = os.path.join(scratch, "detected")
    row = ("2024-03-01T00:00:00", "L", "No Helmet", "Motorbike", 3)
    first = spark.createDataFrame([("a", *row)], schemas.DETECTED_LOG_SCHEMA)
    second = spark.createDataFrame([("b", *row), ("c", *row)], schemas.DETECTED_LOG_SCHEMA)
    first.write.parquet(table)  # a plain table, as other tools write it
    append_detected_violations(second, table, batch_id=2)
    # as if the job had stopped while its files were moved into place
    os.rename(os.path.join(complete_batches(spark, table, 2)[0].removeprefix("file:"), "_SUCCESS"), os.path.join(scratch, "marker"))
    assert [r.Violation_ID for r in scan_detected_log(spark, table).collect()] == ["a"]
    for _ in range(2):
        append_detected_violations(second, table, batch_id=2)
    assert sorted(r.Violation_ID for r in scan_detected_log(spark, table).collect()) == ["a", "b", "c"]


def test_missing_table_reads_empty_other_errors_raise(spark, scratch):
    empty = scan_optional(spark, os.path.join(scratch, "absent"), schemas.DETECTED_LOG_SCHEMA)
    assert empty.count() == 0 and empty.schema == schemas.DETECTED_LOG_SCHEMA
    bad = os.path.join(scratch, "not-parquet")
    os.makedirs(bad)
    with open(os.path.join(bad, "part-0.parquet"), "w") as fh:
        fh.write("this is not parquet")
    with pytest.raises(Exception):
        scan_optional(spark, bad, schemas.DETECTED_LOG_SCHEMA).collect()


def test_report_set_writes_one_folder_per_report(spark, scratch):
    from roadstats.plans.reports import core_report_rows, write_report_set

    df = spark.createDataFrame(EXPORT_ROWS, schemas.VIOLATION_SCHEMA)
    root = os.path.join(scratch, "reports")
    back = write_report_set(core_report_rows(df), root)
    folders = sorted(d for d in os.listdir(root) if d.startswith("report="))
    assert folders == [f"report={n}" for n in sorted(
        ["agg_by_hour", "agg_by_dow", "agg_by_type", "xtab_type_by_hour", "agg_by_location", "top_locations"]
    )]
    xtab = back.filter(F.col("report") == "xtab_type_by_hour")
    assert xtab.count() == 3 * 24


def test_jobs_replace_their_earlier_output(spark, scratch, data_root):
    from roadstats.jobs import reports, violations

    small, odd = os.path.join(data_root, "sf0.001"), os.path.join(data_root, "odd")
    for job, table in ((violations.clean_violations, "clean"), (violations.rejected_feed_rows, "rejected"), (reports.hotspot_reports, None)):
        out = scratch if table else os.path.join(scratch, "hotspots")
        first = job(spark, small, out).count()
        second = job(spark, odd, out).count()
        stored = spark.read.parquet(os.path.join(out, table) if table else out)
        assert first != second and stored.count() == second
    assert {"clean", "rejected"} <= set(os.listdir(scratch))
