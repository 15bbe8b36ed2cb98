import os

from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.jobs import violations
from roadstats.operators import cleaning, combine, filters

RAW = [
    # made-up feed rows covering each kind of dirt
    ("V1", "2024-03-01 10:00:00", "Intersection_7", "Speeding", "Car", "3", 1.0, 2.0, None, "f"),
    ("V2", "2024-03-01 10:00:00", "Intersection_7", None, "Car", "3", None, None, None, "f"),
    ("V3", "2024-03-01T10:00:00", "Intersection_7", "Red Light", "Car", "3", None, None, None, "f"),
    ("V4", "2024-03-01 10:00:00", "Intersection_7", "No Helmet", "Car", "high", None, None, None, "f"),
    ("V5", "2024-03-01 10:00:00", "Intersection_7", " Red Light", "Car", "3", None, None, None, "f"),
    ("V6", None, None, "Wrong Lane", None, None, None, None, None, "f"),
    ("V6", None, None, "Wrong Lane", None, None, None, None, None, "f"),
]


def _raw(spark):
    return spark.createDataFrame(RAW, schemas.RAW_FEED_SCHEMA)


def test_clean_keeps_exact_types_and_repeats(spark):
    clean = cleaning.clean_violations(cleaning.ingest_violation_feed(_raw(spark)))
    rows = {r.Violation_ID: r for r in clean.collect()}
    assert sorted(r.Violation_ID for r in clean.collect()) == ["V1", "V3", "V4", "V6", "V6"]
    assert rows["V3"].Timestamp is None  # 'T' separator: kept, time unknown
    assert rows["V4"].Severity == 0  # unparsable severity defaults to 0
    assert rows["V6"].Location is None


def test_rejected_reasons_follow_priority(spark):
    rejected = {r.Violation_ID: r.reason for r in cleaning.rejected_feed_rows(_raw(spark)).collect()}
    assert rejected == {"V2": "type", "V3": "timestamp", "V4": "severity", "V5": "type", "V6": "timestamp"}


def test_unknown_can_be_allowed(spark):
    allowed = list(schemas.VALID_VIOLATION_TYPES) + ["Unknown"]
    clean = cleaning.clean_violations(cleaning.ingest_violation_feed(_raw(spark)), allowed)
    assert "Unknown" in {r.Violation_Type for r in clean.collect()}


def test_empty_type_list_keeps_nothing(spark):
    assert cleaning.keep_valid_types(_raw(spark), []).count() == 0
    assert filters.filter_by_type(_raw(spark), []).count() == 0


def test_type_quarantine_and_clean_add_up(spark, data_root):
    root = os.path.join(data_root, "odd")
    feed = violations.ingested_feed(spark, root).count()
    clean = violations.clean_feed(spark, root).count()
    typed_out = violations.rejected_feed_rows(spark, root).filter(F.col("reason") == "type").count()
    assert clean + typed_out == feed


def test_detected_rows_conform_whatever_their_columns(spark):
    df = spark.createDataFrame(
        [("x", 9, "2024-03-01T01:02:03.5", "L", "No Helmet")],
        "Extra string, Severity bigint, Timestamp string, Location string, Violation_Type string",
    )
    out = combine.conform_detected(df)
    assert out.columns == schemas.VIOLATION_COLUMNS
    row = out.first()
    assert row.Severity == 9 and row.Violation_ID is None and row.Latitude is None
    assert row.Timestamp.microsecond == 500000


def test_filters_bounds_are_inclusive(spark):
    import datetime as dt

    df = spark.createDataFrame(
        [
            ("a", dt.datetime(2024, 3, 1, 0, 0), 1),
            ("b", dt.datetime(2024, 3, 2, 23, 59, 59, 999999), 5),
            ("c", dt.datetime(2024, 3, 3, 0, 0), 3),
            ("d", None, 3),
            ("e", dt.datetime(2024, 3, 2, 1, 0), 0),
        ],
        "Violation_Type string, Timestamp timestamp_ntz, Severity int",
    )
    got = filters.filter_by_date(df, "2024-03-01", "2024-03-02").collect()
    assert sorted(r.Violation_Type for r in got) == ["a", "b", "e"]
    assert sorted(r.Violation_Type for r in filters.filter_by_severity(df).collect()) == ["a", "b", "c", "d"]
    assert filters.filter_by_severity(df, 4, 2).count() == 0
    assert sorted(r.Violation_Type for r in filters.filter_by_date(df).collect()) == ["a", "b", "c", "e"]


def test_typed_detected_timestamps_pass_unchanged(spark):
    import datetime as dt

    moment = dt.datetime(2024, 3, 1, 4, 14, 8, 803754)
    ntz = spark.createDataFrame([("a", moment)], "Violation_ID string, Timestamp timestamp_ntz")
    assert combine.conform_detected(ntz).first().Timestamp == moment
    ltz = ntz.select("Violation_ID", F.col("Timestamp").cast("timestamp").alias("Timestamp"))
    assert combine.conform_detected(ltz).first().Timestamp == moment
