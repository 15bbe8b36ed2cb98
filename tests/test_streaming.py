import datetime as dt
import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.operators import cleaning
from roadstats.streaming import detections as detection_stream
from roadstats.streaming import feed as feed_stream
from roadstats.batches import read_batches, write_batch

FEED = [
    # made-up feed rows: one late by days, one repeated, one dirty
    ("V1", "2024-03-01 10:00:00", "A", "Speeding", "Car", "3", None, None, dt.datetime(2024, 3, 1, 10, 5), "f1"),
    ("V2", "2024-03-01 10:30:00", "A", "Red Light", "Car", "2", None, None, dt.datetime(2024, 3, 1, 10, 40), "f1"),
    ("V3", "2024-03-01 11:00:00", "B", "Parking", "Car", "2", None, None, dt.datetime(2024, 3, 1, 11, 5), "f2"),
    ("V4", "2024-02-20 10:15:00", "A", "Speeding", "Car", "x", None, None, dt.datetime(2024, 3, 1, 11, 6), "f2"),
    ("V2", "2024-03-01 10:30:00", "A", "Red Light", "Car", "2", None, None, dt.datetime(2024, 3, 1, 12, 0), "f3"),
]


def _land(spark, landing, rows, name):
    spark.createDataFrame(rows, schemas.RAW_FEED_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))


def _multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_clean_stream_resumes_without_loss_or_repeats(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "clean", "ckpt"))
    _land(spark, landing, FEED[:2], "b1")
    feed_stream.stream_clean_violations(spark, landing + "/*", table, ckpt)
    _land(spark, landing, FEED[2:], "b2")
    feed_stream.stream_clean_violations(spark, landing + "/*", table, ckpt)
    feed_stream.stream_clean_violations(spark, landing + "/*", table, ckpt)  # nothing new
    expected = cleaning.clean_violations(
        cleaning.ingest_violation_feed(spark.createDataFrame(FEED, schemas.RAW_FEED_SCHEMA))
    )
    assert _multiset(spark.read.parquet(table)) == _multiset(expected)


def test_hourly_counts_include_late_rows(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "counts", "ckpt"))
    _land(spark, landing, FEED[:2], "b1")
    feed_stream.stream_hourly_location_counts(spark, landing + "/*", table, ckpt)
    _land(spark, landing, FEED[2:], "b2")
    feed_stream.stream_hourly_location_counts(spark, landing + "/*", table, ckpt)
    got = {(r.Location, r.hour_start): r.Total_Violations for r in feed_stream.read_hourly_location_counts(spark, table).collect()}
    assert got == {("A", dt.datetime(2024, 3, 1, 10)): 3, ("A", dt.datetime(2024, 2, 20, 10)): 1}


def test_detection_stream_checks_each_image_once(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "detected", "ckpt"))
    scene = [
        ("a", 0, 3, "motorcycle", 0.9, 0.0, 0.0, 100.0, 100.0),
        ("a", 1, 0, "person", 0.9, 10.0, 10.0, 20.0, 20.0),
    ]
    frames = spark.createDataFrame(
        [("a", "L", dt.datetime(2024, 3, 1), 2, 2, 1, b"\x00" * 4)], schemas.FRAME_SCHEMA
    )
    names = spark.createDataFrame([(0, "person"), (3, "motorcycle")], schemas.CLASS_NAME_SCHEMA)
    spark.createDataFrame(scene, schemas.DETECTION_SCHEMA).write.parquet(os.path.join(landing, "d1"))
    detection_stream.stream_detect_violations(spark, landing + "/*", frames, names, table, ckpt)
    # the same list logged again later must not be checked twice
    spark.createDataFrame(scene, schemas.DETECTION_SCHEMA).write.parquet(os.path.join(landing, "d2"))
    detection_stream.stream_detect_violations(spark, landing + "/*", frames, names, table, ckpt)
    rows = detection_stream.read_detected_stream_table(spark, table).collect()
    assert [(r.Violation_Type, r.Location) for r in rows] == [("No Helmet", "L")]


def test_late_helmet_clears_its_rider(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "detected", "ckpt"))
    frames = spark.createDataFrame([("a", "L", dt.datetime(2024, 3, 1), 2, 2, 1, b"\x00" * 4)], schemas.FRAME_SCHEMA)
    names = spark.createDataFrame([(0, "person"), (1, "helmet"), (3, "motorcycle")], schemas.CLASS_NAME_SCHEMA)
    arrivals = [
        [("a", 0, 3, "motorcycle", 0.9, 0.0, 0.0, 100.0, 100.0), ("a", 1, 0, "person", 0.9, 10.0, 10.0, 20.0, 20.0)],
        [("a", 2, 1, "helmet", 0.9, 12.0, 10.0, 18.0, 16.0)],
    ]
    seen = []
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schemas.DETECTION_SCHEMA).write.parquet(os.path.join(landing, f"d{i}"))
        detection_stream.stream_detect_violations(spark, landing + "/*", frames, names, table, ckpt)
        seen.append([r.Violation_Type for r in detection_stream.read_detected_stream_table(spark, table).collect()])
    assert seen == [["No Helmet"], []]


def test_a_batch_reads_only_the_parts_of_its_images(spark, scratch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "detected", "ckpt"))
    frames = spark.createDataFrame([(f"i{k}", "L", dt.datetime(2024, 3, 1), 10, 10, 3, None) for k in range(9)], schemas.FRAME_SCHEMA)
    names = spark.createDataFrame([(0, "person"), (3, "motorcycle")], schemas.CLASS_NAME_SCHEMA)
    motorcycle, rider = (0, 3, None, 0.9, 0.0, 0.0, 9.0, 9.0), (1, 0, None, 0.9, 2.0, 2.0, 6.0, 6.0)

    def land(name, rows):
        spark.createDataFrame(rows, schemas.DETECTION_SCHEMA).write.parquet(os.path.join(landing, name))
        detection_stream.stream_detect_violations(spark, landing + "/*", frames, names, table, ckpt)

    land("first", [(f"i{k}", *motorcycle) for k in range(9)])
    kept = spark.range(1).select(F.pmod(F.xxhash64(F.lit("i4")), F.lit(detection_stream.PARTS)).alias("part")).first().part
    parts = glob.glob(f"{table}/arrived/batch_id=0/*/part=*")
    for folder in parts:
        if not folder.endswith(f"/part={kept}"):
            for file in glob.glob(f"{folder}/*.parquet"):
                with open(file, "wb") as fh:
                    fh.write(b"unreadable on purpose, for this test")
                os.rename(f"{folder}/.{os.path.basename(file)}.crc", f"{scratch}/{os.path.basename(file)}.crc")
    land("second", [("i4", *rider)])
    assert len(parts) > 5
    assert [(r.Violation_Type, r.Location) for r in detection_stream.read_detected_stream_table(spark, table).collect()] == [("No Helmet", "L")]


def test_a_batch_of_many_images_adds_few_files_and_reads_tables_of_more_parts(spark, scratch, monkeypatch):
    landing, table, ckpt = (os.path.join(scratch, n) for n in ("landing", "detected", "ckpt"))
    images = [f"i{k}" for k in range(300)]
    frames = spark.createDataFrame([(i, "L", dt.datetime(2024, 3, 1), 2, 2, 1, b"\x00" * 4) for i in images], schemas.FRAME_SCHEMA)
    names = spark.createDataFrame([(0, "person"), (1, "helmet"), (3, "motorcycle")], schemas.CLASS_NAME_SCHEMA)
    motorcycle, rider, helmet = (0, 3, None, 0.9, 0.0, 0.0, 100.0, 100.0), (1, 0, None, 0.9, 10.0, 10.0, 20.0, 20.0), (2, 1, None, 0.9, 12.0, 10.0, 18.0, 16.0)

    def land(name, rows):
        spark.createDataFrame(rows, schemas.DETECTION_SCHEMA).write.parquet(os.path.join(landing, name))
        detection_stream.stream_detect_violations(spark, landing + "/*", frames, names, table, ckpt)
        files = glob.glob(f"{table}/arrived/batch_id={len(os.listdir(landing)) - 1}/*/part=*/*.parquet")
        return len(files), detection_stream.read_detected_stream_table(spark, table).count()

    with monkeypatch.context() as earlier:
        earlier.setattr(detection_stream, "PARTS", 512)
        assert land("first", [(i, *motorcycle) for i in images])[0] > 150
    files, violations = land("second", [(i, *rider) for i in images])
    assert files <= 40 and violations == 300
    assert land("third", [(i, *helmet) for i in images[:100]])[1] == 200


def test_half_written_batch_is_ignored_and_replayed(spark, scratch):
    table, rows = os.path.join(scratch, "t"), spark.range(3)
    rows.write.parquet(os.path.join(table, "batch_id=0", "attempt=stopped"))
    os.remove(os.path.join(table, "batch_id=0", "attempt=stopped", "_SUCCESS"))
    assert read_batches(spark, table, rows.schema).count() == 0
    for _ in range(2):  # a complete batch isn't written again
        write_batch(rows, table, 0)
    assert sorted(r.id for r in read_batches(spark, table, rows.schema).collect()) == [0, 1, 2]


def test_hour_start_ignores_the_session_time_zone(spark):
    # 02:30 on 2024-03-10 does not exist in New York; a zone-free value keeps it anyway
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 15),)], "t timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(feed_stream.hour_start(F.col("t")).alias("h")).first().h
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == dt.datetime(2024, 3, 10, 2, 0, 0)


def test_clean_stream_does_not_depend_on_batch_split(spark, scratch, data_root):
    from roadstats.jobs import violations
    from roadstats.sources.tables import Tables

    root = os.path.join(data_root, "odd")
    feed = Tables(spark, root).violation_feed()
    expected = _multiset(violations.clean_feed(spark, root))
    for parts in (1, 4):
        work = os.path.join(scratch, f"split{parts}")
        landing, table, ckpt = (os.path.join(work, n) for n in ("landing", "clean", "ckpt"))
        chunk = F.pmod(F.xxhash64("Violation_ID", "received_at", "source_file"), F.lit(parts))
        for i in range(parts):
            feed.filter(chunk == i).write.parquet(os.path.join(landing, f"part{i}"))
        feed_stream.stream_clean_violations(spark, landing + "/*", table, ckpt, max_files_per_trigger=1)
        assert _multiset(spark.read.parquet(table)) == expected


def test_detection_stream_does_not_depend_on_batch_split(spark, scratch, data_root):
    from roadstats.jobs import detection
    from roadstats.sources.tables import Tables

    root = os.path.join(data_root, "odd")
    tables = Tables(spark, root)
    expected = _multiset(detection.images_to_violations(spark, root))
    for parts in (1, 3):
        work = os.path.join(scratch, f"split{parts}")
        landing, table, ckpt = (os.path.join(work, n) for n in ("landing", "detected", "ckpt"))
        chunk = F.pmod(F.xxhash64("image_id", "det_idx"), F.lit(parts))  # images are split over files
        for i in range(parts):
            tables.detections().filter(chunk == i).write.parquet(os.path.join(landing, f"part{i}"))
        detection_stream.stream_detect_violations(
            spark, landing + "/*", tables.frames(), tables.class_names(), table, ckpt, max_files_per_trigger=1
        )
        assert _multiset(detection_stream.read_detected_stream_table(spark, table)) == expected


def test_hourly_counts_do_not_depend_on_batch_split(spark, scratch, data_root):
    from roadstats.jobs import violations
    from roadstats.sources.tables import Tables

    root = os.path.join(data_root, "odd")
    feed = Tables(spark, root).violation_feed()
    timed = violations.timed_clean(spark, root)
    expected = _multiset(
        timed.groupBy("Location", feed_stream.hour_start(F.col("Timestamp")).alias("hour_start")).agg(
            F.count(F.lit(1)).alias("Total_Violations")
        )
    )
    for parts in (1, 3):
        work = os.path.join(scratch, f"split{parts}")
        landing, table, ckpt = (os.path.join(work, n) for n in ("landing", "counts", "ckpt"))
        chunk = F.pmod(F.xxhash64("Violation_ID", "received_at", "source_file"), F.lit(parts))
        for i in range(parts):
            feed.filter(chunk == i).write.parquet(os.path.join(landing, f"part{i}"))
        feed_stream.stream_hourly_location_counts(spark, landing + "/*", table, ckpt, max_files_per_trigger=1)
        assert _multiset(feed_stream.read_hourly_location_counts(spark, table)) == expected
