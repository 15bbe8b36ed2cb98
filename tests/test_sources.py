import os
import struct
import zlib

from roadstats import schemas
from roadstats.jobs.detection import store_image_violations
from roadstats.jobs.violations import clean_csv_feed
from roadstats.operators import cleaning
from roadstats.operators.inference import detect_objects
from roadstats.sources.images import scan_images
from roadstats.sources.tables import scan_csv


def _png(path, width, height, rgb_rows):
    """Writes an 8-bit RGB PNG with no filtering (a made-up test image)."""
    raw = b"".join(b"\x00" + bytes(row) for row in rgb_rows)

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    header = struct.pack(">IIBBBBB", width, height, 8, 2, 0, 0, 0)
    with open(path, "wb") as fh:
        fh.write(b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def test_csv_binds_by_position_and_keeps_every_row(spark, scratch):
    path = os.path.join(scratch, "feed.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # made-up feed text: a short row, a padded severity, a quoted comma
        fh.write("Violation_ID,Timestamp,Location,Violation_Type,Vehicle_Type,Severity\n")
        fh.write("V1,2024-03-01 10:00:00,Intersection_7,Speeding,Car,3\n")
        fh.write('V2,2024-03-01 10:00:00.5,"Main St, North",Red Light,Bus, 4\n')
        fh.write("V3,2024-03-01 10:00:00\n")
    raw = scan_csv(spark, path)
    rows = {r.Violation_ID: r for r in cleaning.ingest_violation_feed(raw).collect()}
    assert len(rows) == 3
    assert rows["V1"].Severity == 3 and rows["V2"].Severity is None
    assert rows["V2"].Location == "Main St, North"
    assert rows["V3"].Location is None


def test_image_folder_feeds_the_detector(spark, scratch):
    folder = os.path.join(scratch, "cam01")
    os.makedirs(folder)
    red = [[200, 10, 10] * 4 for _ in range(3)]
    _png(os.path.join(folder, "a.png"), 4, 3, red)
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not an image")
    frames = scan_images(spark, folder)
    rows = frames.collect()
    assert len(rows) == 1
    frame = rows[0]
    assert (frame.width, frame.height, frame.nChannels, frame.Location) == (4, 3, 3, "Intersection_demo")
    assert frame.data[:3] == bytes([10, 10, 200])  # stored blue, green, red

    def make_detector():
        def detect(rgb):
            return [(6, 0.9, 0.0, 0.0, float(rgb.shape[1]), float(rgb.shape[0]))] if rgb[0, 0, 0] > 150 else []

        return detect

    found = detect_objects(frames, make_detector).collect()
    assert [(r.cls, r.x2, r.y2) for r in found] == [(6, 4.0, 3.0)]
    assert frames.schema.fieldNames() == schemas.FRAME_SCHEMA.fieldNames()


def test_image_folder_to_stored_violations(spark, scratch):
    folder, table = os.path.join(scratch, "cam02"), os.path.join(scratch, "detected_log")
    os.makedirs(folder)
    _png(os.path.join(folder, "a.png"), 4, 4, [[90, 90, 90] * 4 for _ in range(4)])
    names = spark.createDataFrame([(0, "person"), (3, "motorcycle")], schemas.CLASS_NAME_SCHEMA)

    def make_detector():
        # a made-up scene: one rider on a motorcycle, no helmet
        return lambda rgb: [(3, 0.95, 0.0, 0.0, 4.0, 4.0), (0, 0.9, 1.0, 1.0, 3.0, 3.0)]

    for _ in range(2):
        stored = store_image_violations(spark, folder, make_detector, names, table, "Intersection_2", batch_id=7)
        assert [(r.Location, r.Violation_Type) for r in stored.collect()] == [("Intersection_2", "No Helmet")]


def test_csv_feed_is_cleaned_and_replaced(spark, scratch):
    path, out = os.path.join(scratch, "feed.csv"), os.path.join(scratch, "clean")
    header = "Violation_ID,Timestamp,Location,Violation_Type,Vehicle_Type,Severity\n"
    for rows in ("V1,2024-03-01 10:00:00,Main St,Speeding,Car,3\nV2,2024-03-01 11:00:00,Main St,Juggling,Car,3\n", 'V3,2024-03-02 10:00:00,"Gate\n2",Speeding,Car,2\n'):
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(header + rows)  # made-up feed text; juggling is no violation type
        found = clean_csv_feed(spark, path, out, multi_line=True)
        stored = [(r.Violation_ID, r.Location) for r in found.collect()]
    assert stored == [("V3", "Gate\n2")]
