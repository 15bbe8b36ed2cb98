import datetime as dt
import os

from roadstats import schemas
from roadstats.operators.inference import list_detections
from roadstats.plans.images import process_image_folder
from roadstats.sources.images import scan_image_files
from roadstats.sources.tables import scan_detected_log
from tests.test_sources import _png

NAMES = [(0, "person"), (2, "car"), (3, "motorcycle"), (9, "traffic light")]


def make_detector():
    """Made-up scenes told apart by the corner pixel: a rider, a car past a red light, or nothing."""

    def detect(rgb):
        if rgb[0, 0, 0] == 1:
            return [(3, 0.95, 0.0, 0.0, 8.0, 8.0), (0, 0.9, 2.0, 2.0, 6.0, 6.0), (0, 0.2, 2.0, 2.0, 6.0, 6.0)]
        if rgb[0, 0, 0] == 2:
            return [(9, 0.9, 4.0, 0.0, 8.0, 4.0), (2, 0.8, 0.0, 2.0, 4.0, 8.0)]
        return []

    return detect


def picture(corner, light=(9, 9, 9)):
    rows = [[corner, 0, 0] + [0, 0, 0] * 7 for _ in range(8)]
    rows[2][6 * 3 : 7 * 3] = light
    return rows


def image_folder(scratch):
    folder = os.path.join(scratch, "in box+1%20")  # characters that addresses escape
    os.makedirs(os.path.join(folder, "cam 1"))
    for name, rows in {"a+b.png": picture(1), "cam 1/100%.png": picture(2, (250, 20, 20)), "cam 1/green.png": picture(2, (20, 250, 20)), "ä.png": picture(0)}.items():
        _png(os.path.join(folder, name), 8, 8, rows)
    for name, content in {"broken.png": b"\x89PNG\r\n\x1a\nthese bytes are no image", "text.jpg": b"text", "empty.jpg": b"", "notes.txt": b"text"}.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(content)
    return folder


def test_every_file_gets_an_outcome_and_violations_are_stored_once(spark, scratch):
    folder, table = image_folder(scratch), os.path.join(scratch, "detected_log")
    names = spark.createDataFrame(NAMES, schemas.CLASS_NAME_SCHEMA)
    at = dt.datetime(2024, 3, 1, 8)
    captures = spark.createDataFrame([("a+b.png", "Gate 2", at), ("elsewhere.png", "Gate 9", at)], "image_id string, Location string, captured_at timestamp_ntz")
    for _ in range(2):
        found = process_image_folder(spark, folder, lambda f: list_detections(f, make_detector), names, table, captures, batch_id=4)
    assert {tuple(r) for r in found.collect()} == {
        ("a+b.png", "violations", 2, 1),
        ("cam 1/100%.png", "violations", 2, 1),
        ("cam 1/green.png", "none", 2, 0),
        ("ä.png", "none", 0, 0),
        ("broken.png", "unreadable", 0, 0),
        ("text.jpg", "unreadable", 0, 0),
    }
    stored = {(r.Violation_Type, r.Location) for r in scan_detected_log(spark, table).collect()}
    assert stored == {("No Helmet", "Gate 2"), ("Red Light Jumping", schemas.DEFAULT_IMAGE_LOCATION)}
    assert scan_detected_log(spark, table).count() == 2


def test_folder_without_violations_appends_nothing(spark, scratch):
    folder, table = os.path.join(scratch, "cam"), os.path.join(scratch, "detected_log")
    os.makedirs(folder)
    _png(os.path.join(folder, "a.png"), 8, 8, picture(0))
    found = process_image_folder(spark, folder, lambda f: list_detections(f, make_detector), spark.createDataFrame(NAMES, schemas.CLASS_NAME_SCHEMA), table)
    assert [tuple(r) for r in found.collect()] == [("a.png", "none", 0, 0)] and not os.path.exists(table)


def test_pixels_stay_where_they_are_decoded(spark, scratch):
    plan = list_detections(scan_image_files(spark, image_folder(scratch)), make_detector)._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "Exchange" not in plan
