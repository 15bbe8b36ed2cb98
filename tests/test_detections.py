import datetime as dt

from roadstats import schemas
from roadstats.operators import detections as det
from roadstats.operators import explore


def _dets(spark, rows):
    return spark.createDataFrame(rows, schemas.DETECTION_SCHEMA)


def test_threshold_is_inclusive_and_boxes_must_be_complete(spark):
    rows = [
        ("a", 0, 0, "person", 0.35, 0.0, 0.0, 1.0, 1.0),
        ("a", 1, 0, "person", 0.3499999, 0.0, 0.0, 1.0, 1.0),
        ("a", 2, 0, "person", 0.9, None, 0.0, 1.0, 1.0),
        ("a", 3, 0, "person", None, 0.0, 0.0, 1.0, 1.0),
    ]
    kept = [r.det_idx for r in det.filter_confidence(_dets(spark, rows)).collect()]
    assert kept == [0]


def test_kinds_ignore_case_but_not_spaces(spark):
    labels = ["Person", " person", "HELMET", "Moped", "scooter", "Van", "Traffic Signal", "bicycle", None]
    rows = [("a", i, 0, lab, 0.9, 0.0, 0.0, 1.0, 1.0) for i, lab in enumerate(labels)]
    kinds = [r.kind for r in det.classify_labels(_dets(spark, rows)).orderBy("det_idx").collect()]
    assert kinds == ["person", None, "helmet", "motorcycle", "motorcycle", "car", "light", None, None]


def test_vehicle_names_capitalise_first_letter_only(spark):
    labels = ["MOTORCYCLE", "car", "Bus", "van"]
    rows = [("a", i, 0, lab, 0.9, 0.0, 0.0, 1.0, 1.0) for i, lab in enumerate(labels)]
    names = [r.Vehicle_Type for r in det.vehicle_names(_dets(spark, rows)).orderBy("det_idx").collect()]
    assert names == ["Motorcycle", "Car", "Bus", "Van"]


def test_rounding_halves_to_even(spark):
    rows = [("a", 0, 0, "car", 0.9, 0.5, 1.5, 2.5, -0.5), ("a", 1, 0, "car", 0.9, 0.25, 0.75, 3.5, -1.5)]
    got = [tuple(r)[2:] for r in det.round_boxes(_dets(spark, rows)).orderBy("det_idx").collect()]
    assert got == [(0, 2, 2, 0), (0, 1, 4, -2)]


def test_box_geometry_clamps_negative_sides(spark):
    rows = [("a", 0, 0, "car", 0.9, 10.0, 10.0, 4.0, 20.0)]
    row = det.box_geometry(_dets(spark, rows)).first()
    assert (row.cx, row.cy, row.area) == (7.0, 15.0, 0.0)


def test_density_counts_zero_coordinates_and_skips_missing(spark):
    df = spark.createDataFrame(
        [
            ("a", dt.datetime(2024, 3, 1), "L", "Speeding", "Car", 3, 0.0, 0.0),
            ("b", dt.datetime(2024, 3, 1), "L", "Speeding", "Car", 3, 12.9951, 77.5949),
            ("c", dt.datetime(2024, 3, 1), "L", "Speeding", "Car", 3, None, 77.5949),
        ],
        schemas.VIOLATION_SCHEMA,
    )
    cells = {(r.lat_cell, r.lon_cell): r.Count for r in explore.geo_density(df).collect()}
    assert cells == {(0, 0): 1, (1299, 7759): 1}
    centre = explore.geo_center(df).first()
    assert abs(centre.Latitude - 12.9951 / 2) < 1e-9
