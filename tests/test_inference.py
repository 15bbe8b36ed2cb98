import datetime as dt

from roadstats import schemas
from roadstats.operators.inference import detect_objects

def test_detector_sees_rgb_and_threshold_applies(spark):
    # made-up frames: one BGR pixel block, one grey, one broken
    bgr = bytes([10, 20, 30]) * 4
    frames = spark.createDataFrame(
        [
            ("rgb", "L", dt.datetime(2024, 3, 1), 2, 2, 3, bgr),
            ("grey", "L", dt.datetime(2024, 3, 1), 2, 2, 1, bytes([7]) * 4),
            ("broken", "L", dt.datetime(2024, 3, 1), 2, 2, 3, bytes(5)),
        ],
        schemas.FRAME_SCHEMA,
    )

    def make_detector():
        def detect(rgb):
            r, g, b = (int(v) for v in rgb[0, 0])
            return [(r, 0.9, 0.0, 0.0, 1.0, 1.0), (g, 0.2, 0.0, 0.0, 1.0, 1.0), (b, 0.5, 0.0, 0.0, 2.0, 2.0)]

        return detect

    rows = sorted((r.image_id, r.det_idx, r.cls) for r in detect_objects(frames, make_detector).collect())
    assert rows == [("grey", 0, 7), ("grey", 1, 7), ("rgb", 0, 30), ("rgb", 1, 10)]


def test_explode_keeps_model_order(spark):
    from roadstats.operators.inference import explode_detections

    per_image = spark.createDataFrame(
        [("a", [(3, 0.9, 0.0, 0.0, 1.0, 1.0), (0, 0.8, 1.0, 1.0, 2.0, 2.0)]), ("b", [])],
        "image_id string, detections array<struct<cls:int,conf:double,x1:double,y1:double,x2:double,y2:double>>",
    )
    rows = [(r.image_id, r.det_idx, r.cls) for r in explode_detections(per_image).orderBy("det_idx").collect()]
    assert rows == [("a", 0, 3), ("a", 1, 0)]
    assert explode_detections(per_image).columns == schemas.DETECTION_COLUMNS


def test_frames_to_violations_runs_model_then_rules(spark):
    from roadstats.plans.images import frames_to_violations

    frames = spark.createDataFrame(
        [("cam/a.png", "Intersection_9", dt.datetime(2024, 3, 1, 8, 0, 0, 250000), 4, 4, 3, bytes(48))],
        schemas.FRAME_SCHEMA,
    )
    names = spark.createDataFrame([(0, "person"), (3, "motorcycle")], schemas.CLASS_NAME_SCHEMA)

    def make_detector():
        # a made-up scene: one rider on a motorcycle, no helmet
        def detect(rgb):
            return [(3, 0.95, 0.0, 0.0, 4.0, 4.0), (0, 0.9, 1.0, 1.0, 3.0, 3.0)]

        return detect

    rows = frames_to_violations(frames, make_detector, names).collect()
    assert [(r.Violation_Type, r.Location, r.Timestamp, r.Severity) for r in rows] == [
        ("No Helmet", "Intersection_9", "2024-03-01T08:00:00.250000", 3)
    ]


def test_colours_sampled_with_the_model_match_reading_the_frames(spark):
    from roadstats.operators.inference import detect_objects
    from roadstats.plans.images import frames_to_violations, images_to_violations

    width = height = 20
    data = bytearray(bytes([40, 30, 30]) * (width * height))
    off = (6 * width + 6) * 3
    data[off:off + 3] = bytes([10, 10, 200])  # a made-up red lamp, stored blue-green-red
    frames = spark.createDataFrame(
        [("cam/r.png", "Intersection_3", dt.datetime(2024, 3, 2, 9, 0), width, height, 3, bytes(data))],
        schemas.FRAME_SCHEMA,
    )
    names = spark.createDataFrame([(6, "traffic light"), (2, "car")], schemas.CLASS_NAME_SCHEMA)

    def make_detector():
        def detect(rgb):
            return [(6, 0.9, 4.0, 4.0, 8.0, 8.0), (2, 0.8, 0.0, 10.0, 5.0, 30.0), (2, 0.7, 10.0, 0.0, 15.0, 5.5)]

        return detect

    colored = detect_objects(frames, make_detector, sample_colors=True).orderBy("det_idx").collect()
    assert (colored[0].r, colored[0].g, colored[0].b) == (200, 10, 10)
    in_task = sorted(tuple(r) for r in frames_to_violations(frames, make_detector, names).collect())
    reread = sorted(
        tuple(r) for r in images_to_violations(frames, detect_objects(frames, make_detector), names).collect()
    )
    assert in_task == reread
    assert [(r[3], r[4]) for r in in_task] == [("Red Light Jumping", "Car")]
