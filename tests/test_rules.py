"""Rule behaviour at every boundary, and the grid joins against a brute-force version."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from roadstats import schemas
from roadstats.operators import frames as fr
from roadstats.operators import rules, spatial
from roadstats.operators.detections import name_detections

CAPTURED = dt.datetime(2024, 3, 1, 12, 0, 0)


def objects_df(spark, rows):
    """rows: (image_id, det_idx, label, conf, x1, y1, x2, y2)."""
    full = [(i, d, 0, lab, c, x1, y1, x2, y2) for (i, d, lab, c, x1, y1, x2, y2) in rows]
    return spark.createDataFrame(full, schemas.DETECTION_SCHEMA)


def frame_row(image_id, width, height, channels, fill=(40, 30, 30), pixels=None, location="Intersection_1"):
    """A made-up frame: a flat background in blue-green-red order, with chosen pixels set."""
    data = bytearray(bytes(fill[:channels]) * (width * height)) if channels > 1 else bytearray([fill[0]] * (width * height))
    for (x, y), value in (pixels or {}).items():
        off = (y * width + x) * channels
        data[off:off + len(value)] = bytes(value)
    return (image_id, location, CAPTURED, width, height, channels, bytes(data))


def frames_df(spark, rows):
    return spark.createDataFrame(rows, schemas.FRAME_SCHEMA)


def keys(df, *cols):
    cols = cols or ("image_id", "det_idx")
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_rider_centre_on_motorcycle_edge_counts(spark):
    objs = objects_df(spark, [
        ("a", 0, "motorcycle", 0.9, 10.0, 10.0, 20.0, 20.0),
        ("a", 1, "person", 0.9, 16.0, 16.0, 24.0, 24.0),  # centre (20, 20): on the corner
        ("a", 2, "person", 0.9, 16.0, 16.0, 24.25, 24.0),  # centre x 20.125: outside
        ("b", 0, "person", 0.9, 16.0, 16.0, 24.0, 24.0),  # no motorcycle in image b
        ("a", 3, "Scooter", 0.9, 0.0, 0.0, 30.0, 30.0),  # second motorcycle holds person 1 too
    ])
    assert keys(spatial.riders(objs)) == [("a", 1), ("a", 2)]
    per_moto = {r.det_idx: r.n_riders for r in spatial.riders_per_motorcycle(objs).collect()}
    assert per_moto == {0: 1, 3: 2}


def test_helmet_ratio_must_exceed_two_percent(spark):
    # person 10 x 10 = 100 px; helmets overlapping 2 px (exactly 2%) and 2.25 px
    objs = objects_df(spark, [
        ("a", 0, "motorcycle", 0.9, 0.0, 0.0, 100.0, 100.0),
        ("a", 1, "person", 0.9, 10.0, 10.0, 20.0, 20.0),
        ("a", 2, "helmet", 0.9, 18.0, 19.0, 30.0, 30.0),  # 2 x 1 = 2 px
        ("a", 3, "person", 0.9, 40.0, 40.0, 50.0, 50.0),
        ("a", 4, "helmet", 0.9, 48.5, 48.5, 60.0, 60.0),  # 1.5 x 1.5 = 2.25 px
        ("a", 5, "person", 0.9, 60.0, 60.0, 70.0, 70.0),
        ("a", 6, "helmet", 0.9, 70.0, 60.0, 80.0, 70.0),  # touching edge: 0 px
    ])
    overlaps = {(r.person_idx, r.helmet_idx): r.ratio for r in spatial.box_overlaps(objs).collect()}
    assert overlaps == {(1, 2): pytest.approx(0.02), (3, 4): pytest.approx(0.0225)}
    assert keys(spatial.unhelmeted_riders(objs)) == [("a", 1), ("a", 5)]


def test_one_helmet_covers_several_riders(spark):
    objs = objects_df(spark, [
        ("a", 0, "motorbike", 0.9, 0.0, 0.0, 100.0, 100.0),
        ("a", 1, "person", 0.9, 10.0, 10.0, 20.0, 20.0),
        ("a", 2, "person", 0.9, 12.0, 12.0, 22.0, 22.0),
        ("a", 3, "HELMET", 0.9, 10.0, 10.0, 22.0, 14.0),
    ])
    assert spatial.unhelmeted_riders(objs).count() == 0


def test_triple_riding_needs_three_and_gate(spark):
    objs = objects_df(spark, [
        ("a", 0, "moped", 0.9, 0.0, 0.0, 100.0, 100.0),
        ("a", 1, "person", 0.9, 10.0, 10.0, 20.0, 20.0),
        ("a", 2, "person", 0.9, 30.0, 30.0, 40.0, 40.0),
        ("a", 3, "person", 0.9, 50.0, 50.0, 60.0, 60.0),
        ("b", 0, "moped", 0.9, 0.0, 0.0, 100.0, 100.0),
        ("b", 1, "person", 0.9, 10.0, 10.0, 20.0, 20.0),
        ("b", 2, "person", 0.9, 30.0, 30.0, 40.0, 40.0),
    ])
    assert keys(rules.triple_riding_hits(objs)) == [("a", 0)]


def _light_scene(spark, light_bgr, channels=3, broken=False, vehicle_y2=30.0):
    # light box (4..8, 4..8): rounded centre pixel (6, 6)
    objs = objects_df(spark, [
        ("a", 0, "person", 0.9, 0.0, 0.0, 2.0, 2.0),
        ("a", 1, "traffic light", 0.9, 4.0, 4.0, 8.0, 8.0),
        ("a", 2, "Traffic Light", 0.9, 10.0, 10.0, 14.0, 14.0),
        ("a", 3, "car", 0.9, 0.0, 10.0, 5.0, vehicle_y2),
        ("a", 4, "Motorcycle", 0.9, 0.0, 0.0, 5.0, 6.0),  # bottom exactly on the light's centre
    ])
    pixels = {(6, 6): light_bgr, (12, 12): (0, 0, 250)}
    row = frame_row("a", 20, 20, channels, pixels=pixels)
    if broken:
        row = row[:6] + (row[6][:-1],)
    return objs, frames_df(spark, [row])


def test_first_red_light_and_strict_line(spark):
    objs, frames = _light_scene(spark, (10, 10, 200))
    first = rules.first_red(objs, frames).collect()
    assert [(r.image_id, r.det_idx, r.light_cy) for r in first] == [("a", 1, 6.0)]
    hits = rules.red_light_hits(objs, frames).collect()
    assert [(r.det_idx, r.Vehicle_Type) for r in hits] == [(3, "Car")]


def test_red_margin_of_exactly_thirty_fails(spark):
    # first light: r = 150, g = 120 (margin 30) -> not red; the second light (r = 250) is
    objs, frames = _light_scene(spark, (100, 120, 150))
    assert [r.det_idx for r in rules.first_red(objs, frames).collect()] == [2]


def test_grey_and_broken_frames(spark):
    objs, frames = _light_scene(spark, (200,), channels=1)
    colors = {r.det_idx: (r.r, r.g, r.b) for r in fr.sample_box_colors(objs, frames).collect()}
    assert colors[1] == (200, 200, 200)
    objs, frames = _light_scene(spark, (10, 10, 200), broken=True)
    colors = fr.sample_box_colors(objs, frames).collect()
    assert all(r.r is None for r in colors)
    assert rules.red_light_hits(objs, frames).count() == 0


def test_bgra_frames_and_clamping(spark):
    objs = objects_df(spark, [("a", 0, "traffic light", 0.9, 15.0, -10.0, 40.0, -2.0)])
    frames = frames_df(spark, [frame_row("a", 20, 20, 4, fill=(1, 2, 3, 4), pixels={(19, 0): (5, 6, 7, 8)})])
    row = fr.sample_box_colors(objs, frames).first()
    assert (row.px, row.py, row.r, row.g, row.b) == (19, 0, 7, 6, 5)


def test_colour_sampling_is_the_same_with_and_without_broadcast_joins(spark):
    objs, frames = _light_scene(spark, (10, 10, 200))
    broadcast = keys(fr.sample_box_colors(objs, frames), "det_idx", "r", "g", "b")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert keys(fr.sample_box_colors(objs, frames), "det_idx", "r", "g", "b") == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_stamps_are_stable_and_location_from_frame(spark):
    objs, frames = _light_scene(spark, (10, 10, 200))
    first = rules.detect_violations(objs, frames).collect()
    again = rules.detect_violations(objs, frames).collect()
    assert {r.Violation_ID for r in first} == {r.Violation_ID for r in again}
    assert {r.Location for r in first} == {"Intersection_1"}
    assert {r.Timestamp for r in first} == {CAPTURED}
    missing = rules.detect_violations(objs, frames.limit(0)).collect()
    assert all(r.Location is None for r in missing)


def test_name_detections_dedups_copies_and_fills_labels(spark):
    dets = spark.createDataFrame(
        [("a", 0, 3, None, 0.9, 0.0, 0.0, 1.0, 1.0)] * 2 + [("a", 1, 17, None, 0.9, 0.0, 0.0, 1.0, 1.0)],
        schemas.DETECTION_SCHEMA,
    )
    names = spark.createDataFrame([(3, "motorcycle")], schemas.CLASS_NAME_SCHEMA)
    got = sorted((r.det_idx, r.label) for r in name_detections(dets, names).collect())
    assert got == [(0, "motorcycle"), (1, "17")]


# --- the grid joins against pairing every object of an image with every other --


def _random_scene(seed):
    rnd = random.Random(seed)
    rows = []
    for image in range(6):
        n = rnd.randint(0, 25)
        for idx in range(n):
            kind = rnd.choice(["person", "person", "helmet", "motorcycle"])
            size = rnd.choice([3.0, 12.0, 40.0, 300.0, 5000.0])
            x1 = rnd.uniform(-50, 600)
            y1 = rnd.uniform(-50, 400)
            w = round(rnd.uniform(0, size) * 4) / 4
            h = round(rnd.uniform(0, size) * 4) / 4
            x1, y1 = round(x1 * 4) / 4, round(y1 * 4) / 4
            rows.append((f"img{image}", idx, kind, 0.9, x1, y1, x1 + w, y1 + h))
    return rows


def _brute(rows):
    by_image = {}
    for r in rows:
        by_image.setdefault(r[0], []).append(r)
    riders, overlaps, per_moto = set(), {}, {}
    for image, objs in by_image.items():
        persons = [o for o in objs if o[2] == "person"]
        helmets = [o for o in objs if o[2] == "helmet"]
        motos = [o for o in objs if o[2] == "motorcycle"]
        for m in motos:
            per_moto[(image, m[1])] = 0
        for p in persons:
            cx, cy = (p[4] + p[6]) / 2, (p[5] + p[7]) / 2
            for m in motos:
                if m[4] <= cx <= m[6] and m[5] <= cy <= m[7]:
                    riders.add((image, p[1]))
                    per_moto[(image, m[1])] += 1
            for h in helmets:
                w = max(0.0, min(p[6], h[6]) - max(p[4], h[4]))
                hh = max(0.0, min(p[7], h[7]) - max(p[5], h[5]))
                if w * hh > 0:
                    area = max(0.0, p[6] - p[4]) * max(0.0, p[7] - p[5])
                    overlaps[(image, p[1], h[1])] = w * hh / max(1.0, area)
    return riders, overlaps, per_moto


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_grid_joins_match_brute_force(spark, seed):
    rows = _random_scene(seed)
    objs = objects_df(spark, rows)
    riders, overlaps, per_moto = _brute(rows)
    assert set(keys(spatial.riders(objs))) == riders
    got = {(r.image_id, r.person_idx, r.helmet_idx): r.ratio for r in spatial.box_overlaps(objs).collect()}
    assert got.keys() == overlaps.keys()
    for k, v in overlaps.items():
        assert got[k] == pytest.approx(v)
    assert spatial.box_overlaps(objs).count() == len(overlaps)  # each pair once
    got_moto = {(r.image_id, r.det_idx): r.n_riders for r in spatial.riders_per_motorcycle(objs).collect()}
    assert got_moto == per_moto
    unhelmeted = {k for k in riders if not any(
        o[:2] == k and ratio > 0.02 for o, ratio in ((key[:2], val) for key, val in overlaps.items())
    )}
    assert set(keys(spatial.unhelmeted_riders(objs))) == unhelmeted


def test_results_do_not_depend_on_other_images(spark):
    rows = _random_scene(7)
    alone = [r for r in rows if r[0] == "img1"]
    full = {k for k in keys(spatial.unhelmeted_riders(objects_df(spark, rows))) if k[0] == "img1"}
    assert full == set(keys(spatial.unhelmeted_riders(objects_df(spark, alone))))
    spread = objects_df(spark, rows).repartition(7)
    assert keys(spatial.riders(spread)) == keys(spatial.riders(objects_df(spark, rows)))


def test_crowded_single_image_matches_brute_force(spark):
    # one made-up image holding hundreds of objects of every size
    rnd = random.Random(11)
    rows = []
    for idx in range(600):
        kind = rnd.choice(["person", "person", "person", "helmet", "motorcycle"])
        size = rnd.choice([4.0, 20.0, 80.0, 400.0])
        x1, y1 = round(rnd.uniform(0, 1900) * 4) / 4, round(rnd.uniform(0, 1000) * 4) / 4
        w, h = round(rnd.uniform(1, size) * 4) / 4, round(rnd.uniform(1, size) * 4) / 4
        rows.append(("crowd", idx, kind, 0.9, x1, y1, x1 + w, y1 + h))
    objs = objects_df(spark, rows).repartition(8)
    riders, overlaps, per_moto = _brute(rows)
    assert set(keys(spatial.riders(objs))) == riders
    got = {(r.image_id, r.person_idx, r.helmet_idx) for r in spatial.box_overlaps(objs).collect()}
    assert got == set(overlaps)
    got_moto = {(r.image_id, r.det_idx): r.n_riders for r in spatial.riders_per_motorcycle(objs).collect()}
    assert got_moto == per_moto
