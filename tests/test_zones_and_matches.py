import datetime as dt
import random
from collections import Counter

from roadstats import schemas
from roadstats.operators.hotspots import hotspot_changes
from roadstats.operators.matching import match_camera_to_feed
from roadstats.operators.zones import hotspot_zones


def zones_of(counts):
    """Zones by flood fill."""
    mean = sum(counts.values()) / len(counts) if counts else 0
    left, found = {c for c, n in counts.items() if n > mean}, set()
    while left:
        zone, edge = set(), [left.pop()]
        while edge:
            y, x = edge.pop()
            zone.add((y, x))
            near = {(y + a, x + b) for a in (-1, 0, 1) for b in (-1, 0, 1)} & left
            left -= near
            edge.extend(near)
        found.add((*min(zone), len(zone), sum(counts[c] for c in zone)))
    return found


def zones(spark, counts):
    rows = [(*c, n) for c, n in counts.items()]
    return {tuple(r) for r in hotspot_zones(spark.createDataFrame(rows, "lat_cell long, lon_cell long, Count long")).collect()}


def test_a_long_winding_chain_is_one_zone(spark):
    # Rows two cells apart, joined at alternate ends.
    chain = [(2 * k, x) for k in range(12) for x in range(40)] + [(2 * k + 1, 40 * (k % 2) - (k % 2)) for k in range(11)]
    quiet = {(100 + i, -i): 1 for i in range(900)}
    counts = quiet | {c: 50 for c in chain} | {(-9, -9): 7}
    assert zones(spark, counts) == zones_of(counts)
    assert (0, 0, 491, 491 * 50) in zones_of(counts)


def test_zones_of_random_maps(spark):
    r = random.Random(4)
    counts = {(r.randrange(-20, 20), r.randrange(-20, 20)): r.choice([1, 2, 9]) for _ in range(900)}
    assert zones(spark, counts) == zones_of(counts)
    assert zones(spark, {(0, 0): 3, (0, 1): 3}) == set()  # all equal
    assert zones(spark, {}) == set()


def at(minutes, micros=0):
    return dt.datetime(2024, 3, 1) + dt.timedelta(minutes=minutes, microseconds=micros)


def violation(name, when, place="Gate 1", kind="No Helmet"):
    return (name, when, place, kind, None, 3, None, None)


def test_nearest_report_over_hours_and_ties(spark):
    feed = [
        violation("F1", at(0)), violation("F2", at(3000)), violation("F0", at(3000)), violation("F3", at(3010)),
        violation("F4", at(61), "Gate 2", "Red Light"), violation("F5", None), violation("F6", at(5), None), violation("F7", at(6), "gate 1"),
    ]
    detected = [
        violation("tie goes to the earlier", at(1500)), violation("next hours", at(1500, 1)), violation("same time", at(3000)), violation("after all", at(90_000, 5)),
        violation("before all", at(-7)), violation("between", at(3005)), violation("just later", at(3005, 1)), violation("red", at(59), "Gate 2", "Red Light Jumping"),
        violation("other offence", at(0), "Gate 1", "Triple Riding"), violation("no time", None), violation("no place", at(5), None), violation("unknown place", at(5), "Gate 9"),
        violation("repeated", at(1)), violation("repeated", at(1)),
    ]
    table = lambda rows: spark.createDataFrame(rows, schemas.VIOLATION_SCHEMA).repartition(3)
    found = match_camera_to_feed(table(detected), table(feed)).collect()
    assert Counter((r.Violation_ID, r.feed_id, r.gap_seconds) for r in found) == Counter(
        [
            ("tie goes to the earlier", "F1", 90_000.0), ("next hours", "F0", 89_999.999999), ("same time", "F0", 0.0), ("after all", "F3", 86_990 * 60 + 5e-6),
            ("before all", "F1", 420.0), ("between", "F0", 300.0), ("just later", "F3", 299.999999), ("red", "F4", 120.0),
            ("other offence", None, None), ("no time", None, None), ("no place", None, None), ("unknown place", None, None),
            ("repeated", "F1", 60.0), ("repeated", "F1", 60.0),
        ]
    )
    assert all(r.feed_time is None or abs((r.feed_time - r.Timestamp).total_seconds()) == r.gap_seconds for r in found)
    assert match_camera_to_feed(table([]), table(feed)).count() == 0 and match_camera_to_feed(table(detected), table([])).count() == 14


def test_hotspots_of_two_periods(spark):
    rows = []
    for place, now, before in [("new", 9, 1), ("ended", 0, 8), ("lasting", 7, 7), (None, 1, 1), ("quiet", 1, 0)]:
        rows += [violation(place, at(0) + dt.timedelta(days=d), place) for d, n in ((10, now), (9, before)) for _ in range(n)]
    rows += [violation("x", at(0) + dt.timedelta(days=8), "earlier"), violation("x", None, "untimed"), ("x", at(20_000), "mild", "No Helmet", None, 0, None, None)]
    table, day = spark.createDataFrame(rows, schemas.VIOLATION_SCHEMA), dt.date(2024, 3, 11)
    found = hotspot_changes(table, start="2024-03-11", end=day)
    assert {(r.Location, r.current_count, r.previous_count, r.change, r.status) for r in found.collect()} == {
        ("new", 9, 1, 8, "new"), ("ended", 0, 8, -8, "ended"), ("lasting", 7, 7, 0, "lasting"), (None, 1, 1, 0, "none"), ("quiet", 1, 0, 1, "none"),
    }
    # By default the last date of all rows, chosen or not, ends a period of 28 days.
    assert {r.previous_count for r in hotspot_changes(table).collect()} == {0} and hotspot_changes(table, types=[]).count() == 0
    assert hotspot_changes(table.limit(0)).count() == 0
