import datetime as dt
import random
import statistics

from roadstats import schemas
from roadstats.operators import patterns, sites, zones


def table(spark, rows):
    """Rows of (id, time, place, latitude, longitude)."""
    return spark.createDataFrame([(i, t, p, "Speeding", "Car", 3, lat, lon) for i, t, p, lat, lon in rows], schemas.VIOLATION_SCHEMA)


def test_medians_match_sorting(spark):
    r = random.Random(2)
    values = {k: [r.choice([r.uniform(-90, 90), 52.5, 52.50001, 52.50002, -0.0]) for _ in range(r.randint(1, 60))] for k in "abcdefgh"}
    found = sites.medians(spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double"), "k", "v")
    assert {k: m for k, m in found.collect()} == {k: statistics.median(vs) for k, vs in values.items()}


def test_places_are_found_by_name_or_position(spark):
    rows = [
        ("named", None, " intersection_7\t\n", 50.0, 179.9999), ("named too", None, "Intersection_7", 50.0, 179.9999), ("no position", None, "INTERSECTION_7 ", None, 1.0),
        ("null island", None, "Intersection_7", 0.0, 0.0), ("over the date line", None, "by the church", 50.0, -179.9999), ("too far", None, None, 50.01, 179.9999),
        ("nan", None, "Intersection_07x", float("nan"), 2.0), ("other digits", None, "Intersection_007", None, None), ("pole", None, "Intersection_9", 90.0, 10.0), ("at the pole", None, "", 89.9999, -170.0),
        ("tie 1", None, "Intersection_31", 10.0, 10.0), ("tie 2", None, "Intersection_30", 10.0, 10.0), ("tied", None, "x", 10.001, 10.0), ("tied", None, "x", 10.001, 10.0),
    ]
    found = sites.locate_violations(table(spark, rows))
    assert found.columns == [*schemas.VIOLATION_COLUMNS, "site"] and found.count() == len(rows)
    got = {r.Violation_ID: (r.site, r.Latitude) for r in found.where("not isnan(Latitude) or Latitude is null").collect()}
    assert got == {
        "named": ("Intersection_7", 50.0), "named too": ("Intersection_7", 50.0), "no position": ("Intersection_7", 50.0), "null island": ("Intersection_7", 50.0),
        "over the date line": ("Intersection_7", 50.0), "too far": (None, 50.01), "nan": (None, None), "other digits": ("Intersection_007", None),
        "pole": ("Intersection_9", 90.0), "at the pole": ("Intersection_9", 89.9999), "tie 1": ("Intersection_31", 10.0), "tie 2": ("Intersection_30", 10.0), "tied": ("Intersection_30", 10.001),
    }


def test_unusual_days_are_judged_exactly(spark):
    day = lambda d: dt.datetime(2024, 3, 1, 12) + dt.timedelta(days=d)
    counts = {("steady", d): 2 for d in range(40)} | {("steady", 40): 3, ("new", 30): 1, ("new", 5): 0, ("edge", 27): 9}
    # One row on one of 28 days: mean 1/28, spread sqrt(27)/28, so 1 is above mean + 3 spreads by little.
    counts |= {("rare", 10): 1, ("rare", 29): 1}
    # 14 days with 2 and 14 without: mean and spread are 1, so 4 is a tie and 5 is above.
    counts |= {("tie", d): 2 for d in range(14)} | {("tie", 28): 4} | {("above", d): 2 for d in range(14)} | {("above", 28): 5}
    rows = [("v", day(d), s) for (s, d), n in counts.items() for _ in range(n)] + [("v", None, "new"), ("v", day(35), None)]
    found = sites.unusual_days(spark.createDataFrame(rows, "Violation_ID string, Timestamp timestamp_ntz, site string")).collect()
    assert {(r.site, r.Date, r.Total_Violations, r.usual) for r in found} == {
        ("steady", day(40).date(), 3, 2.0), ("new", day(30).date(), 1, 0.0), ("rare", day(29).date(), 1, 1 / 28), ("above", day(28).date(), 5, 1.0)
    }


def test_patterns_count_what_fits(spark):
    monday, sunday = dt.datetime(2024, 3, 4, 8), dt.datetime(2024, 3, 3, 8)
    rows = [(str(i), monday if i % 2 else sunday, "A" if i % 2 else None, "Speeding", "Car" if i < 50 else f"rare {i}", 3, None, None) for i in range(100)]
    found = {tuple(r)[:6]: (r.n_rows, round(r.lift, 6)) for r in patterns.violation_patterns(spark.createDataFrame(rows, schemas.VIOLATION_SCHEMA), 0.25).collect()}
    assert found[("Speeding", None, None, "A", None, None)] == (50, 1.0)
    assert found[(None, None, None, "A", "Weekday", None)] == (50, 2.0)
    assert found[("Speeding", "Car", 3, "A", "Weekday", 6)] == (25, 2.0)  # exactly the least share
    assert not any(str(p[1]).startswith("rare") for p in found)
    assert all(tuple(None if i == k else v for i, v in enumerate(p)) in found for p in found if sum(v is not None for v in p) > 2 for k, v in enumerate(p) if v is not None)
    assert patterns.violation_patterns(spark.createDataFrame([], schemas.VIOLATION_SCHEMA)).count() == 0


def test_posts_cover_nothing_twice(spark):
    cells = {(0, 0): 5, (0, 2): 5, (0, 1): 1, (5, 5): 9, (6, 6): 1, (20, 20): 9}
    found = zones.patrol_posts(spark.createDataFrame([(*c, n) for c, n in cells.items()], "lat_cell long, lon_cell long, Count long"))
    assert [tuple(r) for r in found.orderBy("post").collect()] == [(1, 0, 1, 11, 11 / 30), (2, 5, 5, 10, 21 / 30), (3, 20, 20, 9, 1.0)]
