import datetime as dt

from roadstats import schemas
from roadstats.jobs import quality, refresh
from roadstats.operators import feed_quality


def test_second_run_replaces_the_first_and_totals_agree(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    first = {r.table_name: (r.n_rows, r.total) for r in refresh.refresh_all_reports(spark, data, scratch).collect()}
    second = {r.table_name: (r.n_rows, r.total) for r in refresh.refresh_all_reports(spark, data, scratch).collect()}
    assert first == second and len(first) == 13
    assert refresh.stored_table(spark, scratch, "clean").count() == first["clean"][0]
    assert first["agg_by_hour"][1] == first["agg_by_location"][1] == first["agg_by_type"][1] > first["clean"][0]
    assert first["violations_by_daytype"][1] == first["violations_by_location"][1] <= first["clean"][0]


def _feed(spark, rows):
    day = dt.datetime(2024, 3, 1)
    full = [(i, "2024-03-01 08:00:00", place, kind, "Car", sev, None, None, day + dt.timedelta(hours=h), "f.csv") for i, place, kind, sev, h in rows]
    return spark.createDataFrame(full, schemas.RAW_FEED_SCHEMA)


def test_the_row_that_arrived_last_counts_whole(spark):
    rows = [("V1", "A", "Speeding", "2", 0), ("V1", None, "Speeding", None, 5), ("V1", None, "Speeding", None, 5), ("V2", "A", "Speeding", "1", 0), ("V2", "A", "Parking", "1", 1), ("V3", "A", "Speeding", "1", 0), ("V3", "B", "Speeding", "1", 0)]
    found = {r.Violation_ID: (r.Location, r.Severity) for r in feed_quality.current_violations(_feed(spark, rows)).collect()}
    assert found == {"V1": (None, 0), "V3": ("B", 1)}


def test_spellings_share_a_site(spark):
    places = ["Main St", "Main St", " main st\n", "MAIN ST", "Main  St", "", "  ", None, "É1", "é1"]
    found = {r.Location: (r.site, r.n_rows, r.site_rows) for r in feed_quality.location_spellings(spark.createDataFrame([(p,) for p in places], "Location string")).collect()}
    main = ("Main St", 4)
    assert found == {
        "Main St": (main[0], 2, 4), " main st\n": (main[0], 1, 4), "MAIN ST": (main[0], 1, 4), "Main  St": ("Main  St", 1, 1),
        "": ("", 1, 2), "  ": ("", 1, 2), "É1": ("É1", 1, 1), "é1": ("é1", 1, 1),
    }


def test_each_current_violation_once(spark, data_root):
    found = quality.current_violations(spark, f"{data_root}/sf0.001")
    assert found.count() == found.select("Violation_ID").distinct().count() > 0
