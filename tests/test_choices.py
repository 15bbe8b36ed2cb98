"""The dashboard's choices of rows, through the jobs and the command line, against hand-worked answers."""

import os

import pytest

from roadstats import schemas
from roadstats.__main__ import main
from roadstats.jobs import exports, reports, violations

# Made-up stored violations: place, type, severity, time.
ROWS = [
    ("A", "Speeding", 1, "2024-03-01T02:59:59"),
    ("A", "Speeding", 3, "2024-03-02T03:00:00"),
    ("A", "No Helmet", 4, "2024-03-03T10:00:00"),
    ("B", "Speeding", 5, "2024-03-03T23:59:59"),
    ("B", "Red Light", 3, "2024-03-04T00:00:00"),
    (None, "Speeding", 3, "2024-03-02T12:00:00"),
]
CHOICE = {"types": ["Speeding", "No Helmet"], "lo": 3, "hi": 5, "start": "2024-03-02", "end": "2024-03-03"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([], schemas.RAW_FEED_SCHEMA).write.parquet(os.path.join(root, "violation_feed.parquet"))
    log = [(str(i), time, place, kind, "Car", severity) for i, (place, kind, severity, time) in enumerate(ROWS)]
    spark.createDataFrame(log, schemas.DETECTED_LOG_SCHEMA).write.parquet(os.path.join(root, "detected_log.parquet"))
    return root


def test_chosen_rows_reach_every_job(spark, folder):
    ids = ["1", "2", "3", "5"]
    for job in (violations.filter_violations, exports.export_violations_csv, exports.export_violations_json):
        assert sorted(r.Violation_ID for r in job(spark, folder, **CHOICE).collect()) == ids
    share = {r.Violation_Type: r.Share for r in violations.type_share(spark, folder, **CHOICE).collect()}
    assert share == {"Speeding": 0.75, "No Helmet": 0.25}
    top = [tuple(r) for r in violations.top_locations_filtered(spark, folder, n=3, **CHOICE).collect()]
    assert top == [("A", 2), ("B", 1)]
    table = {(r.report, r.k1): r.value for r in reports.dashboard_tables(spark, folder, n=1, **CHOICE).collect()}
    assert table["top", "A"] == 2 and ("top", "B") not in table
    assert table["hour", "3"] == 1 and ("hour", "2") not in table and ("hour", "0") not in table


def test_no_types_chosen_keeps_no_rows(spark, folder):
    assert violations.filter_violations(spark, folder, types=[]).count() == 0
    assert violations.type_share(spark, folder, types=[]).count() == 0


@pytest.mark.parametrize("n", [2, 21])
def test_list_length_outside_its_range_is_refused(spark, folder, n):
    with pytest.raises(ValueError):
        violations.top_locations_filtered(spark, folder, n=n)


def test_command_line_passes_choices(spark, folder, scratch):
    out = os.path.join(scratch, "rows")
    main(["filter_violations", folder, "--out", out, "--types", "Speeding", "No Helmet", "--lo", "4", "--end", "2024-03-03"])
    assert sorted(r.Violation_ID for r in spark.read.parquet(out).collect()) == ["2", "3"]
    with pytest.raises(SystemExit):
        main(["count_by_hour", folder, "--lo", "4"])
