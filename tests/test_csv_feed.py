import os
import random

import pytest

from roadstats import schemas
from roadstats.operators import cleaning
from roadstats.streaming import feed

COLUMNS = schemas.RAW_FEED_SCHEMA.fieldNames()[:8]


def cell(value):
    if value is None:
        return ""
    text = str(value)
    return '"' + text.replace('"', '""') + '"' if any(c in text for c in ',"\r\n') else text


def land(folder, name, rows):
    """A headed CSV file that appears in the folder at once, as landing files must."""
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/.{name}", "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(",".join(map(cell, r)) + "\n" for r in [COLUMNS, *rows]))
    os.rename(f"{folder}/.{name}", f"{folder}/{name}")


def records(n, seed):
    """Made-up feed records with text that is awkward in CSV."""
    r = random.Random(seed)
    places = ["Gate 7", ' "Main" St, North ', "Ringstraße\nGate 2", "two\r\nlines", "one\rline", "\n", "", None, "Violation_ID", '"', "a\\", "\\\"", "#1", "  "]
    times = ["2024-03-01 10:00:00", "2024-03-01 10:00:00.5", "2024-02-30 10:00:00", "", None, "2024-03-01T10:00:00"]
    kinds = ["Speeding", "Red Light", " Red Light", "speeding", "", None, "No Helmet"]
    return [
        (f"V{i % 40}", r.choice(times), r.choice(places), r.choice(kinds), r.choice(["Car", "", None, " Bus"]), r.choice(["3", " 4", "3.0", None, "high"]), r.choice([None, 52.1234567890123, -1e-9, 0.0]), r.choice([None, 13.4]))
        for i in range(n)
    ]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expected(spark, rows):
    raw = spark.createDataFrame([(*[None if v == "" else v for v in r], None, None) for r in rows], schemas.RAW_FEED_SCHEMA)
    return rows_of(cleaning.clean_violations(cleaning.ingest_violation_feed(raw)))


@pytest.mark.parametrize("files", [2, 7])
def test_records_survive_whatever_files_they_land_in(spark, scratch, files):
    rows, landing, out = records(400, 1), f"{scratch}/landing", f"{scratch}/out"
    assert feed.stored_csv_feed(spark, out).count() == 0
    for i in range(files):
        land(landing, f"{i}.csv", rows[i::files])
        if i == files // 2:
            feed.clean_csv_feed(spark, landing, out, max_files_per_trigger=1)
    found = feed.clean_csv_feed(spark, landing, out)
    assert rows_of(found) == expected(spark, rows)
    assert rows_of(feed.clean_csv_feed(spark, landing, out)) == rows_of(found)  # nothing new


def test_cleaning_from_the_start_replaces_the_table(spark, scratch):
    first, second, out = records(60, 2), records(60, 3), f"{scratch}/out"
    land(f"{scratch}/a", "1.csv", first)
    land(f"{scratch}/b", "1.csv", second)
    land(f"{scratch}/b", "2.csv", [])  # a header alone
    feed.clean_csv_feed(spark, f"{scratch}/a", out)
    found = feed.clean_csv_feed(spark, f"{scratch}/b", out, from_start=True)
    assert rows_of(found) == expected(spark, second)
    assert rows_of(feed.stored_csv_feed(spark, out)) == expected(spark, second)
