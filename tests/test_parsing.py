import datetime as dt

from pyspark.sql import functions as F

from roadstats.functions.parsing import iso_text, parse_feed_timestamp, parse_iso_timestamp, parse_severity, wall_clock_micros


def _one_col(spark, values, fn, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_feed_timestamp_layouts(spark):
    values = [
        "2024-03-01 00:34:54.846315",
        "2024-03-01 00:34:54",
        "2024-03-01 00:34:54.5",
        "2024-02-30 01:00:00",  # impossible date
        "2024-03-01 25:00:00",  # impossible hour
        "2024-03-01T00:34:54",  # 'T' is not the feed's layout
        " 2024-03-01 00:00:00",
        "2024-03-01 00:00:00.1234567",
        "01/03/2024 10:00",
        "",
        None,
    ]
    got = _one_col(spark, values, parse_feed_timestamp)
    assert got[0] == dt.datetime(2024, 3, 1, 0, 34, 54, 846315)
    assert got[1] == dt.datetime(2024, 3, 1, 0, 34, 54)
    assert got[2] == dt.datetime(2024, 3, 1, 0, 34, 54, 500000)
    assert got[3:] == [None] * 8


def test_iso_timestamp_accepts_t_or_space(spark):
    got = _one_col(spark, ["2024-03-01T04:14:08.803754", "2024-03-01 04:14:08", "2024-03-01T04:14", "x"], parse_iso_timestamp)
    assert got == [dt.datetime(2024, 3, 1, 4, 14, 8, 803754), dt.datetime(2024, 3, 1, 4, 14, 8), None, None]


def test_severity_text(spark):
    values = ["3", "0004", "-2", " 4", "3.0", "high", "", "2147483648", "2147483647", None]
    assert _one_col(spark, values, parse_severity) == [3, 4, -2, None, None, None, None, None, 2147483647, None]


def test_iso_text_drops_zero_fraction(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 1, 4, 14, 8, 803754),), (dt.datetime(2024, 3, 1, 4, 14, 8),)], "t timestamp_ntz"
    )
    assert [r[0] for r in df.select(iso_text(F.col("t"))).collect()] == [
        "2024-03-01T04:14:08.803754",
        "2024-03-01T04:14:08",
    ]


def test_a_final_line_break_is_not_part_of_the_layout(spark):
    assert _one_col(spark, ["2024-03-01 00:34:54\n"], parse_feed_timestamp) == [None]
    assert _one_col(spark, ["2024-03-01T00:34:54\n"], parse_iso_timestamp) == [None]
    assert _one_col(spark, ["3\n", "3"], parse_severity) == [None, 3]


def test_wall_clock_values_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    gap = dt.datetime(2024, 3, 10, 2, 30, 15)  # does not exist in New York
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one_col(spark, [gap, gap.replace(microsecond=500)], iso_text, "timestamp_ntz") == ["2024-03-10T02:30:15", "2024-03-10T02:30:15.000500"]
        event, arrival = _one_col(spark, [gap, dt.datetime(2024, 3, 11, 3, 0, 15, 7)], wall_clock_micros, "timestamp_ntz")
        assert arrival - event == 24.5 * 3_600_000_000 + 7
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
