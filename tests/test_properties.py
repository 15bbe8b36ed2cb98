"""Random feed text: the Spark parsing agrees with a plain-Python statement of the same rules."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadstats import schemas
from roadstats.operators import cleaning

FEED_TIME = re.compile(r"(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?", re.ASCII)
INTEGER = re.compile(r"-?[0-9]+", re.ASCII)


def python_time(text):
    if text is None:
        return None
    m = FEED_TIME.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def python_severity(text):
    if text is None or not INTEGER.fullmatch(text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


digits = st.integers(min_value=0, max_value=99).map(lambda v: f"{v:02d}")
times = st.one_of(
    st.none(),
    st.text(max_size=12),
    st.builds(
        lambda y, mo, d, h, mi, s, sep, frac: f"{y}-{mo}-{d}{sep}{h}:{mi}:{s}{frac}",
        st.sampled_from(["2024", "1999"]),
        digits, digits, digits, digits, digits,
        st.sampled_from([" ", "T", "  "]),
        st.sampled_from(["", ".5", ".123456", ".1234567", "."]),
    ),
)
severities = st.one_of(st.none(), st.sampled_from(["3", " 4", "3.0", "-1", "0007", "high", "", "99999999999"]))
types = st.one_of(st.none(), st.sampled_from(["Speeding", "speeding", " Red Light", "No Helmet", "Wrong Lane", "Parking"]))
rows = st.lists(st.tuples(times, types, severities), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_parsing_and_cleaning_match_python(spark, batch):
    # made-up feed rows built from the strategies above
    feed = [
        (f"V{i}", t, "L", vt, "Car", sev, None, None, None, "f") for i, (t, vt, sev) in enumerate(batch)
    ]
    raw = spark.createDataFrame(feed, schemas.RAW_FEED_SCHEMA)
    clean = {r.Violation_ID: r for r in cleaning.clean_violations(cleaning.ingest_violation_feed(raw)).collect()}
    rejected = {r.Violation_ID: r.reason for r in cleaning.rejected_feed_rows(raw).collect()}
    for vid, t, vt, sev in [(r[0], r[1], r[3], r[5]) for r in feed]:
        valid_type = vt in schemas.VALID_VIOLATION_TYPES
        assert (vid in clean) == valid_type
        if valid_type:
            assert clean[vid].Timestamp == python_time(t)
            expected = python_severity(sev)
            assert clean[vid].Severity == (expected if expected is not None else 0)
        reason = None if valid_type else "type"
        if reason is None and python_time(t) is None:
            reason = "timestamp"
        if reason is None and python_severity(sev) is None:
            reason = "severity"
        assert rejected.get(vid) == reason
