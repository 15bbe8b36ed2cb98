"""The dashboard's type, severity and date filters.

The defaults are the data's own extent (all present types, the first to the
last date), which a row passes exactly when its value is not null, so the
defaults need no extra pass over the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions.calendar import calendar_features

CANONICAL_SIX = ["Violation_ID", "Timestamp", "Location", "Violation_Type", "Vehicle_Type", "Severity"]


def type_test(types: Sequence[str] | None = None) -> Column:
    col = F.col("Violation_Type")
    if types is None:
        return col.isNotNull()
    return col.isin(list(types))


def severity_test(lo: int = 1, hi: int = 5) -> Column:
    return F.col("Severity").between(lo, hi)


def date_test(start: dt.date | str | None = None, end: dt.date | str | None = None) -> Column:
    day = F.to_date(F.col("Timestamp"))
    test = day.isNotNull()
    if start is not None:
        test = test & (day >= F.lit(start).cast("date"))
    if end is not None:
        test = test & (day <= F.lit(end).cast("date"))
    return test


def filter_by_type(df: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Rows whose type is listed (exact text); by default every present type."""
    return df.filter(type_test(types))


def filter_by_severity(df: DataFrame, lo: int = 1, hi: int = 5) -> DataFrame:
    """Rows with lo <= Severity <= hi; null severity never passes."""
    return df.filter(severity_test(lo, hi))


def filter_by_date(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows whose calendar date lies in [start, end]; by default the data's own span."""
    return df.filter(date_test(start, end))


def filter_test(types=None, lo: int = 1, hi: int = 5, start=None, end=None) -> Column:
    return type_test(types) & severity_test(lo, hi) & date_test(start, end)


def filter_violations(df: DataFrame, types=None, lo: int = 1, hi: int = 5, start=None, end=None) -> DataFrame:
    """All three filters, then Date, Hour and full DayOfWeek for charts and exports."""
    return (
        df.filter(filter_test(types, lo, hi, start, end))
        .transform(calendar_features)
        .select(*CANONICAL_SIX, "Date", "Hour", "DayOfWeek")
    )
