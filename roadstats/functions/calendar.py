"""Calendar features derived from the zone-free event time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKEND_DAYS = (1, 7)  # Spark's dayofweek: 1 is Sunday, 7 is Saturday


def hour_of(ts: Column) -> Column:
    return F.hour(ts)


def window_start(hour: Column, width: int = 3) -> Column:
    """First hour of the fixed window of `width` hours that holds `hour`."""
    return (F.floor(hour / F.lit(width)) * F.lit(width)).cast("int")


def time_features(df: DataFrame, ts: str = "Timestamp") -> DataFrame:
    """Adds Hour, DowNum (1 = Sunday), short DayOfWeek ('Mon'), Month and Year."""
    t = F.col(ts)
    return df.withColumns(
        {
            "Hour": F.hour(t),
            "DowNum": F.dayofweek(t),
            "DayOfWeek": F.date_format(t, "E"),
            "Month": F.month(t),
            "Year": F.year(t),
        }
    )


def calendar_features(df: DataFrame, ts: str = "Timestamp") -> DataFrame:
    """Adds Date, Hour and the full English DayOfWeek ('Monday')."""
    t = F.col(ts)
    return df.withColumns(
        {"Date": F.to_date(t), "Hour": F.hour(t), "DayOfWeek": F.date_format(t, "EEEE")}
    )


def hour_window(df: DataFrame, width: int = 3, ts: str = "Timestamp") -> DataFrame:
    """Adds Hour and Hour_Window, the window's first hour (0, 3, ... 21 for width 3)."""
    hour = F.hour(F.col(ts))
    return df.withColumns({"Hour": hour, "Hour_Window": window_start(hour, width)})


def day_type(df: DataFrame, ts: str = "Timestamp") -> DataFrame:
    """Adds DowNum and Day_Type, 'Weekend' on Saturday and Sunday, else 'Weekday'."""
    dow = F.dayofweek(F.col(ts))
    return df.withColumns(
        {
            "DowNum": dow,
            "Day_Type": F.when(dow.isin(*WEEKEND_DAYS), F.lit("Weekend")).otherwise(
                F.lit("Weekday")
            ),
        }
    )
