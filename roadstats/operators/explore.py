"""Dashboard numbers: type choices, date range, map centre and density, shares, top-n."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.operators.counts import largest_first
from roadstats.workspace import checkpointed


def distinct_types(df: DataFrame) -> DataFrame:
    """Each Violation_Type present, once."""
    return df.select("Violation_Type").distinct().orderBy(F.col("Violation_Type").asc_nulls_last())


def date_bounds(df: DataFrame) -> DataFrame:
    """First and last calendar date of the non-null timestamps."""
    day = F.to_date("Timestamp")
    return df.agg(F.min(day).alias("min_date"), F.max(day).alias("max_date"))


def geo_center(df: DataFrame) -> DataFrame:
    """Mean latitude and longitude, each over its own non-null values."""
    return df.agg(F.avg("Latitude").alias("Latitude"), F.avg("Longitude").alias("Longitude"))


def grid_cell(v: str, cell: float) -> F.Column:
    return F.floor(F.col(v) / F.lit(cell)).cast("bigint")


def geo_density(df: DataFrame, cell: float = 0.01) -> DataFrame:
    """Rows per latitude-longitude grid cell, for rows with both coordinates."""
    return (
        df.filter(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull())
        .groupBy(grid_cell("Latitude", cell).alias("lat_cell"), grid_cell("Longitude", cell).alias("lon_cell"))
        .agg(F.count(F.lit(1)).alias("Count"))
        .orderBy("lat_cell", "lon_cell")
    )


def type_share(filtered: DataFrame) -> DataFrame:
    """Each type's row count and its fraction of all rows."""
    counts = checkpointed(filtered.groupBy("Violation_Type").agg(F.count(F.lit(1)).alias("Count")))
    total = counts.agg(F.sum("Count")).scalar()
    return largest_first(
        counts.withColumn("Share", F.col("Count").cast("double") / total), "Violation_Type", "Count"
    )


def top_locations(df: DataFrame, n: int = 5, count: str = "Total_Violations") -> DataFrame:
    """The n busiest locations, null included as a group, ties by Location."""
    counts = df.groupBy("Location").agg(F.count(F.lit(1)).alias(count))
    return largest_first(counts, "Location", count).limit(n)


def top_locations_filtered(filtered: DataFrame, n: int = 5) -> DataFrame:
    """The n busiest non-null locations among filtered rows."""
    if not 3 <= n <= 20:
        raise ValueError("n must lie between 3 and 20")
    return top_locations(filtered.filter(F.col("Location").isNotNull()), n, "Count")
