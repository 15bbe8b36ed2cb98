"""Every table behind the dashboard for one choice of filters, in one pass.

Rows of the unfiltered table feed the type list, date bounds and map centre;
rows that pass the filters also feed the hour, day, type, location and
density counts.  One grouped aggregate over keyed rows computes them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.operators.filters import filter_test
from roadstats.workspace import checkpointed

COLUMNS = ["report", "k1", "k2", "value"]


def _key(report: str, k1=None, k2=None) -> F.Column:
    def text(c):
        return c.cast("string") if c is not None else F.lit(None).cast("string")

    return F.struct(F.lit(report).alias("report"), text(k1).alias("k1"), text(k2).alias("k2"))


def dashboard_tables(
    combined: DataFrame,
    types=None,
    lo: int = 1,
    hi: int = 5,
    start=None,
    end=None,
    n: int = 5,
    cell: float = 0.01,
) -> DataFrame:
    """(report, k1, k2, value) rows: hour, day, type, share, top, density over the
    filtered rows; types, bounds and center over all rows."""
    ts = F.col("Timestamp")
    passed = filter_test(types, lo, hi, start, end)
    has_geo = F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()
    lat_cell = F.floor(F.col("Latitude") / F.lit(cell)).cast("bigint")
    lon_cell = F.floor(F.col("Longitude") / F.lit(cell)).cast("bigint")
    filtered_keys = F.array(
        _key("hour", F.hour(ts)),
        _key("day", F.date_format(ts, "EEEE")),
        _key("type", F.col("Violation_Type")),
        _key("location", F.col("Location")),
    )
    density_key = F.array(_key("density", lat_cell, lon_cell))
    all_keys = F.array(_key("types", F.col("Violation_Type")), _key("overall"))
    none = F.array().cast("array<struct<report:string,k1:string,k2:string>>")
    keys = F.concat(
        all_keys,
        F.when(passed, filtered_keys).otherwise(none),
        F.when(passed & has_geo, density_key).otherwise(none),
    )
    # One scan and one shuffle for every table; the small result is saved
    # once so the post-steps below never re-read the input.
    agg = checkpointed(
        combined.select(F.explode(keys).alias("_k"), "Timestamp", "Latitude", "Longitude")
        .groupBy("_k.report", "_k.k1", "_k.k2")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(F.to_date(ts)).alias("min_date"),
            F.max(F.to_date(ts)).alias("max_date"),
            F.avg("Latitude").alias("lat"),
            F.avg("Longitude").alias("lon"),
        )
    )
    counts = agg.filter(F.col("report").isin("hour", "day", "type", "density")).select(
        "report", "k1", "k2", F.col("n").cast("double").alias("value")
    )
    types_rows = agg.filter(F.col("report") == "types").select(
        "report", "k1", "k2", F.lit(None).cast("double").alias("value")
    )
    total = agg.filter(F.col("report") == "type").agg(F.sum("n")).scalar()
    share = agg.filter(F.col("report") == "type").select(
        F.lit("share").alias("report"), "k1", "k2", (F.col("n") / total).alias("value")
    )
    top = (
        agg.filter((F.col("report") == "location") & F.col("k1").isNotNull())
        .orderBy(F.col("n").desc(), F.col("k1").asc())
        .limit(n)
        .select(F.lit("top").alias("report"), "k1", "k2", F.col("n").cast("double").alias("value"))
    )
    overall = agg.filter(F.col("report") == "overall")
    bounds = overall.select(
        F.lit("bounds").alias("report"),
        F.explode(
            F.array(
                F.struct(F.lit("min").alias("k1"), F.col("min_date").cast("string").alias("k2")),
                F.struct(F.lit("max").alias("k1"), F.col("max_date").cast("string").alias("k2")),
            )
        ).alias("_b"),
    ).select("report", "_b.k1", "_b.k2", F.lit(None).cast("double").alias("value"))
    center = overall.select(
        F.lit("center").alias("report"),
        F.explode(
            F.array(
                F.struct(F.lit("lat").alias("k1"), F.col("lat").alias("value")),
                F.struct(F.lit("lon").alias("k1"), F.col("lon").alias("value")),
            )
        ).alias("_c"),
    ).select("report", "_c.k1", F.lit(None).cast("string").alias("k2"), "_c.value")
    return (
        counts.unionByName(types_rows)
        .unionByName(share)
        .unionByName(top)
        .unionByName(bounds)
        .unionByName(center)
    )
