"""Sites and positions for violations whose place is missing or free text, and a site's unusual days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.operators.counts import TOTAL
from roadstats.workspace import checkpointed

EARTH_RADIUS = 6_371_000  # metres
NEAR = 500  # metres from a site's centre at most
HISTORY_DAYS = 28
SPREADS = 3
BUCKETS_PER_DEGREE = 10_000


def named_site(location: Column) -> Column:
    """'Intersection_' and its digits, if that is all a text says but for case and white space around it; else null."""
    number = F.regexp_extract(location, r"\A[ \t\r\n]*(?i:Intersection_)([0-9]+)[ \t\r\n]*\z", 1)
    return F.when(number != "", F.concat(F.lit("Intersection_"), number))


def on_earth(lat: Column, lon: Column) -> Column:
    """Whether coordinates are finite, in range, and not both zero."""
    return F.coalesce(~F.isnan(lat) & ~F.isnan(lon) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180) & ((lat != 0) | (lon != 0)), F.lit(False))


def medians(values: DataFrame, key: str, value: str) -> DataFrame:
    """The exact median of `value` for each `key`.

    Narrow buckets are counted first, so only the values in the buckets at the
    middle are ever put in order, however many rows a key has.
    """
    bucket = F.floor(F.col(value) * BUCKETS_PER_DEGREE)
    buckets = values.groupBy(key, bucket.alias("bucket")).agg(F.count("*").alias("n"))
    in_order = Window.partitionBy(key).orderBy("bucket")
    placed = buckets.select(key, "bucket", "n", F.sum("n").over(in_order).alias("upto"), F.sum("n").over(Window.partitionBy(key)).alias("total"))
    # The ranks of the middle one or two, counted from 1.
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = placed.where((F.col("upto") >= low) & (F.col("upto") - F.col("n") < high)).withColumn("before", F.col("upto") - F.col("n"))
    kept = values.withColumn("bucket", bucket).join(middle.select(key, "bucket", "before", "total"), [key, "bucket"])
    kept = kept.groupBy(key, "bucket", "before", "total", value).agg(F.count("*").alias("n"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy(key, "bucket").orderBy(value))
    ranked = kept.withColumn("upto", upto)
    holds = lambda rank: F.when((F.col("upto") >= rank) & (F.col("upto") - F.col("n") < rank), F.col(value))
    return ranked.groupBy(key).agg(((F.max(holds(low)) + F.max(holds(high))) / 2).alias(value))


def distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Metres along the great circle."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_RADIUS * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _block(lat: Column, lon: Column) -> list[Column]:
    """The cube with sides of NEAR metres that a place lies in; poles and the date line need no care there."""
    y, x = F.radians(lat), F.radians(lon)
    return [F.floor(v * EARTH_RADIUS / NEAR) for v in (F.cos(y) * F.cos(x), F.cos(y) * F.sin(x), F.sin(y))]


def locate_violations(violations: DataFrame) -> DataFrame:
    """`violations` with a `site`, and coordinates where none are usable but the site's centre is known.

    The site is the one that Location names, else the nearest whose centre lies
    within NEAR metres of usable coordinates, else null.  A centre is the median
    position of the rows that name the site.
    """
    lat, lon = F.col("Latitude"), F.col("Longitude")
    read = violations.withColumns({"named": named_site(F.col("Location")), "usable": on_earth(lat, lon)})
    placed = read.where(F.col("named").isNotNull() & F.col("usable")).select(F.col("named").alias("at"), lat.alias("lat"), lon.alias("lon"))
    centres = checkpointed(medians(placed.select("at", "lat"), "at", "lat").join(medians(placed.select("at", "lon"), "at", "lon"), "at"), "site-centres")

    # Every centre is filed in its cube and those around it; a row then finds all near it under one key.
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    filed = centres.select(F.struct("at", "lat", "lon").alias("centre"), *[c.alias(f"b{i}") for i, c in enumerate(_block(F.col("lat"), F.col("lon")))])
    for i in range(3):
        filed = filed.withColumn("step", F.explode(steps)).withColumn(f"b{i}", F.col(f"b{i}") + F.col("step")).drop("step")
    around = filed.groupBy("b0", "b1", "b2").agg(F.collect_list("centre").alias("around"))  # the few sites around one place
    seeks = F.col("named").isNull() & F.col("usable")
    keyed = read.withColumns({f"b{i}": F.when(seeks, c) for i, c in enumerate(_block(lat, lon))})
    reached = F.transform("around", lambda c: F.struct(distance(lat, lon, c["lat"], c["lon"]).alias("metres"), c["at"].alias("at")))
    nearest = F.array_min(F.filter(reached, lambda c: c["metres"] <= NEAR))["at"]
    found = keyed.join(around, ["b0", "b1", "b2"], "left").withColumn("site", F.coalesce("named", nearest))

    own = found.join(centres.select(F.col("at").alias("named"), F.col("lat"), F.col("lon")), "named", "left")
    own_or_centre = {c: F.when(F.col("usable"), F.col(c)).otherwise(F.col(k)) for c, k in (("Latitude", "lat"), ("Longitude", "lon"))}
    return own.withColumns(own_or_centre).select(*violations.columns, "site")


def unusual_days(located: DataFrame) -> DataFrame:
    """Days on which a site had more violations than SPREADS standard deviations above its mean of the HISTORY_DAYS before.

    Days without rows count as zero in the history.  The test is made in whole
    numbers, so that no rounding decides it; dates without a full history are left out.
    """
    days = located.where(F.col("site").isNotNull() & F.col("Timestamp").isNotNull()).groupBy("site", F.to_date("Timestamp").alias("Date"))
    counts = checkpointed(days.agg(F.count("*").alias(TOTAL)), "site-days")
    history = Window.partitionBy("site").orderBy(F.unix_date("Date")).rangeBetween(-HISTORY_DAYS, -1)
    whole = F.col(TOTAL).cast("decimal(18,0)")
    judged = counts.withColumns(
        {"n": F.coalesce(F.sum(whole).over(history), F.lit(0)).cast("decimal(18,0)"), "squares": F.coalesce(F.sum(whole * whole).over(history), F.lit(0)).cast("decimal(36,0)")}
    )
    above = HISTORY_DAYS * whole - F.col("n")
    spread = SPREADS**2 * (HISTORY_DAYS * F.col("squares") - F.col("n") * F.col("n"))
    first = counts.agg(F.date_add(F.min("Date"), HISTORY_DAYS)).scalar()
    found = judged.where((above > 0) & (above * above > spread) & (F.col("Date") >= first))
    return found.select("site", "Date", TOTAL, (F.col("n").cast("double") / HISTORY_DAYS).alias("usual"))
