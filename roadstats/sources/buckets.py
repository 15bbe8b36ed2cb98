"""Tables stored in hash buckets of a key, so that joins on it leave their rows where they are.

Camera frames are the bulk of all data, and every colour look-up joins them with
detections by image.  Stored once in buckets as they arrive, their pixels are never
shuffled again: Spark brings the few small rows of the other side to them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from roadstats.workspace import matching_paths


def write_bucketed(df: DataFrame, folder: str, key: str, buckets: int | None = None) -> None:
    """Stores `df` in a new `folder`, one file for each of `buckets` hash buckets of `key`, sorted by it.

    By default there are as many buckets as the session's shuffles have partitions.
    """
    buckets = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    name = f"stored_{uuid.uuid4().hex}"
    dealt = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    dealt.option("path", f"{folder.rstrip('/')}/{key}={buckets}").format("parquet").saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")  # the name only; files of a table with a path stay


def read_bucketed(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table that `write_bucketed` stored in `folder`, with its buckets known to Spark; None if there is none."""
    found = matching_paths(spark, f"{folder.rstrip('/')}/*=*/_SUCCESS")
    if not found:
        return None
    path = found[0].getParent().toString()
    key, buckets = path.rsplit("/", 1)[1].split("=")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
    name, quoted = f"stored_{uuid.uuid4().hex}", path.replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) INTO {int(buckets)} BUCKETS LOCATION '{quoted}'")
    table = spark.table(name)
    table.schema  # resolved now, so that the name is free again
    spark.sql(f"DROP TABLE {name}")
    return table
