"""Tables that grow by whole batches.

Each try at a batch writes into a folder of its own,
`<table>/batch_id=<n>/attempt=<id>`.  Spark's commit protocol makes a folder's
`_SUCCESS` marker appear only when all of its files are in place, and readers
take only such folders: a batch is either wholly in the table or not at all.  One
replayed after a restart finds its complete folder and writes nothing again, and
what a stopped try left behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadstats.workspace import checkpointed, matching_paths


def complete_batches(spark: SparkSession, table: str, batch_id: int | str = "*") -> list[str]:
    """The folder to read for each complete batch, or for one of them."""
    found = matching_paths(spark, f"{table.rstrip('/')}/batch_id={batch_id}/attempt=*/_SUCCESS")
    attempts = sorted((p.getParent() for p in found), key=lambda p: p.toString(), reverse=True)
    return list({p.getParent().toString(): p.toString() for p in attempts}.values())


def write_batch(rows: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Writes one batch's rows unless that batch is already complete."""
    if not complete_batches(rows.sparkSession, table, batch_id):
        rows.write.parquet(f"{table.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}", partitionBy=list(partition_by) or None)


def append_rows(rows: DataFrame, table: str, batch_id: int | None = None) -> bool:
    """Adds a batch to a table, creating it when absent; says whether there was anything to add.

    An empty batch writes nothing.  Equal batches are both kept, unless they
    share a `batch_id`, which makes it safe to repeat an append that failed.
    """
    held = checkpointed(rows, "batch")
    if held.isEmpty():
        return False
    write_batch(held, table, uuid.uuid4().int >> 65 if batch_id is None else batch_id)
    return True


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of all complete batches, each with its `batch_id`; empty where there is none."""
    layout = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    folders = complete_batches(spark, table)
    if not folders:
        return spark.createDataFrame([], layout)
    return spark.read.schema(layout).option("basePath", table).parquet(*folders).select(*layout.names)
