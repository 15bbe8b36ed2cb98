"""Writing tables, reports and exports.

Writes go through Spark's file commit protocol: task output stays in a
temporary area until the job commits, so a failed or stopped job leaves no
partial table behind and retried tasks never duplicate rows.  Every writer
refuses an existing path unless the caller asks for `mode="overwrite"`, so
nothing the caller did not mean to replace is removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


class WriteCheckError(RuntimeError):
    """The table read back differs from the rows that were written."""


def _fingerprint(df: DataFrame) -> list[Column]:
    # Row count and an order-free sum of row hashes; decimal sums cannot overflow.
    row_hash = F.xxhash64(*[F.col(c) for c in df.columns]).cast(T.DecimalType(20, 0))
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(row_hash), F.lit(0)).alias("digest")]


def write_verified_parquet(
    df: DataFrame, path: str, mode: str = "errorifexists", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Writes `df` as Parquet, reads it back and checks that it holds the same rows.

    The written rows are fingerprinted while they are written (an observed
    metric of the write job itself), so the check costs one scan of the new
    table and never recomputes the input.  `mode` is "errorifexists" or
    "overwrite" (replacing an earlier table); appends would mix old rows into
    the check.  Returns the table as read back.
    """
    if mode not in ("errorifexists", "error", "overwrite"):
        raise ValueError("a verified write creates or replaces a table; roadstats.batches adds rows to one")
    observation = Observation("written")
    writer = df.observe(observation, *_fingerprint(df)).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    written = observation.get
    back = df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else (
        df.sparkSession.read.parquet(path).select(*df.columns)
    )
    found = back.agg(*_fingerprint(back)).first()
    if written["rows"] != found["rows"] or written["digest"] != found["digest"]:
        raise WriteCheckError(f"table at {path} does not read back as written")
    return back


def write_reports(
    stacked: DataFrame, root: str, report_col: str = "report", mode: str = "errorifexists"
) -> DataFrame:
    """Writes a stacked report table with one folder per report, in a single job.

    Each report lands in `root/report=<name>`; returns the table as read back.
    """
    return write_verified_parquet(stacked, root, mode=mode, partition_by=[report_col])


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """UTF-8 CSV with one header line; fields with commas, quotes or line breaks are
    quoted with quotes doubled, null is an empty field.  Returns the rows read back."""
    (
        df.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
    return read_csv_export(df.sparkSession, path, df.schema)


def read_csv_export(spark, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        # An unquoted empty field is null and a quoted "" is empty text.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """JSON Lines: one object per row with every column, null members kept,
    ISO timestamps with six fraction digits.  Returns the rows read back."""
    (
        df.write.mode(mode)
        .option("ignoreNullFields", False)
        .option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("encoding", "UTF-8")
        .json(path)
    )
    return read_json_export(df.sparkSession, path, df.schema)


def read_json_export(spark, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("timestampNTZFormat", JSON_TIMESTAMP_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .json(path)
    )
