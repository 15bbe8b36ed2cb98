"""Conforming the stored detected table and combining it with the clean table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstats import schemas
from roadstats.functions.parsing import parse_iso_timestamp


def _timestamp_column(df: DataFrame) -> F.Column:
    kind = df.schema["Timestamp"].dataType
    ts = F.col("Timestamp")
    if isinstance(kind, T.TimestampNTZType):
        return ts
    if isinstance(kind, T.TimestampType):
        return ts.cast("timestamp_ntz")
    return parse_iso_timestamp(ts.cast("string"))


def conform_columns(df: DataFrame, schema: T.StructType = schemas.VIOLATION_SCHEMA) -> DataFrame:
    """Selects the schema's columns in order and type; missing ones are null, extras dropped."""
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif field.name == "Timestamp" and isinstance(field.dataType, T.TimestampNTZType):
            cols.append(_timestamp_column(df).alias(field.name))
        else:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def conform_detected(detected: DataFrame) -> DataFrame:
    """Stored detected rows in the canonical layout.

    ISO time text (with 'T' or a space) becomes a zone-free timestamp,
    Severity an int, and the coordinates, which the detector never records, null.
    """
    return conform_columns(detected, schemas.VIOLATION_SCHEMA)


def load_violations(clean: DataFrame, detected: DataFrame) -> DataFrame:
    """Every clean row plus every stored detected row, duplicates kept.

    Detected rows are not cleaned: their types and vehicle names stay as stored.
    """
    return clean.select(*schemas.VIOLATION_COLUMNS).unionByName(conform_detected(detected))
