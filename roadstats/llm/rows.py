"""Rows of a table of documents, told apart even where they share a doc_id or have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.workspace import checkpointed


def keyed(docs: DataFrame) -> DataFrame:
    """Each row of `docs` whole, as `doc`, beside its text, lang, source and a `doc_id` made of its own and a hash of its columns.

    These keys sort like the doc_id, with rows that have none last.  Only rows
    that are equal in every column share one.
    """
    content = F.xxhash64(*docs.columns, *[F.col(c).isNull() for c in docs.columns])
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), content.alias("content"))
    read = [c for c in docs.columns if c in ("text", "lang", "source")]
    return docs.select(F.struct(*docs.columns).alias("doc"), key.alias("doc_id"), *read)


def without_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """`docs` less the rows whose key is in `dropped`; columns unchanged."""
    return keyed(docs).join(dropped.select("doc_id"), "doc_id", "left_anti").select("doc.*")


def each_once(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of `docs` that `judged` (doc_id, kept) keeps, equal rows once; columns unchanged.

    Only rows that repeat in every column are shuffled to be folded into one.
    """
    keys = judged.groupBy("doc_id").agg(F.count("*").alias("n"), F.bool_and("kept").alias("kept"))
    listed = checkpointed(keys.where("n > 1 or not kept"), "copies")
    repeated = keyed(docs).join(listed.where("kept").select("doc_id"), "doc_id", "left_semi")
    return without_rows(docs, listed).union(repeated.groupBy("doc_id").agg(F.first("doc").alias("doc")).select("doc.*"))
