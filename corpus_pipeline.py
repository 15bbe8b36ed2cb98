"""From raw documents to packed training sequences, in stages that each save their result.

`run(spark, data_dir)` keeps documents in a known language and of good quality,
drops exact and near copies, and packs what remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.llm import exact_dedup, jobs, language_id, packing, quality_rules, simhash_dedup
from roadstats.workspace import checkpointed


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return language_id.in_known_language(docs)


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality_rules.of_good_quality(docs)


def no_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.without_exact_duplicates(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash_dedup.without_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, jobs.tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("exact copies", no_exact_copies),
    ("near copies", no_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of `data_dir`; each reads what the one before has written."""
    docs = jobs.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = checkpointed(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
