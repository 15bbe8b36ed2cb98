"""The operations of this package over the tables of a folder, each `(spark, data_dir) -> DataFrame`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm import (
    exact_dedup,
    language_id,
    license_scan,
    packing,
    piece_encoding,
    quality_rules,
    simhash_dedup,
    target_sampling,
    token_counts,
    toxicity,
    vector_codes,
)
from roadstats.llm import token_files as tokens
from roadstats.sources.tables import scan_parquet, table_path
from roadstats.workspace import run_folder


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_parquet(spark, table_path(data_dir, "documents"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group with equal texts."""
    return exact_dedup.exact_duplicates(documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash and group of near-duplicates."""
    return simhash_dedup.near_duplicates(documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them; the rest are held out."""
    docs = documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    found = language_id.predict_languages(docs.select("doc_id", "text", held_out), docs.where(~held_out))
    return found.select("doc_id", "held_out", "language.lang_pred", "language.score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and the verdict of the adaptive rules for every document."""
    return quality_rules.rate_documents(documents(spark, data_dir))


def token_files(spark: SparkSession, data_dir: str, tokenizer: str = "word_bpe_49k.json", end_id: int = 2) -> DataFrame:
    """Write all documents as token files and read back each one's place, length and checksum."""
    folder = run_folder(spark, "token_files")
    tokens.write_token_files(documents(spark, data_dir), folder, tokenizer_file(tokenizer), end_id)
    return tokens.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json", end_id: int = 1) -> DataFrame:
    """Where each piece of every document lies in the packed sequences."""
    pieces = packing.pack_documents(documents(spark, data_dir), tokenizer_file(tokenizer), end_id)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer: str = "byte_bpe_50k.json") -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(documents(spark, data_dir), tokenizer_file(tokenizer))


def encoded_pieces(spark: SparkSession, data_dir: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Every document as SentencePiece ids, decoded again as a check."""
    return piece_encoding.encode_documents(documents(spark, data_dir), tokenizer_file(model))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences whose notices documents contain."""
    return license_scan.license_matches(documents(spark, data_dir))


def vector_codes_and_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding as a code of 16 bytes, with its error and that of all embeddings of its label."""
    codes, books = vector_codes.compress(scan_parquet(spark, table_path(data_dir, "embeddings")))
    return vector_codes.label_errors(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(vector_codes.digest(books)).alias("codebooks_sha256")
    )


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth drawn by it."""
    return target_sampling.resample(documents(spark, data_dir), scan_parquet(spark, table_path(data_dir, "benchmark")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, learned from the labels of two thirds of them; the rest are held out."""
    docs, labels = documents(spark, data_dir), scan_parquet(spark, table_path(data_dir, "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scored = toxicity.score_toxicity(docs, docs.where(~held_out), labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
