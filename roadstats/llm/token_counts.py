"""Token counts of whole texts, merging only what is not a token already."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.llm.text_encoder import TokenCounter, whole_tokens

LIMIT = 512


@functools.lru_cache(maxsize=2)
def token_counter(tokenizer: str, whole: Broadcast) -> TokenCounter:
    """This process's counter; later tasks of the process find its words remembered."""
    return TokenCounter(tokenizer, whole.value)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = LIMIT) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has over `limit` tokens.

    Which vocabulary strings encode alone as one token is worked out once, before
    the job; their number is bounded by the vocabulary.  Pre-tokens among them
    are counted directly and only the rest are merged.  Special tokens inside a
    text count as the tokenizer's file has them.

    Reads doc_id and text, whatever other columns there are.  A null text counts
    as empty; every row gets a row; an empty table gives an empty table.

    Returns doc_id, n_bytes, n_tokens, over_limit.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(tokenizer))

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(tokenizer, whole)
        for batch in texts:
            yield pa.array(counter.count(batch.to_pylist()), pa.int64())

    counted = docs.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"), count("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
