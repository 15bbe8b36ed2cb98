"""Near-duplicates by SimHash, found through shared blocks of bits.

Two fingerprints that differ in at most d bits agree in all but d of any set of
blocks the bits are cut into.  So each fingerprint is filed under every choice
of the blocks that must remain, and only fingerprints under one key are compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.llm.components import components
from roadstats.llm.rows import each_once, keyed
from roadstats.llm.worker_memory import forget_encoders, in_slices
from roadstats.workspace import checkpointed

SHINGLE_WORDS = 4
MAX_BITS = 4
BITS = 64
HASH_SEED = 42
# Blocks beyond the bits that may differ: more make longer keys, and more of them.
SPARE_BLOCKS = 3
HASHED_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text; zero where it has no word."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - shingle_words + 1)
    starts = np.concatenate([[0], ends[: n - 1]]).tolist()
    stops = (ends[-n:] - 1).tolist()
    ones = np.zeros(BITS, np.int64)
    for i in range(0, n, HASHED_AT_ONCE):
        part = slice(i, i + HASHED_AT_ONCE)
        hashes = np.array([xxh64_intdigest(line[a:b], HASH_SEED) for a, b in zip(starts[part], stops[part], strict=True)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed long."""

    @F.arrow_udf("long")
    def simhash(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget_encoders()
        for batch in in_slices(texts):
            yield pa.array([fingerprint(t.as_py(), shingle_words) for t in batch], pa.int64())

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def block_masks(max_bits: int, spare: int = SPARE_BLOCKS) -> list[int]:
    """A mask for each choice of `spare` of the max_bits + spare blocks."""
    n = max_bits + spare
    cuts = [BITS * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in itertools.pairwise(cuts)]
    return [_signed(sum(chosen)) for chosen in itertools.combinations(blocks, spare)]


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS, spare: int = SPARE_BLOCKS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most `max_bits` apart.

    `nodes` has one row for each distinct fingerprint, with its `id`.  Close
    fingerprints are linked directly, or, where very many of them crowd under
    one key, through the values halfway between them: two fingerprints are at
    most 2h bits apart exactly if some value is within h bits of both.  A key is
    taken as crowded when comparing its pairs would cost more than listing those
    values, so the work stays in proportion to the number of fingerprints.
    """
    masks = block_masks(max_bits, spare)
    half = (max_bits + 1) // 2
    flips = [_signed(sum(1 << i for i in bits)) for k in range(half + 1) for bits in itertools.combinations(range(BITS), k)]
    crowd = max(2, 2 * len(flips) // len(masks))

    key = F.explode(F.array(*[F.struct(F.lit(i).alias("n"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("value")) for i, m in enumerate(masks)]))
    filed = nodes.select("id", "fingerprint", key.alias("key")).select("id", "fingerprint", "key.n", "key.value")
    sizes = filed.groupBy("n", "value").count().where("count > 1")
    shared = checkpointed(filed.join(sizes.hint("merge"), ["n", "value"]), "shared_blocks")
    few = shared.where(F.col("count") <= crowd).select("n", "value", "id", "fingerprint")
    many = shared.where(F.col("count") > crowd).select("id", "fingerprint").distinct()

    other = few.select("n", "value", F.col("id").alias("other_id"), F.col("fingerprint").alias("other"))
    apart = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other")))
    direct = few.join(other.hint("merge"), ["n", "value"]).where((F.col("id") < F.col("other_id")) & (apart <= max_bits)).select(F.col("id").alias("a"), F.col("other_id").alias("b"))

    # An odd limit leaves one side of the halfway values a bit less to move.
    near = many.select("id", "fingerprint", F.explode(F.array(*map(F.lit, flips))).alias("flip"))
    near = near.select("id", F.bit_count("flip").alias("moved"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between"))
    if max_bits % 2:
        first = near.where(F.col("moved") < half).groupBy("between").agg(F.min("id").alias("b"))
        halfway = near.join(first.hint("merge"), "between").select(F.col("id").alias("a"), "b")
    else:
        first = near.groupBy("between").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
        halfway = near.join(first.hint("merge"), "between").select(F.col("id").alias("a"), "b")
    return direct.union(halfway.where("a != b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """For each document, its fingerprint and the smallest doc_id its links lead to.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  A fingerprint bit is set if it is set in over half of the hashes of
    the shingles, repeats included.

    Reads `doc_id` and `text`, whatever other columns there are.  Texts without
    words, null ones too, have fingerprint zero and are linked like any other;
    texts with fewer words than a shingle hash as a whole.  Rows that repeat a
    doc_id each get a row.  A row without doc_id gets the component of its
    fingerprint, null if no document there has an id.  An empty table gives an
    empty table.

    Returns doc_id, fingerprint (16 hex digits), component_id.
    """
    marked = checkpointed(with_fingerprint(docs, shingle_words), "simhash")
    nodes = checkpointed(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprints")
    # Fingerprints are linked by their own values: ids may be wider, and the smallest is found at the end.
    linked = nodes.where(F.col("id").isNotNull()).select(F.col("fingerprint").alias("id"), "fingerprint")
    found = components(near_links(linked, max_bits)).hint("merge")
    placed = nodes.join(found, nodes["fingerprint"] == found["node"], "left").select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    placed = placed.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return marked.join(placed.hint("merge"), "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` with one row of each group of near-duplicates, that with the smallest doc_id; columns unchanged.

    Rows that share a doc_id, or have none, are judged each by itself.
    """
    found = near_duplicates(keyed(docs), shingle_words, max_bits)
    return each_once(docs, found.select("doc_id", (F.col("component_id") == F.col("doc_id")).alias("kept")))
