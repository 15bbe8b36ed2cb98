"""Exact duplicates by counting quotient filters.

Every partition folds its documents' 64-bit fingerprints into a counting
quotient filter: the leading bits (the quotient) choose a slot, the slot holds
the sorted remainders with their counts.  Slots of different partitions merge
without loss, as sorted remainders add up.  Only fingerprints counted more than
once can be duplicates, so only their documents' texts are compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.llm.rows import each_once, keyed
from roadstats.workspace import checkpointed

QUOTIENT_BITS = 12
SLOT_ROWS = 1 << 20  # documents that share a slot at most, on average, once there are too many for 12 bits
HOT_PARTS = 1000  # a fingerprint is hot if more than one in so many documents has it, so there are fewer hot ones than this
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SLOTS = "quotient int, remainders binary, counts binary"


def _build(quotient_bits: int):
    """One filter for each partition, a row for each slot in use."""
    shift = np.uint64(64 - quotient_bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, counts, new, n = np.empty(0, np.uint64), np.empty(0, np.int64), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            return _merge(np.concatenate([held, *new]), np.concatenate([counts, np.ones(n, np.int64)]))

        for batch in batches:
            new.append(batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64))
            n += len(new[-1])
            if n > len(held) + SLOT_ROWS:  # as many as are held, so that few are sorted often
                (held, counts), new, n = merged(), [], 0
        held, counts = merged()
        if not len(held):
            return
        quotients = (held >> shift).astype(np.int64)
        starts = np.flatnonzero(np.diff(quotients, prepend=-1))
        remainders = held & ((np.uint64(1) << shift) - np.uint64(1))
        ends = [*starts[1:], len(held)]
        for i in range(0, len(starts), 1024):
            cuts = list(zip(starts[i : i + 1024], ends[i : i + 1024], strict=True))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(quotients[a]) for a, _ in cuts], pa.int32()),
                    pa.array([remainders[a:b].tobytes() for a, b in cuts], pa.binary()),
                    pa.array([counts[a:b].tobytes() for a, b in cuts], pa.binary()),
                ],
                ["quotient", "remainders", "counts"],
            )

    return build


def _merge(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equal values once, in order, with the sum of their counts."""
    if not len(values):
        return values, counts
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
    return values[starts], np.add.reduceat(counts, starts)


def _repeated(quotient_bits: int):
    """Merge slots, which arrive sorted by quotient, and give the fingerprints counted more than once."""
    shift = np.uint64(64 - quotient_bits)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot, values, counts = None, [], []

        def done() -> pa.RecordBatch:
            found, n = _merge(np.concatenate(values), np.concatenate(counts))
            full = (np.uint64(slot) << shift) | found[n > 1]
            return pa.RecordBatch.from_arrays([pa.array(full.view(np.int64)), pa.array(n[n > 1])], ["fingerprint", "n"])

        for batch in batches:
            for q, r, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if q != slot:
                    if slot is not None:
                        yield done()
                    slot, values, counts = q, [], []
                values.append(np.frombuffer(r, np.uint64))
                counts.append(np.frombuffer(n, np.int64))
        if slot is not None:
            yield done()

    return repeated


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int = QUOTIENT_BITS) -> DataFrame:
    """The values of a one-column table of longs that occur more than once, with how often."""
    slots = fingerprints.mapInArrow(_build(quotient_bits), SLOTS)
    dealt = slots.repartition("quotient").sortWithinPartitions("quotient")
    return dealt.mapInArrow(_repeated(quotient_bits), "fingerprint long, n long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each document, the document that stays in place of all with an equal text.

    Texts are equal when they are identical without ASCII white space.  The one
    with the most characters stays, then the smallest doc_id.

    Reads `doc_id` and `text`, whatever other columns there are.  A null text
    counts as empty; empty texts equal one another.  Rows that repeat a doc_id
    each get a row and count in group_size; all of them are `kept` if that
    document stays.  A row without doc_id stays only if no equal text has one.
    An empty table gives an empty table.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.regexp_replace(text, WHITE_SPACE, "")
    read = docs.select("doc_id", F.length(text).alias("n_chars"), bare.alias("bare"))
    marked = read.withColumn("fingerprint", F.xxhash64("bare"))
    keys = checkpointed(marked.select("doc_id", "n_chars", "fingerprint", F.sha2("bare", 256).alias("text_sha256")), "text_keys")

    total = keys.count()
    bits = max(QUOTIENT_BITS, (total // SLOT_ROWS).bit_length())
    repeated = checkpointed(repeated_fingerprints(keys.select("fingerprint"), bits), "repeated_fingerprints")
    # Copies of hot texts are found where they lie and folded into one row by each task, before any text moves.
    is_hot = F.col("n") > total / HOT_PARTS
    hot = F.broadcast(repeated.where(is_hot).select("fingerprint"))
    others = marked.join(hot, "fingerprint", "left_anti").join(repeated.where(~is_hot), "fingerprint", "left_semi")
    suspects = marked.join(hot, "fingerprint", "left_semi").union(others)
    # Grouping by the text itself compares bytes.
    same = suspects.groupBy("fingerprint", "bare", "n_chars").agg(F.count("*").alias("n"), F.min("doc_id").alias("first_id"))
    longest = F.struct((-F.col("n_chars")).alias("less"), F.col("first_id").isNull().alias("unnamed"), "first_id")
    groups = (
        same.select("fingerprint", F.sha2("bare", 256).alias("text_sha256"), "n", longest.alias("best"))
        .groupBy("fingerprint", "text_sha256")
        .agg(F.sum("n").alias("group_size"), F.min("best").alias("best"))
        .select("fingerprint", "text_sha256", "group_size", F.col("best.first_id").alias("keep_id"))
        .where("group_size > 1")
    )
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id"))
    return keys.join(groups, ["fingerprint", "text_sha256"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each group with equal texts; columns unchanged.

    The row that `exact_duplicates` keeps stays.  Rows that share a doc_id, or
    have none, are judged each by itself.
    """
    return each_once(docs, exact_duplicates(keyed(docs)))
