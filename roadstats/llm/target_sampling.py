"""Choose the documents that look most like a target set: importance resampling on hashed word runs.

Words are split off by the tokenizers library's own pre-tokeniser, an untrained
pattern split, with their places in the text.  Runs of neighbouring words fall
into a fixed number of hash buckets.  How much commoner a bucket is in the target
texts than in all documents is its gain; a document's weight is the mean gain of
its runs.  Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement, in proportion to the exponent of their weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.workspace import checkpointed

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # of text whose A-Z are lower-cased
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
SCALE = 1000  # gains, weights and scores are whole thousandths
REMEMBERED = 500_000
VALUES = 2_000_000  # hashed runs in one Arrow batch of results, about
HASHED = "doc_id long, n_words long, buckets array<int>"


def _hashed(runs: int, buckets: int):
    """doc_id, number of words and each run's bucket, for batches of (doc_id, text)."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Regex
        from tokenizers.pre_tokenizers import Split

        splitter = Split(Regex(WORD), behavior="removed", invert=True)
        known: dict[str, int] = {}

        def bucket(run: str) -> int:
            found = known.get(run)
            if found is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                found = known[run] = crc32(run.encode("utf-8", "surrogatepass")) % buckets
            return found

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            ids, n, found = zip(*rows, strict=True)
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)]).astype(np.int32), np.concatenate(found))
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(n, pa.int64()), lists], ["doc_id", "n_words", "buckets"])

        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = [word for word, _ in splitter.pre_tokenize_str((text or "").translate(LOWER))]
                windows = [words, *(map(" ".join, zip(*(words[i:] for i in range(n)), strict=False)) for n in range(2, runs + 1))]
                found = np.fromiter((bucket(run) for window in windows for run in window), np.int32)
                rows.append((doc_id, len(words), found))
                held += len(found)
                if held >= VALUES:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    return hashed


def _counted(buckets: int):
    """Each task's own count of every bucket it met, so that few rows move."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met.astype(np.int32)), pa.array(total[met])], ["bucket", "n"])

    return counted


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many runs of all texts fall into each bucket."""
    counts = np.zeros(buckets, np.int64)
    per_task = hashed.select("buckets").mapInArrow(_counted(buckets), "bucket int, n long")
    for bucket, n in per_task.groupBy("bucket").agg(F.sum("n")).collect():  # a row for each bucket at most
        counts[bucket] = n
    return counts


def gains(target: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """Log of how much commoner each bucket is in the target texts, in whole thousandths, floored."""
    t, s, b = int(target.sum()), int(everything.sum()), len(target)
    ratio = [(x + 1.0) * (s + b) / ((y + 1.0) * (t + b)) for x, y in zip(target.tolist(), everything.tolist(), strict=True)]
    return np.array([math.floor(SCALE * math.log(r)) for r in ratio], np.int64)


def ranked(scored: DataFrame, percent: int, eligible) -> DataFrame:
    """`scored` with `rank` 1, 2, 3 ... for the `percent` of the eligible rows with the highest scores.

    Scores are whole numbers, so a count for each score says how many rows lie
    above it: no task sorts all rows.  Only rows of one score are put in order
    together, and the noise in every score keeps those a small share of all.
    """
    counts = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    # One row for each distinct score; their range is set by the hash and the buckets, not by the rows.
    above = F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1))
    drawn = F.floor(F.sum("n").over(Window.partitionBy()) * percent / 100)
    places = counts.select("score", F.coalesce(above, F.lit(0)).alias("above"), drawn.alias("drawn")).where("above < drawn")
    within = F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    top = scored.where(eligible).join(places, "score").select("row", (F.col("above") + within).alias("rank"), "drawn")
    return scored.join(top.where("rank <= drawn").select("row", F.col("rank").cast("long").alias("rank")), "row", "left")


def resample(docs: DataFrame, target: DataFrame, runs: int = 1, buckets: int = BUCKETS, min_words: int = MIN_WORDS, percent: int = PERCENT, seed: int = SEED) -> DataFrame:
    """Weigh every document by its likeness to `target` and draw `percent` of those with `min_words` words.

    Features are all runs of 1 to `runs` words.  Reads doc_id and text of `docs`
    and text of `target`, whatever other columns there are; whole texts count.
    Returns a row for every row of `docs`: doc_id, n_features, weight, score and
    rank (1 is the highest score; null if not drawn).  A null or empty text has no
    features and weight 0.  The noise depends on doc_id and `seed` alone, so a
    run can be repeated; ties go to the smaller doc_id.  Repeated rows are ranked
    one after another, and a row without doc_id gets the noise of an empty id.  An
    empty target makes rare buckets gain; empty documents give an empty table.
    """
    split = lambda table: table.mapInArrow(_hashed(runs, buckets), HASHED)
    hashed = checkpointed(split(docs.select(F.col("doc_id").cast("long"), "text")), "hashed-words")
    wanted = bucket_counts(split(target.select(F.lit(0).cast("long").alias("doc_id"), "text")), buckets)
    gain = docs.sparkSession.sparkContext.broadcast(gains(wanted, bucket_counts(hashed, buckets)))

    @F.arrow_udf("long")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            sums = np.concatenate([[0], np.cumsum(gain.value[lists.flatten().to_numpy()])])
            n = lists.value_lengths().to_numpy()
            ends = np.cumsum(n)
            yield pa.array((sums[ends] - sums[ends - n]) // np.maximum(n, 1))

    drawn_by = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-SCALE * F.log(-F.log((drawn_by + 0.5) / 4294967296.0)))
    weighed = hashed.select("doc_id", "n_words", F.size("buckets").cast("long").alias("n_features"), weigh("buckets").alias("weight"))
    scored = weighed.select(F.monotonically_increasing_id().alias("row"), "*", (F.col("weight") + noise).alias("score"))
    found = ranked(checkpointed(scored, "scored"), percent, F.col("n_words") >= min_words)
    return found.select("doc_id", "n_features", "weight", "score", "rank")
