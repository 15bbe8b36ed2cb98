"""Documents packed into sequences of equal length along a space-filling curve.

Each document becomes a vector of hashed token counts, projected to a few
dimensions; its place on a Hilbert curve through them is its sort key.  Documents
near each other on the curve resemble each other, and they are packed in that
order, so a sequence holds related text.  Running sums of the lengths give each
document its position, and texts are cut where a sequence ends: only the very
last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.llm.text_encoder import text_encoder
from roadstats.llm.worker_memory import in_slices
from roadstats.workspace import checkpointed

SEQUENCE = 2048
BUCKETS = 1024  # of the hashed vectors
DIMENSIONS = 3
CURVE_BITS = 16  # for each dimension
PIECE = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """The place along the Hilbert curve of each point (a row of integers below 2**bits)."""
    axes = [points[:, i].astype(np.int64) for i in range(points.shape[1])]
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i, axis in enumerate(axes):
            turned = (axis >> b) & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[0] = axes[0] ^ np.where(turned, low, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros(len(points), np.int64)
    for b in range(bits - 1, 0, -1):
        flip ^= np.where((axes[-1] >> b) & 1 == 1, (1 << b) - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for b in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | (((axis ^ flip) >> b) & 1)
    return keys


def _encoded(tokenizer: str, end_id: int):
    rng = np.random.default_rng(1)
    projection = rng.choice([-1.0, 1.0], (BUCKETS, DIMENSIONS))
    salt = int(rng.integers(1 << 32)) | 1

    @F.arrow_udf("struct<ids: binary, n_tokens: long, place: long>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        bucket = (np.arange(encoder.tokenizer.get_vocab_size(), dtype=np.uint64) * np.uint64(salt) >> np.uint64(16)) % np.uint64(BUCKETS)
        bucket = bucket.astype(np.int64)
        for batch in in_slices(texts):
            ids = [x + end for x in encoder.encode(batch.to_pylist())]
            points = np.zeros((len(ids), DIMENSIONS))
            for i, x in enumerate(ids):
                vector = np.log1p(np.bincount(bucket[np.frombuffer(x, encoder.dtype)], minlength=BUCKETS))
                points[i] = vector @ projection / np.linalg.norm(vector)
            # A unit vector's projections are spread about as a standard normal's.
            grid = np.clip((points + 4) / 8, 0, 1) * ((1 << CURVE_BITS) - 1)
            n = [len(x) // encoder.dtype.itemsize for x in ids]
            yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(n, pa.int64()), pa.array(hilbert_keys(grid, CURVE_BITS))], ["ids", "n_tokens", "place"])

    return encode


def _running_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens before each row within this task, as they come."""
    part, before = TaskContext.get().partitionId(), 0
    for batch in batches:
        n = batch.column(1).to_numpy()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(before + np.cumsum(n) - n), batch.column(1), pa.array(np.full(len(n), part, np.int32))], ["row", "before", "n", "part"]
        )
        before += int(n.sum())


def _cut(width: int, sequence: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc in batch.to_pylist():
                ids = np.frombuffer(doc["ids"], f"<u{width}").astype("<u4")
                at = doc["position"]
                edges = [at, *range(at - at % sequence + sequence, at + len(ids), sequence), at + len(ids)]
                for a, b in zip(edges, edges[1:], strict=False):
                    rows.append((doc["doc_id"], a - at, b - a, len(ids), a // sequence, a % sequence, ids[a - at : b - at].tobytes()))
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
            types = [pa.int64()] * 6 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*rows, strict=True)) or [[]] * 7, types, strict=True)], names)

    return cut


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, sequence: int = SEQUENCE) -> DataFrame:
    """Pack every whole text, with `end_id` after it, into sequences of `sequence` tokens.

    Returns a row for each piece of a document: doc_id, start (its document's
    tokens before it), length, doc_tokens, sequence_id, offset (its place in the
    sequence), ids (little-endian, four bytes each).  Pieces of a sequence follow
    one another without a gap; every sequence but the last is full.

    Reads doc_id (an integer) and text, whatever other columns there are.  A null
    or empty text is the end id alone.  Documents with one place on the curve
    follow by doc_id, so copies lie together; repeated rows and rows without
    doc_id are packed like others.  An empty table gives no pieces.
    """
    width = text_encoder(tokenizer).dtype.itemsize
    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _encoded(tokenizer, end_id)("text").alias("x"))
    encoded = checkpointed(numbered.select(F.monotonically_increasing_id().alias("row"), "doc_id", "x.*"), "encoded")
    along = encoded.select("row", "n_tokens", "place", "doc_id").repartitionByRange("place", "doc_id", "row").sortWithinPartitions("place", "doc_id", "row")
    placed = checkpointed(along.select("row", "n_tokens").mapInArrow(_running_sums, "row long, before long, n long, part int"), "positions")
    parts = sorted(placed.groupBy("part").agg(F.sum("n").alias("n")).collect())  # a row for each task
    bases = list(zip([p["part"] for p in parts], [0, *accumulate(p["n"] for p in parts)], strict=False))
    base = docs.sparkSession.createDataFrame(bases, "part int, base long")
    positions = placed.join(base, "part").select("row", (F.col("base") + F.col("before")).alias("position"))
    return encoded.select("row", "doc_id", "ids").join(positions, "row").select("doc_id", "ids", "position").mapInArrow(_cut(width, sequence), PIECE)
