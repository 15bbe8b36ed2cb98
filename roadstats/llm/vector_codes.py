"""Vectors as short codes: each vector is cut into parts, and each part is named by its nearest codebook entry.

The codebooks are refined in rounds of k-means with Drake and Hamerly's adaptive
bounds.  Beside its own entry, a part keeps its next closest ones, each with a
lower bound of its distance, and one outer bound for all others.  When entries
move, the bounds shrink by the distance moved, and only parts whose bounds no longer
prove the choice compare entries again, in whole numbers.  How many close entries are
kept follows from how many the round before had to look at.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.workspace import checkpointed

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
LARGEST = 1 << 24  # of a scaled component, so that squared distances are exact in doubles too
CLOSE = 8  # entries with a bound of their own, at first
BATCH = 4096
STATE = "vec_id long, label string, vector binary, close binary, bounds binary, looked binary"


def squared_distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact distances of parts (n, width) to the entries of their codebook (k, width), as whole numbers."""
    return ((x[:, None, :] - book[None, :, :]) ** 2).sum(axis=2)


def nearest(x: np.ndarray, book: np.ndarray, close: int) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry and the `close` next ones, ties to the lower index, with their bounds and the outer one."""
    d = squared_distances(x, book)
    order = np.argsort(d, axis=1, kind="stable")[:, : close + 2]
    bounds = np.full((len(x), close + 1), np.inf)
    far = np.sqrt(np.take_along_axis(d, order[:, 1:], axis=1).astype(float))
    bounds[:, : far.shape[1]] = far
    kept = np.zeros((len(x), close + 1), np.int64)
    kept[:, : min(close + 1, order.shape[1])] = order[:, : close + 1]
    return kept, np.nextafter(bounds.astype(np.float32), np.float32(-np.inf))


def reassign(x: np.ndarray, book: np.ndarray, moved: np.ndarray, kept: np.ndarray, bounds: np.ndarray, close: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`nearest` again after the entries moved, from the bounds where they suffice.

    `kept` holds the own entry and the close ones, `bounds` their lower bounds and
    the outer one.  Also returns how many close entries each part had to look at.
    """
    n, b = len(x), kept.shape[1] - 1
    own = np.sqrt(((x - book[kept[:, 0]]) ** 2).sum(axis=1).astype(float))
    low = bounds.astype(float)
    low[:, :b] -= moved[kept[:, 1:]]
    low[:, b] -= moved.max(initial=0)
    low -= 1e-6 * (1 + np.abs(low))  # roundings never make a bound too high
    # From which close entry on all bounds lie beyond the own distance; b + 1 if not even the outer one does.
    beyond = np.minimum.accumulate(low[:, ::-1], axis=1)[:, ::-1] > own[:, None]
    looked = np.where(beyond.any(axis=1), beyond.argmax(axis=1), b + 1)

    new, new_bounds = kept[:, : close + 1].copy(), np.empty((n, close + 1), np.float32)
    new_bounds[:, :close] = low[:, :close]
    new_bounds[:, close] = low[:, close:].min(axis=1)
    some = np.flatnonzero((looked > 0) & (looked <= b))
    if len(some):
        names = kept[some]
        d = ((x[some][:, None, :] - book[names]) ** 2).sum(axis=2)
        d = np.where(np.arange(b + 1) <= looked[some, None], d, np.iinfo(np.int64).max)  # the rest is proven farther
        bound = np.where(np.arange(1, b + 1) <= looked[some, None], np.sqrt(d[:, 1:].astype(float)) * (1 - 1e-6), low[some, :b])
        best = np.lexsort((names, d), axis=1)[:, 0]
        row = np.flatnonzero(best)
        place = best[row]
        # The former own entry takes the place of the one that is nearer now.
        names[row, place], names[row, 0] = names[row, 0], names[row, place]
        bound[row, place - 1] = np.sqrt(d[row, 0].astype(float)) * (1 - 1e-6)
        order = np.argsort(bound, axis=1)
        new[some, 0] = names[:, 0]
        new[some, 1:] = np.take_along_axis(names[:, 1:], order, axis=1)[:, :close]
        ordered = np.concatenate([np.take_along_axis(bound, order, axis=1), low[some, b:]], axis=1)
        new_bounds[some, :close] = ordered[:, :close]
        new_bounds[some, close] = ordered[:, close:].min(axis=1)
    every = np.flatnonzero(looked > b)
    if len(every):
        new[every], new_bounds[every] = nearest(x[every], book, close)
    return new, np.nextafter(new_bounds, np.float32(-np.inf)), looked


def _vectors(column: pa.Array, parts: int) -> np.ndarray:
    """Stored vectors as (rows, parts, width) whole numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), parts, -1).astype(np.int64)


def _blobs(array: np.ndarray) -> pa.Array:
    return pa.array([row.tobytes() for row in array], pa.binary())


def _assign(books: np.ndarray, moved: np.ndarray | None, close: int):
    """Rows with the close entries, bounds and looks of all their parts; measured anew where nothing `moved` yet."""
    parts = len(books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(a, BATCH) for whole in batches for a in range(0, whole.num_rows, BATCH)):
            x, n = _vectors(batch["vector"], parts), batch.num_rows
            kept, bounds = np.empty((n, parts, close + 1), np.uint8), np.empty((n, parts, close + 1), np.float32)
            looked = np.zeros((n, parts), np.uint8)
            if moved is not None:
                before = np.frombuffer(b"".join(batch["close"].to_pylist()), np.uint8).reshape(n, parts, -1).astype(np.int64)
                limits = np.frombuffer(b"".join(batch["bounds"].to_pylist()), "<f4").reshape(n, parts, -1)
            for p, book in enumerate(books):
                if moved is None:
                    kept[:, p], bounds[:, p] = nearest(x[:, p], book, close)
                else:
                    kept[:, p], bounds[:, p], looked[:, p] = reassign(x[:, p], book, moved[p], before[:, p], limits[:, p], close)
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["label"], batch["vector"], _blobs(kept), _blobs(bounds), _blobs(looked)], ["vec_id", "label", "vector", "close", "bounds", "looked"]
            )

    return assign


def _summed(parts: int, entries: int, width: int):
    """Each task's sums and counts of the parts given to every entry, and how often each number of entries was looked at."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, looks = np.zeros((parts * entries, width + 1), np.int64), np.zeros(256, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _vectors(batch["vector"], parts)
            own = np.array([np.frombuffer(c, np.uint8).reshape(parts, -1)[:, 0] for c in batch["close"].to_pylist()], np.int64)
            place = (own + np.arange(parts) * entries).ravel()
            for i in range(width):
                sums[:, i] += np.bincount(place, x[:, :, i].ravel(), parts * entries).astype(np.int64)
            sums[:, width] += np.bincount(place, minlength=parts * entries)
            looks += np.bincount(np.frombuffer(b"".join(batch["looked"].to_pylist()), np.uint8), minlength=256)
        met = np.flatnonzero(sums[:, -1])
        rows = [*zip(met.tolist(), sums[met].tolist(), strict=True), (-1, looks.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.int64()))], ["place", "sums"])

    return summed


def _moved_entries(state: DataFrame, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The codebooks with every used entry at the floored mean of its parts, and how often each number of entries was looked at."""
    parts, entries, width = books.shape
    per_task = state.select("vector", "close", "looked").mapInArrow(_summed(parts, entries, width), "place int, sums array<long>")
    long = per_task.select("place", F.posexplode("sums").alias("at", "n")).groupBy("place", "at").agg(F.sum("n").alias("n"))
    found = long.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("at", "n"))).alias("sums"))  # a row for each entry
    new, looks = books.reshape(-1, width).copy(), np.zeros(256, np.int64)
    for place, sums in found.collect():
        values = np.array([s["n"] for s in sums], np.int64)
        if place < 0:
            looks = values
        else:
            new[place] = values[:-1] // values[-1]
    return new.reshape(books.shape), looks


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes for `vectors` (vec_id, embedding, label), and the codebooks as an array (parts, entries, width).

    Components count as floor(scale * x).  Codebooks start as the parts of the
    vectors with the smallest ids (fewer entries if there are fewer vectors) and
    move `rounds` times.  The table has vec_id, label, code (a byte for each part)
    and error, the squared distance between a vector and its code.

    Left out are vectors that are null, hold null or non-finite components, or
    have another length than the first one kept; a length that `parts` does not
    divide is an error.  Scaled components beyond 2**24 count as that.  Equal ids
    follow by their components; repeated rows get equal codes; labels may be null.
    Other columns are not read.  An empty table gives an empty one.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    scaled = F.transform("embedding", lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(finite)
    numbers = usable.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), scaled.alias("vector"))
    smallest = lambda table: table.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    first = smallest(numbers)  # the starting codebooks
    if not first:
        return vectors.sparkSession.createDataFrame([], "vec_id long, label string, code binary, error long"), np.zeros((parts, 0, 0), np.int64)
    length = len(first[0]["vector"])
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    numbers = numbers.where(F.size("vector") == length)
    if any(len(r["vector"]) != length for r in first):
        first = smallest(numbers)
    start = np.array([r["vector"] for r in first], np.int64)
    books = start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy()

    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _blobs(batch.flatten().to_numpy().astype("<i4").reshape(len(batch), -1))

    state = numbers.select("vec_id", "label", packed("vector").alias("vector"), *[F.lit(None).cast("binary").alias(c) for c in ("close", "bounds", "looked")])
    moved, close = None, min(CLOSE, books.shape[1] - 1)
    for _ in range(rounds):
        state = checkpointed(state.mapInArrow(_assign(books, moved, close), STATE), "vector-codes")
        new, looks = _moved_entries(state, books)
        moved, books = np.sqrt(((new - books) ** 2).sum(axis=2).astype(float)) * (1 + 1e-9), new
        if looks[1:].any():  # keep as many close entries as settle 99 parts in 100
            close = min(close, max(1, int(np.searchsorted(np.cumsum(looks), 0.99 * looks.sum()))))
    final = state.mapInArrow(_assign(books, moved, close), STATE)

    @F.arrow_udf("struct<code: binary, error: long>")
    def coded(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for vector, kept in columns:
            x = _vectors(vector, parts)
            own = np.array([np.frombuffer(c, np.uint8).reshape(parts, -1)[:, 0] for c in kept.to_pylist()], np.uint8).reshape(-1, parts)
            error = ((x - books[np.arange(parts), own]) ** 2).sum(axis=(1, 2))
            yield pa.StructArray.from_arrays([_blobs(own), pa.array(error)], ["code", "error"])

    codes = final.select("vec_id", "label", coded("vector", "close").alias("c")).select("vec_id", "label", "c.*")
    return checkpointed(codes, "vector-codes"), books


def digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def label_errors(coded: DataFrame) -> DataFrame:
    """`coded` with `label_error`, the error of all vectors with the same label; null is a label too."""
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).drop("of")
