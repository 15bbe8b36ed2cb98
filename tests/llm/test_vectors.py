import hashlib
import math
from collections import Counter

import numpy as np
import pytest

from roadstats.llm import vector_codes

VECTOR = "vec_id long, embedding array<float>, label int, code string, vector int"


def vectors(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], VECTOR).repartition(3)


def plain(rows, parts, entries, rounds):
    """The same codes by measuring every part against every entry, and the last entries."""
    rows = sorted(r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1]))
    x = np.array([[math.floor(256 * v) for v in r[1]] for r in rows]).reshape(len(rows), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    measure = lambda: ((x[:, :, None, :] - books[None]) ** 2).sum(axis=3)
    for _ in range(rounds):
        own = measure().argmin(axis=2)
        for p in range(parts):
            for k in set(own[:, p]):
                books[p, k] = x[own[:, p] == k, p].sum(axis=0) // (own[:, p] == k).sum()
    d = measure()
    error, totals = d.min(axis=2).sum(axis=1), Counter()
    for r, e in zip(rows, error, strict=True):
        totals[r[2]] += e
    return {(r[0], bytes(c.tolist()), e, totals[r[2]]) for r, c, e in zip(rows, d.argmin(axis=2), error, strict=True)}, books


@pytest.mark.parametrize("entries,rounds", [(64, 2), (12, 6), (1, 2), (500, 1)])
def test_codes_match_measuring_every_entry(spark, entries, rounds):
    rng = np.random.default_rng(entries)
    centres = rng.normal(size=(9, 8))
    rows = [(i, (centres[i % 9] + rng.normal(size=8) / 8).tolist(), [None, 0, 1][i % 3]) for i in range(200)]
    rows = [(i, np.round(v, 1).tolist(), k) for i, v, k in rows]  # many ties
    odd = [(-4, None, 1), (-3, [None] * 8, 1), (-2, [float("nan")] * 8, 0), (-1, [float("inf")] + [0.0] * 7, 0), (900, rows[0][1], 0), (901, rows[0][1], 0)]
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], k) for i, v, k in rows + odd]
    entries = min(entries, 256)
    coded, books = vector_codes.compress(vectors(spark, rows), parts=4, entries=entries, rounds=rounds)
    found = {(r.vec_id, bytes(r.code), r.error, r.label_error) for r in vector_codes.label_errors(coded).collect()}
    expected, last = plain(rows, 4, entries, rounds)
    assert found == expected
    assert vector_codes.digest(books) == hashlib.sha256(",".join(str(v) for b in last.tolist() for e in b for v in e).encode()).hexdigest()


def test_bounds_spare_most_comparisons_and_stay_exact():
    rng = np.random.default_rng(3)
    x, book = rng.integers(-60, 60, (3000, 4)), rng.integers(-60, 60, (64, 4))
    kept, bounds = vector_codes.nearest(x, book, 8)
    for close in (8, 5, 3):
        new = book + rng.integers(-2, 3, book.shape)
        moved = np.sqrt(((new - book) ** 2).sum(axis=1))
        kept, bounds, looked = vector_codes.reassign(x, new, moved, kept, bounds, close)
        book = new
        d = vector_codes.squared_distances(x, book)
        assert (kept[:, 0] == d.argmin(axis=1)).all()
        others = np.sqrt(np.sort(np.where(np.arange(64) == kept[:, :1], np.inf, d.astype(float)), axis=1))
        assert (bounds.min(axis=1) <= others[:, 0]).all()
        assert (looked == 0).mean() > 0.3 and (looked > close + 3).mean() < 0.3


def test_empty_and_unequal_vectors(spark):
    coded, books = vector_codes.compress(vectors(spark, [(1, None, 1)]), parts=2)
    assert coded.count() == 0 and vector_codes.label_errors(coded).count() == 0 and books.size == 0
    coded, _ = vector_codes.compress(vectors(spark, [(1, [1.0, 2.0], 1), (2, [1.0], 1), (3, [1.0, 2.5], None), (4, [], 2), (None, [3e38, -3e38], 2)]), parts=2)
    assert {r.vec_id for r in coded.collect()} == {1, 3, None}
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(vectors(spark, [(1, [1.0, 2.0, 3.0], 1)]), parts=2)
