"""Keeping the memory of Python workers small; they outlive their tasks and serve those of every later job."""

from __future__ import annotations

import contextlib
import ctypes
from collections.abc import Iterator

import pyarrow as pa

from roadstats.llm.text_encoder import text_encoder

SLICE_BYTES = 4 << 20


def in_slices(batches: Iterator[pa.Array], most: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The same rows in order, in arrays of about `most` bytes, so that few are held as Python objects at once.

    After each, what its rows took is given back to the system.
    """
    for batch in batches:
        rows = max(1, len(batch) * most // max(most, batch.nbytes))
        for i in range(0, max(1, len(batch)), rows):
            yield batch.slice(i, rows)
            give_back()


def give_back() -> None:
    """Return memory that is free, but still held by this process, to the system."""
    pa.default_memory_pool().release_unused()
    with contextlib.suppress(OSError, AttributeError):  # only the GNU C library can do this
        ctypes.CDLL("libc.so.6").malloc_trim(0)


def forget_encoders() -> None:
    """Free the encoders that earlier tasks left in this process, with all the words they remember."""
    text_encoder.cache_clear()
    give_back()
