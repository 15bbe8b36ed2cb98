"""Token ids as flat binary files that a training loader can map into memory.

Documents lie in ascending doc_id order over numbered parts.  A part has three
files: `.ids`, the ids as flat little-endian unsigned integers; `.offsets`, the
64-bit position in it at which each document starts, and the end; `.docs`, the
64-bit doc_id of each document.  The table `index` lists the parts with the
number of ids before each, from running sums, so a document's position in the
whole corpus is its part's base plus its offset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from roadstats.llm.text_encoder import text_encoder

NO_ID = np.iinfo(np.int64).min  # stands in the files for a null doc_id
PART = "part int, name string, width int, n_docs long, n_ids long"
DOCUMENT = "doc_id long, start long, n_tokens long, ids binary"
READ_BYTES = 8_000_000


def _file_system(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def _write_part(folder: str, tokenizer: str, end_id: int):
    """Write the documents of one task; each attempt uses names of its own, and only the one that ends is listed."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        store, path = _file_system(folder)
        encoder = text_encoder(tokenizer)
        end = np.array([end_id], encoder.dtype).tobytes()
        name, at, n = f"{part:06d}-{uuid.uuid4().hex}", 0, 0
        files = None
        for batch in batches:
            if not batch.num_rows:
                continue
            if files is None:
                files = [store.open_output_stream(f"{path}/{name}.{kind}") for kind in ("ids", "offsets", "docs")]
                files[1].write(np.zeros(1, "<i8").tobytes())
            files[2].write(batch.column(0).fill_null(int(NO_ID)).to_numpy().astype("<i8").tobytes())
            for ids in encoder.encode(batch.column(1).to_pylist()):
                files[0].write(ids + end)
                at += len(ids) // encoder.dtype.itemsize + 1
                files[1].write(np.array([at], "<i8").tobytes())
            n += batch.num_rows
        if files is not None:
            for f in files:
                f.close()
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "width": encoder.dtype.itemsize, "n_docs": n, "n_ids": at}], pa.schema([("part", pa.int32()), ("name", pa.string()), ("width", pa.int32()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

    return write


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text, put `end_id` after it, and write the files to a new `folder`.

    `folder` is a path or address that all executors reach; `tokenizer` a file of
    the tokenizers library.  Ids take two bytes where the vocabulary allows.
    Reads doc_id (an integer) and text, whatever other columns there are.  A null
    or empty text is the end id alone; rows without doc_id come first; rows that
    repeat a doc_id follow one another.  An empty table gives an empty index.
    """
    spark = docs.sparkSession
    store, path = _file_system(folder)
    store.create_dir(path, recursive=True)
    ordered = docs.selectExpr("cast(doc_id as long) doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    parts = sorted(ordered.mapInArrow(_write_part(folder, tokenizer, end_id), PART).collect())  # a row for each task
    bases = [0, *accumulate(p["n_ids"] for p in parts)]
    rows = [(*p, base) for p, base in zip(parts, bases, strict=False)]
    spark.createDataFrame(rows, f"{PART}, base long").coalesce(1).write.parquet(f"{folder}/index")


def _mapped(store, path: str, dtype: str) -> np.ndarray:
    from pyarrow import fs

    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, mode="r")
    with store.open_input_file(path) as f:
        return np.frombuffer(f.read(), dtype)


def _read_part(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _file_system(folder)
        for part in (row for batch in batches for row in batch.to_pylist()):
            ids, offsets, docs = (_mapped(store, f"{path}/{part['name']}.{kind}", dtype) for kind, dtype in (("ids", f"<u{part['width']}"), ("offsets", "<i8"), ("docs", "<i8")))
            a = 0
            while a < len(docs):
                b = max(a + 1, int(np.searchsorted(offsets, offsets[a] + READ_BYTES // 4, side="right")) - 1)
                held = [ids[x:y].astype("<u4").tobytes() for x, y in zip(offsets[a:b], offsets[a + 1 : b + 1], strict=True)]
                names = np.asarray(docs[a:b])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, mask=names == NO_ID), pa.array(offsets[a:b] + part["base"]), pa.array(np.diff(offsets[a : b + 1])), pa.array(held, pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
                a = b

    return read


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: doc_id, start (ids before it), n_tokens, ids (little-endian, four bytes each)."""
    parts = spark.read.parquet(f"{folder}/index").collect()  # a row for each part
    if not parts:
        return spark.createDataFrame([], DOCUMENT)
    table = spark.createDataFrame(parts, f"{PART}, base long").repartition(len(parts))
    return table.mapInArrow(_read_part(folder), DOCUMENT)
