import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roadstats.llm import language_id, packing, simhash_dedup
from roadstats.llm.text_encoder import text_encoder
from roadstats.llm.worker_memory import SLICE_BYTES, in_slices
from tests.llm.test_tokens import tokenizer_file


@pytest.fixture
def task_code(monkeypatch):
    """The functions that are handed to Spark's workers, to be run here."""
    made, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(F, "arrow_udf", lambda kind: lambda f: made.append(f) or arrow_udf(kind)(f))
    return made


def test_slices_hold_the_same_rows_in_few_bytes():
    batches = [pa.array(["a" * 100, None, "", "b"] * 50), pa.array([], pa.string()), pa.array(["c" * 5000, "d"])]
    slices = list(in_slices(iter(batches), 1000))
    assert [x for s in slices for x in s.to_pylist()] == [x for b in batches for x in b.to_pylist()]
    assert all(s.nbytes <= 1500 or len(s) == 1 for s in slices)
    assert len(list(in_slices(iter(batches)))) == len(batches)


def test_packing_encodes_large_batches_in_slices(spark, task_code):
    path = tokenizer_file("byte_bpe_50k.json")
    packing._encoded(path, 1)
    texts = pa.array([f"{i} red lights " * 1000 for i in range(3 * SLICE_BYTES // 14_000)])
    found = list(task_code[0](iter([texts])))
    assert len(found) >= 3 and max(map(len, found)) <= len(texts) // 2
    ids = [x["ids"] for part in found for x in part.to_pylist()]
    end = (1).to_bytes(text_encoder(path).dtype.itemsize, "little")
    assert ids == [x + end for x in text_encoder(path).encode(texts.to_pylist())]


@pytest.mark.parametrize("step", [simhash_dedup.with_fingerprint, lambda docs: language_id.predict_languages(docs, docs)])
def test_steps_without_encoder_free_the_one_left_by_earlier_tasks(spark, task_code, step):
    step(spark.createDataFrame([(1, "the light was red", "en"), (2, "die Ampel war rot", "de")], "doc_id long, text string, lang string"))
    text_encoder(tokenizer_file("byte_bpe_50k.json"))
    assert len(pa.concat_arrays(task_code[0](iter([pa.array(["the light", None])])))) == 2
    assert text_encoder.cache_info().currsize == 0
