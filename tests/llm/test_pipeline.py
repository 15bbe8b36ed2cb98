import random

import pytest

import corpus_pipeline

DOC = "doc_id long, text string, lang string, source string, n_chars int"
LETTERS = {"aa": "abcdefgh", "bb": "hijklmno"}


def made_up(lang, n, seed):
    """Text of an invented language, which differs from the other by its letters."""
    r = random.Random(seed)
    words = ["".join(r.choices(LETTERS[lang], k=r.randint(2, 6))) for _ in range(n)]
    return " ".join(words)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, "web", len(t or "")) for i, t, lang in rows], DOC)


def good(n=60):
    return [(i, made_up(("aa", "bb")[i % 2], 90 + i, i), ("aa", "bb")[i % 2]) for i in range(n)]


def packed_ids(spark, scratch, rows):
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    return corpus_pipeline.run(spark, scratch)


def test_only_copies_junk_and_unknown_languages_go(spark, scratch):
    rows = good()
    long = made_up("aa", 3000, 500)
    near = long.rsplit(" ", 1)[0] + " changed"
    rows += [(100, long, "aa"), (101, long.replace(" ", "\n"), "aa"), (102, near, "aa"), (1, made_up("bb", 100, 501), "bb")]
    junk = [(200, None, "aa"), (201, "", None), (202, "abc", "aa"), (203, "abc abd " * 200, "aa"), (204, "слово и дело " * 3 + " ".join(f"ш{i}щ" for i in range(90)), None)]
    pieces = packed_ids(spark, scratch, rows + junk).collect()
    assert {p.doc_id for p in pieces} == {*range(60), 100}
    held, first = {}, [p for p in pieces if p.start == 0]
    for p in pieces:
        held[p.doc_id, p.doc_tokens] = held.get((p.doc_id, p.doc_tokens), 0) + p.length
    assert len(first) == 62 and all(total == n for (_, n), total in held.items())


def test_each_stage_takes_odd_rows(spark, scratch):
    rows = [*good(20), (None, made_up("aa", 80, 900), "aa"), (3, None, None), (None, None, "bb"), *good(2), *good(2)]
    for name, stage in corpus_pipeline.STAGES:
        docs = documents(spark, rows)
        found = stage(spark, docs, scratch)
        ids = {r.doc_id for r in found.collect()}
        assert ids >= {*range(20), None}, name
        assert name == "packing" or found.columns == docs.columns


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES], ids=[n for n, _ in corpus_pipeline.STAGES])
def test_each_stage_takes_an_empty_table(spark, scratch, stage):
    assert stage(spark, documents(spark, []), scratch).count() == 0
