import pytest

from roadstats.llm import exact_dedup, quality_rules, simhash_dedup

DOC = "doc_id long, text string, lang string, source string, doc string, kept int"  # the last two clash with the operators' own


def docs(spark, rows):
    return spark.createDataFrame([(*r, "en", "s", "clash", None) for r in rows], DOC)


def prose(n):
    return " ".join(f"word{n}x{k}" for k in range(60))


def left(table):
    return sorted(((r.doc_id, r.text) for r in table.collect()), key=repr)


@pytest.mark.parametrize("drop_copies", [exact_dedup.without_exact_duplicates, simhash_dedup.without_near_duplicates])
def test_one_row_stays_of_each_group_whatever_its_ids(spark, drop_copies):
    a, b, c, d = map(prose, range(4))
    # Id 2 is shared by a copy and a text of its own; id 3 is a row that repeats; some rows have no id.
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (3, c), (None, a), (None, d), (None, d)]
    found = drop_copies(docs(spark, rows))
    assert found.columns == docs(spark, []).columns
    assert left(found) == sorted([(1, a), (2, b), (3, c), (None, d)], key=repr)


def test_junk_goes_and_good_rows_stay_whatever_their_ids(spark):
    rows = [(1, prose(1)), (1, "junk"), (2, prose(2)), (2, prose(2)), (None, "junk"), (None, prose(3)), (4, None)]
    found = quality_rules.of_good_quality(docs(spark, rows))
    assert left(found) == sorted([(1, prose(1)), (2, prose(2)), (2, prose(2)), (None, prose(3))], key=repr)


@pytest.mark.parametrize("stage", [exact_dedup.without_exact_duplicates, simhash_dedup.without_near_duplicates, quality_rules.of_good_quality])
def test_empty_tables_keep_their_columns(spark, stage):
    found = stage(docs(spark, []))
    assert found.count() == 0 and found.columns == docs(spark, []).columns
