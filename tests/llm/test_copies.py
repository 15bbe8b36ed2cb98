import hashlib
import re

import numpy as np
import pytest

from roadstats.llm import components, exact_dedup, simhash_dedup

DOC = "doc_id long, text string, kept boolean, fingerprint string, count long"  # some names clash with the operators' own
SENTENCE = "the quick brown fox jumps over the lazy dog while seven bright stars look on in silence "


def docs(spark, rows):
    return spark.createDataFrame([(i, t, None, "x", 1) for i, t in rows], DOC)


def odd_rows():
    long = SENTENCE * 400
    return [
        (5, "a b"), (2, "ab"), (9, "a  b"), (9, "a  b"), (None, "ab"), (3, None), (4, ""), (6, " \n"), (7, "A b"),
        (10, long), (11, long + "x"), (12, long), (13, " ab"), (None, "alone"),
    ]


def test_exact_duplicates_match_plain_python(spark):
    rows = odd_rows()
    found = exact_dedup.exact_duplicates(docs(spark, rows)).collect()
    groups = {}
    for i, t in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0d]", "", t or ""), []).append((-len(t or ""), i is None, i or 0, i))
    expected = []
    for bare, members in groups.items():
        keep = min(members)[3]
        expected += [(i, keep, len(members), i == keep, hashlib.sha256(bare.encode()).hexdigest()) for *_, i in members]
    order = lambda rows: sorted(map(repr, rows))
    assert order(map(tuple, found)) == order(expected)


def test_dropping_copies_keeps_columns(spark):
    left = exact_dedup.without_exact_duplicates(docs(spark, [(1, "a b"), (2, "ab"), (3, "c")]))
    assert left.columns == ["doc_id", "text", "kept", "fingerprint", "count"]
    assert sorted(r.doc_id for r in left.collect()) == [1, 3]


def test_fingerprints_that_repeat_over_partitions(spark):
    values = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 3000)
    table = spark.createDataFrame([(int(v),) for v in [*values, *values[:500], *values[:100]]], "v long").repartition(7)
    found = {r.fingerprint: r.n for r in exact_dedup.repeated_fingerprints(table, 3).collect()}
    assert found == {int(v): 3 if i < 100 else 2 for i, v in enumerate(values[:500])}


def test_rare_and_frequent_copies_are_both_found(spark):
    rows = [(i, "every where") for i in range(400)] + [(1000 + i, f"once {i}") for i in range(2500)] + [(5000, "once 7"), (5001, "o nce7 ")]
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs(spark, rows)).collect()}
    assert found[399] == (0, 400) and found[1006] == (1006, 1) and len(found) == len(rows)
    assert found[1007] == found[5000] == found[5001] == (5001, 3)


def linked(values, max_bits):
    """The smallest index that each value can reach, by comparing all pairs."""
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in range(i):
            if bin((values[i] ^ values[j]) & (2**64 - 1)).count("1") <= max_bits and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    return group


@pytest.mark.parametrize("max_bits", [3, 4])
def test_links_reach_all_close_fingerprints_in_crowded_blocks_too(spark, max_bits):
    rng = np.random.default_rng(max_bits)
    flip = lambda v, n: v ^ sum(1 << int(i) for i in rng.choice(64, n, replace=False))
    base = int(rng.integers(2**62))
    # Most differ in the last bits only, so they crowd under keys made of the first blocks.
    crowd = {base ^ int(x) << 3 * int(s) for x, s in zip(rng.integers(1, 2**7, 260), rng.integers(0, 3, 260), strict=True)}
    apart = {flip(base, int(n)) for n in rng.integers(3, 9, 60)}
    values = list(dict.fromkeys([*crowd, *apart, *(flip(v, 4) for v in apart), 0]))
    nodes = spark.createDataFrame([(i, v - 2**64 if v >> 63 else v) for i, v in enumerate(values)], "id long, fingerprint long")
    found = {r.node: r.component for r in components.components(simhash_dedup.near_links(nodes, max_bits)).collect()}
    assert [found.get(i, i) for i in range(len(values))] == linked(values, max_bits)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7), (None, 3)], "x long, y long")
    found = {r.node: r.component for r in components.components(links).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {101: 100}


def test_near_duplicates_send_no_table_whole_to_every_worker(spark, monkeypatch):
    plans = []

    def noted(df, name="saved", save=simhash_dedup.checkpointed):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return save(df, name)

    monkeypatch.setattr(simhash_dedup, "checkpointed", noted)
    monkeypatch.setattr(components, "checkpointed", noted)
    found = simhash_dedup.near_duplicates(docs(spark, odd_rows()))
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in p for p in plans) > 3
    assert not [p for p in plans if "Broadcast" in p]


def plain_simhash(text):
    from xxhash import xxh64_intdigest

    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_on_odd_rows(spark):
    rows = [*odd_rows(), (20, "É one TWO three"), (21, "É One two three")]
    found = simhash_dedup.near_duplicates(docs(spark, rows)).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    assert all(int(r.fingerprint, 16) == plain_simhash(texts[r.doc_id]) for r in found if r.doc_id is not None)
    component = {r.doc_id: r.component_id for r in found}
    assert component[3] == component[4] == component[6] == 3
    assert component[11] == component[12] == 10 and component[21] == 20


def test_empty_tables(spark):
    none = docs(spark, [])
    assert exact_dedup.exact_duplicates(none).count() == simhash_dedup.near_duplicates(none).count() == 0
    assert simhash_dedup.without_near_duplicates(none).columns == none.columns
