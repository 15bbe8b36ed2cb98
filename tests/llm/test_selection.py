import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from roadstats.llm import target_sampling, toxicity

DOC = "doc_id long, text string, rank string, score string, toxic int"
LOWER = {c: c + 32 for c in range(65, 91)}


def docs(spark, rows):
    return spark.createDataFrame([(*r, "clash", "clash", 1) for r in rows], DOC).repartition(3)


def plain_sample(rows, target, runs, buckets, min_words, percent):
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(LOWER))
        return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, runs + 1) for i in range(len(words) - n + 1)]

    found = [(i, *features(t)) for i, t in rows]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    scored = []
    for i, n, f in found:
        weight = sum(map(gain, f)) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    drawn = sorted((r for r in scored if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    drawn = drawn[: percent * len(drawn) // 100]
    places = {r[0]: k + 1 for k, r in enumerate(drawn)}
    return {(*r[:4], places.get(r[0])) for r in scored}


@pytest.mark.parametrize("runs,percent", [(1, 10), (3, 100)])
def test_draw_matches_plain_python(spark, runs, percent):
    r = random.Random(runs)
    vocabulary = ["The", "cat", "Ünder", "ÉTÉ", "x9", "日本", "seven", "don't", "a-b", "😀"]
    rows = [(i * 7, " ".join(r.choices(vocabulary, k=r.randint(1, 40)))) for i in range(300)]
    rows += [(-1, None), (-2, ""), (-3, " \n..."), (5000, "cat " * 30_000)]
    rows += [(6000 + i, "the cat under seven " * 6) for i in range(40)]  # copies
    target = ["the cat and seven more", None, "x9 x9"]
    found = target_sampling.resample(docs(spark, rows), docs(spark, list(enumerate(target))), runs, 97, 5, percent)
    assert {tuple(x) for x in found.collect()} == plain_sample(rows, target, runs, 97, 5, percent)


def test_draw_from_nothing_and_repeated_rows(spark):
    assert target_sampling.resample(docs(spark, []), docs(spark, [(1, "a")])).count() == 0
    rows = [(1, "one two three"), (1, "one two three"), (None, "one two three"), (2, None)]
    found = target_sampling.resample(docs(spark, rows), docs(spark, []), min_words=1, percent=100).collect()
    assert len(found) == 4 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3]


def labelled(spark, n):
    """Invented chatter; toxic rows hold made-up slurs or common insults, and clean ones sometimes shout."""
    r = random.Random(5)
    words = ["".join(r.choices("abdeiklmnorst", k=r.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(n):
        text = r.choices(words, k=r.randint(10, 80))
        if toxic := i % 4 == 0:
            for _ in range(r.randint(2, 5)):
                text.insert(r.randrange(len(text)), r.choice(["idiot", "scum", "zworgling", "zworgly", "zworgo"]))
        rows.append((i, " ".join(text).upper() if i % 9 == 0 else " ".join(text), int(toxic)))
    return spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([(r[0], r[2]) for r in rows], "doc_id long, toxic int")


def test_toxic_texts_score_high_on_held_out_rows(spark):
    texts, labels = labelled(spark, 900)
    known = labels.where("doc_id < 700").union(spark.createDataFrame([(1, None), (None, 1), (3, 7), (5, 0)], labels.schema))
    given = docs(spark, [tuple(r) for r in texts.collect()] + [(-1, None), (-2, ""), (-3, "?!"), (5, "a")])
    found = toxicity.score_toxicity(given, texts, known, rows=400)
    assert found.columns == ["doc_id", "score", "predicted"] and found.count() == 904
    held = found.join(labels, "doc_id").where("doc_id >= 700").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in held)
    assert sum(r.predicted == r.toxic for r in held) >= 0.95 * len(held)
    assert len({r.score for r in found.where("doc_id < 0").collect()}) == 1


def test_measures_see_through_hidden_spellings():
    lexicon = toxicity.Lexicon({"zworg*": 3.0})
    of = lambda text: dict(zip(toxicity.MEASURES, lexicon.measure(text), strict=True))
    assert all(of(f"what an {x} he is")["hidden"] > 0 for x in ("1d10t", "id10t", "i.d.i.o.t", "@sshole", "ZW0RGLY"))
    assert all(of(x)["hidden"] == 0 for x in ("an idiot", "see www.example.com", "3.5 cats", "x" * 200_000))
    assert of("a zworgling")["strongest"] == 3 and of("a zwo")["strongest"] == 0
    near, far = of("you are an idiot"), of("you " + "and " * 9 + "idiot")
    assert near["near a pronoun"] > 0 and far["near a pronoun"] == 0
    assert set(of(None).values()) == {0.0}


def test_one_class_or_no_labels(spark):
    texts, labels = labelled(spark, 40)
    for only, score in ((labels.where("toxic = 0"), 0.0), (labels.where("toxic = 1"), 1.0), (labels.limit(0), 0.0)):
        assert {r.score for r in toxicity.score_toxicity(texts, texts, only).collect()} == {score}
    assert toxicity.score_toxicity(texts.limit(0), texts, labels).count() == 0
