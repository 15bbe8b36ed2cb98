import re

from roadstats.llm import language_id, license_scan, quality_rules

DOC = "doc_id long, text string, lang string, source string, words string, limits int"


def docs(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1) for r in rows], DOC)


def measures(text):
    words, runs = re.findall("[^\x20\x09-\x0d]+", text), {}
    for i in range(len(words) - 2):
        runs.setdefault(tuple(words[i : i + 3]), []).append(i)
    covered = {p + k for found in runs.values() if len(found) > 1 for p in found for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_counts_match_plain_python(spark):
    texts = [None, "", " \n ", "a a a a a", "x y z\nx y z\n\nx y z q", "#|a b <c>", "one two three four " * 3000, "a b c " + "w " * 80, "a b c d b c d", " \u0085\n  \u0085\n \u0085", " \n \n"]
    found = quality_rules.rate_documents(docs(spark, [(i, t, None, "s") for i, t in enumerate(texts)])).orderBy("doc_id").collect()
    for text, r in zip(texts, found, strict=True):
        n, chars, symbols, dup, repeated = measures(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, dup, repeated)
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)


def test_limits_follow_each_source(spark):
    prose = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    marked = lambda i: " ".join(f"w{i}x{k} |" for k in range(60))
    rows = [(i, prose(i), "en", "news") for i in range(40)] + [(100 + i, marked(i), "en", "tables") for i in range(40)]
    rows += [(200, marked(200), "en", "news"), (201, marked(201), "en", "tables"), (202, prose(202), None, None)]
    kept = {r.doc_id: r.kept for r in quality_rules.rate_documents(docs(spark, rows), min_group=20).collect()}
    assert not kept.pop(200) and all(kept.values())
    left = quality_rules.of_good_quality(docs(spark, rows[:2]))
    assert left.columns == docs(spark, []).columns and left.count() == 2


def test_small_sources_have_limits_of_their_own(spark):
    prose = lambda i: " ".join(f"word{i}x{k}" for k in range(60))
    marked = lambda i: " ".join(f"w{i}x{k} |" for k in range(60))
    rows = [(i, prose(i), "en", "news") for i in range(400)] + [(1000 + i, marked(i), "en", "tables") for i in range(60)]
    rows += [(2000, marked(2000), "en", "news"), (2001, marked(2001), "en", "one of its kind")]
    kept = {r.doc_id: r.kept for r in quality_rules.rate_documents(docs(spark, rows)).collect()}
    assert {i for i, k in kept.items() if not k} == {2000, 2001}


def made_up(letters, n, seed):
    import random

    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 7))) for _ in range(n))


def test_languages_are_told_apart_on_held_out_texts(spark):
    letters = {"aa": "abcdefgh", "bb": "hijklmno"}
    rows = [(i, made_up(letters[x], 80, i), x, "s") for i in range(60) for x in [("aa", "bb")[i % 2]]]
    tests = [(100, made_up("abcdefgh", 30, 1000), None, None), (101, made_up("hijklmno", 5000, 1001), None, None), (102, None, "aa", None), (103, "123 !", "aa", None), (104, "", None, None), (105, "½ ² ①", "aa", None)]
    found = {r.doc_id: r.language for r in language_id.predict_languages(docs(spark, tests), docs(spark, rows)).collect()}
    assert (found[100].lang_pred, found[101].lang_pred) == ("aa", "bb")
    assert all(0.9 < found[i].score <= 1 for i in (100, 101))
    assert all((found[i].lang_pred, found[i].score) == ("und", 0) for i in (102, 103, 104, 105))
    unlabelled = language_id.predict_languages(docs(spark, tests), docs(spark, []))
    assert {r.language.lang_pred for r in unlabelled.collect()} == {"und"}
    assert language_id.in_known_language(docs(spark, rows + tests[2:])).count() == 60


def test_training_texts_without_spaces_are_cut(spark):
    rows = [(i, made_up("abcdefgh", 20_000, i).replace(" ", ""), "aa", "s") for i in range(5)]
    found = language_id.training_words(docs(spark, rows))["aa"]
    assert 0 < sum(map(len, found)) <= 5 * language_id.SPAN_CHARS


def test_forward_backward_matches_all_paths():
    import itertools

    import numpy as np

    rng = np.random.default_rng(0)
    likelihood, switches, sizes = rng.random((9, 2)).astype("float32"), np.array([[0.9, 0.2], [0.3, 0.8]]), np.array([3, 6])
    expected, at = [], 0
    for n in sizes:
        total = np.zeros(2)
        weights = 0.0
        for path in itertools.product(range(2), repeat=int(n)):
            w = sum(switches[s, path[0]] for s in range(2))
            for i, state in enumerate(path):
                w *= likelihood[at + i, state] * (switches[path[i - 1], state] if i else 1)
            total += w * np.bincount(path, minlength=2)
            weights += w
        expected.append(total / weights)
        at += n
    assert np.allclose(language_id.expected_words(likelihood, sizes, switches), expected, rtol=1e-4)
    long = np.tile(likelihood, (40, 1))
    assert np.allclose(language_id.expected_words(long, np.array([360]), switches).sum(), 360, rtol=1e-4)


def test_notices_in_whole_texts(spark):
    notice = dict(license_scan.NOTICES[::-1])["MIT"]
    filler = " ".join(f"w{i}" for i in range(7000))
    long = [t for k, t in license_scan.NOTICES if k == "BSD"][0]
    rows = [(1, f"{filler}\n{notice.upper()}"), (2, f"{filler} {long.replace('Redistribution', 'Copying')} {filler}"), (7, long.replace("binary", "object")), (3, filler), (4, None), (5, "MIT License"), (6, ""), (1, notice)]
    found = license_scan.license_matches(docs(spark, [(i, t, None, None) for i, t in rows]))
    got = {(r.doc_id, r.license): (round(r.containment, 2), r.first_word) for r in found.collect()}
    # Of the 18 shingles, a changed first word spoils one; one further in spoils four, which leaves too few.
    assert got.keys() == {(1, "MIT"), (2, "BSD"), (5, "MIT")}
    assert got[2, "BSD"][0] == 0.94 and got[5, "MIT"] == (1.0, 0)
    assert license_scan.license_matches(docs(spark, [])).count() == 0


def test_usual_wordings_of_common_licences(spark):
    header = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    said = {
        "This project is licensed under the MIT License": {"MIT"},
        "// SPDX-License-Identifier: MIT": {"MIT"},
        "Licensed under the GNU General Public License v2.0": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 2.": {"GPL-2.0"},
        "This work is licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        "Released under the GNU GPL v2": {"GPL-2.0"},
        "You may copy it under the terms of the GNU General Public License.": {"GPL"},
        header.format("program", "", "2"): {"GPL-2.0"},
        header.format("program", "", "3"): {"GPL-3.0"},
        header.format("library", "Lesser ", "2.1"): {"LGPL-2.1"},
        header.format("program", "Affero ", "3").replace(" of the", "\n * of the"): {"AGPL-3.0"},
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": {"MPL-2.0"},
        "Licensed under CC BY-SA 4.0": {"CC-BY-SA-4.0"},
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.": {"CC-BY-NC-SA-3.0"},
        "See https://creativecommons.org/licenses/by/4.0/ for the terms": {"CC-BY-4.0"},
        'Licensed under the Apache License, Version 2.0 (the "License");': {"Apache-2.0"},
        "It is distributed under the 3-clause BSD license.": {"BSD-3-Clause"},
        "MIT License": {"MIT"},
        "License: MIT": {"MIT"},
        "GPLv3": {"GPL-3.0"},
        "Licensed under GPLv2": {"GPL-2.0"},
        'license = "BSD-3-Clause"': {"BSD-3-Clause"},
        "license: Apache-2.0": {"Apache-2.0"},
        "MIT License, GPLv2 or later": {"MIT", "GPL-2.0"},
        "They submit licences with GPLv33 and run Apache 2.0 on a server.": set(),
        "The general public may license version 3 of the book under the counter.": set(),
    }
    found = {i: set() for i in range(len(said))}
    for r in license_scan.license_matches(docs(spark, [(i, f"Some words first. {t}\nMore words follow here.", None, None) for i, t in enumerate(said)])).collect():
        found[r.doc_id].add(r.license)
    assert dict(zip(said, found.values(), strict=True)) == said


def plainly_found(text, notices, contained):
    """Licences of which some stretch of the text, as long as the notice, holds enough of the notice's shingles."""
    words = re.findall(r"[^\W_]+", text.lower())
    found = set()
    for name, notice in notices:
        needed = re.findall(r"[^\W_]+", notice.lower())
        n = min(len(needed), license_scan.SHINGLE)
        shingles = {tuple(needed[i : i + n]) for i in range(len(needed) - n + 1)}
        held = [tuple(words[i : i + n]) in shingles and tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        span = len(needed) - n + 1
        for i in range(len(held)):
            if held[i] and len(set(held[i : i + span]) - {False}) >= contained * len(shingles):
                found.add(name)
                break
    return found


def test_all_that_a_plain_search_finds_is_found(spark):
    import random

    r = random.Random(5)
    notices = [(f"n{i}", " ".join(f"{r.choice('pqrs')}{r.choice('xyz')}{r.choice('kl')}" for _ in range(n))) for i, n in enumerate([1, 2, 3, 3, 4, 5, 7, 11, 12, 30, 60, 90, 200])]
    texts = []
    for i in range(150):
        parts = [" ".join(f"{r.choice('pqrs')}{r.choice('xyz')}{r.choice('km')}" for _ in range(r.randint(0, 150))) for _ in range(3)]
        said = [r.choice(notices)[1].split() for _ in range(2)]
        if len(said[0]) > 25:
            said[0][r.randrange(len(said[0]))] = "changed"
        texts.append(f"{parts[0]}, {' '.join(said[0])}. {parts[1]}\n{' '.join(said[1]).upper()} {parts[2]}")
    found = {i: set() for i in range(len(texts))}
    for row in license_scan.license_matches(docs(spark, [(i, t, None, None) for i, t in enumerate(texts)]), notices).collect():
        found[row.doc_id].add(row.license)
    expected = {i: plainly_found(t, notices, license_scan.CONTAINED) for i, t in enumerate(texts)}
    total = sum(map(len, expected.values()))
    missed = sum(len(expected[i] - found[i]) for i in found)
    more = sum(len(found[i] - expected[i]) for i in found)
    assert total > 300 and missed <= 0.002 * total
    assert more <= 0.02 * total  # windows are a little longer than the notices
