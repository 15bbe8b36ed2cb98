"""Which licences' notices documents contain.

Overlapping windows of a text are sketched by the smallest hashes of their
shingles, and each of these is a band of one: a window and a notice that share any
are compared.  Windows are cut to the notices' lengths.  For notices of up to eight
shingles they have no more shingles than there are bands, so nothing is missed.  A
longer notice of t shingles lies whole in some window of under 3t, so their
similarity is over a third, and with 16 bands they miss each other in under two
cases of a thousand.  A match is then verified by the share of the notice's
shingles that the window holds.  Notices with fewer words than a shingle, such as
GPLv3, have nothing to sketch and are looked up word for word.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 4  # words
BANDS = 16
LEAST_WINDOW = 8  # shingles; with the stride, a window of this size has 11
CONTAINED = 0.8
MAX_NOTICES = 10_000
# What tells a licence from its relatives: a notice's version numbers and which GNU licence it names.
TELLING = r"gnu (?:[a-z]+ )?general public license|(?:[^ ]+ )?[^ ]*\d[^ ]*(?: \d+)*"
FAMILY = r"-\d+(\.\d+)*$|-\d-Clause$"

UNDER = ["licensed under the", "released under the", "distributed under the", "available under the", "terms of the", "SPDX-License-Identifier:"]
GNU = {"GPL": ("", {"2.0": "2", "3.0": "3"}), "LGPL": ("Lesser ", {"2.1": "2.1", "3.0": "3"}), "AGPL": ("Affero ", {"3.0": "3"})}
# Other licences with versions, by the names they go by.
VERSIONED = {
    "Apache": (["Apache License", "the Apache License", "Apache Software License", "licensed under Apache"], {"1.1": "1.1", "2.0": "2"}),
    "MPL": (["Mozilla Public License", "licensed under MPL", "under the MPL"], {"1.0": "1.0", "1.1": "1.1", "2.0": "2"}),
    "EPL": (["Eclipse Public License", "licensed under EPL", "under the EPL"], {"1.0": "1.0", "2.0": "2"}),
    "EUPL": (["European Union Public Licence", "under the EUPL"], {"1.1": "1.1", "1.2": "1.2"}),
    "CDDL": (["Common Development and Distribution License", "under the CDDL"], {"1.0": "1.0", "1.1": "1.1"}),
    "BSL": (["Boost Software License"], {"1.0": "1.0"}),
    "OFL": (["SIL Open Font License"], {"1.1": "1.1"}),
    "Artistic": (["the Artistic License"], {"2.0": "2"}),
}
# Licences without versions, by the names that follow "under the".
NAMED = {
    "MIT": ["MIT License", "MIT/X11 license", "Expat license", "MIT"],
    "ISC": ["ISC License", "ISC"],
    "BSD": ["BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "two-clause BSD", "Simplified BSD License", "FreeBSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "three-clause BSD", "New BSD License", "Modified BSD License", "revised BSD License"],
    "Zlib": ["zlib License", "zlib/libpng license"],
    "Unlicense": ["Unlicense"],
}
COMMONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution ShareAlike", "Attribution Share Alike"],
    "BY-NC": ["Attribution NonCommercial", "Attribution Non Commercial"],
    "BY-ND": ["Attribution NoDerivatives", "Attribution NoDerivs", "Attribution No Derivatives"],
    "BY-NC-SA": [f"Attribution {nc} {sa}" for nc in ("NonCommercial", "Non Commercial") for sa in ("ShareAlike", "Share Alike")],
    "BY-NC-ND": [f"Attribution {nc} {nd}" for nc in ("NonCommercial", "Non Commercial") for nd in ("NoDerivatives", "NoDerivs", "No Derivatives")],
}
# Passages of the licences themselves, and sentences that are no "under the" and a name.
PASSAGES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("MIT", "is licensed under MIT"),
    ("MIT", "governed by an MIT-style license"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "governed by a BSD-style license"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Apache-2.0", "Apache 2.0 License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons Zero v1.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0"),
    ("CC0-1.0", "SPDX-License-Identifier: CC0-1.0"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
]
# What stands before a licence's short name in package files and headings.
LABELS = ["License:", "Licence:", "licensed under", "license is"]


def _with_version(name: str, version: str) -> list[str]:
    return [f"{name} {version}", f"{name} version {version}", f"{name} v{version}", f"{name} v. {version}"]


def common_notices() -> list[tuple[str, str]]:
    """(license, notice) pairs for the usual wordings of common licences, under their SPDX names.

    A notice that states no version goes by the family's name, such as GPL.
    """
    found = [(k, f"{under} {name}") for k, names in NAMED.items() for name in names for under in UNDER]
    found += [(k, name) for k, names in NAMED.items() for name in names if name != k or k == "Unlicense"]
    found += [(k, f"{label} {k}") for k in (*NAMED, *GNU) for label in LABELS]
    for k, (kind, versions) in GNU.items():
        name = f"GNU {kind}General Public License"
        found += [(k, f"{start} {x}") for x in (name, f"GNU {k}", k) for start in UNDER[:-1]]
        for full, v in versions.items():
            names = (name, f"the GNU {k}", f"under GNU {k}", f"under the {k}", f"of the {k}", f"licensed under {k}", f"License-Identifier: {k}")
            found += [(f"{k}-{full}", x) for n in names for x in _with_version(n, v)]
            found += [(f"{k}-{full}", x) for x in (f"{k}v{v}", f"{k}-{full}", f"{k} {v}", f"{k} version {v}")]
            published = f"under the terms of the {name} as published by the Free Software Foundation"
            found += [(f"{k}-{full}", f"{published}{either} version {v} of the License") for either in ("", ", either")]
    for k, (names, versions) in VERSIONED.items():
        for full, v in versions.items():
            found += [(f"{k}-{full}", x) for n in (*names, f"License-Identifier: {k}") for x in _with_version(n, v)]
            found += [(f"{k}-{full}", f"{label} {k}-{full}") for label in LABELS]
    for k, names in COMMONS.items():
        full_names = [f"Creative Commons {n}" for n in names]
        found += [(f"CC-{k}", f"{n} {x}") for n in full_names for x in ("license", "licence")]
        found += [(f"CC-{k}", f"under {a} CC {k} license") for a in ("a", "the")]
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            named = [x for n in full_names for x in (f"{n} {v}", f"{n} version {v}", f"{n} License {v}", f"{n} License version {v}")]
            found += [(f"CC-{k}-{v}", x) for x in (f"CC {k} {v}", f"creativecommons.org/licenses/{k}/{v}", *named)]
    return PASSAGES + found


NOTICES = common_notices()


def _spaced(text: Column) -> Column:
    """Runs of letters and digits, in lower case, with a space between them."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(_spaced(text), " "), "")


def _hashes(words: str) -> Column:
    return F.transform(
        F.slice(words, F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, SHINGLE)]),
    )


def _shingles(words: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1))
    return F.array_distinct(F.transform(starts, lambda i: F.array_join(F.slice(words, i, SHINGLE), " ")))


def _bands(hashes: Column) -> Column:
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, BANDS)


def _stride(size: int) -> int:
    return max(1, size // 2)


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """The notices with their words, and the size of window that fits each: the next power of two of its shingles, from 8 on."""
    if not notices or len(notices) > MAX_NOTICES:
        raise ValueError(f"between 1 and {MAX_NOTICES} notices are needed, not {len(notices)}")
    table = spark.createDataFrame(notices, "license string, notice string").withColumn("notice_words", _words(F.col("notice"))).coalesce(1)
    shingles = F.greatest(F.size("notice_words") - (SHINGLE - 1), F.lit(LEAST_WINDOW))
    return table.withColumn("size", F.pow(F.lit(2), F.ceil(F.log2(shingles))).cast("int"))


def _short_matches(docs: DataFrame, short: DataFrame) -> DataFrame:
    """Where documents say notices (license, said) of fewer words than a shingle, word for word."""
    phrases = sorted({r["said"] for r in short.select("said").collect() if r["said"]}, reverse=True)  # longer before their beginnings
    by_letter = [f"{c}(?:{'|'.join(p[1:] for p in same)})" for c, same in itertools.groupby(phrases, key=lambda p: p[0])]
    if not phrases:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0).alias("first_word"), F.lit(1.0).alias("containment")).where("false")
    texts = docs.select("doc_id", F.concat(F.lit(" "), F.trim(_spaced(F.coalesce("text", F.lit("")))), F.lit(" ")).alias("text"))
    # Looking ahead takes no words away from a notice that begins inside another.
    met = texts.withColumn("found", F.array_distinct(F.regexp_extract_all("text", F.lit(f" (?=({'|'.join(by_letter)}) )"), F.lit(1))))
    each = met.select("doc_id", "text", F.explode_outer("found").alias("said")).join(F.broadcast(short), "said")
    before = F.call_function("substring_index", F.col("text"), F.concat(F.lit(" "), F.col("said"), F.lit(" ")), F.lit(1))
    return each.select("doc_id", "license", (F.size(F.split(before, " ")) - 1).alias("first_word"), F.lit(1.0).alias("containment"))


def license_matches(docs: DataFrame, notices: list[tuple[str, str]] | None = None, contained: float = CONTAINED) -> DataFrame:
    """Each licence that a document's whole text has a notice of.

    `notices` are (license, text) pairs, by default the usual wordings of common
    licences.  A notice matches where one stretch of a text holds at least
    `contained` of its four-word shingles, and its version numbers and GNU
    licence's name word for word; one of under four words where all of them
    follow one another.  Case and punctuation don't matter.  A licence without a version,
    such as GPL, is left out where the document also names a version of it.

    Reads doc_id and text, whatever other columns there are.  Texts that are
    null or have no word match nothing; rows that repeat a doc_id are
    one document; an empty table gives no matches.

    Returns doc_id, license, containment (the best), first_word (where the first
    stretch that matches begins).
    """
    spark = docs.sparkSession
    everything = notice_table(spark, notices or NOTICES)
    is_short = F.size("notice_words") < SHINGLE
    table = everything.where(~is_short).withColumn("hashes", _hashes("notice_words"))
    short = everything.where(is_short).select("license", F.array_join("notice_words", " ").alias("said")).distinct()
    known = table.select("license", "notice_words", "size", _bands(F.col("hashes")).alias("bands")).collect()  # bounded by MAX_NOTICES
    read = docs.select("doc_id", _words(F.coalesce("text", F.lit(""))).alias("words"))
    hashed = read.where(F.size("words") >= SHINGLE).select("doc_id", "words", _hashes("words").alias("hashes"))

    def windows(size: int) -> Column:
        """Start, length and shared bands of each window that has a band in common with a notice of this size."""
        bands = sorted({b for n in known if n["size"] == size for b in n["bands"]})
        step, length = _stride(size), size + _stride(size) - 1
        starts = F.sequence(F.lit(0), F.size("hashes") - 1, F.lit(step))
        shared = F.transform(
            starts,
            lambda a: F.struct(
                F.lit(size).alias("size"), a.alias("first"), F.lit(length).alias("length"),
                F.filter(_bands(F.slice("hashes", a + 1, length)), lambda b: b.isin(bands)).alias("bands"),
            ),
        )
        return F.filter(shared, lambda w: F.size(w.bands) > 0)

    found = hashed.select("doc_id", "words", F.concat(*[windows(s) for s in sorted({n["size"] for n in known})]).alias("found"))
    # The outer form keeps Spark from testing for empty lists before the hashes exist, which would repeat them for every window.
    near = found.select("doc_id", "words", F.explode_outer("found").alias("w")).select(
        "doc_id", F.col("w.size").alias("size"), F.col("w.first").alias("first_word"), F.col("w.bands").alias("bands"),
        F.slice("words", F.col("w.first") + 1, F.col("w.length") + SHINGLE - 1).alias("stretch"),
    )
    sketches = spark.createDataFrame(known, "license string, notice_words array<string>, size int, notice_bands array<long>").select(
        "license", "size", "notice_bands", F.explode("notice_bands").alias("band"), _shingles(F.col("notice_words")).alias("needed"),
        F.regexp_extract_all(F.array_join("notice_words", " "), F.lit(TELLING), F.lit(0)).alias("telling"),
    )
    # A window and a notice meet under each band they share; the first one counts.
    met = near.withColumn("band", F.explode("bands")).join(F.broadcast(sketches), ["size", "band"])
    retrieved = met.where(F.get(F.array_intersect("bands", "notice_bands"), F.lit(0)) == F.col("band"))
    share = F.size(F.array_intersect("needed", _shingles(F.col("stretch")))) / F.size("needed")
    said = F.concat(F.lit(" "), F.array_join("stretch", " "), F.lit(" "))
    told = F.forall("telling", lambda x: F.contains(said, F.concat(F.lit(" "), x, F.lit(" "))))
    long = retrieved.where(told).select("doc_id", "license", "first_word", share.alias("containment")).where(F.col("containment") >= contained)
    best = long.union(_short_matches(docs, short)).groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    # A document has few licences, so its list is short.
    listed = best.groupBy("doc_id").agg(F.collect_list(F.struct("license", "containment", "first_word")).alias("all"))
    versions = F.transform(F.filter("all", lambda x: x.license.rlike(FAMILY)), lambda x: F.regexp_replace(x.license, FAMILY, ""))
    return listed.select("doc_id", F.inline(F.filter("all", lambda x: ~F.array_contains(versions, x.license))))
