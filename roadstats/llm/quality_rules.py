"""Quality rules whose limits adapt to each language and source.

What is normal differs between, say, a forum and a newspaper.  So documents are
not held against fixed cut-offs but against the spread of their own language and
source, read from mergeable quantile sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.llm.rows import keyed, without_rows
from roadstats.workspace import checkpointed

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MIN_GROUP = 20  # documents with which a group's own quartiles count as much as those of the wider group
SPREADS = 3.0  # how many interquartile ranges beyond the quartiles still pass

# Each rated measure with the least spread it is given, for groups in which it hardly varies.
MEASURES = {"word_length": 1.0, "symbol_share": 0.03, "dup_line_share": 0.2, "repeat_share": 0.1}


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text: n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    n_repeat_words counts the words inside a run of three words that occurs
    again in the text.  The runs are hashed and sorted, so the work on a text
    grows little faster than its length.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    full_lines = F.filter(F.transform(F.split(text, "\n"), lambda x: F.regexp_replace(x, r"^[\x20\x09-\x0D]+\z", "")), lambda x: x != "")
    read = docs.select(
        "doc_id", "lang", "source",
        F.array_remove(F.split(text, WHITE_SPACE), "").alias("words"),
        F.length(F.regexp_replace(text, WHITE_SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        full_lines.alias("lines"),
    )
    n = F.size("words")
    runs = F.transform(
        F.slice("words", F.lit(1), F.greatest(n - 2, F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2)),
    )
    counted = read.select(
        "doc_id", "lang", "source", n.cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        runs.alias("runs"),
    )
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = counted.withColumn("placed", F.when(F.size(F.array_distinct("runs")) < F.size("runs"), placed)).drop("runs")
    again = F.filter("placed", lambda x, i: (x.h == F.get("placed", i - 1).h) | (x.h == F.get("placed", i + 1).h))
    repeated = ordered.withColumn("at", F.sort_array(F.transform(again, lambda x: x.i))).drop("placed")
    # Each repeated run covers three words, less those that the next one covers too.
    covered = F.transform("at", lambda p, i: F.least(F.coalesce(F.get("at", i + 1) - p, F.lit(3)), F.lit(3)))
    return repeated.withColumn("n_repeat_words", F.coalesce(_total(covered), F.lit(0).cast("long"))).drop("at")


def _quartiles(sketches: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number of documents and each measure's quartiles, for each group of `keys`, from the merged sketches."""
    merged = sketches.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])
    pairs = [F.struct(*[F.kll_sketch_get_quantile_double(m, F.lit(q)).alias(k) for k, q in (("low", 0.25), ("high", 0.75))]).alias(m) for m in MEASURES]
    return merged.select(*keys, F.struct("n", *pairs).alias(name))


def _limits(sketches: DataFrame, min_group: int) -> DataFrame:
    """The range that passes, for each language and source.

    A group's quartiles are drawn towards those of its language, and these towards
    those of all documents, the less the more documents there are.
    """
    groups = (
        _quartiles(sketches, ["lang", "source"], "own")
        .join(_quartiles(sketches, ["lang"], "by_language"), "lang")
        .crossJoin(_quartiles(sketches, [], "overall"))
    )

    def blended(group: str, wider: Column, quartile: str) -> Column:
        n = F.col(f"{group}.n").cast("double")
        weight = n * n / (n * n + float(min_group) ** 2)
        return weight * F.col(f"{group}.{quartile}") + (1 - weight) * wider

    ranges = []
    for m, least in MEASURES.items():
        low, high = (blended("own", blended("by_language", F.col(f"overall.{q}"), q), q) for q in (f"{m}.low", f"{m}.high"))
        reach = SPREADS * F.greatest(high - low, F.lit(least))
        ranges.append(F.struct((low - reach).alias("low"), (high + reach).alias("high")).alias(m))
    return groups.select("lang", "source", F.struct(*ranges).alias("limits"))


def rate_documents(docs: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Base counts and verdict for every document.

    `base_failed` marks texts of under 50 words or with over half of their words
    in repeated runs.  The others are also held against the limits of their
    language and source: three interquartile ranges beyond the quartiles of mean
    word length and of the shares of symbols, repeated lines and repeated words.
    The quartiles come from documents that pass the base rules.  They are blended
    with the language's, and these with those of all documents, by a weight that
    grows smoothly with the group's documents and is a half at `min_group`.

    Reads doc_id, text, lang and source, whatever other columns there are.  A
    null text has no words; a null lang or source is a group of its own.  Every
    row gets a row, repeated ones too, and an empty table gives an empty table.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = text_measures(docs).select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        F.try_divide("word_chars", "n_words").alias("word_length"),
        F.try_divide("n_symbols", "word_chars").alias("symbol_share"),
        F.try_divide("n_dup_lines", "n_lines").alias("dup_line_share"),
        F.try_divide("n_repeat_words", "n_words").alias("repeat_share"),
    )
    measured = checkpointed(measured, "text_measures")
    sketches = checkpointed(
        measured.where("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]),
        "quality_sketches",
    )
    # Saved, so that the join with the documents knows how small the table is.
    limits = checkpointed(_limits(sketches, min_group), "quality_limits")
    rated = measured.join(limits, ["lang", "source"], "left")
    passes = ~F.col("base_failed")
    for m in MEASURES:
        passes = passes & F.col(m).between(F.col(f"limits.{m}.low"), F.col(f"limits.{m}.high"))
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", F.coalesce(passes, F.lit(False)).alias("kept")
    )


def of_good_quality(docs: DataFrame) -> DataFrame:
    """`docs` less those the rules reject, each row judged by itself; columns unchanged."""
    return without_rows(docs, rate_documents(keyed(docs)).where(~F.col("kept")))
