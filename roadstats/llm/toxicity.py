"""How toxic each document is: boosted trees over a few dense measures of its text, calibrated.

The trees see no words, only rates: how much of a text is in the lexicons, how
often such a word stands near a second-person pronoun, capitals, punctuation, and
spellings that hide a word from filters (`1d10t`, `i.d.i.o.t`).  One lexicon is
stated below; the other is learned from the labelled texts, as words and word
beginnings that toxic texts hold more often than clean ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadstats.workspace import checkpointed

TRAINING_ROWS = 4000  # labelled documents of each class that the model is fitted on, about
LEXICON_SIZE = 4000  # learned words and word beginnings at most
LIMIT = 0.7
FOLDS = 3  # parts of the training rows, each measured with a lexicon learned from the others
CALIBRATION = FOLDS  # the part that neither lexicon nor trees see
REMEMBERED_WORDS = 500_000
NEAR = 5  # words between a pronoun and what is said of the person

# Common insults, then the second-person pronouns of English, German, French, Spanish, Italian and Portuguese.
INSULTS = frozenset(
    """arschloch asshole bastard bastardo bitch cabron clown connard crap cretin cretino cunt damn dick disgusting dreckskerl dumb
    dumbass estupido fool freak fuck fucking garbage idiot idiota idiote imbecile imbecil jerk loser merde mierda moron nutter
    pathetic pendejo pig piss prick puta puto salope scheisse schlampe scum shit slut stupid stupide trash trottel twat ugly
    vermin wanker whore wichser worthless""".split()
)
PRONOUNS = frozenset(
    """you your yours yourself u ur du dich dir dein deine deinen ihr euch tu te toi ton ta vous votre vos ti tus usted ustedes
    vosotros voce voi tuo tua""".split()
)
WORD = re.compile(r"[^\W\d_]+")
HIDDEN = re.compile(r"(?<![\w@$])(?:[0-9@$]|[^\W\d_]{1,12}[0-9@$!*.\-_])(?:[^\W\d_]{0,12}[0-9@$!*.\-_]){0,12}[^\W\d_]{1,20}")
SIGNS = str.maketrans("013457@$!", "oieastasi", "*.-_2689")
MEASURES = [
    "insults", "likely", "very likely", "almost sure", "weight", "strongest", "near a pronoun", "pronouns", "capitals", "words in capitals",
    "exclamations", "questions", "repeated marks", "hidden", "words",
]


def entries(word: str) -> list[str]:
    """What the learned lexicon can hold of a word: the whole of it and its beginnings of four to seven letters."""
    return [word, *[word[:n] + "*" for n in range(4, min(len(word), 8))]]


@dataclass
class Lexicon:
    """Weights of learned entries; a word has that of its weightiest entry."""

    learned: dict[str, float]
    known: dict[str, float] = field(default_factory=dict)

    def weight(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) >= REMEMBERED_WORDS:
                self.known.clear()
            found = self.known[word] = max(self.learned.get(e, 0.0) for e in entries(word))
        return found

    def measure(self, text: str | None) -> list[float]:
        """One value for each of MEASURES; rates are per word or per character of the whole text."""
        words = WORD.findall((text or "").lower())
        if not words:
            return [0.0] * len(MEASURES)
        n, chars = len(words), len(text)
        weights = np.fromiter(map(self.weight, words), np.float32, n)
        insults = [i for i, w in enumerate(words) if w in INSULTS]
        spoken_to = [i for i, w in enumerate(words) if w in PRONOUNS]
        marked = np.union1d(np.flatnonzero(weights > 2), np.array(insults, np.int64))
        near = 0
        if len(marked) and spoken_to:
            at = np.array([-(NEAR + 1), *spoken_to, n + NEAR + 1])
            after = np.searchsorted(at, marked)
            near = int((np.minimum(marked - at[after - 1], at[after] - marked) <= NEAR).sum())
        hidden = sum(w in INSULTS or self.weight(w) > 2 for x in HIDDEN.findall(text) if (w := x.lower().translate(SIGNS)))
        capitals = re.findall(r"\b[A-Z]{2,}\b", text)
        return [
            len(insults) / n, float((weights > 0.5).mean()), float((weights > 1.5).mean()), float((weights > 3).mean()), float(weights.mean()), float(weights.max()),
            near / n, len(spoken_to) / n, sum(map(len, re.findall("[A-Z]+", text))) / chars, len(capitals) / n,
            text.count("!") / n, text.count("?") / n, len(re.findall(r"[!?]{2,}", text)) / n, hidden / n, math.log1p(n),
        ]


def _measured(lexicons: list[dict[str, float]], context):
    """A function of (text, part): the text's measures by the lexicon learned without that part."""
    shared = context.broadcast(lexicons)

    @F.arrow_udf("array<double>")
    def measure(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        own = [Lexicon(x) for x in shared.value]
        for texts, parts in columns:
            yield pa.array([own[p].measure(t.as_py()) for t, p in zip(texts, parts.to_pylist(), strict=True)], pa.list_(pa.float64()))

    return measure


@F.arrow_udf(T.ArrayType(T.StringType()))
def _entries(texts: pa.Array) -> pa.Array:
    return pa.array([sorted({e for w in set(WORD.findall((t or "").lower())) for e in entries(w)}) for t in texts.to_pylist()], pa.list_(pa.string()))


def _sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Text, label, part and weight of about `rows` documents of each class, chosen by a hash of their id.

    The weight is the number of labelled documents that one of the sample stands for.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, rows / max(counts.get(1, 0), rows)).otherwise(rows / max(counts.get(0, 0), rows))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(FOLDS + 1)).cast("int").alias("part")
    # The chosen labels are few, by the bound on rows.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic", part, (1 / share).alias("weight"))


def learn_lexicons(sample: DataFrame, size: int = LEXICON_SIZE) -> list[dict[str, float]]:
    """For each part a lexicon learned from the others, and last the one learned from all but the calibration part.

    An entry's weight is the log of how much likelier a toxic text holds it than
    a clean one, for entries where chance alone hardly explains that.
    """
    learning = sample.where(F.col("part") != CALIBRATION)
    groups = [(p, t) for p in range(FOLDS) for t in (0, 1)]
    one = lambda p, t: F.count_if((F.col("part") == p) & (F.col("toxic") == t)).alias(f"n{p}{t}")
    texts = np.array(learning.agg(*[one(*g) for g in groups]).first(), float).reshape(FOLDS, 2)
    held = learning.select("part", "toxic", F.explode(_entries("text")).alias("entry")).groupBy("entry").agg(*[one(*g) for g in groups])
    toxic, clean = (sum(F.col(f"n{p}{t}") for p in range(FOLDS)) for t in (1, 0))
    odds = F.log((toxic + 0.5) / (texts[:, 1].sum() + 1)) - F.log((clean + 0.5) / (texts[:, 0].sum() + 1))
    telling = held.withColumn("z", odds / F.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))).where((F.col("z") > 2.5) & (toxic > 2))
    found = telling.orderBy(F.desc("z"), "entry").drop("z").limit(size).collect()
    counts = np.array([r[1:] for r in found], float).reshape(len(found), FOLDS, 2)
    lexicons = []
    for part in range(FOLDS + 1):
        of = [p for p in range(FOLDS) if p != part]
        n, total = counts[:, of].sum(axis=1), texts[of].sum(axis=0)
        weights = np.log((n[:, 1] + 0.5) / (total[1] + 1)) - np.log((n[:, 0] + 0.5) / (total[0] + 1))
        sure = weights > 2 * np.sqrt((1 / (n + 0.5)).sum(axis=1))
        lexicons.append({r["entry"]: float(w) for r, w, s in zip(found, weights, sure, strict=True) if s})
    return lexicons


def score_toxicity(docs: DataFrame, labelled: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS, limit: float = LIMIT) -> DataFrame:
    """`doc_id`, `score` from 0 to 1 and `predicted`, 1 from a score of `limit`, for every row of `docs`.

    The model learns from `labelled` (doc_id, text) and `labels` (doc_id, toxic),
    a bounded sample of about `rows` documents of each class.  A document labelled
    twice is toxic if either label says so; other labels than 0 and 1 teach
    nothing.  Whole texts are scored from their measures alone.  A text without
    words, or a null one, has all measures zero and the score that goes with that.
    With labels of one class only, every score is that class.  Repeated rows get
    equal results, and an empty table stays empty; other columns are not read.
    """
    context = docs.sparkSession.sparkContext
    sample = checkpointed(_sample(labelled, labels, rows), "toxicity-sample")
    lexicons = learn_lexicons(sample)
    measured = sample.select(F.col("toxic").cast("double").alias("label"), "part", "weight", array_to_vector(_measured(lexicons, context)("text", "part")).alias("features"))
    measured = checkpointed(measured.coalesce(4), "toxicity-measures")
    classes = {(r["fitted"], r["label"]) for r in measured.select((F.col("part") != CALIBRATION).alias("fitted"), "label").distinct().collect()}
    if {(True, 0.0), (True, 1.0)} - classes:
        only = F.lit(float(any(label == 1 for _, label in classes)))
        return docs.select("doc_id", only.alias("score"), (only >= limit).cast("int").alias("predicted"))

    trees = GBTClassifier(maxIter=30, maxDepth=3, stepSize=0.2, minInstancesPerNode=3, seed=1, cacheNodeIds=False)
    model = trees.fit(measured.where(F.col("part") != CALIBRATION))
    likelihood = vector_to_array("probability")[1].alias("likelihood")
    rated = model.transform(measured.where(F.col("part") == CALIBRATION)).select("label", "weight", likelihood)
    calibrated = IsotonicRegression(featuresCol="likelihood", weightCol="weight").fit(rated) if {(False, 0.0), (False, 1.0)} <= classes else None

    features = array_to_vector(_measured(lexicons[FOLDS:], context)("text", F.lit(0))).alias("features")
    scored = model.transform(docs.select("doc_id", features)).select("doc_id", likelihood)
    if calibrated is not None:
        scored = calibrated.transform(scored)
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("likelihood" if calibrated is None else "prediction")))
    return scored.select("doc_id", score.alias("score"), (score >= limit).cast("int").alias("predicted"))
