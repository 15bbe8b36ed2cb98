"""Language of each document from a linear-chain conditional random field over its words.

Every word gets a language.  A word's own evidence is its affixes, its character
n-grams and whether it is in the learned lexicon; learned transitions say how
readily text switches language between neighbouring words.  The forward-backward
algorithm turns both into each word's chance of each language, so a text that
mixes languages is labelled word by word, and the document by the largest share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.llm.worker_memory import forget_encoders, give_back

UNDETERMINED = "und"
TRAINING_ROWS = 600  # documents of each language that the model is fitted on, about
TRAINING_SPAN = 64  # words taken from a random place in each of them
TRAINING_PASSES = 40
SEGMENT = 32  # words that the forward-backward passes take side by side
GROUP_WORDS = 200_000
REMEMBERED_WORDS = 200_000
SPAN_CHARS = 1000  # and of these at most so many characters, for texts without spaces
WORD = regex.compile(r"\p{L}+")
RESULT = "struct<lang_pred: string, score: double, familiar: double>"


def features(word: str) -> list[str]:
    """The word for the lexicon, affixes of one to three letters, and n-grams of two and three."""
    w = f"^{word}$"
    return [f"={word}", w[:4], w[-4:], *[w[i : i + 2] for i in range(len(w) - 1)], *[w[i : i + 3] for i in range(len(w) - 2)]]


@dataclass
class LanguageModel:
    languages: list[str]
    index: dict[str, int]  # feature to row of `weights`; the last row is for features never seen
    weights: np.ndarray
    switches: np.ndarray  # chance of each language after each
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def flat_features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of `weights` for all words in one array, and where each word's begin."""
        other, get = len(self.index), self.index.get
        rows = [[get(f, other) for f in features(w)] for w in words]
        starts = np.cumsum([0, *map(len, rows[:-1])])
        return np.fromiter((i for r in rows for i in r), np.int64), starts

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Each word's relative likelihood under each language, then the share of its features that are known; remembers words."""
        new = list(set(words).difference(self.known))
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known, self.scores, new = {}, None, list(set(words))
        if new:
            flat, starts = self.flat_features(new)
            familiar = np.add.reduceat(flat < len(self.index), starts, dtype=np.float32) / np.diff([*starts, len(flat)])
            found = np.column_stack([_likelihood(np.add.reduceat(self.weights[flat], starts)), familiar.astype(np.float32)])
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.scores = found if self.scores is None else np.concatenate([self.scores, found])
        return self.scores[np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))]

    def predict(self, texts: list[str | None]) -> Iterator[tuple[str, float, float]]:
        group: list[list[str]] = []
        n = 0
        for text in texts:
            group.append(WORD.findall(text.lower()) if text else [])
            n += len(group[-1])
            if n >= GROUP_WORDS:
                yield from self._predict(group)
                group, n = [], 0
        yield from self._predict(group)

    def _predict(self, group: list[list[str]]) -> Iterator[tuple[str, float, float]]:
        full = [words for words in group if words]
        shares = iter(())
        if full and self.languages:
            sizes = np.array([len(words) for words in full])
            scores = self.word_scores([w for words in full for w in words])
            expected = expected_words(scores[:, :-1], sizes, self.switches)
            familiar = np.add.reduceat(scores[:, -1], np.cumsum(sizes) - sizes, dtype=float)
            shares = iter(np.column_stack([expected, familiar]) / sizes[:, None])
        for words in group:
            if words and self.languages:
                *share, familiar = next(shares)
                best = int(np.argmax(share))
                yield self.languages[best], float(min(1.0, max(0.0, share[best]))), float(familiar)
            else:
                yield UNDETERMINED, 0.0, 0.0


def _likelihood(scores: np.ndarray) -> np.ndarray:
    return np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30)).astype(np.float32)


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=tuple(range(1, x.ndim)), keepdims=True)


def expected_words(likelihood: np.ndarray, sizes: np.ndarray, switches: np.ndarray) -> np.ndarray:
    """Expected number of words in each language for texts that lie one after another.

    Exact forward-backward over each whole text.  All texts' segments of equal
    length are passed through side by side: first each segment as a whole, as a
    matrix from the state before it to the state after it, then the states at
    its ends along each text, then the words inside.
    """
    k = switches.shape[0]
    switches = switches.astype(np.float32)
    pieces = -(-sizes // SEGMENT)
    first = np.cumsum(pieces) - pieces
    m = int(pieces.sum())
    of_text = np.repeat(np.arange(len(sizes)), pieces)
    within = (np.arange(m) - first[of_text]) * SEGMENT
    place = within[None, :] + np.arange(SEGMENT)[:, None]
    live = (place < sizes[of_text])[:, :, None]
    e = likelihood[np.minimum(place + (np.cumsum(sizes) - sizes)[of_text], len(likelihood) - 1)]

    whole = np.broadcast_to(np.eye(k, dtype=np.float32), (m, k, k))
    for s in range(SEGMENT):
        step = _scaled((whole.reshape(-1, k) @ switches).reshape(m, k, k) * e[s][:, None, :])
        whole = np.where(live[s][:, :, None], step, whole)

    longest_first = np.argsort(-pieces, kind="stable")
    starts, counts = first[longest_first], pieces[longest_first]
    active = [int(np.searchsorted(-counts, -j, side="left")) for j in range(int(counts[0]))]
    before, after = np.empty((m, k), np.float32), np.empty((m, k), np.float32)
    state = np.full((len(sizes), k), 1 / k, np.float32)
    for j, n in enumerate(active):
        at = starts[:n] + j
        before[at] = state[:n]
        state[:n] = _scaled(np.einsum("bi,bij->bj", state[:n], whole[at]))
    state = np.full((len(sizes), k), 1 / k, np.float32)
    for j, n in reversed(list(enumerate(active))):
        at = starts[:n] + j
        after[at] = state[:n]
        state[:n] = _scaled(np.einsum("bij,bj->bi", whole[at], state[:n]))

    forward = np.empty((SEGMENT, m, k), np.float32)
    state = before
    for s in range(SEGMENT):
        forward[s] = state = np.where(live[s], _scaled((state @ switches) * e[s]), state)
    total, state = np.zeros((m, k)), after
    for s in reversed(range(SEGMENT)):
        total += np.where(live[s], _scaled(forward[s] * state), 0)
        state = np.where(live[s], _scaled((state * e[s]) @ switches.T), state)
    return np.add.reduceat(total, first)


def training_words(docs: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, list[str]]:
    """Words of each language, from a span of each of about `rows` documents chosen by a hash of their id."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows / n))])
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))
    words = chosen.select("lang", "doc_id", F.split("text", " ").alias("words"))
    start = F.pmod(F.xxhash64("doc_id", F.lit("span")), F.greatest(F.size("words") - TRAINING_SPAN, F.lit(0)) + 1) + 1
    spans = words.select("lang", "doc_id", F.array_join(F.slice("words", start.cast("int"), TRAINING_SPAN), " ").alias("span"))
    first = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.greatest(F.length("span") - SPAN_CHARS, F.lit(0)) + 1) + 1
    spans = spans.withColumn("span", F.substr("span", first.cast("int"), F.lit(SPAN_CHARS)))
    found: dict[str, list[str]] = {}
    for lang, _, span in sorted((r for r in spans.collect()), key=lambda r: (r[0], r[1] is None, r[1])):
        found.setdefault(lang, []).extend(WORD.findall(span.lower()))
    return {lang: words for lang, words in found.items() if words}


def fit(words: dict[str, list[str]], passes: int = TRAINING_PASSES) -> LanguageModel:
    """Fit weights and switches together on sequences half of which change language midway."""
    languages = sorted(words)
    k = len(languages)
    lines, labels = [], []
    for i, lang in enumerate(languages):
        own = words[lang] * (1 + TRAINING_SPAN // len(words[lang]))
        for a in range(0, len(own) - TRAINING_SPAN + 1, TRAINING_SPAN):
            lines.append(own[a : a + TRAINING_SPAN])
            labels.append(i)
    if not lines:
        return LanguageModel([], {}, np.zeros((1, 0), np.float32), np.zeros((0, 0), np.float32))
    types = {w: i for i, w in enumerate(dict.fromkeys(w for line in lines for w in line))}
    seen = Counter(f for w in types for f in features(w))
    frequent = Counter(w for line in lines for w in line)
    index = {f: i for i, f in enumerate(f for f, n in seen.items() if n > 1 or f[0] == "=" and frequent[f[1:]] > 1)}
    model = LanguageModel(languages, index, np.zeros((len(index) + 1, k), np.float32), np.full((k, k), 1 / k, np.float32))

    x = np.array([[types[w] for w in line] for line in lines]).T
    y = np.broadcast_to(np.array(labels), x.shape).copy()
    mixed = np.random.default_rng(0).permutation(len(lines))[: len(lines) // 2]
    x[TRAINING_SPAN // 2 :, mixed] = x[TRAINING_SPAN // 2 :, np.roll(mixed, 1)]
    y[TRAINING_SPAN // 2 :, mixed] = y[TRAINING_SPAN // 2 :, np.roll(mixed, 1)]
    flat, starts = model.flat_features(list(types))
    type_of = np.repeat(np.arange(len(types)), np.diff([*starts, len(flat)]))
    target = np.eye(k)[y]
    changes = sum(target[t - 1].T @ target[t] for t in range(1, len(x)))

    weights, links = np.zeros((len(index) + 1, k)), np.zeros((k, k))
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(links), np.zeros_like(links)]
    for n in range(1, passes + 1):
        e = _likelihood(np.add.reduceat(weights[flat], starts))[x].astype(float)
        odds = np.exp(links)
        posterior, pairs = _posteriors(e, odds)
        off = posterior - target
        by_type = np.stack([np.bincount(x.ravel(), off[:, :, i].ravel(), len(types)) for i in range(k)], axis=1)
        slope = np.stack([np.bincount(flat, by_type[type_of, i], len(index) + 1) for i in range(k)], axis=1)
        slope[-1] = 0
        for w, g, i in ((weights, slope / x.size + 1e-6 * weights, 0), (links, (pairs - changes) / x.size + 1e-4 * links, 2)):
            moments[i] = 0.9 * moments[i] + 0.1 * g
            moments[i + 1] = 0.99 * moments[i + 1] + 0.01 * g * g
            w -= 0.15 * (moments[i] / (1 - 0.9**n)) / (np.sqrt(moments[i + 1] / (1 - 0.99**n)) + 1e-9)
    model.weights = weights.astype(np.float32)
    model.switches = np.exp(links).astype(np.float32)
    return model


def _posteriors(e: np.ndarray, odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of sequences of equal length: each word's language, and the expected number of each change."""
    n, m, k = e.shape
    forward = np.empty_like(e)
    state = np.full((m, k), 1 / k)
    for t in range(n):
        forward[t] = state = _scaled((state @ odds if t else state) * e[t])
    posterior, pairs, state = np.empty_like(e), np.zeros((k, k)), np.full((m, k), 1 / k)
    for t in reversed(range(n)):
        posterior[t] = _scaled(forward[t] * state)
        if t:
            own = state * e[t]
            pairs += odds * (forward[t - 1].T @ (own / ((forward[t - 1] @ odds) * own).sum(axis=1, keepdims=True)))
            state = _scaled(own @ odds.T)
    return posterior, pairs


def predict_languages(docs: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """`docs` with a column `language`, in place of any of that name: struct of lang_pred, score and familiar.

    The model is fitted on about `training_rows` documents of each language in
    `labelled` (columns doc_id, text, lang), a bounded sample; rows without text
    or lang teach nothing.  Every whole text is then labelled from its words
    alone.  `score` is the expected share of the text's words in the predicted
    language, and `familiar` the share of its words' affixes, n-grams and forms
    that the model has learned from, which is low for languages it has not met.
    A text that is null or has no letter is `und` with both 0, as is every text
    if no row is labelled.  Repeated rows get equal results; other
    columns pass through, and an empty table stays empty.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit(training_words(labelled, training_rows)))

    @F.arrow_udf(RESULT)
    def predict(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forget_encoders()
        for batch in texts:
            found = list(model.value.predict(text.as_py() for text in batch))
            names, scores, familiar = zip(*found, strict=True) if found else ((), (), ())
            columns = [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(familiar, pa.float64())]
            yield pa.StructArray.from_arrays(columns, ["lang_pred", "score", "familiar"])
            give_back()

    return docs.withColumn("language", predict("text"))


def in_known_language(docs: DataFrame, min_share: float = 0.3, min_familiar: float = 0.5) -> DataFrame:
    """Documents with at least `min_share` of their words in one learned language; columns unchanged.

    Where few languages are learned, any text leans to one of them.  So at least
    `min_familiar` of what its words are made of must also be known to the model.
    """
    named = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    found = predict_languages(named, docs)
    known = (F.col("language.score") >= min_share) & (F.col("language.familiar") >= min_familiar)
    return found.where((F.col("language.lang_pred") != UNDETERMINED) & known).select("doc.*")
