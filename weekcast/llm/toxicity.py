"""Toxicity of texts: boosted trees over dense features, with isotonic calibration.

A lexicon of stems and words that mark toxic texts is learned from labelled rows. A text's features are how
densely its words hit the lexicon, how close the hits stand to a second person, and its rates of capitals,
punctuation and obfuscated spellings. Features of training rows come from lexicons learned without them,
and so do the scores that the calibration is fitted on.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekcast.llm.bpe import in_portions
from weekcast.llm.quality_model import in_fold
from weekcast.models import boosting

FOLDS = 4
SHORTEST, LONGEST = 4, 8
STRONG, SOME = 3.5, 1.5
WINDOW, NEAR = 50, 3
# Pronouns of the second person in English, German, French and Spanish.
SECOND_PERSON = {"you", "your", "yours", "yourself", "du", "dich", "dir", "dein", "deine", "ihr", "euch", "euer", "tu", "te", "toi", "ton", "ta", "tes",
                 "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes", "vosotros", "vuestro"}
# Digits and symbols that stand for letters in obfuscated words.
LOOKALIKES = str.maketrans("013457@$!|", "oieastasil")
LETTERS = re.compile(r"[^\W\d_]+")
MIXED = re.compile(r"[^\W\d_][\d@$!|*.\-_]+[^\W\d_]")
SETTINGS = boosting.Settings(rounds=120, depth=3, rate=0.1, min_weight=2.0)


def plain_word(word: str) -> str:
    """A word in lower case without marks around or within it, look-alikes read as letters."""
    if not word.isalpha():
        word = word.strip(".,;:!?\"'()[]«»").translate(LOOKALIKES) if MIXED.search(word) else word
        word = "".join(LETTERS.findall(word))
    return word.lower()


def stems(word: str) -> Iterator[str]:
    """The whole word, marked by a closing ``$``, and its beginnings."""
    if len(word) > 1:
        yield word + "$"
    for end in range(SHORTEST, min(LONGEST, len(word)) + 1):
        yield word[:end]


def learn_lexicon(held: list[set[str]], labels: np.ndarray, least: int = 3) -> dict[str, float]:
    """Log odds of stems that at least ``least`` toxic texts hold and that are commoner there."""
    bad, good = Counter(), Counter()
    for own, label in zip(held, labels):
        (bad if label else good).update(own)
    n_bad, n_good = labels.sum() + 1, len(labels) - labels.sum() + 1
    found = {s: float(np.log((n + 0.5) / n_bad) - np.log((good[s] + 0.5) / n_good)) for s, n in bad.items() if n >= least}
    return {s: weight for s, weight in found.items() if weight >= SOME}


class Reader:
    """Turns texts into features by one lexicon; what is known of a word is kept for its next use."""

    def __init__(self, lexicon: dict[str, float], max_words: int = 500_000):
        self.lexicon, self._max = lexicon, max_words
        self._place: dict[str, int] = {}
        self._known = np.zeros((0, 4))

    def _learn(self, words: set[str]) -> None:
        """Weight in the lexicon, second person, mixed spelling and capitals of new words."""
        rows = []
        for word in words:
            plain = plain_word(word)
            rows.append((max((self.lexicon.get(s, 0.0) for s in stems(plain)), default=0.0), plain in SECOND_PERSON,
                         not word.isalpha() and bool(MIXED.search(word)), len(word) > 2 and word.isupper()))
        self._place.update(zip(words, range(len(self._place), len(self._place) + len(words))))
        self._known = np.concatenate([self._known, np.array(rows, float).reshape(-1, 4)])

    def features(self, texts: list[str]) -> np.ndarray:
        """One row of features per text."""
        found = []
        for part in in_portions(texts):
            split = [t.split() for t in part]
            words = {w for own in split for w in own}
            new = words.difference(self._place)
            if len(self._place) + len(new) > self._max:
                self._place, self._known, new = {}, np.zeros((0, 4)), words
            self._learn(new)
            found += map(self._features, part, split)
        return np.array(found)

    def _features(self, text: str, words: list[str]) -> list[float]:
        n = max(1, len(words))
        weight, person, mixed, upper = self._known[np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))].T
        hit, strong = weight > 0, weight >= STRONG
        total = np.concatenate([[0], np.cumsum(strong)])
        densest = (total[WINDOW:] - total[:-WINDOW]).max() if len(total) > WINDOW else total[-1]
        near = np.convolve(person, np.ones(2 * NEAR + 1))[NEAR : NEAR + len(words)] > 0 if len(words) else hit
        top = np.sort(weight)[::-1][:5]
        raw = np.frombuffer(text.encode(), np.uint8)
        letters, capitals = max(1, len(raw)), np.count_nonzero((raw >= 65) & (raw <= 90))
        marks = text.count("!") + text.count("?")
        return [strong.sum(), strong.sum() / n, hit.sum() / n, weight.sum() / n, densest, top[0] if len(top) else 0.0, top.sum(), (hit & near).sum() / n,
                person.sum() / n, upper.sum() / n, capitals / letters, marks / letters, mixed.sum() / n, (strong & (mixed > 0)).sum() / n, np.log1p(len(words))]


def isotonic(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising steps (score, probability) that fit the labels best, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    order = np.argsort(scores, kind="stable")
    for s, y, w in zip(scores[order], labels[order], weights[order]):
        pools.append([w * y, w, w * s])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    up, weight, at = np.array(pools).T
    return at / weight, up / weight


class ToxicityModel:
    """A lexicon, trees over its features and the calibration of their scores."""

    def __init__(self, texts: list[str], labels: list[int], share: float | None = None):
        """``share`` is the toxic share of all labelled rows, if the texts were chosen by label."""
        y = np.array(labels, float)
        self.constant = None if len(set(labels)) == 2 else float(y.mean()) if len(y) else 0.5
        if self.constant is not None:
            return
        held = [{s for w in set(t.split()) for s in stems(plain_word(w))} for t in texts]
        fold = np.arange(len(texts)) % FOLDS
        x = np.zeros((len(texts), Reader({}).features([""]).shape[1]))
        for k in range(FOLDS):
            others = np.flatnonzero(fold != k)
            reader = Reader(learn_lexicon([held[i] for i in others], y[others]))
            own = np.flatnonzero(fold == k)
            x[own] = reader.features([texts[i] for i in own])
        self.reader = Reader(learn_lexicon(held, y))
        self.edges = boosting.bin_edges(x)
        # The first model learns from all rows; the others leave out one fold, which they score.
        train = np.vstack([np.ones(len(y), bool), *[fold != k for k in range(FOLDS)]])
        self.trees = boosting.Boosting(boosting.to_bins(x, self.edges), y, train, [SETTINGS] * len(train), loss="logistic")
        for _ in range(SETTINGS.rounds):
            self.trees.step()
        unseen = self.trees.score[1 + fold, np.arange(len(y))]
        share = share or y.mean()
        self.steps = isotonic(unseen, y, np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean())))
        # Executors need the trees only, not the rows that they grew on.
        self.trees.start = self.trees.start[:1, :1].copy()
        self.trees.score = self.trees.bins = self.trees.target = self.trees.train = None

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        if self.constant is not None or not texts:
            return np.full(len(texts), self.constant or 0.0)
        x = self.reader.features(texts)
        return np.interp(boosting.apply_trees(self.trees, boosting.to_bins(x, self.edges)), *self.steps)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", fold: int = 0, folds: int = 5, most: int = 1500,
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on whole labelled texts outside the held-out fold: at most ``most`` of either label, chosen by a hash of the id."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~in_fold(F.col(id_col), fold, folds)).groupBy(id_col).agg(F.max(label_col).alias("label"))
    counts = dict(known.groupBy("label").count().collect())
    order = F.xxhash64(id_col)
    chosen = known.where("label = 0").orderBy(order).limit(most).union(known.where("label = 1").orderBy(order).limit(most))
    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text")).join(F.broadcast(chosen), id_col).orderBy(order, "text").limit(2 * most).collect()
    return ToxicityModel([r["text"] for r in rows], [int(r["label"]) for r in rows], counts.get(1, 0) / max(1, sum(counts.values())))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts.tolist()), dtype="float64")

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, labels: DataFrame, fold: int = 0, folds: int = 5, id_col: str = "doc_id", text_col: str = "text", **fit) -> DataFrame:
    """Toxicity of every document: id, held_out, score (0 to 1) and predicted (1 from 0.5 on).

    Whole texts are read, and nothing else enters a score. Null texts score as empty ones; a null id is never
    held out; repeated rows are scored each; labels other than 0 and 1 are ignored, and without both labels
    every score is their mean, or 0.5; an empty table gives no rows; other columns are dropped. ``fit`` goes
    to :func:`fit_toxicity`.
    """
    model = fit_toxicity(docs, labels, fold=fold, folds=folds, id_col=id_col, text_col=text_col, **fit)
    scored = docs.select(F.col(id_col), in_fold(F.col(id_col), fold, folds).alias("held_out"), toxicity_score(model, F.col(text_col)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
