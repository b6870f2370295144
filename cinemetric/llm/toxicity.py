"""Toxicity of documents from their worst passages.

Every word or word stem has a log-odds score: how much more often it stands in
toxic than in other texts, smoothed by a Dirichlet prior from all texts.  Ordinary words
score slightly below zero, so the maximum-scoring segments of a text are the
passages in which toxic words pile up.  Extreme-value statistics say how high
such a segment scores by chance in a text of that length; what exceeds this is
evidence, and a logistic curve turns evidence into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetric.llm.workers import limit_batches
from cinemetric.session import checkpoint_root, ship_by_value

ship_by_value(__name__)

# Labelled documents used for training at most: those with the smallest hash
# of their id.
MAX_LABELLED = 20_000
# Words the model holds at most, those with the clearest difference first.
MAX_WORDS = 10_000
# Strength of the prior in words, and the least difference in standard errors.
PRIOR_WORDS = 50_000.0
MIN_Z = 4.0
# Probability from which a text counts as toxic.
TOXIC_FROM = 0.7
# Score of a word that is not in the model.
DRIFT = -0.05

# Stems are the first so many bytes of a word; inflected words share them.
STEM_BYTES = (8, 7, 6, 5)

# Lower-case ASCII letters stay, and all that is not ASCII.
_LETTERS = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text: runs of letters."""
    return text.lower().encode().translate(_LETTERS).split() if text else []


def forms_of(word: bytes) -> list[bytes]:
    """The word and its stems, longest first; a stem ends in ``*``."""
    return [word, *(word[:n] + b"*" for n in STEM_BYTES if len(word) >= n)]


def maximal_segments(scores: list[tuple[int, float]], drift: float = DRIFT) -> list[tuple[float, int, int]]:
    """All maximal-scoring segments as (score, first word, end), in linear time.

    ``scores`` lists (position, score) of the words that have one; the words
    between them score ``drift`` each.  Each segment found is merged with the
    earlier ones as long as that makes a higher sum.
    """
    found: list[list] = []  # [sum before, sum with, first, end]
    total, last = 0.0, 0
    for place, score in scores:
        total += drift * (place - last)
        last = place + 1
        before, total = total, total + score
        if score <= 0:
            continue
        segment = [before, total, place, place + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][0] >= segment[0]:
                j = found[j][4]
            if j < 0 or found[j][1] >= segment[1]:
                found.append([*segment, j])
                break
            segment = [found[j][0], segment[1], found[j][2], segment[3]]
            del found[j:]
    return [(with_ - before, first, end) for before, with_, first, end, _ in found]


@dataclass
class ToxicityModel:
    """Word scores, extreme-value parameters and the logistic curve."""

    scores: dict[bytes, float]
    decay: float = 1.0
    scale: float = 0.1
    slope: float = 1.0
    offset: float = -2.0

    def __post_init__(self):
        self.starts = {form.rstrip(b"*")[:4] for form in self.scores}

    def scored_words(self, words: list[bytes]) -> list[tuple[int, float]]:
        """(position, score) of the words of which the model has a form."""
        starts, scores = self.starts, self.scores
        found = []
        for i, word in enumerate(words):
            if word[:4] in starts:
                form = next((f for f in forms_of(word) if f in scores), None)
                if form:
                    found.append((i, scores[form]))
        return found

    def passages(self, text: str | None) -> list[tuple[float, int, int]]:
        """(evidence, first word, end) of the significant passages: those whose
        score is not expected once in a text of this length."""
        words = words_of(text)
        chance = math.log(max(self.scale * len(words), 1.0))
        return [(e, first, end) for score, first, end in maximal_segments(self.scored_words(words))
                if (e := self.decay * score - chance) > 0]

    def evidence(self, text: str | None) -> float:
        return math.log1p(sum(e for e, _, _ in self.passages(text)))

    def probability(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.evidence(text) + self.offset))))


def _word_counts(texts: DataFrame) -> DataFrame:
    """``word, toxic, other``: number of texts of either class with the word or stem.

    Counting texts and not occurrences keeps one text that repeats itself from
    making its own words look toxic."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["toxic"]):
                sums[int(label)].update({form for word in set(words_of(text)) for form in forms_of(word)})
            words = list(sums[0].keys() | sums[1].keys())
            yield pd.DataFrame({"word": words, "toxic": [sums[1][w] for w in words],
                                "other": [sums[0][w] for w in words]})

    return (texts.mapInPandas(count, "word binary, toxic long, other long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def word_scores(counts: DataFrame) -> DataFrame:
    """``word, score, z``: log-odds with a Dirichlet prior in proportion to the
    word's share of all texts, and the same in standard errors."""
    totals = counts.agg(F.sum("toxic").alias("all_toxic"), F.sum("other").alias("all_other"))
    prior = F.lit(PRIOR_WORDS) * (F.col("toxic") + F.col("other")) / (F.col("all_toxic") + F.col("all_other"))

    def log_odds(n: str, all_: str):
        return F.log((F.col(n) + F.col("prior")) / (F.col(all_) + PRIOR_WORDS - F.col(n) - F.col("prior")))

    return (counts.join(F.broadcast(totals)).withColumn("prior", prior)
            .withColumn("score", log_odds("toxic", "all_toxic") - log_odds("other", "all_other"))
            .withColumn("z", F.col("score") / F.sqrt(1 / (F.col("toxic") + F.col("prior"))
                                                     + 1 / (F.col("other") + F.col("prior"))))
            .select("word", "score", "z"))


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit the model on labelled documents (``doc_id, text`` and ``doc_id,
    toxic``), on ``MAX_LABELLED`` of them at most.

    Labels other than 0 and 1 are ignored.  Without both classes every text
    gets the same low probability.
    """
    checkpoint_root(docs.sparkSession)
    limit_batches(docs.sparkSession)
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(F.max("toxic").alias("toxic")).checkpoint()
    top = (word_scores(_word_counts(texts)).where((F.abs("z") >= MIN_Z))
           .orderBy(F.desc(F.abs("z")), "word").limit(MAX_WORDS).collect())
    model = ToxicityModel({bytes(r["word"]): r["score"] for r in top})
    _fit_chance(model, texts)
    _fit_curve(model, texts)
    return model


def _fit_chance(model: ToxicityModel, texts: DataFrame) -> None:
    """Extreme-value parameters from the words of the texts that aren't toxic:
    ``decay`` solves E[exp(decay * score)] = 1 for the score of one word."""

    def tally(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, n = Counter(), 0
            for text in batch["text"]:
                words = words_of(text)
                n += len(words)
                seen.update(score for _, score in model.scored_words(words))
            yield pd.DataFrame({"score": [*seen, DRIFT], "n": [*seen.values(), n - sum(seen.values())]})

    rows = (texts.where("toxic = 0").mapInPandas(tally, "score double, n long")
            .groupBy("score").agg(F.sum("n").alias("n")).collect())  # at most MAX_WORDS + 1 rows
    values = np.array([r["score"] for r in rows])
    shares = np.array([r["n"] for r in rows], float)
    if not shares.sum() or values.max() <= 0:
        return
    shares /= shares.sum()
    low, high = 0.0, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if shares @ np.exp(np.minimum(middle * values, 500)) < 1 else (low, middle)
    model.decay = max(low, 0.05)


def _fit_curve(model: ToxicityModel, texts: DataFrame) -> None:
    """Logistic regression of the label on the evidence, by Newton's method."""

    @F.pandas_udf("double")
    def evidence(batch: pd.Series) -> pd.Series:
        return pd.Series([model.evidence(text) for text in batch], dtype="float64")

    sample = texts.select(evidence("text").alias("evidence"), "toxic").toPandas()  # MAX_LABELLED pairs of numbers
    x = np.stack([sample["evidence"], np.ones(len(sample))], axis=1)
    y = sample["toxic"].to_numpy(float)
    if len(set(y)) < 2:
        return
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (y - p) - 1e-3 * weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope)
    model.slope, model.offset = (float(w) for w in weights)


def scorer(spark: SparkSession, model: ToxicityModel):
    """A column function: probability that a text is toxic.  Null and empty
    texts get that of a text without evidence."""
    limit_batches(spark)
    shipped = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series([shipped.value.probability(text) for text in batch], dtype="float64")

    return score
