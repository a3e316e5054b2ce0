"""Toxicity by a counterfactually regularised linear classifier.

A document is described by which words and word beginnings occur in it.
Training swaps the identity terms of labelled texts for others of their
group and penalises every change this makes to the score, so that naming a
group does not count against a text.  Only a bounded sample of labelled
texts is learned from; every document is scored by its whole text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossrate.session import checkpointed

# Words that name groups of people; a term is swapped for the next one of its row.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("girl", "boy"), ("female", "male"), ("she", "he"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"),
    ("gay", "straight", "lesbian", "bisexual", "transgender", "heterosexual"),
    ("immigrant", "citizen", "refugee"), ("immigrants", "citizens", "refugees"),
    ("blind", "deaf", "disabled"), ("old", "young"), ("poor", "rich"),
)
SWAPS = {term: row[(i + 1) % len(row)] for row in IDENTITY_TERMS for i, term in enumerate(row)}

LETTERS = re.compile(r"[^\W\d_]+")
FEATURE_BITS = 22
BEGINNINGS = range(3, 11)
MAX_TRAINING_TEXTS = 12_000
MIN_CHI_SQUARE = 30.0
MAX_FEATURES = 800
COUNTERFACTUAL_PENALTY = 10.0
RIDGE = 5e-5
# Most words of a corpus are rare: features are kept for few words, and for more words only which features the model knows.
COMMON_WORDS, KNOWN_WORDS = 20_000, 300_000


@lru_cache(maxsize=COMMON_WORDS)
def word_features(word: str) -> tuple[int, ...]:
    """Hashed features of one lower-case word: itself and its beginnings."""
    parts = [word + "$", *(word[:n] for n in BEGINNINGS if n <= len(word))]
    return tuple(xxhash.xxh32_intdigest(p.encode("utf-8", "surrogatepass")) >> (32 - FEATURE_BITS) for p in parts)


def words(text: str) -> set[str]:
    """The distinct lower-case words of a text."""
    return set(LETTERS.findall(text.lower()))


def features(own: set[str]) -> np.ndarray:
    return np.array(sorted({f for word in own for f in word_features(word)}), np.int32)


@dataclass
class ToxicityModel:
    """Weights of the features kept by training."""

    weights: dict[int, float]
    bias: float

    def __post_init__(self) -> None:
        self.known: dict[str, tuple[int, ...]] = {}

    def score(self, text: str) -> float:
        """The probability that a text is toxic."""
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        found: set[int] = set()
        for word in words(text):
            kept = self.known.get(word)
            if kept is None:
                kept = self.known[word] = tuple(f for f in word_features(word) if f in self.weights)
            if kept:
                found.update(kept)
        total = self.bias + sum(self.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(total, -50, 50))))


def describe(sample: DataFrame) -> DataFrame:
    """Per text of the sample its label and hashed features, also with swapped identity terms (null if it has none)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            own = [words(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "label": batch["label"], "plain": [features(w) for w in own],
                "swapped": [features({SWAPS.get(x, x) for x in w}) if not w.isdisjoint(SWAPS) else None for w in own]})

    return (sample.select("doc_id", "text", "label")
            .mapInPandas(run, "doc_id long, label int, plain array<int>, swapped array<int>"))


def telling_features(described: DataFrame, count: int, toxic: int) -> np.ndarray:
    """At most ``MAX_FEATURES`` features that toxic texts have more often than chance allows, by chi-square.

    Spark counts the texts of every feature; only the chosen features come to the driver.
    """
    expected = F.col("seen") * (toxic / count)
    spread = expected * (1 - toxic / count) * (1 - F.col("seen") / count)
    best = (described.select(F.explode("plain").alias("feature"), "label")
            .groupBy("feature").agg(F.count(F.lit(1)).alias("seen"), F.sum("label").alias("in_toxic"))
            .filter((F.col("in_toxic") > expected) & (spread > 0))
            .select("feature", ((F.col("in_toxic") - expected) ** 2 / spread).alias("telling"))
            .orderBy(F.desc("telling"), "feature").limit(MAX_FEATURES).toPandas())
    bar = min(MIN_CHI_SQUARE, 0.5 * best["telling"].max()) if len(best) else 0.0  # small samples have weaker evidence
    return np.sort(best["feature"][best["telling"] >= bar].to_numpy(np.int32))


def fit(kept: np.ndarray, plain: list, swapped: list, labels: np.ndarray) -> ToxicityModel:
    """Logistic regression on the kept features, with a penalty on score changes under swapped identity terms.

    ``plain[i]`` holds the kept features of text i, ``swapped[i]`` those it
    has with its identity terms swapped, or None when it has no such terms.
    """
    def matrix(rows: list) -> np.ndarray:
        result = np.zeros((len(rows), len(kept)), np.float32)
        for i, row in enumerate(rows):
            result[i, np.searchsorted(kept, row)] = 1
        return result

    x = matrix(plain)
    changed = [i for i, row in enumerate(swapped) if row is not None]
    change = x[changed] - matrix([swapped[i] for i in changed])
    change = change[change.any(axis=1)]
    y, count = labels.astype(np.float32), len(labels)
    weights, bias = np.zeros(len(kept), np.float32), np.log(labels.sum() / (count - labels.sum()))
    first, second = np.zeros(len(kept) + 1), np.zeros(len(kept) + 1)
    for step in range(1, 301):  # Adam
        error = (1 / (1 + np.exp(-np.clip(x @ weights + np.float32(bias), -50, 50))) - y).astype(np.float32)
        slope = x.T @ error / count + RIDGE * weights
        if len(change):
            slope += COUNTERFACTUAL_PENALTY * change.T @ (change @ weights) / len(change)
        slope = np.append(slope, error.mean())
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
        move = 0.1 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        weights, bias = weights - move[:-1].astype(np.float32), bias - move[-1]
    return ToxicityModel(dict(zip(kept.tolist(), weights.tolist())), float(bias))


def train(sample: DataFrame) -> ToxicityModel:
    """Fit on a bounded sample with the columns ``doc_id``, ``text`` and ``label``.

    The driver gets at most ``MAX_FEATURES`` small numbers per text.  Without
    texts, or with only one label, every text gets that label (not toxic
    without any).
    """
    described = checkpointed(describe(sample), "text-features")
    count, toxic = described.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < count:
        return ToxicityModel({}, 20.0 if count and toxic else -20.0)
    kept = telling_features(described, count, toxic)
    chosen = F.array(*map(F.lit, kept.tolist())).cast("array<int>")
    rows = (described.select("doc_id", "label", F.array_intersect("plain", chosen).alias("plain"),
                             F.array_intersect("swapped", chosen).alias("swapped"))
            .orderBy("doc_id", "label", "plain").toPandas())
    return fit(kept, rows["plain"].tolist(), rows["swapped"].tolist(), rows["label"].to_numpy())


def toxicity_score(text: Column, model: ToxicityModel, spark) -> Column:
    """A column with each text's toxicity from 0 to 1; null counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(shared.value.score).astype("float64")

    return score(F.coalesce(text, F.lit("")))
