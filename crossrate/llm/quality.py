"""Text quality by the votes of similar labelled texts.

A text is described by how it is written: the trigrams of its character
shapes (letter case, digits, spaces, each punctuation mark) and how often
words repeat.  A bounded sample of labelled texts spans a latent space
(singular value decomposition of their weighted counts).  Its vectors are
broadcast; every document is compared with all of them by blocked matrix
products, and the labels of its nearest ones vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossrate.llm.texts import WORD

SHAPE_BUCKETS = 2048
REPEAT_TERMS = 8
DIMENSIONS = 48
NEIGHBOURS = 15
MAX_TRAINING_TEXTS = 6000
BLOCK = 1024


def _shape_codes() -> np.ndarray:
    """A small code per code point: ASCII marks keep their own, letters and digits share one per kind."""
    codes = np.full(0x110000, 127, np.uint32)
    codes[:128] = np.arange(128)
    for first, last, shape in (("a", "z", "a"), ("A", "Z", "A"), ("0", "9", "0")):
        codes[ord(first):ord(last) + 1] = ord(shape)
    for point in range(0xAA, 0x250):
        if chr(point).isalpha():
            codes[point] = ord("A") if chr(point).isupper() else ord("a")
    codes[0x250:0x2000] = ord("a")
    codes[0x2E80:0xFB00] = ord("a")
    return codes


SHAPES = _shape_codes()


def describe(text: str) -> np.ndarray:
    """Shares of shape trigrams and of repeated words in the whole text."""
    points = np.frombuffer(f" {text}  ".encode("utf-32-le", "surrogatepass"), np.uint32)
    shape = SHAPES[points]
    trigrams = shape[:-2] * np.uint32(0x9E3779B1) + shape[1:-1] * np.uint32(0x85EBCA77) + shape[2:] * np.uint32(0xC2B2AE3D)
    buckets = (trigrams ^ (trigrams >> np.uint32(13))) % np.uint32(SHAPE_BUCKETS)
    terms = np.zeros(SHAPE_BUCKETS + REPEAT_TERMS)
    terms[:SHAPE_BUCKETS] = np.bincount(buckets, minlength=SHAPE_BUCKETS) / len(buckets)
    words = WORD.findall(text)
    if words:
        same = sum(a == b for a, b in zip(words, words[1:])) / len(words)
        apart = 1 - len(set(words)) / len(words)
        # each share is counted in the term of its size, so that texts alike in it share terms
        terms[SHAPE_BUCKETS + min(int(same * 8), 3)] = 0.05
        terms[SHAPE_BUCKETS + 4 + min(int(apart * 4), 3)] = 0.05
    return np.sqrt(terms)


@dataclass
class QualityModel:
    """Labelled texts in the latent space."""

    weights: np.ndarray     # per term
    axes: np.ndarray        # terms x dimensions
    vectors: np.ndarray     # labelled texts x dimensions, of length 1
    labels: np.ndarray

    def project(self, terms: np.ndarray) -> np.ndarray:
        latent = (terms * self.weights) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def score(self, texts: list[str]) -> np.ndarray:
        """Share of the nearest labelled texts' similarity that votes for label 1."""
        result = np.empty(len(texts))
        for start in range(0, len(texts), BLOCK):
            block = self.project(np.stack([describe(t) for t in texts[start:start + BLOCK]]).astype(np.float32))
            similar = block @ self.vectors.T
            count = min(NEIGHBOURS, len(self.labels))
            near = np.argpartition(-similar, count - 1, axis=1)[:, :count]
            votes = np.exp(20 * (np.take_along_axis(similar, near, axis=1) - 1))
            result[start:start + BLOCK] = (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)
        return np.clip(result, 0, 1)


def fit(terms: np.ndarray, labels: list[int]) -> QualityModel | None:
    """The model of labelled texts, given their terms; None without any."""
    if not len(terms):
        return None
    weights = 1 / (terms.std(axis=0) + 0.02)
    weighted = terms * weights
    values, axes = np.linalg.eigh(weighted.T @ weighted)
    model = QualityModel(weights, axes[:, -DIMENSIONS:].astype(np.float32), np.zeros(0), np.array(labels, np.float32))
    model.vectors = model.project(terms)
    return model


def train(sample: DataFrame) -> QualityModel | None:
    """Fit on a bounded sample with the columns ``doc_id``, ``text`` and ``label``.

    Texts are described inside tasks; the driver gets the terms that each one
    has, at most some 12 KB however long the text.  Of equally near neighbours
    any may vote; the order of the sample by id decides.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            terms = [describe(text).astype(np.float32) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "place": [np.flatnonzero(t).astype(np.int16).tobytes() for t in terms],
                                "share": [t[t != 0].tobytes() for t in terms]})

    rows = (sample.select("doc_id", "text", "label").mapInPandas(run, "doc_id long, label int, place binary, share binary")
            .toPandas().sort_values(["doc_id", "place", "share"]))
    terms = np.zeros((len(rows), SHAPE_BUCKETS + REPEAT_TERMS), np.float32)
    for own, place, share in zip(terms, rows["place"], rows["share"]):
        own[np.frombuffer(place, np.int16)] = np.frombuffer(share, np.float32)
    return fit(terms, rows["label"].tolist())


def quality_score(text: Column, model: QualityModel | None, spark) -> Column:
    """A column with each text's score from 0 to 1; null counts as empty.  Without a model every score is 0.5."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()) if shared.value else np.full(len(texts), 0.5))

    return score(F.coalesce(text, F.lit("")))
