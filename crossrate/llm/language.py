"""Language identification: multinomial naive Bayes over hashed character trigrams.

The counts behind the model cover every document of the training fold.  Each
task adds up its own documents, Spark sums the tasks' counts, and the matrix
of log probabilities (languages x buckets, whatever the corpus size) is
broadcast.  Texts are scored in batches: the log probabilities of all their
trigrams are looked up at once and summed between text boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossrate.llm.texts import chunks

BUCKET_BITS = 14
UNKNOWN = "und"
DOCUMENTS = -1  # the bucket that counts a language's documents


def trigram_buckets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all trigrams of the lower-cased texts, and where each text's trigrams start.

    Every text is framed by spaces, so that it has trigrams even when it is
    short.  Trigrams that would reach into the next text are left out.
    """
    framed = [f" {text.lower()}  " for text in texts]
    points = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, framed), np.int64, len(framed))
    hashed = points[:-2] * np.uint32(0x9E3779B1) + points[1:-1] * np.uint32(0x85EBCA77) + points[2:] * np.uint32(0xC2B2AE3D)
    hashed ^= hashed >> np.uint32(15)
    buckets = (hashed * np.uint32(0x2C1B3C6D)) >> np.uint32(32 - BUCKET_BITS)
    ends = np.cumsum(lengths)
    buckets = np.delete(buckets, np.concatenate([ends[:-1] - 1, ends[:-1] - 2]))
    return buckets.astype(np.int64), ends - lengths - 2 * np.arange(len(texts))


def train(documents: DataFrame, learn_from: Column) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities, one column per language; the last row holds the log priors.

    Learns from the rows where ``learn_from`` holds and neither text nor
    ``lang`` is null.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, texts in chunks(batch):
                buckets, starts = trigram_buckets(texts)
                for lang, own in zip(part.column("lang").to_pylist(), np.split(buckets, starts[1:])):
                    total = totals.setdefault(lang, np.zeros((1 << BUCKET_BITS) + 1, np.int64))
                    total[:-1] += np.bincount(own, minlength=1 << BUCKET_BITS)
                    total[DOCUMENTS] += 1
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(total[used])],
                                             names=["lang", "bucket", "count"])

    rows = (documents.filter(learn_from & F.col("text").isNotNull() & F.col("lang").isNotNull())
            .select("text", "lang").mapInArrow(count, "lang string, bucket long, count long")
            .groupBy("lang", "bucket").agg(F.sum("count").alias("count")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros(((1 << BUCKET_BITS) + 1, len(languages)))
    counts[rows["bucket"], [languages.index(lang) for lang in rows["lang"]]] = rows["count"]
    smoothed = counts[:-1] + 1.0
    return languages, np.vstack([np.log(smoothed / smoothed.sum(axis=0)),
                                 np.log(counts[-1:] / max(counts[-1].sum(), 1.0))])


def predict(documents: DataFrame, languages: list[str], log_probabilities: np.ndarray) -> DataFrame:
    """The most probable language of every document's whole text.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the posterior
    probability; of equally probable languages the alphabetically first is
    taken.  The result for a text depends on nothing but the text and the model.  Texts that are null or have no letter, and all texts when
    no language was learned, are ``und`` with score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast((languages, np.ascontiguousarray(log_probabilities.T)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, table = shared.value
        for batch in batches:
            for part, texts in chunks(batch):
                labels, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if names:
                    buckets, starts = trigram_buckets(texts)
                    sums = np.stack([np.add.reduceat(row[buckets], starts) + row[-1] for row in table], axis=1)
                    odds = np.exp(sums - sums.max(axis=1, keepdims=True))
                    best = sums.argmax(axis=1)
                    for i, text in enumerate(texts):
                        if any(map(str.isalpha, text)):
                            labels[i] = names[best[i]]
                            scores[i] = odds[i, best[i]] / odds[i].sum()
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(labels), pa.array(scores)],
                                                 names=["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, lang_pred string, score double")
