"""Full-text search over the reviews by a stored index.

``build_index`` reads the texts once and stores two tables: ``words``, sorted by
word, with the reviews that hold each one, and ``reviews``, sorted by number.  A
search reads the entries of its own words and then the few reviews it returns;
the sorting lets Parquet skip the rest.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


WORD = regex.compile(r"[\p{L}\p{Nd}\p{M}]+")
# The same for texts in Latin letters and common punctuation, which are read faster this way.
LATIN_WORD = re.compile("[0-9A-Za-zªµºÀ-ÖØ-öø-\u017f]+")
NOT_LATIN = re.compile("[^\0-\u017f\u2010-\u2027]")
RESULTS = 10
# How soon further occurrences of a word stop to count, and how much long reviews are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
SHOWN = ("movie_id", "user_name", "timestamp_ms", "review1", "review2")


def words_of(text: str | None) -> list[str]:
    """The words of a text; case and the way accents are composed make no difference."""
    plain = unicodedata.normalize("NFC", unicodedata.normalize("NFC", text or "").lower())
    return (WORD if NOT_LATIN.search(plain) else LATIN_WORD).findall(plain)


def _word_counts(numbered: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, reviews, times, lengths = [], [], [], []
            for number, first, second in zip(*(batch.column(c).to_pylist() for c in ("review", "review1", "review2"))):
                counts = Counter(words_of(first) + words_of(second))
                words += counts.keys()
                times += counts.values()
                reviews += [number] * len(counts)
                lengths += [counts.total()] * len(counts)
            columns = zip((words, reviews, times, lengths), (pa.string(), pa.int64(), pa.int32(), pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["word", "review", "times", "length"])

    return numbered.select("review", "review1", "review2").mapInArrow(run, "word string, review long, times int, length int")


def build_index(reviews: DataFrame, root: str) -> None:
    """Store the index of the reviews below the new folder ``root``.  Rows equal in all columns are one review."""
    spark = reviews.sparkSession
    (reviews.distinct().withColumn("review", F.monotonically_increasing_id())
     .sortWithinPartitions("review").write.parquet(f"{root}/reviews"))
    numbered = spark.read.parquet(f"{root}/reviews")
    # Range partitioning would count all words twice, once to find the borders.  Spark splits the parts of very common words.
    (_word_counts(numbered).hint("rebalance", F.col("word")).sortWithinPartitions("word", "review")
     .write.parquet(f"{root}/words"))
    entries = spark.read.parquet(f"{root}/words")
    totals = (numbered.count(), entries.agg(F.coalesce(F.sum("times"), F.lit(0))).first()[0])
    spark.createDataFrame([totals], "reviews long, words long").write.parquet(f"{root}/totals")


def search(spark: SparkSession, root: str, searches: list[str], count: int = RESULTS) -> DataFrame:
    """The ``count`` reviews that match each search best, from an index stored below ``root``.

    Rare words and repeated ones count for more, long reviews for less.
    Only reviews with at least one of the words are returned; equal scores
    are ordered by the reviews' numbers in the index.
    """
    schema = f"search string, rank int, score double, {', '.join(f'{c} string' if c != 'timestamp_ms' else f'{c} long' for c in SHOWN)}"
    wanted = [(search, word) for search in dict.fromkeys(searches) for word in set(words_of(search))]
    if not wanted:
        return spark.createDataFrame([], schema)
    totals = spark.read.parquet(f"{root}/totals").first()
    entries = spark.read.parquet(f"{root}/words").filter(F.col("word").isin(sorted({word for _, word in wanted})))
    holding = entries.groupBy("word").agg(F.count(F.lit(1)).alias("holding"))
    asked = F.broadcast(spark.createDataFrame(wanted, "search string, word string").join(holding, "word"))
    rarity = F.log(1 + (totals["reviews"] - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    mean = max(totals["words"], 1) / max(totals["reviews"], 1)
    weight = (SATURATION + 1) * F.col("times") / (
        F.col("times") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / mean))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "review")
    top = (entries.join(asked, "word").groupBy("search", "review").agg(F.sum(rarity * weight).alias("score"))
           .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count)).collect()
    if not top:
        return spark.createDataFrame([], schema)
    ranked = spark.createDataFrame([(r["search"], r["rank"], r["score"], r["review"]) for r in top],
                                   "search string, rank int, score double, review long")
    texts = spark.read.parquet(f"{root}/reviews").filter(F.col("review").isin(sorted({r["review"] for r in top})))
    return texts.join(F.broadcast(ranked), "review").select("search", "rank", "score", *SHOWN)
