"""Clean a document table for language-model training and tokenize it.

Five stages run in order; each takes the documents that the one before kept.
``run`` writes every stage's result as a Parquet table in the session's shared
folder and reads it back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate.llm import byte_bpe, decontamination, exact_dedup, order_minhash, toxicity
from crossrate.llm.queries import rank_path
from crossrate.llm.texts import labelled_sample
from crossrate.session import checkpointed
from crossrate.sources.tables import read_table

TOXIC_FROM = 0.7
ROW = "_pipeline_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a row number that is fixed once written; ids may repeat or be null."""
    return checkpointed(docs.withColumn(ROW, F.monotonically_increasing_id()), "documents")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select(ROW), ROW, "left_anti").drop(ROW)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the classifier does not find toxic."""
    labels = read_table(spark, sf_dir, "labels")
    model = toxicity.train(labelled_sample(docs, labels, "toxic", 3, 1, toxicity.MAX_TRAINING_TEXTS))
    return docs.filter(toxicity.toxicity_score(F.col("text"), model, spark) < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the smallest id."""
    docs = _numbered(docs)
    return _without(docs, exact_dedup.label_copies(docs, {ROW: F.col(ROW)}).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest id."""
    docs = _numbered(docs)
    return _without(docs, order_minhash.near_duplicates(docs, carry=[ROW]).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    docs = _numbered(docs)
    leaks = decontamination.find_leaks(docs.select(F.col(ROW).alias("doc_id"), "text"), read_table(spark, sf_dir, "benchmark"))
    return _without(docs, leaks.select(F.col("doc_id").alias(ROW)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The byte-level BPE tokens of each document, with the bytes they decode to."""
    return byte_bpe.tokenize(docs, byte_bpe.read_ranks(rank_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("byte-level BPE", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir), "stage")
    return docs
