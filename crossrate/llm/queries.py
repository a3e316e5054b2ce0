"""The corpus operators applied to the tables of a data folder.

Each function takes a session and the folder of the Parquet tables and covers
the whole table.  Digest columns are derived here from what the operators
return.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate.llm import (byte_bpe, decontamination, exact_dedup, language, main_text, order_minhash, quality, secret_scan,
                           sentence_pieces, substring_dedup, toxicity, whitening)
from crossrate.llm.texts import held_out, labelled_sample, normalized
from crossrate.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"


def rank_path(folder: str | None = None) -> str:
    """The rank file in a folder of tokenizers; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def piece_path(folder: str | None = None) -> str:
    """The piece model in a folder of tokenizers; the folder defaults to the variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_FILE)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document encoded to byte-level BPE tokens and decoded again."""
    documents = read_table(spark, folder, "documents")
    return byte_bpe.token_digests(byte_bpe.tokenize(documents, byte_bpe.read_ranks(rank_path())))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return order_minhash.near_duplicates(read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document, in the text as it is and below layers of encoding."""
    return secret_scan.secret_digests(secret_scan.scan_secrets(read_table(spark, folder, "documents")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which row stays of each group of equal texts, for every document."""
    labelled = exact_dedup.label_copies(read_table(spark, folder, "documents"),
                                        {"text_sha256": F.sha2(normalized(F.col("text")), 256)})
    return labelled.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return (main_text.extract_main_text(read_table(spark, folder, "pages"))
            .withColumn("n_chars", F.char_length("text").cast("long")))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from labelled documents outside the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    model = quality.train(labelled_sample(documents, read_table(spark, folder, "labels"), "quality", 5, 0,
                                          quality.MAX_TRAINING_TEXTS))
    return (documents.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"),
                             quality.quality_score(F.col("text"), model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def text_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled documents outside the held-out third."""
    documents = read_table(spark, folder, "documents")
    model = toxicity.train(labelled_sample(documents, read_table(spark, folder, "labels"), "toxic", 3, 1,
                                           toxicity.MAX_TRAINING_TEXTS))
    return (documents.select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"),
                             toxicity.toxicity_score(F.col("text"), model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.7).cast("int")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from documents outside the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    fold = held_out(F.col("doc_id"), 5, 0)
    predicted = language.predict(documents, *language.train(documents, ~fold))
    return predicted.select("doc_id", fold.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document stand in passages of earlier documents, and a digest of what is left."""
    result = substring_dedup.remove_repeated_passages(read_table(spark, folder, "documents"))
    return result.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def sentence_piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document encoded to sentence pieces and decoded again."""
    documents = read_table(spark, folder, "documents")
    return sentence_pieces.token_digests(sentence_pieces.tokenize(documents, sentence_pieces.read_model(piece_path())))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened components of every embedding; a deviation too large for a bigint is null."""
    return (whitening.whiten(read_table(spark, folder, "embeddings"))
            .withColumn("deviation", F.col("deviation").try_cast("long")))
