"""Exact duplicates by progressive refinement.

Texts are equal when they agree after every run of white space became one
space.  Documents are grouped by length, then by a hash of their first
characters; only texts whose length and beginning occur more than once are
hashed in full.  Which ones these are is known from a bitmap of fixed size,
so the texts themselves never cross a shuffle, and a large group of copies
reaches the final join as short rows, which Spark splits by size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossrate.llm.bitmaps import bitmap_parts, flagged
from crossrate.llm.texts import normalized
from crossrate.session import checkpointed

PREFIX_CHARS = 200


def label_copies(documents: DataFrame, carry: dict[str, Column] | None = None) -> DataFrame:
    """Which row of each group of equal texts stays.

    Returns one row per input row: ``doc_id``, the columns of ``carry``
    (expressions over the input row, computed in the same scan), ``keep_id``
    (the group's smallest doc_id), ``group_size`` and ``kept``.  Exactly one
    row of a group stays, also when ids repeat or are null (null ids come
    last).  A null text counts as empty; empty texts are equal to each other.
    """
    carry = carry or {}
    body = normalized(F.col("text"))
    mark = F.xxhash64(F.length(body), F.substring(body, 1, PREFIX_CHARS))
    repeated = (documents.select(F.length(body).alias("length"),
                                 F.xxhash64(F.substring(body, 1, PREFIX_CHARS)).alias("beginning"),
                                 mark.alias("mark"))
                .groupBy("length", "beginning", "mark").count().filter("count > 1"))
    scanned = documents.select("doc_id", *[value.alias(name) for name, value in carry.items()],
                               body.alias("_body"), mark.alias("_mark"))
    # The row number tells apart rows with equal ids; it is fixed once the table is written.
    rows = checkpointed(
        flagged(scanned, "_mark", bitmap_parts(repeated, "mark"), "_survives")
        .withColumn("_content", F.when(F.col("_survives"), F.unhex(F.sha2("_body", 256))))
        .withColumn("_row", F.monotonically_increasing_id())
        .drop("_body", "_mark", "_survives"), "copies")
    groups = checkpointed(
        rows.filter("_content IS NOT NULL").groupBy("_content")
        .agg(F.count(F.lit(1)).alias("group_size"),
             F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first"))
        .filter("group_size > 1"), "copies")
    alone = rows.filter("_content IS NULL").select(
        "doc_id", *carry, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"))
    grouped = rows.filter("_content IS NOT NULL").join(groups, "_content", "left").select(
        "doc_id", *carry, F.when(F.col("_first").isNull(), F.col("doc_id")).otherwise(F.col("_first.doc_id")),
        F.coalesce("group_size", F.lit(1)), F.coalesce(F.col("_first._row") == F.col("_row"), F.lit(True)))
    return alone.union(grouped)
