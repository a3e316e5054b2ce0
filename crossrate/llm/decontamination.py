"""Benchmark passages in documents, found with DataFrame functions only.

A document is compared with a benchmark item through windows of the item's
size.  A window can only be similar enough when it shares a run of five words
with some item, and such a run also tells where the window begins, so only
those windows are formed.  Each gets a 64-bit SimHash of its runs.  A
multi-index finds every item within the Hamming radius: fingerprints that
differ in at most ``RADIUS`` bits agree up to two bits in at least one of
their eight bytes, and the index holds all such neighbours of every byte.
The similarity of the runs, weighted by how often each occurs, then decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crossrate.llm.bitmaps import bitmap_parts, flagged
from crossrate.llm.texts import normalized
from crossrate.operators.sizing import fits_broadcast
from crossrate.session import checkpointed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# At this similarity two fingerprints differ in about 10 of 64 bits; 20 leaves more than three standard deviations.
RADIUS = 20
BYTES = 8
NEAR_BYTES = [0, *(1 << i for i in range(8)), *((1 << i) | (1 << j) for i in range(8) for j in range(i))]


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once per row, even where body uses it inside loops."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five lower-case words; empty for shorter texts."""
    def runs(words: Column) -> Column:
        return F.when(F.size(words) >= SHINGLE_WORDS, F.transform(
            F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1), lambda i: F.xxhash64(F.slice(words, i, SHINGLE_WORDS)))
        ).otherwise(F.array().cast("array<long>"))

    return _with(F.split(F.lower(F.trim(normalized(text))), " "), runs)


def _fingerprint(shingles: Column) -> Column:
    """SimHash: each bit is the majority among the same bits of the hashes."""
    def majority(bit: int) -> Column:
        ones = F.aggregate(shingles, F.lit(0), lambda sum_, h: sum_ + F.getbit(h, F.lit(bit)).cast("int"))
        return F.when(2 * ones > F.size(shingles), F.lit(1 << bit if bit < 63 else -(1 << 63))).otherwise(F.lit(0).cast("long"))

    return F.aggregate(F.array(*map(majority, range(64))), F.lit(0).cast("long"), lambda all_, bit: all_.bitwiseOR(bit))


def _byte(fingerprint: Column, number: Column) -> Column:
    return F.call_function("shiftright", fingerprint, number * 8).bitwiseAND(255).cast("int")


def _weighted_similarity(left: Column, right: Column) -> Column:
    """Shared occurrences as a part of all occurrences of the runs of both."""
    def times(values: Column, value: Column) -> Column:
        return F.size(F.filter(values, lambda v: v == value))

    shared = F.aggregate(F.array_intersect(left, right), F.lit(0),
                         lambda sum_, h: sum_ + F.least(times(left, h), times(right, h)))
    return shared / (F.size(left) + F.size(right) - shared)


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The benchmark items that each document contains.

    Returns one row per doc_id and item_id found: ``start`` (the word at
    which the best window begins, from 0; the first of equally good ones) and
    its ``similarity``.  Texts and
    items under five words have no run and never match; null counts as empty.
    Documents with equal ids are reported together.
    """
    items = checkpointed(benchmark.select("item_id", _shingles(F.col("text")).alias("item_shingles"))
                         .filter(F.size("item_shingles") > 0).distinct(), "items")
    small = fits_broadcast(items, 20_000)  # items are short passages: some 10 MB at this bound

    def sent(table: DataFrame) -> DataFrame:
        return F.broadcast(table) if small else table

    anchors = (items.select(F.size("item_shingles").alias("runs"), F.posexplode("item_shingles").alias("offset", "shingle"))
               .distinct())
    # Rows are tied to their documents by a hash of the id, which also serves null and repeated ids:
    # a window is always judged on the text at hand.
    shingled = documents.select(F.xxhash64("doc_id").alias("document"), F.posexplode(_shingles(F.col("text"))).alias("place", "shingle"))
    windows = checkpointed(
        shingled.join(sent(anchors), "shingle")
        .select("document", F.greatest(F.col("place") - F.col("offset"), F.lit(0)).alias("start"), "runs").distinct()
        .groupBy("document").agg(F.collect_list(F.struct("start", "runs")).alias("windows")), "windows")

    held = flagged(documents.select("doc_id", "text", F.xxhash64("doc_id").alias("document")), "document",
                   bitmap_parts(windows, "document"), "_held").filter("_held")
    cut = (held.join(windows, "document")
           .select("doc_id", F.explode(_with(_shingles(F.col("text")), lambda runs: F.transform("windows", lambda w: F.struct(
               w["start"].alias("start"), F.slice(runs, w["start"] + 1, w["runs"]).alias("shingles"))))).alias("window"))
           .select("doc_id", "window.*").filter(F.size("shingles") > 0))
    printed = checkpointed(cut.withColumn("print", _fingerprint(F.col("shingles"))), "windows")

    number = F.explode(F.sequence(F.lit(0), F.lit(BYTES - 1))).alias("number")
    index = (items.withColumn("item_print", _fingerprint(F.col("item_shingles")))
             .select("*", number).withColumn("near", F.explode(F.array(*map(F.lit, NEAR_BYTES))))
             .withColumn("byte", _byte(F.col("item_print"), F.col("number")).bitwiseXOR(F.col("near")))
             .select("item_id", "item_print", "number", "byte"))
    close = (printed.select(F.xxhash64("shingles").alias("content"), "print").distinct().select("*", number)
             .withColumn("byte", _byte(F.col("print"), F.col("number"))).join(sent(index), ["number", "byte"])
             .filter(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
             .select("content", "item_id").distinct())
    return (printed.withColumn("content", F.xxhash64("shingles")).join(close, "content").join(sent(items), "item_id")
            .withColumn("similarity", _weighted_similarity(F.col("shingles"), F.col("item_shingles")))
            .filter(F.col("similarity") >= similarity)
            .groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"), F.max_by("start", F.struct("similarity", -F.col("start"))).alias("start"))
            .select("doc_id", "item_id", "start", "similarity"))
