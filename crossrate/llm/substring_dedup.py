"""Repeated passages, found exactly behind a count-min prefilter.

A passage is a window of 50 consecutive words.  Grouping every window of a
corpus would move many times its size, so windows are first counted roughly.
Each window is represented by the smallest hash among its runs of 12 words;
neighbouring windows mostly share theirs, and equal windows always do.
Every task counts its documents' representatives in the cells of a sketch,
the tasks' sketches are added up, and cells counted twice or more are sent out
as a bitmap.  The counts can only be too high, so no repeated window is
missed.  A second pass groups exactly those windows that may be repeated.

Documents that equal an earlier one word for word are settled by one hash;
they enter neither the sketch nor, but for a few, the second pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.llm.bitmaps import SLOTS, bitmap_array, bitmap_parts, contains, flagged
from crossrate.llm.texts import chunks, mixed, window_hashes, word_hashes
from crossrate.session import checkpointed

WINDOW_WORDS = 50
RUN_WORDS = 12
LAST_ID = 2**63 - 1  # stands for null ids, which come after all others


def representatives(words: np.ndarray) -> np.ndarray:
    """For every window the smallest hash among its runs of words."""
    runs = window_hashes(words, RUN_WORDS)
    span = WINDOW_WORDS - RUN_WORDS + 1
    if len(runs) < span:
        return np.zeros(0, np.int64)
    least, width = runs, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    count = len(runs) - span + 1
    return np.minimum(least[:count], least[span - width:span - width + count]).view(np.int64)


def _text_key(words: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(words.tobytes())).view(np.int64))


def _scanned(documents: DataFrame) -> DataFrame:
    """Per document its id, a hash of its words, and the sketch cells of its windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch):
                words = [word_hashes(text) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([_text_key(w) for w in words], pa.int64()),
                     pa.array([np.unique(representatives(w) % SLOTS).astype(np.int32) for w in words], pa.list_(pa.int32()))],
                    names=["id", "key", "cells"])

    return documents.mapInArrow(run, "id long, key long, cells array<int>")


def _suspects(documents: DataFrame, bits: np.ndarray) -> DataFrame:
    """Every window that may be repeated: its hash (96 bits), the document's id and the window's place.

    ``place`` holds the start of the window in its low half and part of the
    text's key in its high half, which keeps documents with equal ids apart.
    """
    shared = documents.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch):
                found = []
                for doc_id, text in zip(part.column("id").to_pylist(), texts):
                    words = word_hashes(text)
                    starts = np.flatnonzero(contains(shared.value, representatives(words)))
                    if len(starts):
                        window = window_hashes(words, WINDOW_WORDS)[starts]
                        more = window_hashes(mixed(words), WINDOW_WORDS, 0x2545F4914F6CDD1D)[starts]
                        place = (_text_key(words) & ~0xFFFFFFFF) | starts
                        found.append((window.view(np.int64), more.astype(np.uint32).view(np.int32),
                                      np.full(len(starts), doc_id), place))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                     names=["window", "more", "id", "place"])

    return documents.mapInArrow(run, "window long, more int, id long, place long")


def _without(documents: DataFrame) -> DataFrame:
    """Take the words covered by the windows that begin at ``starts`` out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch):
                counts, removed, kept = [], [], []
                for text, whole, places in zip(texts, part.column("copy_keys"), part.column("places")):
                    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at the six ASCII spaces only
                    cover = np.zeros(len(words) + 1, np.int64)
                    if whole.is_valid or places.is_valid:
                        key = _text_key(word_hashes(text))
                        if whole.is_valid and key in whole.as_py() and len(words) >= WINDOW_WORDS:
                            cover[0] = 1
                        elif places.is_valid:
                            own = places.values.to_numpy()
                            starts = own[(own & ~0xFFFFFFFF) == (key & ~0xFFFFFFFF)] & 0xFFFFFFFF
                            np.add.at(cover, starts, 1)
                            np.add.at(cover, starts + WINDOW_WORDS, -1)
                    covered = np.cumsum(cover[:-1]) > 0
                    counts.append(len(words))
                    removed.append(int(covered.sum()))
                    kept.append(b" ".join([w for w, c in zip(words, covered) if not c] if removed[-1] else words))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_text"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept_text string")


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Take out every passage of 50 words that a document with a smaller id also holds.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by one space.  Windows are
    judged on the input.  Texts under 50 words are left alone, null counts as
    empty, rows with equal ids never remove each other's passages, and null
    ids count as larger than all others.
    """
    source = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"))
    scan = checkpointed(_scanned(source.select("id", "text")), "windows")
    firsts = scan.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    firsts = checkpointed(firsts, "windows")
    copies = scan.select("key", "id").join(firsts, "key").filter("id > first").select("id", "key")
    # equal texts count once in the sketch, through their first document
    sketched = scan.join(firsts.select("key", "first"), "key", "left").filter("first IS NULL OR id = first")
    repeated = (sketched.select("id", F.explode("cells").alias("cell")).groupBy("cell")
                .agg(F.count(F.lit(1)).alias("estimate")).filter("estimate > 1"))
    # Later copies lose their whole text anyway, and their first document stands for their windows.
    first_texts = flagged(source.withColumn("_hash", F.xxhash64("id")), "_hash",
                          bitmap_parts(sketched.select(F.xxhash64("id").alias("hash")), "hash"), "_first").filter("_first")
    suspects = checkpointed(
        _suspects(first_texts.select("id", "text"), bitmap_array(bitmap_parts(repeated, "cell"))), "windows")
    earliest = checkpointed(
        suspects.groupBy("window", "more").agg(F.min("id").alias("first"), F.max("id").alias("last"))
        .filter("first < last").select("window", "more", "first"), "windows")
    places = (suspects.join(earliest, ["window", "more"]).filter("id > first")
              .groupBy("id").agg(F.collect_list("place").alias("places")))
    removals = checkpointed(
        places.join(copies.groupBy("id").agg(F.collect_set("key").alias("copy_keys")), "id", "full"), "windows")

    # Only texts that lose words meet their removals in a shuffle; the rest pass straight through.
    marked = flagged(source.withColumn("_hash", F.xxhash64("id")), "_hash",
                     bitmap_parts(removals.select(F.xxhash64("id").alias("hash")), "hash"), "_touched").drop("_hash")
    touched = marked.filter("_touched").join(removals, "id", "left").select("doc_id", "text", "copy_keys", "places")
    clean = marked.filter("NOT _touched").select(
        "doc_id", "text", F.lit(None).cast("array<long>").alias("copy_keys"), F.lit(None).cast("array<long>").alias("places"))
    return _without(clean.union(touched))
