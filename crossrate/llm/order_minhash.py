"""Near duplicates by order-preserving MinHash.

A text's k-mers are its runs of five words, each labelled with its number of
occurrence, so repeats stay apart.  Every sketch takes the k-mers with the
smallest hashes and keeps them in text order; texts with an equal sketch are
candidates.  Unlike plain MinHash this also reflects order, as the edit
distance does.

A first pass compares each member of a bucket with its pivot, the member that
meets the most texts in all its buckets.  The original of a group of copies is
such a text, so this ties most groups together.  A second pass compares all
members that are not yet connected, so the choice of pivots never changes the
result.  Small buckets are paired by a join.  A large one may hold a large part
of the corpus, so it is dealt into blocks; each task compares two of them and
returns only links that connect something new.  Texts of a bucket's largest
class are not compared with each other, so a few strangers among very many
copies cost one copy of each text.  A banded alignment of the
k-mers decides: the k-mers that two texts share in the same order make up at
least 0.8 of all k-mers of both.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.llm.bitmaps import bitmap_array, bitmap_parts, contains
from crossrate.llm.components import components
from crossrate.llm.texts import chunks, mixed, window_hashes, word_hashes
from crossrate.session import checkpointed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Texts at the similarity share a sketch with a chance of about 0.3, and none of 32 in one case of 100,000.
SKETCHES = 32
SKETCH_KMERS = 5
SHORT_FACTOR = 0xD6E8FEB86659FD93
SMALL_BUCKET = 64
# About how much of a large bucket one block holds; a task has two blocks in memory.
BLOCK_TEXTS = 1024
BLOCK_KMERS = 1_000_000

_SEEDS = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))[:, None]


def labelled_kmers(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of five words, distinct through their occurrence number; a shorter text is one run."""
    if not len(words):
        return words
    kmers = window_hashes(words, min(SHINGLE_WORDS, len(words)))
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    fresh = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    if not fresh.all():
        first = np.maximum.accumulate(np.where(fresh, np.arange(len(ranked)), 0))
        kmers = kmers.copy()
        kmers[order] += mixed((np.arange(len(ranked)) - first).astype(np.uint64))
    return kmers


def order_sketches(kmers: np.ndarray) -> np.ndarray:
    """One hash per sketch: the k-mers with the smallest hashes, in text order; short texts have further ones."""
    count = min(SKETCH_KMERS, len(kmers))
    if not count:
        return np.zeros(0, np.int64)
    ranks = mixed(kmers ^ _SEEDS)
    least = np.sort(np.argpartition(ranks, count - 1, axis=1)[:, :count], axis=1)
    sketch = _SEEDS[:, 0]
    for column in kmers[least].T:
        sketch = mixed(sketch * np.uint64(31) + column)
    return np.concatenate([sketch, _short_sketches(kmers)]).view(np.int64)


def _short_sketches(kmers: np.ndarray) -> np.ndarray:
    """For 4 to 6 k-mers: hashes of all of them and of all but one.

    Texts this short can be similar enough with one k-mer more or less, and
    sketches by the smallest hashes then rarely or never agree.
    """
    if not 4 <= len(kmers) <= SKETCH_KMERS + 1:
        return np.zeros(0, np.uint64)
    parts = [kmers, *(np.delete(kmers, i) for i in range(len(kmers)))]
    return np.concatenate([window_hashes(part, len(part), SHORT_FACTOR) for part in parts])


def aligned_share(left: np.ndarray, right: np.ndarray, similarity: float = SIMILARITY) -> float:
    """The k-mers that two texts share in the same order, as a share of all their k-mers.

    The alignment stays in a band around the diagonal.  Two texts that reach
    ``similarity`` leave at most that share of the longer one unaligned, so
    their alignment never leaves the band.
    """
    if not len(left) or not len(right):
        return float(len(left) == len(right))
    _, at_left, at_right = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    inside = np.abs(at_left - at_right) <= (1 - similarity) * max(len(left), len(right)) + 1
    path = at_right[inside][np.argsort(at_left[inside])]
    shared = len(path)
    if shared and (np.diff(path) < 0).any():
        ends: list[int] = []
        for place in path.tolist():
            at = bisect_left(ends, place)
            ends[at:at + 1] = [place]
        shared = len(ends)
    return shared / (len(left) + len(right) - shared)


def _text_key(words: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(words.tobytes())).view(np.int64))


def _sketched(documents: DataFrame, carry: list[str]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in chunks(batch):
                words = [word_hashes(text) for text in texts]
                sketches = pa.array([order_sketches(labelled_kmers(w)) for w in words], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, ["doc_id", *carry]), pa.array([_text_key(w) for w in words], pa.int64()),
                     pa.array(map(len, words), pa.int64()), sketches],
                    names=["doc_id", *carry, "key", "words", "sketches"])

    kept = documents.select("doc_id", *carry, "text")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema if f.name != "text")
    return kept.mapInArrow(run, f"{fields}, key long, words long, sketches array<long>")


def _kmer_table(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """The k-mers of the texts with the given keys, one row per key."""
    shared = documents.sparkSession.sparkContext.broadcast(bitmap_array(bitmap_parts(keys, "key")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for _, texts in chunks(batch):
                words = [word_hashes(text) for text in texts]
                own = np.array([_text_key(w) for w in words], np.int64)
                found = {}
                for i in np.flatnonzero(contains(shared.value, own)):
                    if own[i] not in done:  # each task sends a text once, however many copies it holds
                        found[int(own[i])] = labelled_kmers(words[i]).astype(np.uint32).tobytes()
                done.update(found)
                yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.binary())],
                                                 names=["key", "kmers"])

    return documents.select("text").mapInArrow(run, "key long, kmers binary").dropDuplicates(["key"])


def _verified(pairs: DataFrame, kmers: DataFrame, similarity: float) -> DataFrame:
    """The pairs (low, high) whose texts align well enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = ([np.frombuffer(b.as_buffer(), np.uint32) for b in batch.column(c)]
                           for c in ("left_kmers", "right_kmers"))
            close = [aligned_share(a, b, similarity) >= similarity for a, b in zip(left, right)]
            yield batch.select(["low", "high"]).filter(pa.array(close, pa.bool_()))

    return (pairs.join(kmers.toDF("low", "left_kmers"), "low").join(kmers.toDF("high", "right_kmers"), "high")
            .select("low", "high", "left_kmers", "right_kmers").mapInArrow(run, "low long, high long"))


def new_links(keys: list[int], roots: list[int], blocks: list[int], kmers: list[np.ndarray],
              similarity: float = SIMILARITY) -> list[tuple[int, int]]:
    """Links between texts of different roots that connect all that are similar enough.

    With texts of two blocks only pairs across them are compared.  An index of
    the k-mers counts what a text shares with all others at once; only pairs
    that share enough are aligned.
    """
    root = np.unique(roots, return_inverse=True)[1]
    block, places = np.array(blocks), np.arange(len(keys))
    sizes = np.array([len(k) for k in kmers])
    codes = np.unique(np.concatenate(kmers), return_inverse=True)[1]
    owners = np.repeat(places, sizes)[np.argsort(codes, kind="stable")]
    counts = np.bincount(codes)
    starts, firsts = np.cumsum(counts) - counts, np.cumsum(sizes) - sizes
    # Every pair has a text outside the largest class.
    outside = root != np.bincount(root).argmax()
    comparable = np.ones(len(keys), bool)
    links = []
    for i in np.flatnonzero(outside):
        own = codes[firsts[i]:firsts[i] + sizes[i]]
        ends = np.cumsum(counts[own])
        shared = np.bincount(owners[np.repeat(starts[own] - ends + counts[own], counts[own]) + np.arange(ends[-1])],
                             minlength=len(keys))
        if block.min() != block.max():
            comparable = block != block[i]
        near = comparable & (root != root[i]) & (~outside | (places > i)) & (shared / (sizes + sizes[i] - shared) >= similarity)
        for j in np.flatnonzero(near):
            if root[i] != root[j] and aligned_share(kmers[i], kmers[j], similarity) >= similarity:
                links.append((min(keys[i], keys[j]), max(keys[i], keys[j])))
                root[root == root[j]] = root[i]
    return links


def _block_links(members: DataFrame, kmers: DataFrame, similarity: float) -> DataFrame:
    """Links (low, high) that connect all similar members of large buckets: columns ``bucket``, ``key``, ``root``, ``words``."""
    def run(table: pa.Table) -> pa.Table:
        texts = [np.frombuffer(b.as_buffer(), np.uint32) for b in table.column("kmers")]
        links = new_links(*(table.column(c).to_pylist() for c in ("key", "root", "block")), texts, similarity)
        return pa.table([pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], names=["low", "high"])

    classes = members.groupBy("bucket", "root").agg(
        F.greatest(F.count(F.lit(1)) / BLOCK_TEXTS, F.sum("words") / BLOCK_KMERS).alias("size"))
    blocks = checkpointed(
        classes.groupBy("bucket").agg(F.max(F.struct("size", "root")).alias("largest"), F.sum("size").alias("size"), F.count(F.lit(1)).alias("classes"))
        .filter("classes > 1").select("bucket", F.col("largest.root").alias("main"), F.ceil("largest.size").cast("int").alias("inner"),
                                      F.ceil(F.greatest(F.col("size") - F.col("largest.size"), F.lit(1 / BLOCK_TEXTS))).cast("int").alias("outer")),
        "blocks")
    # The largest class follows the other texts in the numbering of blocks; its blocks only meet those of the others.
    is_main, place = F.col("root") == F.col("main"), F.xxhash64("key", "bucket")
    return (members.join(blocks, "bucket")
            .withColumn("block", F.when(is_main, F.col("outer") + F.pmod(place, "inner")).otherwise(F.pmod(place, "outer")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("outer") - 1 + F.when(is_main, 0).otherwise(F.col("inner")))))
            .select("bucket", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "key", "root")
            .join(kmers, "key").groupBy("bucket", "left", "right").applyInArrow(run, "low long, high long"))


def _ordered(pairs: DataFrame) -> DataFrame:
    """Each pair of different texts once, the smaller key first."""
    return (pairs.filter("key != other").select(F.least("key", "other").alias("low"), F.greatest("key", "other").alias("high"))
            .distinct())


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, carry: list[str] | None = None) -> DataFrame:
    """The near-duplicate class of every document.

    Returns one row per input row: ``doc_id``, the columns named in
    ``carry``, ``class_id`` (the smallest doc_id of the class), ``class_size``
    and ``kept``, true for exactly one row of each class.  Classes are the
    connected components of the links; texts with the same words are always
    in one class, null and empty texts included.  Null ids come last.
    """
    carry = carry or []
    rows = checkpointed(_sketched(documents, carry).withColumn("_row", F.monotonically_increasing_id()), "sketches")
    members = rows.select("key", "words", F.explode("sketches").alias("bucket")).distinct()
    buckets = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    members = checkpointed(members.join(buckets.filter("size > 1"), "bucket"), "buckets")
    kmers = checkpointed(_kmer_table(documents, members.select("key")), "kmers")

    reach = members.groupBy("key").agg(F.sum("size").alias("reach"))
    pivots = checkpointed(members.join(reach, "key").groupBy("bucket").agg(F.max_by("key", "reach").alias("other")), "pivots")
    first = checkpointed(_ordered(members.join(pivots, "bucket").select("key", "other")), "pairs")
    roots = components(_verified(first, kmers, similarity))
    apart = checkpointed(members.join(roots.toDF("key", "root"), "key", "left").withColumn("root", F.coalesce("root", "key")), "buckets")
    small = apart.filter(F.col("size") <= SMALL_BUCKET).select("bucket", "key", "root")
    near = small.join(small.toDF("bucket", "other", "other_root"), "bucket").filter("key < other AND root != other_root")
    far = _block_links(apart.filter(F.col("size") > SMALL_BUCKET), kmers, similarity)
    more = _verified(_ordered(near.select("key", "other")), kmers, similarity).union(far)
    roots = components(roots.select(F.col("root").alias("low"), F.col("node").alias("high")).union(more))

    classed = rows.drop("sketches", "words").join(roots.toDF("key", "root"), "key", "left").withColumn("_class", F.coalesce("root", "key"))
    groups = checkpointed(
        classed.groupBy("_class").agg(F.count(F.lit(1)).alias("class_size"),
                                      F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("_first")), "classes")
    return classed.join(groups, "_class").select(
        "doc_id", *carry, F.col("_first.doc_id").alias("class_id"), "class_size", (F.col("_first._row") == F.col("_row")).alias("kept"))
