"""Shared handling of document texts.

White space means the six ASCII characters space, tab, line feed, vertical
tab, form feed and carriage return; a word is a run of anything else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE_CLASS = r"[\x20\x09-\x0D]+"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Characters handled together inside a task; bounds a worker's memory when an
# Arrow batch holds many long texts.
CHUNK_CHARS = 2_000_000
# Entries kept in a worker's lookup caches before they are emptied.
CACHE_ENTRIES = 400_000


def normalized(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE_CLASS, " ")


def held_out(doc_id: Column, modulus: int, remainder: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % modulus == remainder


def chunks(batch: pa.RecordBatch, text: str = "text", chars: int = CHUNK_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of a batch with their texts (null as empty), each of a bounded number of characters."""
    column = batch.column(text)
    start = size = 0
    texts: list[str] = []
    for row in range(batch.num_rows):
        value = column[row].as_py() or ""
        texts.append(value)
        size += len(value)
        if size >= chars:
            yield batch.slice(start, len(texts)), texts
            start, size, texts = row + 1, 0, []
    if texts:
        yield batch.slice(start, len(texts)), texts


def string_hash(text: str) -> int:
    """A 64-bit hash of one string."""
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of the base and of its inverse, modulo 2**64."""
    return tuple(np.cumprod(np.append(np.ones(1, np.uint64), np.full((1 << bits) - 1, b, np.uint64)))
                 for b in (_BASE, pow(_BASE, -1, 2**64)))


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word.

    Sums of byte values times powers of a base run over the whole text; the
    difference between the ends of a word, shifted back to its start, is its hash.
    """
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside))
    starts, ends = edges[::2], edges[1::2]
    power, inverse = _powers(max(16, len(raw).bit_length()))
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[raw] * power[:len(raw)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def mixed(values: np.ndarray) -> np.ndarray:
    """Finalise 64-bit integers so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(32))


def window_hashes(words: np.ndarray, size: int, factor: int = 0x9E3779B97F4A7C15) -> np.ndarray:
    """A hash of every run of ``size`` consecutive word hashes, by doubling run lengths."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    power, length, covered = words, 1, 0
    result = np.zeros(count, np.uint64)
    base = np.uint64(factor)
    while length <= size:
        if size & length:
            result = result * base + power[covered:covered + count]
            result = mixed(result + np.uint64(covered + 1))
            covered += length
        if 2 * length <= size:
            power = mixed(power[:-length] * base + power[length:])
        length *= 2
    return result


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, modulus: int, remainder: int,
                    size: int) -> DataFrame:
    """Texts and labels of at most ``size`` labelled documents outside the held-out fold.

    The ids are the smallest by hash, so a run always takes the same ones.
    Only ids and labels are sorted; the bounded choice is then broadcast to
    the documents.
    """
    chosen = (labels.select("doc_id", F.col(label).cast("int").alias("label"))
              .filter(F.col("doc_id").isNotNull() & F.col("label").isNotNull()
                      & ~held_out(F.col("doc_id"), modulus, remainder))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return (documents.select("doc_id", "text").filter(F.col("text").isNotNull())
            .join(F.broadcast(chosen), "doc_id"))
