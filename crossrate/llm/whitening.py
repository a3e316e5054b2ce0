"""Whitening of embeddings: uncorrelated components of variance one, from exact sums.

Entries become whole numbers.  Their cross-products are counted in bits: the
numbers of a block of rows are cut into bit planes, 64 rows to a word, and the
product of two dimensions is the sum of the common bits of their planes, each
weighted by its place value.  Sums of blocks are added up as whole numbers and
centred before anything is divided, so neither the order of the rows nor the
number of tasks changes the covariance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.session import checkpointed

SCALE = 64
ORIGIN = 1_000_000
# Vectors with larger entries are left out like those with infinite ones: sums of squares of more than
# 10**9 rows still fit 38 decimal digits.
MAX_ENTRY = 2.0 ** 40
COMPONENTS = 16
BLOCK_ROWS = 1 << 16


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``x``, the vector with every entry c as floor(64 * c) + 1,000,000.

    Left out are null and empty vectors and those with an entry that is null,
    not finite or beyond ``MAX_ENTRY``.  ``x`` holds 64-bit integers as bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            lengths = np.diff(vectors.offsets.to_numpy())
            entries = vectors.values.slice(vectors.offsets[0].as_py(), int(lengths.sum())).to_numpy(zero_copy_only=False)
            entries = entries.astype(np.float64)  # null entries are NaN here
            starts = np.cumsum(lengths) - lengths
            good = np.zeros(len(lengths), bool)
            filled = lengths > 0
            if filled.any():
                usable = np.abs(entries) <= MAX_ENTRY
                good[filled] = np.logical_and.reduceat(usable, starts[filled])
            whole = np.floor(SCALE * entries[np.repeat(good, lengths)]).astype(np.int64) + ORIGIN
            offsets = np.concatenate([[0], 8 * np.cumsum(lengths[good])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").filter(pa.array(good)),
                 pa.Array.from_buffers(pa.binary(), int(good.sum()), [None, pa.py_buffer(offsets), pa.py_buffer(whole)])],
                names=["vec_id", "x"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    return (embeddings.select("vec_id", "embedding").filter(F.col("embedding").isNotNull())
            .mapInArrow(run, f"vec_id {kind}, x binary"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as rows of one matrix."""
    data = np.frombuffer(b"".join(column.to_pylist()), np.int64)
    return data.reshape(len(column), -1)


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Non-negative numbers (rows x dimensions) as words of 64 rows: dimensions x bits x words."""
    rows, dimensions = numbers.shape
    bits = max(1, int(numbers.max()).bit_length())
    planes = np.zeros((dimensions, bits, 8 * -(-rows // 64)), np.uint8)
    for bit in range(bits):
        planes[:, bit, :-(-rows // 8)] = np.packbits((numbers.T >> bit & 1).astype(np.uint8), axis=1)
    return planes.view(np.uint64)


def cross_products(numbers: np.ndarray) -> np.ndarray:
    """The exact sums over the rows of the products of all pairs of dimensions, as Python integers."""
    low = numbers.min(axis=0)
    planes = bit_planes(numbers - low)
    dimensions, bits, words = planes.shape
    flat = planes.reshape(dimensions * bits, words)
    weights = np.array([1 << bit for bit in range(bits)], object if bits > 22 else np.int64)
    shifted = np.zeros((dimensions, dimensions), object)
    for dim in range(dimensions):
        for bit in range(bits):
            common = np.bitwise_count(planes[dim, bit] & flat[dim * bits:]).sum(axis=1, dtype=np.int64)
            shifted[dim, dim:] += (common.reshape(-1, bits) * weights).sum(axis=1) * (1 << bit)
    shifted = np.triu(shifted) + np.triu(shifted, 1).T
    low, sums = low.astype(object), (numbers - low).sum(axis=0).astype(object)
    return shifted + np.outer(low, sums) + np.outer(sums, low) + len(numbers) * np.outer(low, low)


@dataclass
class Whitening:
    """The fitted transformation, with exact sums of the distinct vectors it was fitted on."""

    n: int
    sums: np.ndarray         # per dimension, Python integers
    components: np.ndarray   # unit eigenvectors as columns, by falling eigenvalue
    eigenvalues: np.ndarray
    explained: np.ndarray    # share of the total variance

    def centred(self, x: np.ndarray) -> np.ndarray:
        """x minus the mean, rounded only once."""
        base = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([(s % self.n) / self.n for s in self.sums])
        return (x - base) - rest

    def apply(self, x: np.ndarray) -> np.ndarray:
        """The whitened components of each row; NaN for components without variance."""
        scale = np.where(self.eigenvalues > 0, self.eigenvalues, np.nan)
        return self.centred(x) @ self.components / np.sqrt(scale)

    def deviations(self, x: np.ndarray) -> list[int]:
        """Per row, the exact sum over the dimensions of (n * x - sum) squared."""
        base = np.array([s // self.n for s in self.sums], np.int64)
        rest = np.array([s % self.n for s in self.sums], np.int64)
        near = x - base
        if self.n * (int(np.abs(near).max(initial=0)) + 1) < 2 ** 31 / max(1, x.shape[1]) ** 0.5:
            return ((self.n * near - rest) ** 2).sum(axis=1).tolist()
        return ((self.n * near.astype(object) - rest.astype(object)) ** 2).sum(axis=1).tolist()


def _usual_length(vectors: DataFrame) -> int | None:
    """The most frequent length of the vectors, the greatest of equally frequent ones."""
    found = vectors.groupBy(F.octet_length("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return found and found["size"]


def fit(distinct: DataFrame, components: int = COMPONENTS) -> Whitening:
    """Fit on vectors ``x`` of one length, each counted as often as it occurs; needs at least one row.

    Every task sends the sums of its blocks, one row per dimension.  Spark
    adds them up, so the driver gets one matrix whatever the number of rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, sums, products = 0, 0, 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                z = matrix(batch.column("x").slice(start, BLOCK_ROWS)) - ORIGIN
                count, sums, products = count + len(z), sums + z.sum(axis=0).astype(object), products + cross_products(z)
        if count:
            exact = pa.decimal128(38, 0)
            size = len(sums)
            rows, columns = np.triu_indices(size)
            yield pa.RecordBatch.from_arrays(
                [pa.array([-1] * (size + 1) + rows.tolist(), pa.int32()),
                 pa.array([*range(-1, size)] + columns.tolist(), pa.int32()),
                 pa.array([count, *sums, *products[rows, columns]], exact)], names=["a", "b", "total"])

    totals = (distinct.select("x").mapInArrow(run, "a int, b int, total decimal(38,0)")
              .groupBy("a", "b").agg(F.sum("total").alias("total")).collect())
    found = {(row["a"], row["b"]): int(row["total"]) for row in totals}
    n, size = found[-1, -1], max(b for _, b in found) + 1
    sums = [found[-1, d] for d in range(size)]
    covariance = np.array([[(n * found[min(i, j), max(i, j)] - sums[i] * sums[j]) / n ** 2 for j in range(size)]
                           for i in range(size)])
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    values = np.where(values > 1e-12 * max(values[0], 0), values, 0.0)
    total = covariance.trace()
    return Whitening(n, np.array([s + n * ORIGIN for s in sums], object), vectors[:, :components], values[:components],
                     values[:components] / total if total > 0 else np.zeros(min(components, size)))


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the largest absolute difference.

    Components without variance are left out.
    """
    used = np.flatnonzero(model.eigenvalues > 0)
    shared = distinct.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(used) + 1, len(used) + 1))
        for batch in batches:
            if batch.num_rows:
                white = shared.value.apply(matrix(batch.column("x")))[:, used]
                white = np.column_stack([white, np.ones(len(white))])
                total += white.T @ white
        a, b = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total.ravel())],
                                         names=["a", "b", "total"])

    covariance = np.zeros((len(used) + 1, len(used) + 1))
    for row in (distinct.select("x").mapInArrow(run, "a int, b int, total double")
                .groupBy("a", "b").agg(F.sum("total").alias("total")).collect()):
        covariance[row["a"], row["b"]] = row["total"] / model.n
    means = covariance[-1, :-1]
    return float(np.abs(covariance[:-1, :-1] - np.outer(means, means) - np.eye(len(used))).max(initial=0.0))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every usable vector; the fit counts each distinct vector once.

    Takes ``vec_id`` and ``embedding``.  Returns one row per usable row (see
    ``whole_vectors``) and component: ``vec_id``, ``component`` (from 1, by
    falling variance), ``n`` (distinct vectors), ``deviation`` (the exact sum
    over the dimensions of (n * x - sum) squared, as a decimal), ``whitened``
    (null for a component without variance), ``explained`` (its share of the
    variance) and ``identity_error``.  Rows whose vector is not of the usual
    length are left out.  Without usable rows the result is empty.
    """
    spark = embeddings.sparkSession
    vectors = whole_vectors(embeddings)
    length = _usual_length(vectors)
    vectors = vectors.filter(F.octet_length("x") == F.lit(length))
    if length is None:
        return _result(vectors.withColumn("deviation", F.lit(None).cast("decimal(38,0)"))
                       .withColumn("whitened", F.array().cast("array<double>")), 0, np.zeros(0), 0.0)
    distinct = checkpointed(vectors.select("x").distinct(), "distinct-vectors")
    model = fit(distinct, components)
    shared = spark.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("x"))
                white = shared.value.apply(x)
                width = white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(shared.value.deviations(x), pa.decimal128(38, 0)),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, white.size + 1, width), pa.int32()),
                                              pa.array(white.ravel(), from_pandas=True))],
                    names=["vec_id", "deviation", "whitened"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    rows = vectors.mapInArrow(run, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
    return _result(rows, model.n, model.explained, identity_error(distinct, model))


def _result(rows: DataFrame, n: int, explained: np.ndarray, error: float) -> DataFrame:
    shares = F.array(*map(F.lit, explained.tolist())).cast("array<double>")
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    F.get(shares, F.col("place")).alias("explained"), F.lit(error).alias("identity_error")))
