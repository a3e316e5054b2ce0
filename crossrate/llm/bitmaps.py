"""Sets of hashes as bitmaps of fixed size.

A set of any number of 64-bit hashes is folded onto ``SLOTS`` bits.  A hash of
the set always finds its bit set; another hash rarely does while the set is
small against ``SLOTS``, and more often as it grows.  Callers use such a
bitmap only to skip work, so a full bitmap costs time and never a result.
At 16 MB it may be sent to every executor whatever the size of the input.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 27
PART_BITS = 32768  # bits of one bitmap as Spark's bitmap functions build them


def _slot(value: Column) -> Column:
    return F.pmod(value, F.lit(SLOTS))


def bitmap_parts(hashes: DataFrame, column: str) -> DataFrame:
    """The set as at most SLOTS / PART_BITS rows: ``part`` and its ``bits``."""
    slot = _slot(F.col(column))
    return (hashes.groupBy((slot / PART_BITS).cast("int").alias("part"))
            .agg(F.bitmap_construct_agg((slot % PART_BITS).cast("int")).alias("bits")))


def flagged(rows: DataFrame, column: str, parts: DataFrame, flag: str) -> DataFrame:
    """``rows`` with a boolean column saying whether the hash's bit is set (``column`` must not be null)."""
    slot = _slot(F.col(column))
    at = slot % PART_BITS
    byte = F.conv(F.hex(F.substring("bits", (at / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    bit = F.try_element_at(F.array(*[(byte.bitwiseAND(1 << i) != 0) for i in range(8)]), (at % 8).cast("int") + 1)
    return (rows.withColumn("part", (slot / PART_BITS).cast("int"))
            .join(F.broadcast(parts), "part", "left")
            .withColumn(flag, F.coalesce(bit, F.lit(False)))
            .drop("part", "bits"))


def bitmap_array(parts: DataFrame) -> np.ndarray:
    """The whole bitmap on the driver: SLOTS / 8 bytes, however large the set."""
    bits = np.zeros((SLOTS // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts.toLocalIterator():
        bits[row["part"]] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return bits.ravel()


def contains(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the signed 64-bit hashes have their bit set."""
    slot = hashes % SLOTS
    return (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 != 0
