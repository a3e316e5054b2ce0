"""Idempotent per-batch storage for ``foreachBatch`` sinks.

Each micro-batch writes only below ``<root>/<name>/batch=<id>``, replacing
that folder.  A batch replayed after a failure therefore overwrites its own
earlier, possibly partial, output and never doubles it; together with the
query's checkpoint this gives exactly-once results.  Readers take the
batches below a given id, or all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate.session import read_if_there

# Files that a stream takes at once: enough to keep a cluster busy, few enough to repeat after a failure.
FILES_PER_BATCH = 1000


def batch_path(root: str, name: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{name}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, name, batch_id))


def read_batches(spark: SparkSession, root: str, name: str, schema, before: int | None = None) -> DataFrame:
    """Union of the stored batches of ``name`` (those with id < ``before`` when given)."""
    df = read_if_there(lambda: spark.read.schema(f"{schema}, batch long").parquet(f"{root.rstrip('/')}/{name}"))
    if df is None:
        return spark.createDataFrame([], schema)
    if before is not None:
        df = df.filter(F.col("batch") < before)
    return df.drop("batch")
