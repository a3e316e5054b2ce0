"""Connected components of a link table, by alternating star contraction.

Every step replaces links by links to smaller neighbours, so the links of a
component end as a star around its smallest node.  Minima are pre-aggregated
and joined back, so a node with very many links is never one task's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.session import checkpointed


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours (only larger ones, or only smaller ones and itself) to its smallest neighbour."""
    both = links.union(links.select("high", "low")).toDF("node", "near") if larger_only else links.toDF("near", "node")
    least = both.groupBy("node").agg(F.min("near").alias("least")).withColumn("least", F.least("node", "least"))
    tied = both.filter("near > node") if larger_only else both.union(least.select("node", "node"))
    return (tied.join(least, "node").select(F.col("least").alias("low"), F.col("near").alias("high"))
            .filter("low < high").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node with a link, roots left out.

    ``links`` has two bigint columns ``low`` < ``high``.
    """
    def fingerprint(table: DataFrame) -> tuple:
        mixed = F.xxhash64("low", "high").cast("decimal(38,0)")
        return tuple(table.agg(F.count(F.lit(1)), F.sum(mixed)).first())

    links = checkpointed(links.select("low", "high").distinct(), "links")
    state = fingerprint(links)
    while True:
        links = checkpointed(_star(checkpointed(_star(links, True), "links"), False), "links")
        now = fingerprint(links)
        if now == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        state = now
