"""Data-quality reports on the stored catalogue and review tables.

All are aggregates keyed by film id: partial aggregation before the shuffle
keeps a hot film from loading a single task, and whole review rows are only
shuffled when they are candidates for being repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.operators.sizing import MAX_BROADCAST_ROWS, fits_broadcast
from crossrate.session import checkpointed


def catalog_coverage(catalog: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per film id in either table: catalogue rows, review rows and scored rows."""
    listed = catalog.groupBy("movie_id").agg(F.count(F.lit(1)).alias("catalog_rows"))
    reviewed = reviews.groupBy("movie_id").agg(F.count(F.lit(1)).alias("review_rows"),
                                               F.count("user_rating").alias("scored_rows"))
    zero = F.lit(0).cast("long")
    return (listed.join(reviewed, "movie_id", "full")
            .select("movie_id", F.coalesce("catalog_rows", zero).alias("catalog_rows"),
                    F.coalesce("review_rows", zero).alias("review_rows"),
                    F.coalesce("scored_rows", zero).alias("scored_rows")))


def duplicate_catalog_films(catalog: DataFrame) -> DataFrame:
    """Films listed more than once, with the number of listings and of distinct rows."""
    rows = catalog.groupBy(*catalog.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (rows.groupBy("movie_id").agg(F.sum("_n").cast("long").alias("listings"),
                                         F.count(F.lit(1)).alias("variants"))
            .filter(F.col("listings") > 1))


def _row_hash(columns: list[str]):
    """A 64-bit hash of whole rows; null positions are hashed too, so nulls do not shift."""
    return F.xxhash64(*[F.col(c) for c in columns], F.array(*[F.col(c).isNull() for c in columns]))


def repeated_review_blocks(reviews: DataFrame, max_candidates: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Films with at least one review row repeated exactly (nulls equal).

    First only (film, row hash, count) is shuffled.  A hash group of one row
    is one distinct row, repeated nowhere; only the rows of groups seen more
    than once are compared exactly, column by column, so hash collisions
    cannot merge different rows.  When those candidate groups are too many
    to broadcast, all rows are grouped exactly instead.
    """
    columns = reviews.columns
    groups = (reviews.select("movie_id", _row_hash(columns).alias("_h"))
              .groupBy("movie_id", "_h").agg(F.count(F.lit(1)).alias("_n")))
    groups = checkpointed(groups, "row-hash-groups")
    candidates = groups.filter(F.col("_n") > 1).select("movie_id", "_h")
    if not fits_broadcast(candidates, max_candidates):
        rows = reviews.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
        return (rows.groupBy("movie_id").agg(F.sum("_n").cast("long").alias("rows"),
                                             F.count(F.lit(1)).alias("distinct_rows"),
                                             F.max("_n").alias("_most"))
                .filter(F.col("_most") > 1).select("movie_id", "rows", "distinct_rows"))
    per_film = groups.groupBy("movie_id").agg(F.sum("_n").cast("long").alias("rows"),
                                              F.count_if(F.col("_n") == 1).alias("_singles"))
    exact = (reviews.withColumn("_h", _row_hash(columns))
             .join(F.broadcast(candidates), ["movie_id", "_h"], "left_semi")
             .groupBy(*columns).agg(F.count(F.lit(1)).alias("_m"))
             .groupBy("movie_id").agg(F.count(F.lit(1)).alias("_distinct"), F.max("_m").alias("_most")))
    return (per_film.join(exact, "movie_id", "inner").filter(F.col("_most") > 1)
            .select("movie_id", "rows", (F.col("_singles") + F.col("_distinct")).alias("distinct_rows")))
