"""Country profiles kept current while review rows arrive as a stream.

Two streaming queries share the review stream:

* **pairs** -- a streaming aggregate of rows, votes and score sums per raw
  (user_country, movie_country) name pair, kept in Spark's state store.  Its
  complete result is small (a few rows per pair of names) and is stored after
  every micro-batch as a snapshot with a commit marker.
* **films** -- every film key (movie_country, movie_id) is stored once, in the
  batch where it first appears.  Tasks reduce their reviews to distinct keys
  before any shuffle, so a film with very many reviews is nobody's burden.

The profiles over everything seen so far are the batch job's encoding and
aggregation over the latest committed pair snapshot and all film keys, so
they do not depend on batch boundaries; review dates play no part, so late
rows count like any other and there is no watermark.  Checkpoints let both
queries resume after a stop without losing or double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate import schemas
from crossrate.plans import profiles as prof
from crossrate.session import mark_committed, read_commit_markers
from crossrate.streaming import batches

PAIR_SCHEMA = "user_country string, movie_country string, reviews long, votes long, rating_sum double"
FILM_SCHEMA = "movie_country string, movie_id string"


def start_profile_stream(reviews_stream: DataFrame, root: str, trigger: dict | None = None):
    """Start the pair and film queries under ``root``; returns both queries."""
    root = root.rstrip("/")
    trigger = trigger or {"availableNow": True}

    def store_pairs(batch: DataFrame, batch_id: int) -> None:
        batches.write_batch(batch, root, "pairs", batch_id)
        mark_committed(batch.sparkSession, batches.batch_path(root, "pairs", batch_id), batch=batch_id)

    pairs = (reviews_stream.groupBy("user_country", "movie_country")
             .agg(F.count(F.lit(1)).alias("reviews"), F.count("user_rating").alias("votes"),
                  F.sum("user_rating").alias("rating_sum")))
    pair_query = (pairs.writeStream.outputMode("complete").foreachBatch(store_pairs)
                  .option("checkpointLocation", f"{root}/checkpoint-pairs").trigger(**trigger).start())

    def store_films(batch: DataFrame, batch_id: int) -> None:
        stored = batches.read_batches(batch.sparkSession, root, "films", FILM_SCHEMA, before=batch_id)
        batches.write_batch(batch.distinct().subtract(stored), root, "films", batch_id)

    film_query = (reviews_stream.select("movie_country", "movie_id").writeStream.foreachBatch(store_films)
                  .option("checkpointLocation", f"{root}/checkpoint-films").trigger(**trigger).start())
    return StreamPair(pair_query, film_query)


class StreamPair:
    """The two queries of the profile stream, handled together."""

    def __init__(self, *queries):
        self.queries = queries

    def awaitTermination(self) -> None:
        for query in self.queries:
            query.awaitTermination()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def current_profiles(spark: SparkSession, root: str, countries: DataFrame) -> DataFrame:
    """Profiles over every review row the streams have committed so far."""
    root = root.rstrip("/")
    markers = read_commit_markers(spark, f"{root}/pairs/batch=*")
    if markers is None or "batch" not in markers.columns:
        pairs = spark.createDataFrame([], PAIR_SCHEMA)
    else:
        latest = markers.agg(F.max(F.col("batch").cast("long"))).first()[0]
        pairs = spark.read.schema(PAIR_SCHEMA).parquet(batches.batch_path(root, "pairs", latest))
    films = batches.read_batches(spark, root, "films", FILM_SCHEMA)
    rollup = (pairs.select("user_country", "movie_country", F.lit(None).cast("string").alias("movie_id"),
                           F.lit(prof.PAIR_SET).cast("long").alias("grouping"), "reviews", "votes", "rating_sum")
              .unionByName(films.select(F.lit(None).cast("string").alias("user_country"), "movie_country",
                                        "movie_id", F.lit(prof.FILM_SET).cast("long").alias("grouping"),
                                        F.lit(0).cast("long").alias("reviews"), F.lit(0).cast("long").alias("votes"),
                                        F.lit(None).cast("double").alias("rating_sum"))))
    return prof.statistics_from_rollup(rollup, countries).profiles()


def review_stream(spark: SparkSession, folder: str, file_pattern: str = "*",
                  max_files_per_trigger: int = batches.FILES_PER_BATCH) -> DataFrame:
    """Review rows of the Parquet files arriving in ``folder`` (matching ``file_pattern``) as a stream."""
    return (spark.readStream.schema(schemas.REVIEWS).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("pathGlobFilter", file_pattern).parquet(folder))
