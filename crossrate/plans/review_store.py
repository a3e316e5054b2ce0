"""The stored review table: what a crawl changes in it, and what that would change on the map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate import schemas
from crossrate.operators.countries import country_names_observed, encode_countries, resolve_country_codes
from crossrate.operators.sizing import fits_broadcast
from crossrate.plans import crawl as crawl_plan
from crossrate.plans import table_store
from crossrate.session import checkpointed


def read_current(spark: SparkSession, root: str, initial: str | None = None) -> DataFrame:
    """The stored reviews, or the ``initial`` Parquet table before the first refresh."""
    return table_store.read_current(spark, root, schemas.REVIEWS, initial and spark.read.parquet(initial))


def refresh(spark: SparkSession, root: str, recrawled: DataFrame, initial: str | None = None) -> DataFrame:
    """Replace the stored reviews of every film present in ``recrawled`` and return the whole table."""
    return table_store.refresh(spark, root, schemas.REVIEWS, recrawled, initial and spark.read.parquet(initial))


def crawl_months(crawl: DataFrame) -> list[DataFrame]:
    """The crawl split by the UTC calendar month of ``fetched_at``, oldest first; months without pages are left out."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int"))
    month = F.unix_date(F.trunc(day, "month"))
    found = crawl.select(month.alias("first"), F.unix_date(F.add_months(F.trunc(day, "month"), 1)).alias("next")).distinct()

    def moment(days: int):
        return F.timestamp_seconds(F.lit(days * 86_400))

    return [crawl.filter((F.col("fetched_at") >= moment(row["first"])) & (F.col("fetched_at") < moment(row["next"])))
            for row in sorted(found.filter("first IS NOT NULL").collect())]


def apply_crawls(spark: SparkSession, root: str, crawls: list[DataFrame], catalog: DataFrame, initial: str | None = None) -> DataFrame:
    """Bring the stored reviews up to date with one crawl after the other; each starts from what the one before stored."""
    for crawl in crawls:
        refresh(spark, root, crawl_plan.build_reviews(crawl, catalog).accepted, initial)
    return read_current(spark, root, initial)


def pair_changes(reviews: DataFrame, recrawled: DataFrame, countries: DataFrame) -> DataFrame:
    """The country pairs whose votes or mean score a refresh with ``recrawled`` would change.

    Stored reviews are read once and reduced by raw country names, apart for
    films that the crawl replaces; the sums before and after come from that.
    """
    films = recrawled.select("movie_id").distinct().withColumn("replaced", F.lit(True))
    flagged = reviews.join(F.broadcast(films) if fits_broadcast(films) else films, "movie_id", "left")

    def reduced(rows: DataFrame, before, after) -> DataFrame:
        return (rows.filter(F.col("user_rating").isNotNull())
                .groupBy("user_country", "movie_country", before.alias("before"), after.alias("after"))
                .agg(F.count(F.lit(1)).alias("votes"), F.sum("user_rating").alias("total")))

    parts = checkpointed(reduced(flagged, F.lit(True), F.col("replaced").isNull())
                         .union(reduced(recrawled, F.lit(False), F.lit(True))), "pair-parts")
    encoded = encode_countries(parts, resolve_country_codes(country_names_observed(parts), countries))
    sides = [part for side in ("before", "after") for part in (
        F.coalesce(F.sum(F.when(F.col(side), F.col("votes"))), F.lit(0)).cast("long").alias(f"votes_{side}"),
        F.try_divide(F.sum(F.when(F.col(side), F.col("total"))), F.sum(F.when(F.col(side), F.col("votes")))).alias(f"avg_{side}"))]
    changed = (F.col("votes_before") != F.col("votes_after")) | (F.abs(F.col("avg_before") - F.col("avg_after")) > 1e-9)
    return (encoded.groupBy("user_country", "movie_country").agg(*sides).filter(changed)
            .select("user_country", "movie_country", "votes_before", "votes_after", "avg_before", "avg_after"))
