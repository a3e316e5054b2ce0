"""How things change over time: page versions, bursts of reviews, drifting tastes.

Days and years are those of UTC, taken from day numbers, so the session time
zone plays no part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossrate.operators.insights import MS_PER_DAY

MAX_GAP_DAYS = 7


def page_history(pages: DataFrame) -> DataFrame:
    """Every version of every crawled url, with the time from which and until which it was valid.

    Answers follow each other by ``fetched_at``; of several at one instant the
    one with the largest ``page_id`` counts, and failed attempts count for
    nothing.  Successive answers with equal status and body are one version.
    Only digests of the bodies are shuffled.  ``valid_to`` is null for the
    latest version.
    """
    answers = (pages.filter(F.col("status").isNotNull())
               .select("url", "fetched_at", "page_id", F.struct("status", F.sha2("html", 256).alias("body")).alias("state"))
               .groupBy("url", "fetched_at")
               .agg(F.max("page_id").alias("page_id"), F.max_by("state", "page_id").alias("state")))
    by_time = Window.partitionBy("url").orderBy("fetched_at")
    same = F.lag("state").over(by_time).eqNullSafe(F.col("state"))
    starts = (answers.withColumn("place", F.row_number().over(by_time)).withColumn("same", same & (F.col("place") > 1))
              .withColumn("total", F.count(F.lit(1)).over(Window.partitionBy("url"))).filter("NOT same"))
    following = F.lead("place").over(by_time)
    return starts.select(
        "url", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(by_time).alias("valid_to"), "state.status", "page_id",
        (F.coalesce(following, F.col("total") + 1) - F.col("place")).cast("long").alias("answers"))


def versions_at(history: DataFrame, moment: dt.datetime, url: str | None = None) -> DataFrame:
    """The version of each url (or of one) that was valid at a moment; urls not yet answered then are absent."""
    at = F.lit(moment)
    valid = history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
    return valid if url is None else valid.filter(F.col("url") == url)


def review_bursts(reviews: DataFrame, max_gap_days: int = MAX_GAP_DAYS) -> DataFrame:
    """The periods in which a film's reviews follow each other with at most ``max_gap_days`` between.

    Reviews are first added up by film and day, so a film brings at most one
    row per day to the search for gaps.
    """
    days = (reviews.groupBy("movie_id", F.floor(F.col("timestamp_ms") / MS_PER_DAY).cast("int").alias("day"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.count("user_rating").alias("votes"), F.sum("user_rating").alias("total")))
    by_day = Window.partitionBy("movie_id").orderBy("day")
    starts = F.coalesce(F.col("day") - F.lag("day").over(by_day) > max_gap_days, F.lit(False)).cast("int")
    return (days.withColumn("starts", starts).withColumn("burst", F.sum("starts").over(by_day))
            .groupBy("movie_id", "burst")
            .agg(F.date_from_unix_date(F.min("day")).alias("first_day"), F.date_from_unix_date(F.max("day")).alias("last_day"),
                 F.sum("reviews").alias("reviews"), F.sum("votes").alias("votes"),
                 F.try_divide(F.sum("total"), F.sum("votes")).alias("avg_rating"))
            .drop("burst"))


def reviewer_country_drift(per_year: DataFrame) -> DataFrame:
    """Per reviewer code, how its mean score changed from one year with scores to the next.

    ``per_year`` is the result of ``insights.reviews_per_year``: one row per code and year.
    """
    by_year = Window.partitionBy("country").orderBy("year")
    previous = [F.lag(c).over(by_year).alias(f"previous_{c}") for c in ("year", "votes", "avg_rating")]
    return (per_year.filter(F.col("votes") > 0).select("country", "year", "votes", "avg_rating", *previous)
            .filter(F.col("previous_year").isNotNull())
            .select("country", "year", "previous_year", "votes", "previous_votes", "avg_rating", "previous_avg_rating",
                    (F.col("avg_rating") - F.col("previous_avg_rating")).alias("change")))
