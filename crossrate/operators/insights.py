"""Further country-pair analyses built on the same reduce-first plan.

Like the profiles, each reads the review facts once, aggregates them by the
*raw* country names (partial aggregation absorbs hot films and countries) and
stores the few reduced rows, which are then encoded with country codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crossrate.operators import countries as ctry
from crossrate.operators.sizing import fits_broadcast
from crossrate.session import checkpointed

MS_PER_DAY = 86_400_000


def _encode_reduced(reduced: DataFrame, countries: DataFrame) -> DataFrame:
    reduced = checkpointed(reduced, "reduced-reviews")
    names = ctry.country_names_observed(reduced)
    mapping = ctry.resolve_country_codes(names, countries)
    return ctry.encode_countries(reduced, mapping, broadcastable=fits_broadcast(mapping))


def country_rating_bias(reviews: DataFrame, countries: DataFrame) -> DataFrame:
    """Per (reviewer code, film code): how far scores sit from the films' site averages.

    Over rows with both a user score and a site average: ``scored`` rows,
    ``mean_score``, ``mean_site_rating`` and ``bias`` = mean(score - site
    average).  A positive bias means reviewers of that country rate that
    country's films above the site consensus.
    """
    both = F.col("user_rating").isNotNull() & F.col("rating").isNotNull()
    reduced = reviews.groupBy("user_country", "movie_country").agg(
        F.count_if(both).alias("scored"),
        F.sum(F.when(both, F.col("user_rating"))).alias("score_sum"),
        F.sum(F.when(both, F.col("rating"))).alias("site_sum"))
    encoded = _encode_reduced(reduced, countries)
    summed = encoded.groupBy("user_country", "movie_country").agg(
        F.sum("scored").cast("long").alias("scored"), F.sum("score_sum").alias("score_sum"),
        F.sum("site_sum").alias("site_sum"))
    return (summed.filter(F.col("scored") > 0)
            .select("user_country", "movie_country", "scored",
                    (F.col("score_sum") / F.col("scored")).alias("mean_score"),
                    (F.col("site_sum") / F.col("scored")).alias("mean_site_rating"),
                    ((F.col("score_sum") - F.col("site_sum")) / F.col("scored")).alias("bias")))


def reviews_per_year(reviews: DataFrame, countries: DataFrame) -> DataFrame:
    """Per reviewer code and review year (UTC): rows, scores and mean score.

    The year comes from the review date's day number, so it does not depend
    on the session time zone.
    """
    year = F.year(F.date_from_unix_date(F.floor(F.col("timestamp_ms") / F.lit(MS_PER_DAY)).cast("int")))
    reduced = (reviews.filter(F.col("timestamp_ms").isNotNull())
               .groupBy("user_country", year.alias("year"))
               .agg(F.count(F.lit(1)).alias("reviews"), F.count("user_rating").alias("votes"),
                    F.sum("user_rating").alias("rating_sum"))
               .withColumn("movie_country", F.lit(None).cast("string")))
    encoded = _encode_reduced(reduced, countries)
    return (encoded.groupBy(F.col("user_country").alias("country"), "year")
            .agg(F.sum("reviews").cast("long").alias("reviews"), F.sum("votes").cast("long").alias("votes"),
                 F.try_divide(F.sum("rating_sum"), F.sum("votes")).alias("avg_rating")))


def top_counterparts(stats: DataFrame, k: int = 3, min_votes: int = 5) -> DataFrame:
    """Per reviewer code, the ``k`` film codes it rates highest with at least ``min_votes`` scores.

    Ranked by mean score (highest first), ties by code; the unknown code ''
    is not a counterpart.  Each window holds one reviewer code's pairs, at
    most one per film code.
    """
    eligible = stats.filter((F.col("votes") >= min_votes) & (F.col("movie_country") != ""))
    order = Window.partitionBy("user_country").orderBy(F.desc("avg_rating"), F.asc("movie_country"))
    return (eligible.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(F.col("user_country").alias("country"), "rank", F.col("movie_country").alias("counterpart"),
                    "avg_rating", "votes"))


# Two-sided 95% quantile of the standard normal distribution.
Z_95 = 1.959963984540054


def country_pair_significance(reviews: DataFrame, countries: DataFrame) -> DataFrame:
    """Per (reviewer code, film code): mean score with its spread and 95% interval.

    ``stddev`` is the sample standard deviation of the scores and
    ``ci_half_width`` the normal-approximation half width of the mean's 95%
    confidence interval; both are null with fewer than two scores.  The map
    can grey out pairs whose interval is too wide to read.

    Each pair of raw names keeps its mean and its squared deviation from it,
    and the names of a code are merged around their common mean.  Means are
    held within the range of the scores, so equal scores deviate by exactly 0.
    """
    pair = ["user_country", "movie_country"]

    def in_range(mean):
        return F.greatest(F.min("low"), F.least(F.max("high"), mean))

    reduced = (reviews.groupBy(*pair)
               .agg(F.count("user_rating").alias("votes"), F.avg("user_rating").alias("mean"),
                    F.var_pop("user_rating").alias("variance"),
                    F.min("user_rating").alias("low"), F.max("user_rating").alias("high"))
               .withColumn("mean", F.greatest("low", F.least("high", "mean"))))
    encoded = _encode_reduced(reduced, countries)
    merged = encoded.groupBy(*pair).agg(
        F.sum("votes").cast("long").alias("total"),
        in_range(F.try_divide(F.sum(F.col("votes") * F.col("mean")), F.sum("votes"))).alias("avg_rating"))
    distance = F.col("mean") - F.col("avg_rating")
    spread = (encoded.join(merged, pair).groupBy(*pair, F.col("total").alias("votes"), "avg_rating")
              .agg(F.sum(F.col("votes") * (F.col("variance") + distance * distance)).alias("deviation")))
    n = F.col("votes")
    stddev = F.when(n >= 2, F.sqrt(F.try_divide(F.col("deviation"), n - 1)))
    return spread.select(*pair, "votes", "avg_rating", stddev.alias("stddev"),
                         (F.lit(Z_95) * stddev / F.sqrt(n)).alias("ci_half_width"))


def film_country_trend(reviews: DataFrame, catalog: DataFrame, countries: DataFrame) -> DataFrame:
    """Per film code and release year: reviewed films, scores and mean score received.

    Reviews are first reduced to one row per (raw film country, film); only
    those rows meet the catalogue, whose year per film is the smallest listed
    one (``year`` is null for films missing from the catalogue).  So the
    join runs on films, never on review rows.
    """
    per_film = reviews.groupBy("movie_country", "movie_id").agg(
        F.count("user_rating").alias("votes"), F.sum("user_rating").alias("rating_sum"))
    years = checkpointed(catalog.groupBy("movie_id").agg(F.min("year").alias("year")), "film-years")
    if fits_broadcast(years):
        years = F.broadcast(years)
    dated = per_film.join(years, "movie_id", "left").withColumn("user_country", F.lit(None).cast("string"))
    encoded = _encode_reduced(dated, countries)
    return (encoded.groupBy(F.col("movie_country").alias("country"), "year")
            .agg(F.count_distinct("movie_id").alias("films"), F.sum("votes").cast("long").alias("votes"),
                 F.try_divide(F.sum("rating_sum"), F.sum("votes")).alias("avg_rating")))
