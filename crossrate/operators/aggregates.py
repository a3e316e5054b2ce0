"""Country-pair statistics and per-country profiles.

Everything here runs on *partials*: rows of ``user_country, movie_country,
reviews, votes, rating_sum`` that may already be partly aggregated.  Partials
add up, so the same operators work on encoded review rows, on a
pre-aggregated roll-up of the raw names, or on micro-batches of a stream.

Profiles (one per country code) hold four maps and three scalars:

* ``rating_given`` / ``votes_given``: film country -> mean score / number of
  scores given by reviewers of the country;
* ``rating_received`` / ``votes_received``: the same with roles swapped;
* ``avg_rating_given`` / ``avg_rating_received``: review-weighted means,
  0.0 when there is no score;
* ``films``: distinct reviewed films of the country, 0 when none.

A map is null, not empty, when the country has no rows in that role.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_KEYS = ("user_country", "movie_country")


def country_pair_stats(partials: DataFrame) -> DataFrame:
    """The country-pair matrix: rows, votes, score sum and mean per pair.

    ``rating_sum`` and ``avg_rating`` are null when the pair has no score.
    Pairs without rows are absent.  The diagonal and the ``''`` code are
    ordinary pairs.
    """
    summed = partials.groupBy(*PAIR_KEYS).agg(
        F.sum("reviews").cast("long").alias("reviews"),
        F.sum("votes").cast("long").alias("votes"),
        F.sum("rating_sum").alias("rating_sum"))
    return summed.select(
        *PAIR_KEYS, "reviews", "votes",
        F.when(F.col("votes") > 0, F.col("rating_sum")).alias("rating_sum"),
        F.when(F.col("votes") > 0, F.try_divide("rating_sum", "votes")).alias("avg_rating"))


def _directed(stats: DataFrame, direction: str) -> DataFrame:
    country, counterpart = PAIR_KEYS if direction == "given" else PAIR_KEYS[::-1]
    return stats.select(F.col(country).alias("country"), F.col(counterpart).alias("counterpart"),
                        "avg_rating", "votes", "rating_sum")


def rating_given(stats: DataFrame) -> DataFrame:
    """Mean score reviewers of ``country`` give films of ``counterpart``."""
    return _directed(stats, "given").select("country", "counterpart", "avg_rating")


def rating_received(stats: DataFrame) -> DataFrame:
    """Mean score films of ``country`` receive from reviewers of ``counterpart``."""
    return _directed(stats, "received").select("country", "counterpart", "avg_rating")


def votes_given(stats: DataFrame) -> DataFrame:
    """Number of scores reviewers of ``country`` give films of ``counterpart``."""
    return _directed(stats, "given").select("country", "counterpart", "votes")


def votes_received(stats: DataFrame) -> DataFrame:
    """Number of scores films of ``country`` receive from ``counterpart``."""
    return _directed(stats, "received").select("country", "counterpart", "votes")


def _overall_mean(stats: DataFrame, key: str, name: str) -> DataFrame:
    return stats.groupBy(F.col(key).alias("country")).agg(
        F.try_divide(F.sum("rating_sum"), F.sum("votes")).alias(name))


def avg_rating_given(stats: DataFrame) -> DataFrame:
    """Review-weighted mean score per reviewer code (null when no score)."""
    return _overall_mean(stats, "user_country", "avg_rating_given")


def avg_rating_received(stats: DataFrame) -> DataFrame:
    """Review-weighted mean score per film code (null when no score)."""
    return _overall_mean(stats, "movie_country", "avg_rating_received")


def films_per_country(film_keys: DataFrame) -> DataFrame:
    """Exact number of distinct films per film code.

    ``film_keys`` has ``movie_country, movie_id`` (repeats allowed); Spark
    de-duplicates the pairs with partial aggregation before counting.
    """
    return film_keys.groupBy(F.col("movie_country").alias("country")).agg(
        F.count_distinct("movie_id").alias("films"))


# DataSketches HLL precision: 2^12 registers give a relative standard error
# of about 1.6%, while small sets stay in exact list mode.
HLL_LG_K = 12


def film_sketches(film_keys: DataFrame, key: str = "movie_country") -> DataFrame:
    """Per value of ``key``, an HLL sketch of the distinct ``movie_id`` values."""
    return film_keys.groupBy(key).agg(F.hll_sketch_agg("movie_id", HLL_LG_K).alias("sketch"))


def approx_films_per_country(sketches: DataFrame) -> DataFrame:
    """Approximate distinct films per film code, from mergeable sketches.

    ``sketches`` has ``movie_country, sketch``; several sketches of one code
    (for example one per raw country name) are unioned before estimating.
    """
    return (sketches.groupBy(F.col("movie_country").alias("country"))
            .agg(F.hll_union_agg("sketch").alias("sketch"))
            .select("country", F.hll_sketch_estimate("sketch").cast("long").alias("films_approx")))


def directional_profiles(stats: DataFrame) -> DataFrame:
    """Both directions' maps and weighted means per country, in one aggregate.

    Every pair row is seen twice, once as ``given`` by its reviewer code and
    once as ``received`` by its film code; one grouping by country then
    builds all four maps.  A direction without rows leaves its map null.
    """
    def side(direction: str, country: str, counterpart: str):
        return F.struct(F.lit(direction).alias("direction"), F.col(country).alias("country"),
                        F.col(counterpart).alias("counterpart"), "avg_rating", "votes", "rating_sum")

    rows = stats.select(F.explode(F.array(side("given", *PAIR_KEYS), side("received", *PAIR_KEYS[::-1]))).alias("r"))
    rows = rows.select("r.*")
    out = []
    for direction in ("given", "received"):
        mine = F.col("direction") == direction
        present = F.count_if(mine) > 0
        for value, name in (("avg_rating", f"rating_{direction}"), ("votes", f"votes_{direction}")):
            entries = F.sort_array(F.collect_list(F.when(mine, F.struct("counterpart", value))))
            out.append(F.when(present, F.map_from_entries(entries)).alias(name))
        out.append(F.try_divide(F.sum(F.when(mine, F.col("rating_sum"))), F.sum(F.when(mine, F.col("votes"))))
                   .alias(f"avg_rating_{direction}"))
    return rows.groupBy("country").agg(*out)


def assemble_profiles(codes: DataFrame, stats: DataFrame, films: DataFrame) -> DataFrame:
    """One profile per code of ``codes`` from the pair statistics and film counts.

    Scalars take their defaults (0.0 and 0) when absent; maps stay null.
    """
    return (codes.select("country")
            .join(directional_profiles(stats), "country", "left")
            .join(films, "country", "left")
            .select("country", "rating_given", "rating_received", "votes_given", "votes_received",
                    F.coalesce("avg_rating_given", F.lit(0.0)).alias("avg_rating_given"),
                    F.coalesce("avg_rating_received", F.lit(0.0)).alias("avg_rating_received"),
                    F.coalesce("films", F.lit(0).cast("long")).alias("films")))


# The pair statistics as Spark SQL over a registered view ``encoded`` of
# encoded review rows (see ``sources.tables.register_views``).
PAIR_STATS_SPARK_SQL = """
SELECT user_country, movie_country,
       count(1) AS reviews,
       count(user_rating) AS votes,
       sum(user_rating) AS rating_sum,
       avg(user_rating) AS avg_rating
FROM encoded
GROUP BY user_country, movie_country
"""
