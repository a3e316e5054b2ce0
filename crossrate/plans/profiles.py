"""Review facts -> country profiles, the flagship job.

The review table is read once.  A single grouping-sets aggregate reduces it
to two small tables keyed by the *raw* country names:

* per (user_country, movie_country): rows, votes and score sum;
* per (movie_country, movie_id): the reviewed films.

Partial aggregation collapses hot films and hot countries before the
shuffle, so skew in the facts never reaches a single task.  The reduced
roll-up is checkpointed; name resolution, encoding and every aggregate after
it touch only the reduced rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate.operators import aggregates as agg
from crossrate.operators import countries as ctry
from crossrate.operators.sizing import fits_broadcast
from crossrate.session import checkpointed
from crossrate.sources import csv_files, profiles_json

# grouping_id() values of the two grouping sets over
# (user_country, movie_country, movie_id): a set bit marks a column left out.
PAIR_SET = 1
FILM_SET = 4
GROUPINGS = {PAIR_SET: ["user_country", "movie_country"], FILM_SET: ["movie_country", "movie_id"]}


def review_rollup(reviews: DataFrame, groupings: tuple[int, ...] = (PAIR_SET, FILM_SET)) -> DataFrame:
    """One pass over the facts: pair partials and film keys by raw names, or only one of the two."""
    return (reviews
            .groupingSets([GROUPINGS[g] for g in groupings], "user_country", "movie_country", "movie_id")
            .agg(F.grouping_id().alias("grouping"),
                 F.count(F.lit(1)).alias("reviews"),
                 F.count("user_rating").alias("votes"),
                 F.sum("user_rating").alias("rating_sum")))


@dataclass
class CountryStatistics:
    """The reduced, encoded inputs every profile-level query derives from."""

    mapping: DataFrame      # name, code: one row per observed name
    stats: DataFrame        # country_pair_stats over codes
    film_keys: DataFrame    # movie_country (code), movie_id; repeats possible

    @property
    def codes(self) -> DataFrame:
        return ctry.country_codes(self.mapping)

    def films(self) -> DataFrame:
        return agg.films_per_country(self.film_keys)

    def profiles(self) -> DataFrame:
        return agg.assemble_profiles(self.codes, self.stats, self.films())


def country_statistics(reviews: DataFrame, countries: DataFrame, missing: tuple[str, ...] = (),
                       checkpoint: bool = True,
                       groupings: tuple[int, ...] = (PAIR_SET, FILM_SET)) -> CountryStatistics:
    """Reduce the facts once and encode the reduced rows with country codes.

    A caller that needs only the pair statistics or only the film keys names
    its grouping; the other part of the result is then empty.
    """
    rollup = review_rollup(reviews, groupings)
    if checkpoint:
        rollup = checkpointed(rollup)
    return statistics_from_rollup(rollup, countries, missing, checkpoint)


def statistics_from_rollup(rollup: DataFrame, countries: DataFrame, missing: tuple[str, ...] = (),
                           checkpoint: bool = True) -> CountryStatistics:
    """Encode roll-up rows (of one or many ``review_rollup`` results) with country codes.

    Roll-ups of disjoint parts of the facts may simply be unioned: pair
    partials are summed and film keys de-duplicated downstream.
    """
    raw_pairs = (rollup.filter(F.col("grouping") == PAIR_SET)
                 .select("user_country", "movie_country", "reviews", "votes", "rating_sum"))
    raw_films = rollup.filter(F.col("grouping") == FILM_SET).select("movie_country", "movie_id")
    mapping = ctry.resolve_country_codes(ctry.country_names_observed(rollup), countries, missing)
    if checkpoint:
        mapping = checkpointed(mapping)
    small = fits_broadcast(mapping)
    pairs = ctry.encode_countries(raw_pairs, mapping, broadcastable=small)
    film_keys = ctry.encode_column(raw_films, "movie_country", mapping, small)
    return CountryStatistics(mapping=mapping, stats=agg.country_pair_stats(pairs), film_keys=film_keys)


def build_country_profiles(reviews: DataFrame, countries: DataFrame, missing: tuple[str, ...] = ()) -> DataFrame:
    """Per country code: the maps and means it gives and receives, and its film count."""
    return country_statistics(reviews, countries, missing).profiles()


def profiles_from_files(spark: SparkSession, reviews_csv: str, countries_csv: str, output: str) -> DataFrame:
    """Country profiles of a review export and a country file, written as one JSON object to the file ``output``.

    An earlier object there is replaced.  Returns the profiles as read back from the file.
    """
    profiles = checkpointed(build_country_profiles(csv_files.read_reviews_csv(spark, reviews_csv),
                                                   csv_files.read_countries_csv(spark, countries_csv)))
    profiles_json.publish_profiles_json(profiles, output)
    return profiles_json.read_profiles_json(spark, output)


def approx_films_per_country(reviews: DataFrame, countries: DataFrame, missing: tuple[str, ...] = ()) -> DataFrame:
    """Approximate distinct films per film code without an exact distinct.

    Sketches are built per raw film-country name straight from the facts
    (merged map-side, so the shuffle carries one small sketch per name and
    task), then unioned per code.  Every code of a film-country name gets a
    row, the ``''`` code included.
    """
    sketches = checkpointed(agg.film_sketches(reviews.select("movie_country", "movie_id")))
    names = sketches.select(F.col("movie_country").alias("name")).filter(
        F.col("name").isNotNull() & (F.col("name") != ""))
    mapping = ctry.resolve_country_codes(names, countries, missing)
    encoded = ctry.encode_column(sketches, "movie_country", mapping, fits_broadcast(mapping))
    return agg.approx_films_per_country(encoded)
