"""Declared schemas of the tables the jobs read and write."""

from pyspark.sql import types as T

CATALOG = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("votes", T.IntegerType()),
])

REVIEWS = T.StructType([
    T.StructField("movie_id", T.StringType()),
    T.StructField("movie_country", T.StringType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("votes", T.IntegerType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_city", T.StringType()),
    T.StructField("user_country", T.StringType()),
    T.StructField("user_rating", T.DoubleType()),
    T.StructField("rating_utility", T.DoubleType()),
    T.StructField("timestamp_ms", T.LongType()),
    T.StructField("review1", T.StringType()),
    T.StructField("review2", T.StringType()),
])

COUNTRIES = T.StructType([
    T.StructField("ord", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("iso2", T.StringType()),
    T.StructField("iso3", T.StringType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

REGIONS = T.StructType([
    T.StructField("geo_id", T.StringType()),
    T.StructField("geo_name", T.StringType()),
])

PROFILE_FIELDS = T.StructType([
    T.StructField("rating_given", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("rating_received", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("votes_given", T.MapType(T.StringType(), T.LongType())),
    T.StructField("votes_received", T.MapType(T.StringType(), T.LongType())),
    T.StructField("avg_rating_given", T.DoubleType()),
    T.StructField("avg_rating_received", T.DoubleType()),
    T.StructField("films", T.LongType()),
])

PROFILES = T.StructType([T.StructField("country", T.StringType())] + PROFILE_FIELDS.fields)

REVIEW_COLUMNS = [f.name for f in REVIEWS.fields]
CATALOG_COLUMNS = [f.name for f in CATALOG.fields]
PROFILE_COLUMNS = [f.name for f in PROFILES.fields]
