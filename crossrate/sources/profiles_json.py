"""The published profiles: one JSON object keyed by country code.

``{"ESP": {"ratingGiven": {...} | null, "ratingReceived": ..., "votesGiven":
..., "votesReceived": ..., "avgRatingGiven": 5.25, "avgRatingReceived": 7.6,
"films": 1}, ...}``

The object has one entry per country code and each map at most one entry
per code, so its size is bounded by the square of the dimension size, not
by the number of reviews; that bound is what lets it be assembled and
written as a single file by one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crossrate.sources.tables import replace_file

# Profile columns and their JSON field names.
JSON_FIELDS = [("rating_given", "ratingGiven"), ("rating_received", "ratingReceived"),
               ("votes_given", "votesGiven"), ("votes_received", "votesReceived"),
               ("avg_rating_given", "avgRatingGiven"), ("avg_rating_received", "avgRatingReceived"),
               ("films", "films")]

PROFILE_JSON_TYPE = T.MapType(T.StringType(), T.StructType([
    T.StructField("ratingGiven", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("ratingReceived", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("votesGiven", T.MapType(T.StringType(), T.LongType())),
    T.StructField("votesReceived", T.MapType(T.StringType(), T.LongType())),
    T.StructField("avgRatingGiven", T.DoubleType()),
    T.StructField("avgRatingReceived", T.DoubleType()),
    T.StructField("films", T.LongType()),
]))


def profiles_json(profiles: DataFrame) -> DataFrame:
    """One row, column ``json``: the whole profiles object as text.

    Null maps are written as JSON null, not left out.
    """
    entry = F.concat(
        F.to_json(F.array("country")).substr(F.lit(2), F.length(F.to_json(F.array("country"))) - 2),
        F.lit(":"),
        F.to_json(F.struct(*[F.col(c).alias(name) for c, name in JSON_FIELDS]), {"ignoreNullFields": "false"}))
    entries = profiles.select(F.col("country"), entry.alias("entry"))
    return entries.agg(
        F.concat(F.lit("{"), F.concat_ws(",", F.transform(
            F.sort_array(F.collect_list(F.struct("country", "entry"))), lambda e: e["entry"])),
                 F.lit("}")).alias("json"))


def write_profiles_json(profiles: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the profiles object as a single UTF-8 JSON text file under ``path``."""
    profiles_json(profiles).coalesce(1).write.mode(mode).text(path)


def publish_profiles_json(profiles: DataFrame, path: str) -> None:
    """Write the profiles object as the file ``path``, in place of an earlier one.

    The new file is written beside it and takes its place when it is complete;
    readers never meet half an object.
    """
    spark = profiles.sparkSession
    beside = f"{path.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"
    write_profiles_json(profiles, beside, mode="errorifexists")
    replace_file(spark, beside, path)


def read_profiles_json(spark: SparkSession, path: str) -> DataFrame:
    """Load a profiles object back as one row per country with typed columns."""
    text = spark.read.text(path, wholetext=True)
    parsed = text.select(F.explode(F.from_json("value", PROFILE_JSON_TYPE)).alias("country", "p"))
    return parsed.select("country", *[F.col(f"p.{name}").alias(c) for c, name in JSON_FIELDS])
