"""CSV and JSON files: exact round trips of awkward values."""

from __future__ import annotations

import json
import os

from crossrate import schemas
from crossrate.plans import profiles as prof
from crossrate.sources import csv_files, profiles_json
from tests.helpers import assert_same_rows, spark_rows

# Made-up review rows with the values a text export must survive.
AWKWARD_REVIEWS = [
    ("1", "España", 7.4, 12, "u|1", "A|B", "México", 9.0, 80.0, 1267747200000, 'dijo "hola", y|fin', "back\\"),
    ("2", "-", 5.0, 3, "  padded  ", " x ", None, None, 0.0, 0, "line\nbreak", None),
    ("3", "Ñandía", 1.0, 0, "", "", "", 10.0, 75000.0, -86400000, "", "ü" * 10000),
]


def test_reviews_export_round_trip(spark, tmp_out):
    df = spark.createDataFrame(AWKWARD_REVIEWS, schemas.REVIEWS)
    path = os.path.join(tmp_out, "reviews")
    csv_files.write_reviews_csv(df, path)
    csv_files.write_reviews_csv(df, path, mode="overwrite")
    back = csv_files.read_reviews_csv(spark, path)
    assert back.schema.simpleString() == schemas.REVIEWS.simpleString()
    expected = [tuple(None if v == "" else v for v in row) for row in AWKWARD_REVIEWS]
    assert_same_rows(spark_rows(back), expected, "reviews export")


def test_reviews_export_binds_by_header_name(spark, tmp_out):
    path = os.path.join(tmp_out, "shuffled")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("votes|userRating|id|review2|review1|user|userCity|userCountry|movieCountry|rating|"
                 "ratingUtility|timestamp\n")
        fh.write('7|8.0|42|"a|b"|""""|nick|City||Castelia|6.5|10.0|1000\n')
    row = csv_files.read_reviews_csv(spark, path).collect()[0]
    assert tuple(row) == ("42", "Castelia", 6.5, 7, "nick", "City", None, 8.0, 10.0, 1000, '"', "a|b")


def test_catalog_round_trip(spark, tmp_out):
    rows = [("1", 'Say "hi". & bye', 2004, 7.4, 12345), ("1", "Ñu" * 500, 1999, 5.0, 0), ("", "x\\", 2000, 1.0, 1),
            ("7", "  padded title ", 2001, 2.0, 2), ("8", "", 2002, 3.0, 3)]
    df = spark.createDataFrame(rows, schemas.CATALOG)
    path = os.path.join(tmp_out, "catalog")
    csv_files.write_catalog_csv(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read()
                   for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text.startswith('"movieId","name","rating","votes","year"')
    back = csv_files.read_catalog_csv(spark, path)
    assert_same_rows(spark_rows(back), rows, "catalog")


def test_countries_file(spark, tmp_out):
    path = os.path.join(tmp_out, "countries.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("nombre, iso2, iso3\nAlemania, DE, DEU\n España , ES , ESP\nSabria Baja, SL,  SL\n")
    got = [tuple(r) for r in csv_files.read_countries_csv(spark, path).orderBy("ord").collect()]
    assert got == [(1, "Alemania", "DE", "DEU"), (2, "España", "ES", "ESP"), (3, "Sabria Baja", "SL", "SL")]


def test_profiles_json_keeps_null_maps(spark, tmp_out):
    dim = spark.createDataFrame([(1, "Aland", "AL", "ALA"), (2, "Borduria", "BO", "BOR")], schemas.COUNTRIES)
    reviews = spark.createDataFrame([("1", "Aland", "Borduria", 7.0), ("2", "Aland", "Borduria", None)],
                                    "movie_id string, movie_country string, user_country string, user_rating double")
    profiles = prof.build_country_profiles(reviews, dim)
    path = os.path.join(tmp_out, "profiles")
    profiles_json.write_profiles_json(profiles, path)
    parts = [f for f in os.listdir(path) if f.startswith("part-")]
    assert len(parts) == 1
    obj = json.loads(open(os.path.join(path, parts[0]), encoding="utf-8").read())
    assert obj["ALA"]["ratingGiven"] is None and obj["BOR"]["ratingReceived"] is None
    assert obj["ALA"]["ratingReceived"] == {"BOR": 7.0} and obj["BOR"]["films"] == 0
    back = profiles_json.read_profiles_json(spark, path)
    assert back.schema.simpleString() == schemas.PROFILES.simpleString()
    assert_same_rows(spark_rows(back), spark_rows(profiles), "profiles json")
