"""The hand-derived profile case: containment, first match, nulls and the '' code."""

from __future__ import annotations

import pytest

from crossrate.operators import aggregates as agg
from crossrate.operators import countries as ctry
from crossrate.plans import profiles as prof

DIMENSION = [
    (1, "Alemania", "DE", "DEU"),
    (2, "España", "ES", "ESP"),
    (3, "Estados Unidos de América", "US", "USA"),
    (4, "Guinea-Bissau", "GW", "GNB"),
    (5, "Islas Vírgenes de los Estados Unidos", "VI", "VIR"),
    (6, "México", "MX", "MEX"),
    (7, "Países Bajos (Holanda)", "NL", "NLD"),
    (8, "Alemania del Oeste (RFA)", "DE", "DEU"),
]

REVIEWS = [
    ("1", "España", "España", 8.0),
    ("1", "España", "España", 6.0),
    ("1", "España", "México", 9.0),
    ("2", "Estados Unidos", "España", 4.0),
    ("2", "Estados Unidos", None, 10.0),
    ("3", "Alemania", "Holanda)", 7.0),
    ("4", "Alemania del Oeste (RFA)", "México", 5.0),
    ("5", "-", "España", 3.0),
    ("6", "Atlántida", "México", 1.0),
]

EXPECTED = {
    "": ({"USA": 10.0}, {"MEX": 1.0}, {"USA": 1}, {"MEX": 1}, 10.0, 1.0, 1),
    "DEU": (None, {"MEX": 5.0, "NLD": 7.0}, None, {"MEX": 1, "NLD": 1}, 0.0, 6.0, 2),
    "ESP": ({"ESP": 7.0, "GNB": 3.0, "USA": 4.0}, {"ESP": 7.0, "MEX": 9.0},
            {"ESP": 2, "GNB": 1, "USA": 1}, {"ESP": 2, "MEX": 1}, 5.25, 23 / 3, 1),
    "GNB": (None, {"ESP": 3.0}, None, {"ESP": 1}, 0.0, 3.0, 1),
    "MEX": ({"": 1.0, "DEU": 5.0, "ESP": 9.0}, None, {"": 1, "DEU": 1, "ESP": 1}, None, 5.0, 0.0, 0),
    "NLD": ({"DEU": 7.0}, None, {"DEU": 1}, None, 7.0, 0.0, 0),
    "USA": (None, {"": 10.0, "ESP": 4.0}, None, {"": 1, "ESP": 1}, 0.0, 7.0, 1),
}


@pytest.fixture
def inputs(spark):
    dim = spark.createDataFrame(DIMENSION, "ord int, name string, iso2 string, iso3 string")
    reviews = spark.createDataFrame(REVIEWS, "movie_id string, movie_country string, user_country string, "
                                             "user_rating double")
    return reviews, dim


def as_dict(df):
    return {r.country: tuple(r)[1:] for r in df.collect()}


def test_profiles_match_hand_derived_values(inputs):
    reviews, dim = inputs
    got = as_dict(prof.build_country_profiles(reviews, dim))
    assert set(got) == set(EXPECTED)
    for code, expected in EXPECTED.items():
        actual = got[code]
        for a, e in zip(actual, expected):
            if isinstance(e, float):
                assert a == pytest.approx(e)
            else:
                assert a == e, (code, actual, expected)


def test_without_unmatched_review_the_empty_code_disappears(spark, inputs):
    reviews, dim = inputs
    fewer = reviews.filter("movie_id <> '6'")
    got = as_dict(prof.build_country_profiles(fewer, dim))
    assert "" not in got
    assert got["MEX"][4] == pytest.approx(7.0)
    assert "" in got["USA"][1]


def test_first_match_and_missing_marker(spark, inputs):
    reviews, dim = inputs
    names = ctry.country_names_observed(reviews)
    mapping = {r.name: r.code for r in ctry.resolve_country_codes(names, dim).collect()}
    assert mapping["Estados Unidos"] == "USA"
    assert mapping["-"] == "GNB"
    assert mapping["Holanda)"] == "NLD"
    assert mapping["Atlántida"] == ""
    without_marker = {r.name: r.code for r in ctry.resolve_country_codes(names, dim, missing=("-",)).collect()}
    assert without_marker["-"] == ""


def test_substring_join_matches_nested_loop_join(spark, inputs):
    reviews, dim = inputs
    names = ctry.country_names_observed(reviews)
    small = sorted(tuple(r) for r in ctry.country_name_matches(names, dim).collect())
    large = sorted(tuple(r) for r in ctry.country_name_matches(names, dim, max_nested_loop_rows=0).collect())
    assert small == large


def test_literal_containment_of_wildcards_and_quotes(spark):
    dim = spark.createDataFrame([(1, "A_B", "AB", "ABX"), (2, "100%", "CI", "CIE"), (3, "O'Hara", "OH", "OHR")],
                                "ord int, name string, iso2 string, iso3 string")
    names = spark.createDataFrame([("_",), ("A%B",), ("%",), ("'",), ("AxB",)], "name string")
    got = {r.name: r.code for r in ctry.resolve_country_codes(names, dim).collect()}
    assert got == {"_": "ABX", "A%B": "", "%": "CIE", "'": "OHR", "AxB": ""}


def test_all_null_scores_give_null_mean_and_zero_votes(spark):
    dim = spark.createDataFrame([(1, "Aland", "AL", "ALA")], "ord int, name string, iso2 string, iso3 string")
    reviews = spark.createDataFrame([("1", "Aland", "Aland", None), ("1", "Aland", "Aland", None)],
                                    "movie_id string, movie_country string, user_country string, user_rating double")
    stats = prof.country_statistics(reviews, dim)
    row = stats.stats.collect()[0]
    assert (row.reviews, row.votes, row.rating_sum, row.avg_rating) == (2, 0, None, None)
    profile = stats.profiles().collect()[0]
    assert profile.rating_given == {"ALA": None}
    assert profile.votes_given == {"ALA": 0}
    assert profile.avg_rating_given == 0.0
    assert profile.films == 1


def test_pair_views_are_transposes(spark, inputs):
    reviews, dim = inputs
    stats = prof.country_statistics(reviews, dim).stats
    given = {(r.country, r.counterpart): r.avg_rating for r in agg.rating_given(stats).collect()}
    received = {(r.counterpart, r.country): r.avg_rating for r in agg.rating_received(stats).collect()}
    assert given == received
    assert sum(r.votes for r in agg.votes_given(stats).collect()) == len(REVIEWS)
