"""Every job of ``crossrate.jobs`` runs on the smallest stored tables with its declared columns."""

from __future__ import annotations

import inspect
import os

import pytest

from crossrate import jobs
from tests.conftest import data_root

COLUMNS = {
    "build_country_profiles": "country rating_given rating_received votes_given votes_received avg_rating_given "
                              "avg_rating_received films",
    "approx_films_per_country": "country films_approx",
    "extract_movie_cards": "page_id card_no movie_id rating_text votes_text title_text year_text",
    "extract_page_headers": "page_id movie_id movie_country rating_text votes_text",
    "extract_review_items": "page_id item_no movie_id movie_country rating_text votes_text user_name location_text "
                            "date_text score_text review1 review2 bar_percent useful_counts",
    "parse_card_numbers": "page_id card_no rating votes",
    "parse_header_numbers": "page_id rating votes",
    "clean_titles": "page_id card_no name year",
    "split_locations": "page_id item_no user_city user_country",
    "parse_review_dates": "page_id item_no timestamp_ms",
    "score_helpfulness": "page_id item_no rating_utility",
    "scrub_review_text": "page_id item_no review1 review2",
    "filter_valid_movies": "page_id card_no movie_id name year rating votes",
    "movie_rejects": "page_id card_no movie_id reject_reason",
    "filter_valid_reviews": "page_id item_no movie_id movie_country rating votes user_name user_city user_country "
                            "user_rating rating_utility timestamp_ms review1 review2",
    "review_rejects": "page_id item_no movie_id reject_reason",
    "build_catalog_from_pages": "movie_id name year rating votes",
    "build_reviews_from_pages": "movie_id movie_country rating votes user_name user_city user_country user_rating "
                                "rating_utility timestamp_ms review1 review2",
    "export_profiles_json": "json",
}
COLUMNS["pages_to_profiles"] = COLUMNS["build_country_profiles"]
COLUMNS["streaming_country_profiles"] = COLUMNS["build_country_profiles"]
COLUMNS["profiles_json_round_trip"] = COLUMNS["build_country_profiles"]
COLUMNS["refresh_reviews_from_recrawl"] = COLUMNS["build_reviews_from_pages"]
COLUMNS["streaming_review_extraction"] = COLUMNS["build_reviews_from_pages"]

JOBS = sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
              if fn.__module__ == jobs.__name__ and not name.startswith("_"))


@pytest.mark.parametrize("name", JOBS)
def test_job_runs(spark, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root(), "sf0.001"))
    assert df.count() >= 0
    if name in COLUMNS:
        assert df.columns == COLUMNS[name].split()


def test_json_export_is_one_object(spark):
    import json

    row = jobs.export_profiles_json(spark, os.path.join(data_root(), "odd")).collect()
    assert len(row) == 1
    obj = json.loads(row[0].json)
    assert all(set(v) == {"ratingGiven", "ratingReceived", "votesGiven", "votesReceived", "avgRatingGiven",
                          "avgRatingReceived", "films"} for v in obj.values())
