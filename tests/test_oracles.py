"""Every query with an independent DuckDB statement gives the same rows."""

from __future__ import annotations

import os

import pytest

from crossrate import jobs
from crossrate.operators import aggregates_sql, countries_sql, insights_sql, pages_sql, quality_sql, timelines_sql, views_sql
from tests.conftest import data_root
from tests.helpers import assert_matches_sql

ORACLES = {
    "country_pair_stats": aggregates_sql.COUNTRY_PAIR_STATS_SQL,
    "rating_given": aggregates_sql.RATING_GIVEN_SQL,
    "rating_received": aggregates_sql.RATING_RECEIVED_SQL,
    "votes_given": aggregates_sql.VOTES_GIVEN_SQL,
    "votes_received": aggregates_sql.VOTES_RECEIVED_SQL,
    "avg_rating_given": aggregates_sql.AVG_RATING_GIVEN_SQL,
    "avg_rating_received": aggregates_sql.AVG_RATING_RECEIVED_SQL,
    "films_per_country": aggregates_sql.FILMS_PER_COUNTRY_SQL,
    "country_names_observed": countries_sql.COUNTRY_NAMES_OBSERVED_SQL,
    "resolve_country_codes": countries_sql.RESOLVE_COUNTRY_CODES_SQL,
    "encode_countries": countries_sql.ENCODE_COUNTRIES_SQL,
    "country_codes": countries_sql.COUNTRY_CODES_SQL,
    "unmatched_country_names": countries_sql.UNMATCHED_COUNTRY_NAMES_SQL,
    "ambiguous_country_names": countries_sql.AMBIGUOUS_COUNTRY_NAMES_SQL,
    "validate_country_dimension": countries_sql.VALIDATE_COUNTRY_DIMENSION_SQL,
    "classify_pages": pages_sql.CLASSIFY_PAGES_SQL,
    "successful_page_runs": pages_sql.SUCCESSFUL_PAGE_RUNS_SQL,
    "crawl_run_summary": pages_sql.CRAWL_RUN_SUMMARY_SQL,
    "unanswered_urls": pages_sql.UNANSWERED_URLS_SQL,
    "catalog_review_pages": pages_sql.CATALOG_REVIEW_PAGES_SQL,
    "country_slice": views_sql.COUNTRY_SLICE_SQL,
    "map_layer": views_sql.MAP_LAYER_SQL,
    "color_layer": views_sql.COLOR_LAYER_SQL,
    "label_layer": views_sql.LABEL_LAYER_SQL,
    "publish_map_layers": views_sql.PUBLISH_MAP_LAYERS_SQL,
    "country_summary": views_sql.COUNTRY_SUMMARY_SQL,
    "map_coverage": views_sql.MAP_COVERAGE_SQL,
    "catalog_coverage": quality_sql.CATALOG_COVERAGE_SQL,
    "duplicate_catalog_films": quality_sql.DUPLICATE_CATALOG_FILMS_SQL,
    "repeated_review_blocks": quality_sql.REPEATED_REVIEW_BLOCKS_SQL,
    "catalog_csv_round_trip": quality_sql.CATALOG_ROWS_SQL,
    "load_or_build_catalog": quality_sql.CATALOG_ROWS_SQL,
    "country_rating_bias": insights_sql.COUNTRY_RATING_BIAS_SQL,
    "reviews_per_year": insights_sql.REVIEWS_PER_YEAR_SQL,
    "top_counterparts": insights_sql.TOP_COUNTERPARTS_SQL,
    "country_pair_significance": insights_sql.COUNTRY_PAIR_SIGNIFICANCE_SQL,
    "film_country_trend": insights_sql.FILM_COUNTRY_TREND_SQL,
    "build_country_profiles": aggregates_sql.BUILD_COUNTRY_PROFILES_SQL,
    "streaming_country_profiles": aggregates_sql.BUILD_COUNTRY_PROFILES_SQL,
    "profiles_json_round_trip": aggregates_sql.BUILD_COUNTRY_PROFILES_SQL,
    "country_map_view": views_sql.COUNTRY_MAP_VIEW_SQL,
    "crawl_worklist": pages_sql.CRAWL_WORKLIST_SQL,
    "page_history": timelines_sql.PAGE_HISTORY_SQL,
    "reviewer_country_drift": timelines_sql.REVIEWER_COUNTRY_DRIFT_SQL,
    "review_bursts": timelines_sql.REVIEW_BURSTS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_oracle(spark, folder, name):
    data_dir = os.path.join(data_root(), folder)
    assert_matches_sql(getattr(jobs, name)(spark, data_dir), data_dir, ORACLES[name], f"{folder}/{name}")
