"""Laws of the jobs over the stored tables, and the shape of the flagship plan."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from crossrate.operators import cleaning, countries as ctry, extract
from crossrate.plans import crawl as crawl_plan
from crossrate.plans import profiles as prof
from crossrate.sources import tables
from tests.helpers import assert_same_rows, spark_rows


@pytest.fixture
def inputs(spark, odd):
    return tables.film_reviews(spark, odd), tables.country_names(spark, odd)


def test_profiles_do_not_depend_on_partitioning(spark, inputs):
    reviews, dim = inputs
    one = prof.build_country_profiles(reviews, dim)
    many = prof.build_country_profiles(reviews.repartition(13, "user_rating"), dim)
    assert_same_rows(spark_rows(many), spark_rows(one), "repartitioned")


def test_weighted_means_and_vote_totals(spark, inputs):
    reviews, dim = inputs
    stats = prof.country_statistics(reviews, dim)
    rows = stats.stats.collect()
    assert sum(r.votes for r in rows) == reviews.filter(F.col("user_rating").isNotNull()).count()
    assert sum(r.reviews for r in rows) == reviews.count()
    profiles = {r.country: r for r in stats.profiles().collect()}
    for code, p in profiles.items():
        if p.votes_given:
            total = sum(p.votes_given.values())
            weighted = sum(p.rating_given[k] * v for k, v in p.votes_given.items() if v)
            assert p.avg_rating_given == pytest.approx(weighted / total)


def test_encoding_keeps_every_row(spark, inputs):
    reviews, dim = inputs
    mapping = ctry.resolve_country_codes(ctry.country_names_observed(reviews), dim)
    usage = ctry.name_usage(reviews)
    baseline = spark_rows(ctry.encode_countries(reviews, mapping, broadcastable=True))
    assert len(baseline) == reviews.count()
    for variant in (dict(broadcastable=False), dict(broadcastable=False, usage=usage)):
        assert_same_rows(spark_rows(ctry.encode_countries(reviews, mapping, **variant)), baseline, str(variant))
    assert ctry.hot_names(usage, "user_rows").count() >= 1


def test_accepted_plus_rejected_is_everything(spark, odd):
    crawl = tables.crawl_pages(spark, odd)
    runs = crawl_plan.kept_runs(crawl)
    cards = extract.extract_movie_cards(crawl, runs)
    good, bad = cleaning.filter_valid_movies(cards)
    keys = sorted(tuple(r) for r in cards.select("page_id", "card_no").collect())
    assert sorted(tuple(r) for r in good.select("page_id", "card_no").union(bad.select("page_id", "card_no"))
                  .collect()) == keys
    items = extract.review_items(extract.parse_review_pages(crawl, runs))
    good, bad = cleaning.filter_valid_reviews(items)
    keys = sorted(tuple(r) for r in items.select("page_id", "item_no").collect())
    assert sorted(tuple(r) for r in good.select("page_id", "item_no").union(bad.select("page_id", "item_no"))
                  .collect()) == keys


def test_results_ignore_session_time_zone(spark, odd):
    crawl = tables.crawl_pages(spark, odd)
    before = spark_rows(crawl_plan.build_reviews(crawl, tables.film_catalog(spark, odd)).accepted)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        after = spark_rows(crawl_plan.build_reviews(crawl, tables.film_catalog(spark, odd)).accepted)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert_same_rows(after, before, "time zone")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_fact_scan_is_pruned_and_has_no_python(spark, inputs):
    reviews, _ = inputs
    plan = plan_text(prof.review_rollup(reviews))
    assert "ReadSchema: struct<movie_id:string,movie_country:string,user_country:string,user_rating:double>" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonMapInArrow", "MapInPandas"):
        assert python_node not in plan


def test_containment_join_never_sees_the_facts(spark, inputs):
    reviews, dim = inputs
    stats = prof.country_statistics(reviews, dim)
    plan = plan_text(stats.profiles())
    assert "film_reviews" not in plan
    matches_plan = plan_text(ctry.country_name_matches(ctry.country_names_observed(reviews), dim))
    assert "BroadcastNestedLoopJoin" in matches_plan
    assert matches_plan.count("film_reviews") == 1


def test_approximate_film_counts_stay_within_bound(spark, any_dir):
    reviews, dim = tables.film_reviews(spark, any_dir), tables.country_names(spark, any_dir)
    exact = {r.country: r.films for r in prof.country_statistics(reviews, dim).films().collect()}
    approx = {r.country: r.films_approx for r in prof.approx_films_per_country(reviews, dim).collect()}
    assert set(approx) == set(exact)
    for code, films in exact.items():
        if films <= 10:
            assert approx[code] == films
        else:
            assert abs(approx[code] - films) <= 0.1 * films


def test_approximate_film_counts_on_many_films(spark):
    dim = spark.createDataFrame([(1, "Aland", "AL", "ALA")], "ord int, name string, iso2 string, iso3 string")
    reviews = spark.range(0, 200_000).select(
        F.lit("Aland").alias("movie_country"), F.lit("Aland").alias("user_country"),
        (F.col("id") % 50_000).cast("string").alias("movie_id"), F.lit(5.0).alias("user_rating"))
    got = prof.approx_films_per_country(reviews, dim).collect()[0].films_approx
    assert abs(got - 50_000) <= 5_000


def test_sql_over_registered_views_matches_dataframe_plan(spark, inputs):
    reviews, dim = inputs
    mapping = ctry.resolve_country_codes(ctry.country_names_observed(reviews), dim)
    tables.register_views(spark, encoded=reviews)
    tables.register_views(spark, encoded=ctry.encode_countries(reviews, mapping))
    from crossrate.operators import aggregates as agg

    via_sql = spark.sql(agg.PAIR_STATS_SPARK_SQL)
    via_frames = prof.country_statistics(reviews, dim).stats
    assert_same_rows(spark_rows(via_sql), spark_rows(via_frames), "sql views")


def test_repeated_blocks_both_plans_agree(spark, odd):
    from crossrate.operators import quality

    reviews = tables.film_reviews(spark, odd)
    fast = spark_rows(quality.repeated_review_blocks(reviews))
    exact = spark_rows(quality.repeated_review_blocks(reviews, max_candidates=0))
    assert_same_rows(fast, exact, "repeated blocks")
    assert fast


def test_repeated_blocks_null_positions_and_collisions(spark):
    from crossrate import schemas
    from crossrate.operators import quality

    rows = [("1", "A", 1.0, 1, "u", None, "x", 5.0, 0.0, 0, "t", None),
            ("1", "A", 1.0, 1, "u", "x", None, 5.0, 0.0, 0, "t", None),
            ("1", "A", 1.0, 1, "u", "x", None, 5.0, 0.0, 0, "t", None),
            ("2", "B", 1.0, 1, "u", None, None, None, 0.0, 0, None, None),
            ("2", "B", 1.0, 1, "u", None, None, None, 0.0, 0, None, None),
            ("3", "C", 1.0, 1, "u", "c", "d", 1.0, 0.0, 0, "t", "s")]
    df = spark.createDataFrame(rows, schemas.REVIEWS)
    got = sorted(tuple(r) for r in quality.repeated_review_blocks(df).collect())
    assert got == [("1", 3, 2), ("2", 2, 1)]
