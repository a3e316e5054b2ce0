"""Jobs read each input row once, size checks included."""

from __future__ import annotations

import pytest

from crossrate import schemas
from crossrate.operators import insights, pages
from crossrate.plans import crawl as crawl_plan
from crossrate.plans import profiles as prof
from crossrate.plans import table_store
from crossrate.sources import tables


def counted(df):
    """``df`` with an accumulator that counts how many rows were read from it."""
    rows = df.sparkSession.sparkContext.accumulator(0)

    def passed(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    return df.mapInArrow(passed, df.schema), rows


@pytest.mark.parametrize("analysis", [insights.country_rating_bias, insights.reviews_per_year,
                                      insights.country_pair_significance, prof.build_country_profiles])
def test_reviews_are_read_once(spark, odd, analysis):
    reviews, rows = counted(tables.film_reviews(spark, odd))
    assert analysis(reviews, tables.country_names(spark, odd)).collect()
    assert rows.value == tables.film_reviews(spark, odd).count()


def test_film_trend_reads_reviews_and_catalogue_once(spark, odd):
    reviews, review_rows = counted(tables.film_reviews(spark, odd))
    catalog, catalog_rows = counted(tables.film_catalog(spark, odd))
    assert insights.film_country_trend(reviews, catalog, tables.country_names(spark, odd)).collect()
    assert review_rows.value == tables.film_reviews(spark, odd).count()
    assert catalog_rows.value == tables.film_catalog(spark, odd).count()


@pytest.mark.parametrize("report", [crawl_plan.kept_runs, lambda p: pages.crawl_run_summary(pages.classify_pages(p))])
def test_pages_are_read_once(spark, odd, report):
    crawl, rows = counted(tables.crawl_pages(spark, odd).drop("html"))
    assert report(crawl).collect()
    assert rows.value == tables.crawl_pages(spark, odd).count()


def test_a_refresh_reads_the_new_rows_once_for_their_films_and_once_to_store_them(spark, tmp_out):
    films = spark.createDataFrame([("1", "a", 2000, 5.0, 1), ("1", "a", 2000, 5.0, 1), (None, "b", 2001, 6.0, 2)], schemas.CATALOG)
    for expected in (3, 4):  # a row without a film replaces nothing, so it is added again
        new, rows = counted(films)
        assert table_store.refresh(spark, tmp_out, schemas.CATALOG, new, initial=films.limit(0)).count() == expected
        assert rows.value == 2 * films.count()


def test_equal_scores_do_not_deviate(spark):
    reviews = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 'Aldoria', 'Aldoria (norte)') AS user_country", "'Castelia' AS movie_country", "7.3D AS user_rating")
    countries = spark.createDataFrame([(1, "Aldoria", "AL", "ALD"), (2, "Aldoria (norte)", "AL", "ALD"),
                                       (3, "Castelia", "CA", "CAS")], "ord int, name string, iso2 string, iso3 string")
    (row,) = insights.country_pair_significance(reviews, countries).collect()
    assert (row.votes, row.avg_rating, row.stddev, row.ci_half_width) == (30_000, 7.3, 0.0, 0.0)
