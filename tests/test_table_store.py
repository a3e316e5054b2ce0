"""Stored tables that crawls keep up to date."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from crossrate import jobs, schemas
from crossrate.plans import review_store, table_store
from crossrate.sources import profiles_json, tables
from tests.helpers import assert_same_rows, spark_rows


def films(spark, ids, name):
    return spark.createDataFrame([(str(i), name, 2000, 5.0, 1) for i in ids], schemas.CATALOG)


def names(table):
    return {r.movie_id: r["name"] for r in table.collect()}


def test_only_changed_buckets_are_written(spark, tmp_out):
    table_store.refresh(spark, tmp_out, schemas.CATALOG, films(spark, [], ""), initial=films(spark, range(300), "old"))
    found = table_store.refresh(spark, tmp_out, schemas.CATALOG, films(spark, [7, 900], "new"))
    assert names(found) == {**{str(i): "old" for i in range(300)}, "7": "new", "900": "new"}
    assert len([n for n in os.listdir(f"{tmp_out}/data/version=2") if n.startswith("bucket=")]) <= 2


def test_a_refresh_writes_only_new_rows_until_a_bucket_is_spread_widely(spark, tmp_out):
    first = [(str(i), "old", 2000, 5.0, 1) for i in range(300)] + [("7", "old", 2000, 5.0, 1), (None, "no film", 2000, 5.0, 1)]
    table_store.refresh(spark, tmp_out, schemas.CATALOG, films(spark, [], ""), initial=spark.createDataFrame(first, schemas.CATALOG))
    expected = first
    for version in range(2, 2 * table_store.VERSIONS_PER_BUCKET + 2):
        # A film that always changes, with a repeated row; one that changes once; a row without a film, which replaces nothing.
        new = [(i, f"new {version}", 2001, 6.0, 2) for i in ("7", "7", str(version + 100), None)]
        found = table_store.refresh(spark, tmp_out, schemas.CATALOG, spark.createDataFrame(new, schemas.CATALOG))
        expected = [row for row in expected if row[0] is None or row[0] not in {n[0] for n in new}] + new
        assert_same_rows(spark_rows(found), expected, f"version {version}")
        if version <= table_store.VERSIONS_PER_BUCKET:
            assert spark.read.parquet(f"{tmp_out}/data/version={version}").count() == len(new)
    buckets = spark.read.json(f"{tmp_out}/commits/version={version}").groupBy("bucket").count()
    assert buckets.agg(F.max("count")).first()[0] <= table_store.VERSIONS_PER_BUCKET


def test_a_failed_refresh_changes_and_blocks_nothing(spark, tmp_out):
    table_store.refresh(spark, tmp_out, schemas.CATALOG, films(spark, [1], "a"), initial=films(spark, [2], "b"))
    failing = films(spark, [1, 2], "c").withColumn("name", F.when(F.col("movie_id") == "2", F.raise_error(F.lit("stop"))).otherwise("c"))
    with pytest.raises(Exception, match="stop"):
        table_store.refresh(spark, tmp_out, schemas.CATALOG, failing)
    os.makedirs(f"{tmp_out}/commits/version=3")  # as a run that stopped while it committed leaves it
    assert names(table_store.read_current(spark, tmp_out, schemas.CATALOG)) == {"1": "a", "2": "b"}
    assert names(table_store.refresh(spark, tmp_out, schemas.CATALOG, films(spark, [1], "d"))) == {"1": "d", "2": "b"}
    assert table_store.committed_versions(spark, tmp_out) == [1, 4]


def test_crawls_build_on_each_other(spark, sf0001, tmp_out):
    first = spark_rows(jobs.update_map_from_crawls(spark, sf0001, tmp_out))
    with open(f"{tmp_out}/profiles.json", encoding="utf-8") as file:
        assert set(json.load(file)) == {row[0] for row in first}
    assert_same_rows(spark_rows(profiles_json.read_profiles_json(spark, f"{tmp_out}/profiles.json")), first, "object")
    # By hand: every film has the reviews of the last month that accepted any for it.
    stored = tables.film_reviews(spark, sf0001).toPandas()
    months = review_store.crawl_months(tables.crawl_pages(spark, sf0001))
    assert len(months) > 1 and sum(m.count() for m in months) == tables.crawl_pages(spark, sf0001).count()
    for month in months:
        new = review_store.crawl_plan.build_reviews(month, tables.film_catalog(spark, sf0001)).accepted.toPandas()
        stored = type(stored)({c: [*stored[~stored.movie_id.isin(new.movie_id)][c], *new[c]] for c in stored})
    current = review_store.read_current(spark, f"{tmp_out}/reviews").toPandas()
    count = ["movie_id", "timestamp_ms"]
    assert sorted(map(tuple, current[count].to_numpy())) == sorted(map(tuple, stored[count].to_numpy()))
    # the latest crawl once more changes nothing
    review_store.apply_crawls(spark, f"{tmp_out}/reviews", months[-1:], tables.film_catalog(spark, sf0001))
    assert len(review_store.read_current(spark, f"{tmp_out}/reviews").toPandas()) == len(stored)


def test_preview_equals_statistics_before_and_after(spark, sf0001, tmp_out):
    refreshed = f"{tmp_out}/after"
    for name in ("country_names", "film_reviews"):
        table = jobs.refresh_reviews_from_recrawl(spark, sf0001) if name == "film_reviews" else tables.read_table(spark, sf0001, name)
        table.write.parquet(tables.table_path(refreshed, name))
    before, after = ({(r.user_country, r.movie_country): (r.votes, r.avg_rating) for r in jobs.country_pair_stats(spark, d).collect()}
                     for d in (sf0001, refreshed))
    expected = {}
    for pair in before.keys() | after.keys():
        (old, old_mean), (new, new_mean) = before.get(pair, (0, None)), after.get(pair, (0, None))
        if old != new or old and abs(old_mean - new_mean) > 1e-9:
            expected[pair] = (old, new, old_mean, new_mean)
    found = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.preview_map_changes(spark, sf0001).collect()}
    assert found.keys() == expected.keys() and found
    assert all(found[p] == pytest.approx(expected[p]) for p in found if None not in expected[p])


def test_catalogue_refresh(spark, sf0001, tmp_out):
    new = spark_rows(jobs.build_catalog_from_pages(spark, sf0001))
    seen = {row[0] for row in new}
    kept = [r for r in spark_rows(tables.film_catalog(spark, sf0001).select(*schemas.CATALOG_COLUMNS)) if r[0] not in seen]
    for _ in range(2):
        assert_same_rows(spark_rows(jobs.refresh_catalog_from_recrawl(spark, sf0001, tmp_out)), new + kept, "catalogue")
