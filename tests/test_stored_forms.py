"""Tables stored as one file or as a folder, stored state, and long region lists."""

from __future__ import annotations

import os
import shutil

from crossrate import jobs, schemas
from crossrate.plans import crawl
from crossrate.sources import csv_files, tables
from tests.helpers import assert_same_rows, spark_rows


def as_folders(spark, source: str, target: str, names: list[str]) -> None:
    for name in names:
        tables.read_table(spark, source, name).coalesce(1).write.parquet(tables.table_path(target, name))


def test_streams_read_folder_tables(spark, sf0001, tmp_out):
    as_folders(spark, sf0001, tmp_out, ["film_reviews", "country_names", "crawl_pages", "film_catalog"])
    expected = spark_rows(jobs.build_country_profiles(spark, sf0001))
    assert expected
    assert_same_rows(spark_rows(jobs.streaming_country_profiles(spark, tmp_out)), expected, "profiles")
    reviews = spark_rows(jobs.build_reviews_from_pages(spark, sf0001))
    assert reviews
    assert_same_rows(spark_rows(jobs.streaming_review_extraction(spark, tmp_out)), reviews, "reviews")


def test_stored_catalogue_counts_when_complete(spark, tmp_out):
    path = os.path.join(tmp_out, "catalog")
    os.makedirs(path)  # as an interrupted write leaves it
    assert crawl.stored_table(spark, path, csv_files.read_catalog_csv) is None
    csv_files.write_catalog_csv(spark.createDataFrame([], schemas.CATALOG), path)
    assert crawl.stored_table(spark, path, csv_files.read_catalog_csv).count() == 0


def test_catalogue_is_rebuilt_after_an_interrupted_write(spark, sf0001, tmp_out):
    as_folders(spark, sf0001, tmp_out, ["crawl_pages"])
    os.makedirs(tables.table_path(tmp_out, "film_catalog"))
    expected = spark_rows(jobs.build_catalog_from_pages(spark, sf0001))
    for _ in range(2):  # built, then read back
        assert_same_rows(spark_rows(jobs.load_or_build_catalog(spark, tmp_out)), expected, "catalogue")


def test_catalogue_folder_without_success_file_is_reused(spark, sf0001, tmp_out):
    path = tables.table_path(tmp_out, "film_catalog")
    os.makedirs(path)
    shutil.copy(tables.table_path(sf0001, "film_catalog"), f"{path}/part-0.parquet")
    as_folders(spark, sf0001, tmp_out, ["crawl_pages"])
    expected = spark_rows(tables.film_catalog(spark, sf0001))
    assert_same_rows(spark_rows(jobs.load_or_build_catalog(spark, tmp_out)), expected, "catalogue")
    assert os.listdir(path) == ["part-0.parquet"] and len(os.listdir(tmp_out)) == 2  # nothing was built
    os.makedirs(f"{path}/_temporary")  # as an interrupted write leaves it
    assert crawl.stored_table(spark, path, csv_files.read_catalog_csv) is None


def test_titles_like_markers_survive(spark, tmp_out):
    rows = [("1", title, 2000, 5.0, 1) for title in ("\\N", "", "NULL", '"', " a ")]
    csv_files.write_catalog_csv(spark.createDataFrame(rows, schemas.CATALOG), f"{tmp_out}/catalog")
    assert sorted(r.name for r in csv_files.read_catalog_csv(spark, f"{tmp_out}/catalog").collect()) == sorted(r[1] for r in rows)
