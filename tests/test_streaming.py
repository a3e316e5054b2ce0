"""Streams give the batch results whatever the batch boundaries, across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from crossrate.plans import crawl as crawl_plan
from crossrate.plans import profiles as prof
from crossrate.sources import tables
from crossrate.streaming import profiles as stream_profiles
from crossrate.streaming import reviews as stream_reviews
from tests.helpers import assert_same_rows, spark_rows


def split_into_files(df, folder: str, key: str, parts: int) -> None:
    """Write ``df`` as ``parts`` files in ``key`` order, one write per file so they arrive in order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(
            os.path.join(folder, f"chunk-{i:03d}"))


def chunk_files(folder: str) -> list[str]:
    out = []
    for chunk in sorted(os.listdir(folder)):
        out += [os.path.join(folder, chunk, f) for f in os.listdir(os.path.join(folder, chunk))
                if f.endswith(".parquet")]
    return out


@pytest.fixture
def odd_dir(odd):
    return odd


def test_profiles_stream_with_restart(spark, odd_dir, tmp_out):
    reviews = tables.film_reviews(spark, odd_dir)
    reviews = reviews.withColumn("_row", F.monotonically_increasing_id())
    staged = os.path.join(tmp_out, "staged")
    split_into_files(reviews, staged, "_row", 4)
    incoming = os.path.join(tmp_out, "incoming")
    os.makedirs(incoming)
    files = chunk_files(staged)
    root = os.path.join(tmp_out, "state")
    for stage in (files[:2], files[2:]):
        for path in stage:
            os.link(path, os.path.join(incoming, os.path.basename(os.path.dirname(path)) + ".parquet"))
        stream = stream_profiles.review_stream(spark, incoming, max_files_per_trigger=1)
        query = stream_profiles.start_profile_stream(stream, root)
        query.awaitTermination()
    dim = tables.country_names(spark, odd_dir)
    got = stream_profiles.current_profiles(spark, root, dim)
    want = prof.build_country_profiles(tables.film_reviews(spark, odd_dir), dim)
    assert_same_rows(spark_rows(got), spark_rows(want), "stream profiles")
    assert len([d for d in os.listdir(os.path.join(root, "pairs")) if not d.endswith(".committed")]) == 4


@pytest.mark.parametrize("order", [(0, 1, 2, 3, 4), (3, 1, 4, 2, 0)])
def test_review_extraction_stream_matches_batch(spark, odd_dir, tmp_out, order):
    """Whatever the order in which the files of a crawl arrive."""
    staged = os.path.join(tmp_out, "staged")
    split_into_files(tables.crawl_pages(spark, odd_dir), staged, "page_id", 5)
    incoming = os.path.join(tmp_out, "incoming")
    os.makedirs(incoming)
    root = os.path.join(tmp_out, "state")
    catalog = tables.film_catalog(spark, odd_dir)
    files = chunk_files(staged)
    files = [files[place] for place in order]
    for start, end in ((0, 3), (3, 5)):
        for path in files[start:end]:
            os.link(path, os.path.join(incoming, os.path.basename(os.path.dirname(path)) + ".parquet"))
        stream = stream_reviews.page_stream(spark, incoming, max_files_per_trigger=1)
        stream_reviews.start_review_extraction_stream(stream, root).awaitTermination()
        got = spark_rows(stream_reviews.extracted_reviews(spark, root, catalog))
        want = spark_rows(crawl_plan.build_reviews(spark.read.parquet(*files[:end]), catalog).accepted)
        assert_same_rows(got, want, "stream reviews")
    assert len(os.listdir(os.path.join(root, "answers"))) == 5

    # Storing a batch again, as after a failure, replaces its own output only.
    first = min(files[:3], key=os.path.getmtime)
    stream_reviews.store_pages(spark.read.parquet(first), 0, root)
    assert_same_rows(spark_rows(stream_reviews.extracted_reviews(spark, root, catalog)), want, "after replay")
