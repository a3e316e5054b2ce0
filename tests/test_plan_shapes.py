"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from crossrate.operators import countries as ctry
from crossrate.operators import extract
from crossrate.plans import crawl as crawl_plan
from crossrate.plans import profiles as prof
from crossrate.sources import tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_page_bodies_cross_no_hash_shuffle(spark, odd):
    crawl = tables.crawl_pages(spark, odd)
    plan = plan_text(extract.parse_review_pages(crawl, crawl_plan.kept_runs(crawl)))
    lines = plan.splitlines()
    html_scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "html" in line]
    assert len(html_scans) == 1
    # Below the parser the bodies meet at most the round-robin spread of a small scan.
    below = "\n".join(lines[next(i for i, line in enumerate(lines) if "MapInArrow" in line):html_scans[0]])
    assert "hashpartitioning" not in below


def test_review_scan_reads_only_needed_columns(spark, odd):
    plan = plan_text(prof.review_rollup(tables.film_reviews(spark, odd)))
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans == ["movie_id:string,movie_country:string,user_country:string,user_rating:double"]


def test_encoding_broadcasts_the_checked_mapping(spark, odd):
    reviews = tables.film_reviews(spark, odd)
    mapping = ctry.resolve_country_codes(ctry.country_names_observed(reviews), tables.country_names(spark, odd))
    plan = plan_text(ctry.encode_countries(reviews, mapping))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin [movie_country" not in plan and "SortMergeJoin [user_country" not in plan


def test_catalogue_joins_pages_not_review_rows(spark, odd):
    crawl = tables.crawl_pages(spark, odd)
    parsed = extract.parse_review_pages(crawl, crawl_plan.kept_runs(crawl))
    plan = plan_text(crawl_plan.typed_catalogued_reviews(parsed, tables.film_catalog(spark, odd)))
    lines = plan.splitlines()
    generate = next(i for i, line in enumerate(lines) if "Generate inline(items" in line)
    join = next(i for i, line in enumerate(lines) if "Join [movie_id" in line)
    assert generate < join  # the join sits below the explode of items, i.e. on page rows


def test_hot_names_are_salted_without_a_broadcast_mapping(spark, odd):
    reviews = tables.film_reviews(spark, odd)
    usage = ctry.name_usage(reviews)
    mapping = ctry.resolve_country_codes(usage.select("name"), tables.country_names(spark, odd))
    plan = plan_text(ctry.encode_countries(reviews, mapping, broadcastable=False, usage=usage))
    assert "_row_salt" in plan and "_salt" in plan
    assert "xxhash64" in plan
