"""Crawl pages: URL classes, page-run rules, extraction and validation on hand-made pages."""

from __future__ import annotations

import datetime as dt

import pytest

from crossrate import schemas
from crossrate.operators import cleaning, extract, pages
from crossrate.plans import crawl as crawl_plan

HOST = "https://films.example/es"

LISTING_PAGE = """
<div class="card movie-card-1" data-movie-id="101">
  <div class="mc-title"><a href="#">Sol, sal &amp; mar</a> (2004) <img alt="x"></div>
  <div class="avgrat-box">7,4</div><div class="ratcount-box">12.345</div></div>
<div class="movie-card-1" data-movie-id="102">
  <div class="mc-title"><a>Sur (TV)</a> (1999)</div><div class="avgrat-box">5,0</div></div>
<div class="movie-card-1" data-movie-id="103">
  <div class="mc-title"><a>Sin nota</a> (2018)</div><div class="avgrat-box">--</div></div>
<div class="movie-card-1" data-movie-id="104">
  <div class="mc-title"><a>Serie</a> (2010) (TV)</div><div class="avgrat-box">6,1</div></div>
<div class="movie-card-1" data-movie-id="105">
  <div class="mc-title"><span><a>Sombra</a></span> (2001)</div><div class="avgrat-box">6,0</div></div>
"""

REVIEW_PAGE = """
<script>var t = "<div class=\\"rw-item\\">";</script>
<dl class="movie-info"><dt>Año</dt><dd>2004</dd><dt>País</dt><dd><img alt="x"> España</dd></dl>
<div id="movie-rat-avg">7,4</div><div id="movie-count-rat">12.345</div>
<div class="rw-item">
  <div class="mr-user-nick">u1</div><div class="mr-user-country">Puebla (México)</div>
  <div class="review-date">5 de marzo de 2010</div><div class="user-reviews-movie-rating">9</div>
  <div class="reviews-useful-bar"><div data-percent="80%"></div></div>
  <div class="review-text1">uno<br>dos a|b</div><div class="review-text2">fin</div></div>
<div class="rw-item">
  <div class="mr-user-nick">u2</div>
  <div class="review-date">29 de febrero de 2012</div><div class="user-reviews-movie-rating">6</div>
  <div class="review-useful"><b>3</b> de <b>4</b></div></div>
<div class="rw-item"><div class="mr-user-nick">u3</div><div class="user-reviews-movie-rating">5</div></div>
<div class="rw-item"><div class="mr-user-nick">u4</div>
  <div class="review-date">5 de marzo de 2010</div><div class="user-reviews-movie-rating">7,5</div></div>
"""

T0 = dt.datetime(2019, 3, 1)


def crawl(spark, rows):
    """Rows of (page_id, url, status, html) as a page table."""
    return spark.createDataFrame([(pid, url, status, T0 + dt.timedelta(minutes=pid), html)
                                  for pid, url, status, html in rows], schemas.PAGES)


def test_url_classes(spark):
    urls = [
        f"{HOST}/allfilms_A_1.html", f"{HOST}/allfilms_Y_2.html", f"{HOST}/allfilms_0-9_10.html",
        f"{HOST}/reviews/3/252584.html", "http://x.example/es/reviews/1/7.html",
        f"{HOST}/allfilms_a_1.html", f"{HOST}/allfilms_A_01.html", f"{HOST}/allfilms_A_1.html?x=1",
        f"{HOST}/allfilms_AB_1.html", f"{HOST}/reviews/x/1.html", f"{HOST}/reviews/1/1a.html",
        f"{HOST}/film252584.html", "https://films.example/robots.txt", f"{HOST}/allfilms_A_0.html",
        "https://a/b/es/allfilms_A_1.html",
    ]
    df = crawl(spark, [(i, u, 200, "") for i, u in enumerate(urls, 1)])
    got = {r.url: (r.kind, r.page_key, r.page_no) for r in pages.classify_pages(df).collect()}
    assert got == {
        urls[0]: ("catalog", "A", 1), urls[1]: ("catalog", "Y", 2), urls[2]: ("catalog", "0-9", 10),
        urls[3]: ("reviews", "252584", 3), urls[4]: ("reviews", "7", 1),
    }


@pytest.mark.parametrize("attempts,kept", [
    ([(1, 200), (2, 200), (3, 404), (4, 200)], [1, 2]),
    ([(1, 429), (2, 200)], []),
    ([(1, 200), (3, 200)], [1]),
    ([(1, None), (1, 200)], [1]),
    ([(1, 200), (2, 429), (2, 200)], [1]),
    ([(2, 200), (1, 200), (3, 200)], [1, 2, 3]),
    ([(1, 200), (1, 200), (2, 200)], [1, 2]),
])
def test_page_runs(spark, attempts, kept):
    rows = [(i, f"{HOST}/reviews/{n}/9.html", status, "") for i, (n, status) in enumerate(attempts, 1)]
    df = pages.classify_pages(crawl(spark, rows))
    runs = pages.successful_page_runs(df).collect()
    assert sorted(r.page_no for r in runs) == kept
    for r in runs:
        assert r.page_id == min(i for i, (n, s) in enumerate(attempts, 1) if n == r.page_no and s is not None)
    summary = pages.crawl_run_summary(df).collect()[0]
    assert summary.kept_pages == len(kept)
    assert summary.attempts == len(attempts)


def test_unanswered_urls(spark):
    rows = [(1, f"{HOST}/reviews/1/9.html", None, ""), (2, f"{HOST}/reviews/1/9.html", None, ""),
            (3, f"{HOST}/reviews/2/9.html", None, ""), (4, f"{HOST}/reviews/2/9.html", 200, "")]
    got = pages.unanswered_urls(pages.classify_pages(crawl(spark, rows))).collect()
    assert [(r.url, r.attempts, r.page_no) for r in got] == [(f"{HOST}/reviews/1/9.html", 2, 1)]
    assert got[0].last_attempt == T0 + dt.timedelta(minutes=2)


@pytest.fixture
def fixture_crawl(spark):
    return crawl(spark, [
        (1, f"{HOST}/allfilms_S_1.html", 200, LISTING_PAGE),
        (2, f"{HOST}/allfilms_S_2.html", 404, "<p>no</p>"),
        (3, f"{HOST}/reviews/1/101.html", 200, REVIEW_PAGE),
        (4, f"{HOST}/search?q=x", 200, LISTING_PAGE),
    ])


def test_catalog_from_listing_page(spark, fixture_crawl):
    split = crawl_plan.build_catalog(fixture_crawl)
    assert sorted(tuple(r) for r in split.accepted.collect()) == [
        ("101", "Sol. sal & mar", 2004, 7.4, 12345), ("102", "Sur (TV)", 1999, 5.0, 0)]
    assert sorted(r.movie_id for r in split.rejected.collect()) == ["103", "104", "105"]


def test_reviews_from_review_page(spark, fixture_crawl):
    catalog = spark.createDataFrame([("101", "Sol", 2004, 7.4, 1)], schemas.CATALOG)
    split = crawl_plan.build_reviews(fixture_crawl, catalog)
    assert sorted(tuple(r) for r in split.accepted.collect()) == [
        ("101", "España", 7.4, 12345, "u1", "Puebla", "México", 9.0, 80.0, 1267747200000, "unodos ab", "fin"),
        ("101", "España", 7.4, 12345, "u2", "-", "", 6.0, 75.0, 1330473600000, "", ""),
    ]
    reasons = {r.item_no: r.reject_reason for r in split.rejected.collect()}
    assert set(reasons) == {3, 4}


def test_listing_twice_doubles_reviews(spark, fixture_crawl):
    catalog = spark.createDataFrame([("101", "Sol", 2004, 7.4, 1), ("101", "Sol", 2004, 7.4, 2)], schemas.CATALOG)
    assert crawl_plan.build_reviews(fixture_crawl, catalog).accepted.count() == 4
    absent = spark.createDataFrame([("999", "X", 2004, 7.4, 1)], schemas.CATALOG)
    assert crawl_plan.build_reviews(fixture_crawl, absent).accepted.count() == 0


def test_missing_header_average_rejects_whole_page(spark):
    page = REVIEW_PAGE.replace('<div id="movie-rat-avg">7,4</div>', "")
    df = crawl(spark, [(1, f"{HOST}/reviews/1/101.html", 200, page)])
    items = extract.review_items(extract.parse_review_pages(df, crawl_plan.kept_runs(df)))
    accepted, rejected = cleaning.filter_valid_reviews(items)
    assert accepted.count() == 0 and rejected.count() == 4


def test_header_fields(spark, fixture_crawl):
    headers = extract.page_headers(extract.parse_review_pages(fixture_crawl, crawl_plan.kept_runs(fixture_crawl)))
    assert [tuple(r) for r in headers.collect()] == [(3, "101", "España", "7,4", "12.345")]
    no_country = REVIEW_PAGE.replace("<dt>País</dt><dd><img alt=\"x\"> España</dd>", "<dt>País</dt>")
    df = crawl(spark, [(1, f"{HOST}/reviews/1/5.html", 200, no_country)])
    got = extract.page_headers(extract.parse_review_pages(df, crawl_plan.kept_runs(df))).collect()
    assert got[0].movie_country == "-"


def test_load_or_build_catalog_builds_once(spark, fixture_crawl, tmp_out):
    path = f"{tmp_out}/catalog"
    built = crawl_plan.load_or_build_catalog(spark, path, fixture_crawl)
    assert sorted(r.movie_id for r in built.collect()) == ["101", "102"]
    empty_crawl = fixture_crawl.limit(0)
    again = crawl_plan.load_or_build_catalog(spark, path, empty_crawl)
    assert sorted(r.movie_id for r in again.collect()) == ["101", "102"]


def test_review_store_versions(spark, tmp_out):
    from crossrate.plans import review_store, table_store

    first = spark.createDataFrame([("1", "A", 1.0, 1, "u", "c", "B", 5.0, 0.0, 0, "x", "y"),
                                   ("2", "A", 1.0, 1, "u", "c", "B", 6.0, 0.0, 0, "x", "y")], schemas.REVIEWS)
    initial = f"{tmp_out}/initial"
    first.write.parquet(initial)
    root = f"{tmp_out}/store"
    new = spark.createDataFrame([("2", "A", 1.0, 1, "v", "c", "B", 9.0, 0.0, 0, "x", "y")], schemas.REVIEWS)
    review_store.refresh(spark, root, new, initial=initial)
    again = spark.createDataFrame([("1", "A", 1.0, 1, "w", "c", "B", 1.0, 0.0, 0, "x", "y")], schemas.REVIEWS)
    review_store.refresh(spark, root, again)
    assert table_store.committed_versions(spark, root) == [1, 2]
    current = sorted((r.movie_id, r.user_name) for r in review_store.read_current(spark, root).collect())
    assert current == [("1", "w"), ("2", "v")]


def test_page_table_without_status(spark):
    rows = [(1, f"{HOST}/reviews/1/9.html", ""), (2, f"{HOST}/reviews/2/9.html", ""),
            (3, f"{HOST}/reviews/4/9.html", "")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    runs = pages.successful_page_runs(pages.classify_pages(df)).collect()
    assert sorted(r.page_no for r in runs) == [1, 2]
