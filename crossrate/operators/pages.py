"""Stored crawl pages: classification, usable page runs and crawl reports.

A crawl stores one row per HTTP attempt.  A sequential crawler pages through
each listing letter and each film's reviews from page 1 and stops at the
first page that is missing or not answered 200; only the pages before that
stop are usable.  The rules are expressed with joins and aggregates on the
page keys (never on the HTML bodies), so a film or letter with a huge number
of pages is spread over many tasks by its page numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.session import checkpointed

# URL shapes of the two page kinds: listing page n of letter B (A-Z or 0-9)
# and review page n of a film.  Numbers have no sign and no leading zero.
LISTING_URL = r"\A[A-Za-z][A-Za-z0-9+.\-]*://[^/]+/es/allfilms_([A-Z]|0-9)_([1-9][0-9]*)\.html\z"
REVIEW_URL = r"\A[A-Za-z][A-Za-z0-9+.\-]*://[^/]+/es/reviews/([1-9][0-9]*)/([0-9]+)\.html\z"

KEYS = ("kind", "page_key")
PAGE_KEYS = ("kind", "page_key", "page_no")


def classify_pages(pages: DataFrame, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """Tag listing and review pages with kind, key and page number; drop the rest.

    Keeps every attempt (failed ones and repeats).  The HTML column is only
    carried when listed in ``extra_columns``, so plans that do not parse
    never read page bodies.  A page table without ``status`` counts every
    page as answered 200; one without ``fetched_at`` leaves it null.
    """
    listing = F.col("url").rlike(LISTING_URL)
    review = F.col("url").rlike(REVIEW_URL)
    kind = F.when(listing, F.lit("catalog")).when(review, F.lit("reviews"))
    page_key = (F.when(listing, F.regexp_extract("url", LISTING_URL, 1))
                .when(review, F.regexp_extract("url", REVIEW_URL, 2)))
    page_no_text = (F.when(listing, F.regexp_extract("url", LISTING_URL, 2))
                    .when(review, F.regexp_extract("url", REVIEW_URL, 1)))
    status = F.col("status") if "status" in pages.columns else F.lit(200).alias("status")
    fetched = (F.col("fetched_at") if "fetched_at" in pages.columns
               else F.lit(None).cast("timestamp").alias("fetched_at"))
    return (pages.select("page_id", "url", status, fetched,
                         kind.alias("kind"), page_key.alias("page_key"),
                         page_no_text.try_cast("int").alias("page_no"), *extra_columns)
            .filter(F.col("kind").isNotNull() & F.col("page_no").isNotNull()))


def url_answers(classified: DataFrame) -> DataFrame:
    """The answer of each url: its attempt with the smallest page_id and a status."""
    return (classified.filter(F.col("status").isNotNull())
            .groupBy("url", *PAGE_KEYS)
            .agg(F.min("page_id").alias("page_id"), F.min_by("status", "page_id").alias("status"))
            .select(*PAGE_KEYS, "url", "page_id", "status"))


def good_pages(answers: DataFrame) -> DataFrame:
    """Page numbers with an answer of status 200, with the earliest such answer."""
    return (answers.filter(F.col("status") == 200)
            .groupBy(*PAGE_KEYS).agg(F.min("page_id").alias("page_id")))


def run_lengths(good: DataFrame) -> DataFrame:
    """Per key, k: the longest run 1..k of good page numbers (keys with k >= 1).

    A good page ends the run when the next number is not good; k is the
    smallest such end, provided page 1 is good.
    """
    nxt = good.select(*KEYS, (F.col("page_no") - 1).alias("page_no"))
    ends = good.join(nxt, list(PAGE_KEYS), "left_anti")
    starts = good.filter(F.col("page_no") == 1).select(*KEYS)
    return (ends.join(starts, list(KEYS), "left_semi")
            .groupBy(*KEYS).agg(F.min("page_no").alias("kept_pages")))


def successful_page_runs(classified: DataFrame) -> DataFrame:
    """Pages 1..k of each key that a sequential crawler would have used.

    One row per kept page: kind, page_key, page_no and the page_id of its
    answer.  A page after a gap, a failed fetch or a non-200 answer is not
    kept even if it was answered 200 later in the run.
    """
    return runs_from_good(good_pages(url_answers(classified)))


def runs_from_good(good: DataFrame) -> DataFrame:
    """The kept pages 1..k of each key, given its good pages.

    ``good`` is read three times (the pages, their successors and the first
    pages); materialise it first when it is expensive to recompute.
    """
    runs = run_lengths(good)
    return (good.join(runs, list(KEYS), "inner")
            .filter(F.col("page_no") <= F.col("kept_pages"))
            .select("kind", "page_key", "page_no", "page_id"))


def crawl_run_summary(classified: DataFrame) -> DataFrame:
    """Per key: pages and attempts fetched, pages kept and the status that stopped the run.

    The attempts are read once, into a stored table with one row per url.
    """
    answered_id = F.when(F.col("status").isNotNull(), F.col("page_id"))
    urls = checkpointed(classified.groupBy("url", *PAGE_KEYS).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status").isNull()).alias("failed_attempts"),
        F.min(answered_id).alias("page_id"),
        F.min_by("status", answered_id).alias("status")), "url-answers")
    counts = urls.groupBy(*KEYS).agg(
        F.count_distinct("page_no").alias("urls"),
        F.sum("attempts").alias("attempts"),
        F.sum("failed_attempts").alias("failed_attempts"))
    answers = urls.filter(F.col("status").isNotNull())
    runs = run_lengths(good_pages(answers))
    first_answer = (answers.groupBy(*PAGE_KEYS)
                    .agg(F.min_by("status", "page_id").alias("stop_status")))
    summary = (counts.join(runs, list(KEYS), "left")
               .withColumn("kept_pages", F.coalesce("kept_pages", F.lit(0)).cast("long")))
    stop = first_answer.select(*KEYS, (F.col("page_no") - 1).cast("long").alias("kept_pages"), "stop_status")
    return (summary.join(stop, [*KEYS, "kept_pages"], "left")
            .select("kind", "page_key", "urls", "attempts", "failed_attempts", "kept_pages", "stop_status"))


def unanswered_urls(classified: DataFrame) -> DataFrame:
    """Listing and review urls none of whose attempts got a response."""
    return (classified.groupBy("url", *PAGE_KEYS)
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count("status").alias("_answered"),
                 F.max("fetched_at").alias("last_attempt"))
            .filter(F.col("_answered") == 0)
            .select("url", "kind", "page_key", "page_no", "attempts", "last_attempt"))


def catalog_review_pages(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Kept review pages of catalogued films, once per catalogue listing.

    An inner equi-join on the film id: a film listed twice yields its pages
    twice, a film absent from the catalogue yields nothing.  A hot film's
    partition is split by AQE's skew-join handling.
    """
    reviews = runs.filter(F.col("kind") == "reviews").select("page_id", F.col("page_key").alias("movie_id"), "page_no")
    return reviews.join(catalog.select("movie_id"), "movie_id", "inner").select("page_id", "movie_id", "page_no")


# Every listing letter of the site.
LISTING_LETTERS = (*"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0-9")


def crawl_worklist(classified: DataFrame, catalog: DataFrame) -> DataFrame:
    """The next page to fetch for every listing letter and catalogued film that is not complete.

    A run is complete when the page after its kept ones was answered.  Films
    and letters without any stored page start at page 1.
    """
    spark = classified.sparkSession
    letters = spark.createDataFrame([("catalog", letter) for letter in LISTING_LETTERS], "kind string, page_key string")
    needed = letters.union(catalog.select(F.lit("reviews"), "movie_id").distinct())
    attempts = checkpointed(classified.groupBy("url", *PAGE_KEYS).agg(
        F.count_if(F.col("status").isNull()).alias("failed"),
        F.min(F.when(F.col("status").isNotNull(), F.col("page_id"))).alias("page_id"),
        F.min_by("status", F.when(F.col("status").isNotNull(), F.col("page_id"))).alias("status")), "url-answers")
    runs = run_lengths(good_pages(attempts.filter(F.col("status").isNotNull())))
    tried = attempts.groupBy(*KEYS, F.col("page_no").alias("next_page")).agg(
        F.sum("failed").alias("failed_attempts"), F.count("status").alias("answered"))
    return (needed.join(runs, list(KEYS), "left")
            .select(*KEYS, (F.coalesce("kept_pages", F.lit(0)) + 1).cast("int").alias("next_page"))
            .join(tried, [*KEYS, "next_page"], "left").filter(F.coalesce("answered", F.lit(0)) == 0)
            .select(*KEYS, "next_page", F.coalesce("failed_attempts", F.lit(0)).cast("long").alias("failed_attempts")))
