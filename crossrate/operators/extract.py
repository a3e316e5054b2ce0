"""Raw fields of film cards, review-page headers and review items.

Pages are parsed where they are stored: the page table is filtered to the
200-answered attempts of one kind, parsed per partition with ``mapInArrow``
and only the (much smaller) parsed rows are joined to the kept page runs.
HTML bodies therefore never cross a shuffle, and each page is parsed once.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.functions import html_extract
from crossrate.operators.pages import classify_pages
from crossrate.session import keep_arrow_batches_small

# The parser module runs inside Python workers; shipping it by value lets
# the workers run it without the package being installed on every node.
cloudpickle.register_pickle_by_value(html_extract)

CARD_SCHEMA = ("page_id bigint, card_no int, movie_id string, rating_text string, votes_text string, "
               "title_text string, year_text string")
ITEM_SCHEMA = ("item_no int, user_name string, location_text string, date_text string, score_text string, "
               "review1 string, review2 string, bar_percent string, useful_counts array<string>")
REVIEW_PAGE_SCHEMA = (f"page_id bigint, movie_id string, movie_country string, rating_text string, "
                      f"votes_text string, items array<struct<{ITEM_SCHEMA}>>")
HEADER_COLUMNS = ("page_id", "movie_id", "movie_country", "rating_text", "votes_text")
ITEM_COLUMNS = ("user_name", "location_text", "date_text", "score_text", "review1", "review2",
                "bar_percent", "useful_counts")


def _answered_bodies(pages: DataFrame, kind: str) -> DataFrame:
    """200-answered attempts of one page kind with their bodies, spread over the cores.

    A scan with fewer partitions than the cluster has cores (a few large
    files) is spread round-robin first, so that parsing is not confined to a
    handful of tasks; large scans already have enough partitions.
    """
    keep_arrow_batches_small(pages.sparkSession)
    bodies = (classify_pages(pages, extra_columns=("html",))
              .filter((F.col("kind") == kind) & (F.col("status") == 200))
              .select("page_id", F.col("page_key").alias("movie_id"), "html"))
    if bodies.isStreaming:
        return bodies
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if bodies.rdd.getNumPartitions() < cores:
        bodies = bodies.repartition(cores)
    return bodies


def _kept_ids(runs: DataFrame, kind: str) -> DataFrame:
    return runs.filter(F.col("kind") == kind).select("page_id")


def extract_movie_cards(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """One row of raw strings per film card on the kept listing pages."""
    parsed = _answered_bodies(pages, "catalog").select("page_id", "html").mapInArrow(
        html_extract.card_batches, CARD_SCHEMA)
    return parsed.join(_kept_ids(runs, "catalog"), "page_id", "left_semi")


def parse_answered_review_pages(pages: DataFrame) -> DataFrame:
    """Every 200-answered review page parsed: header fields and its items nested."""
    return _answered_bodies(pages, "reviews").mapInArrow(html_extract.review_page_batches, REVIEW_PAGE_SCHEMA)


def parse_review_pages(pages: DataFrame, runs: DataFrame) -> DataFrame:
    """One row per kept review page: header fields and its review items nested."""
    return parse_answered_review_pages(pages).join(_kept_ids(runs, "reviews"), "page_id", "left_semi")


def page_headers(parsed_pages: DataFrame) -> DataFrame:
    """Film country, average and vote count texts per review page."""
    return parsed_pages.select(*HEADER_COLUMNS)


def review_items(parsed_pages: DataFrame) -> DataFrame:
    """One row per review item with the header fields of its page attached.

    Columns of ``parsed_pages`` beyond the parsed ones are carried along.
    """
    extra = [c for c in parsed_pages.columns if c not in (*HEADER_COLUMNS, "items")]
    return (parsed_pages.select(*HEADER_COLUMNS, *extra, F.inline("items"))
            .select("page_id", "item_no", *HEADER_COLUMNS[1:], *ITEM_COLUMNS, *extra))
