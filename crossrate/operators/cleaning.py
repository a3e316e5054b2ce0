"""Typed, validated rows from the raw extracted strings.

Cards and review items carry their raw strings; each stage adds typed
columns computed row by row with built-in expressions (no join is needed,
as every input of a check is on the same row).  The filters then split the
rows into accepted rows and rejects with the label of the first failed
check, so that accepted plus rejected is always the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crossrate.functions import parsing as p

CARD_KEYS = ("page_id", "card_no")
ITEM_KEYS = ("page_id", "item_no")


def parse_card_numbers(cards: DataFrame) -> DataFrame:
    """Card rating (decimal comma) and vote count (grouped, 0 when absent)."""
    return cards.select(*CARD_KEYS,
                        p.decimal_comma(F.col("rating_text")).alias("rating"),
                        F.when(F.col("votes_text").isNull(), F.lit(0))
                        .otherwise(p.grouped_count(F.col("votes_text"), ".,")).alias("votes"))


def parse_header_numbers(headers: DataFrame) -> DataFrame:
    """Review-page average (decimal comma) and vote count ('.' grouping only)."""
    return headers.select("page_id",
                          p.decimal_comma(F.col("rating_text")).alias("rating"),
                          p.grouped_count(F.col("votes_text"), ".").alias("votes"))


def clean_titles(cards: DataFrame) -> DataFrame:
    """Stored title (commas as dots) and four-digit release year."""
    return cards.select(*CARD_KEYS, p.title_name(F.col("title_text")).alias("name"),
                        p.title_year(F.col("year_text")).alias("year"))


def split_locations(items: DataFrame) -> DataFrame:
    """Reviewer city and country from 'City (Country)'."""
    city, country = p.location_parts(F.col("location_text"))
    return items.select(*ITEM_KEYS, city.alias("user_city"), country.alias("user_country"))


def parse_review_dates(items: DataFrame) -> DataFrame:
    """Review date as epoch milliseconds at UTC midnight."""
    return items.select(*ITEM_KEYS, p.review_date_ms(F.col("date_text")).alias("timestamp_ms"))


def score_helpfulness(items: DataFrame) -> DataFrame:
    """Helpfulness percentage of each review."""
    return items.select(*ITEM_KEYS, p.helpfulness(F.col("bar_percent"), F.col("useful_counts")).alias("rating_utility"))


def scrub_review_text(items: DataFrame) -> DataFrame:
    """Review texts without line/paragraph separators and pipes."""
    return items.select(*ITEM_KEYS, p.scrub_text(F.col("review1")).alias("review1"),
                        p.scrub_text(F.col("review2")).alias("review2"))


# --- film cards ----------------------------------------------------------------

def typed_cards(cards: DataFrame) -> DataFrame:
    """Cards with parsed numbers, title and year, and the first failed check."""
    typed = cards.select(
        *CARD_KEYS, "movie_id",
        p.title_name(F.col("title_text")).alias("name"),
        p.title_year(F.col("year_text")).alias("year"),
        p.decimal_comma(F.col("rating_text")).alias("rating"),
        F.when(F.col("votes_text").isNull(), F.lit(0))
        .otherwise(p.grouped_count(F.col("votes_text"), ".,")).alias("votes"))
    return typed.withColumn("reject_reason", p.first_failure(
        (F.col("rating").isNotNull(), "no rating"),
        (F.col("name").isNotNull(), "no title link"),
        (F.col("year").isNotNull(), "no year"),
        (F.col("votes").isNotNull(), "bad vote count")))


def filter_valid_movies(cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split cards into catalogue rows and rejects (page_id, card_no, movie_id, reason)."""
    typed = typed_cards(cards)
    accepted = typed.filter(F.col("reject_reason").isNull()).select(
        *CARD_KEYS, "movie_id", "name", "year", "rating", "votes")
    rejected = typed.filter(F.col("reject_reason").isNotNull()).select(*CARD_KEYS, "movie_id", "reject_reason")
    return accepted, rejected


# --- review items -----------------------------------------------------------------

def typed_reviews(items: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Review items with every parsed field and the first failed check.

    ``items`` carries the raw header strings of its page, so the header
    numbers are parsed on the same row: an unreadable header number rejects
    every item of its page.  The user's score takes '.' as its only decimal
    point, so '7,5' does not read.  Columns named in ``carry`` are kept.
    """
    city, country = p.location_parts(F.col("location_text"))
    typed = items.select(
        *ITEM_KEYS, "movie_id", "movie_country",
        p.decimal_comma(F.col("rating_text")).alias("rating"),
        p.grouped_count(F.col("votes_text"), ".").alias("votes"),
        "user_name", city.alias("user_city"), country.alias("user_country"),
        p.read_decimal(F.col("score_text")).alias("user_rating"),
        p.helpfulness(F.col("bar_percent"), F.col("useful_counts")).alias("rating_utility"),
        p.review_date_ms(F.col("date_text")).alias("timestamp_ms"),
        p.scrub_text(F.col("review1")).alias("review1"),
        p.scrub_text(F.col("review2")).alias("review2"),
        F.col("date_text").isNotNull().alias("_has_date"),
        F.col("score_text").isNotNull().alias("_has_score"),
        *carry)
    return typed.withColumn("reject_reason", p.first_failure(
        (F.col("_has_date"), "no date"),
        (F.col("_has_score"), "no score"),
        (F.col("rating").isNotNull(), "bad page rating"),
        (F.col("votes").isNotNull(), "bad page votes"),
        (F.col("user_rating").isNotNull(), "bad score"),
        (F.col("rating_utility").isNotNull(), "bad helpfulness"),
        (F.col("timestamp_ms").isNotNull(), "bad date"))).drop("_has_date", "_has_score")


REVIEW_FACT_COLUMNS = ("movie_id", "movie_country", "rating", "votes", "user_name", "user_city", "user_country",
                       "user_rating", "rating_utility", "timestamp_ms", "review1", "review2")


def filter_valid_reviews(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split review items into fact rows (with keys) and rejects with a reason."""
    typed = typed_reviews(items)
    accepted = typed.filter(F.col("reject_reason").isNull()).select(*ITEM_KEYS, *REVIEW_FACT_COLUMNS)
    rejected = typed.filter(F.col("reject_reason").isNotNull()).select(*ITEM_KEYS, "movie_id", "reject_reason")
    return accepted, rejected
