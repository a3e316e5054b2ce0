"""Stored crawl pages -> film catalogue and review facts.

The crawl's work is re-expressed as Spark jobs over the table of stored
pages: classify the URLs, keep the usable page runs, parse the kept pages
(once each, where they are stored), type and validate the raw fields, and
keep the rejected rows apart with a reason.  Parsed and typed rows are
checkpointed before they are split into accepted and rejected rows, so the
HTML is never parsed twice.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate import schemas
from crossrate.operators import cleaning, extract, pages
from crossrate.operators.sizing import fits_broadcast
from crossrate.session import checkpointed, mark_committed, read_commit_markers
from crossrate.sources import csv_files
from crossrate.sources.tables import has_data_files, path_kind


@dataclass
class Split:
    """Accepted rows and rejected rows (with ``reject_reason``)."""

    accepted: DataFrame
    rejected: DataFrame


def kept_runs(crawl: DataFrame) -> DataFrame:
    """The usable page runs of a crawl (page keys only; bodies are not read).

    The good pages (one row per page number answered 200) are materialised
    once, so the key columns of the page table are scanned a single time.
    """
    good = checkpointed(pages.good_pages(pages.url_answers(pages.classify_pages(crawl))), "good-pages")
    return pages.runs_from_good(good)


def build_catalog(crawl: DataFrame, output: str | None = None) -> Split:
    """Film catalogue rows from the kept listing pages.

    Accepted rows have the catalogue columns; a film whose card is on two
    pages gives two rows.  With ``output``, the catalogue is written as
    quoted CSV to ``<output>/catalog`` and the rejected cards as Parquet to
    ``<output>/rejected_cards``.
    """
    cards = extract.extract_movie_cards(crawl, kept_runs(crawl))
    typed = checkpointed(cleaning.typed_cards(cards))
    accepted = typed.filter(F.col("reject_reason").isNull()).select(*schemas.CATALOG_COLUMNS)
    rejected = typed.filter(F.col("reject_reason").isNotNull()).select(
        *cleaning.CARD_KEYS, "movie_id", "reject_reason")
    if output:
        csv_files.write_catalog_csv(accepted, f"{output}/catalog")
        rejected.write.mode("overwrite").parquet(f"{output}/rejected_cards")
    return Split(accepted, rejected)


def listing_counts(catalog: DataFrame) -> DataFrame:
    """Number of catalogue listings per film id (one row per film)."""
    return catalog.groupBy("movie_id").agg(F.count(F.lit(1)).alias("listings"))


def typed_catalogued_reviews(parsed_pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Typed review items of parsed pages whose film is catalogued, with ``_listings``.

    The catalogue joins the pages (one row per page) as per-film listing
    counts, broadcast when their measured size allows.
    """
    counts = listing_counts(catalog)
    if fits_broadcast(counts):
        counts = F.broadcast(counts)
    pages_listed = parsed_pages.join(counts, "movie_id", "inner").withColumnRenamed("listings", "_listings")
    return cleaning.typed_reviews(extract.review_items(pages_listed), carry=("_listings",))


def accepted_reviews(typed: DataFrame) -> DataFrame:
    """Accepted review facts, each repeated once per catalogue listing of its film."""
    return (typed.filter(F.col("reject_reason").isNull())
            .select(*schemas.REVIEW_COLUMNS, F.explode(F.sequence(F.lit(1), F.col("_listings"))).alias("_copy"))
            .select(*schemas.REVIEW_COLUMNS))


def build_reviews(crawl: DataFrame, catalog: DataFrame, output: str | None = None) -> Split:
    """Review facts from the kept review pages of catalogued films.

    Page runs are decided on all review pages first; only then are the pages
    restricted to films of the catalogue.  A film listed k times yields each
    of its reviews k times.  The catalogue is joined to parsed *pages* (one
    row per page, items nested) as per-film listing counts, and the repeats
    are generated per row afterwards, so no join ever runs on review rows.
    With ``output``, the facts are written as the pipe-separated export to
    ``<output>/reviews`` (replacing earlier output) and the rejected items
    as Parquet to ``<output>/rejected_reviews``.
    """
    parsed = extract.parse_review_pages(crawl, kept_runs(crawl))
    typed = checkpointed(typed_catalogued_reviews(parsed, catalog))
    accepted = accepted_reviews(typed)
    rejected = typed.filter(F.col("reject_reason").isNotNull()).select(
        *cleaning.ITEM_KEYS, "movie_id", "reject_reason")
    if output:
        csv_files.write_reviews_csv(accepted, f"{output}/reviews", mode="overwrite")
        rejected.write.mode("overwrite").parquet(f"{output}/rejected_reviews")
    return Split(accepted, rejected)


def stored_table(spark: SparkSession, path: str, reader) -> DataFrame | None:
    """The table stored at ``path`` read with ``reader``, or None when there is none.

    A table counts as stored when it was written completely, with or without
    rows: it has a commit marker or Spark's own ``_SUCCESS`` file, or is a
    single file.  Other programs, and copies, leave out ``_SUCCESS``, so a
    folder with data files also counts, unless it still has the
    ``_temporary`` folder of an interrupted write.
    """
    marker = read_commit_markers(spark, path)
    if marker is not None:
        return reader(spark, marker.first()["data"])
    kind, folder = path_kind(spark, path), path.rstrip("/")
    complete = kind == "file" or kind == "folder" and (
        path_kind(spark, f"{folder}/_SUCCESS") or has_data_files(spark, folder) and not path_kind(spark, f"{folder}/_temporary"))
    return reader(spark, path) if complete else None


def load_or_build_catalog(spark: SparkSession, path: str, crawl: DataFrame, reader=None, writer=None) -> DataFrame:
    """Reuse the catalogue stored at ``path``; build and store it when absent.

    There is no freshness check: a stored catalogue is returned unchanged and
    no listing page is read.  By default the catalogue is stored as the
    quoted CSV file; ``reader``/``writer`` select another format.  A built
    catalogue gets a commit marker once it is completely written, which names
    the folder of the data: where an interrupted write left one at ``path``,
    the catalogue is stored beside it.
    """
    reader = reader or csv_files.read_catalog_csv
    writer = writer or csv_files.write_catalog_csv
    stored = stored_table(spark, path, reader)
    if stored is not None:
        return stored
    target = path if path_kind(spark, path) is None else f"{path.rstrip('/')}.rebuilt-{uuid.uuid4().hex[:12]}"
    writer(build_catalog(crawl).accepted, target)
    mark_committed(spark, path, data=target)
    return reader(spark, target)
