"""Review extraction while the crawl is being stored.

Pages arrive as a stream of files, in any order.  Every micro-batch stores

* **parsed** -- its review pages answered 200, each parsed once, and
* **answers** -- the answer of each of its review urls (keys only, no bodies).

Which pages count depends on pages that may arrive later: a page is usable
once every earlier page number of its film was answered 200, and a failed
fetch yields to a later answered attempt.  So the page-run rule is applied when
the reviews are read, to the answers of all batches so far.  It runs on page
keys, spread by page number.  Every write goes to the batch's own folder and
progress lives in the query's checkpoint, so a restart neither loses nor
duplicates reviews; after the last page the facts equal the batch job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate import schemas
from crossrate.operators import extract, pages
from crossrate.plans import crawl as crawl_plan
from crossrate.session import checkpointed
from crossrate.streaming import batches

ANSWER_SCHEMA = "kind string, page_key string, page_no int, url string, page_id long, status int"


def store_pages(batch: DataFrame, batch_id: int, root: str) -> None:
    """Store the parsed pages of a batch, then the answers that make them count."""
    batches.write_batch(extract.parse_answered_review_pages(batch), root, "parsed", batch_id)
    reviews = pages.classify_pages(batch).filter(F.col("kind") == "reviews")
    batches.write_batch(pages.url_answers(reviews), root, "answers", batch_id)


def start_review_extraction_stream(pages_stream: DataFrame, root: str, trigger: dict | None = None):
    """Start the extraction stream; its progress and output live under ``root``."""
    writer = (pages_stream.writeStream.foreachBatch(lambda batch, batch_id: store_pages(batch, batch_id, root))
              .option("checkpointLocation", f"{root.rstrip('/')}/checkpoint"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def extracted_reviews(spark: SparkSession, root: str, catalog: DataFrame) -> DataFrame:
    """The review facts of catalogued films on all pages that are usable so far."""
    answers = pages.url_answers(batches.read_batches(spark, root, "answers", ANSWER_SCHEMA))
    runs = pages.runs_from_good(checkpointed(pages.good_pages(answers), "good-pages"))
    parsed = batches.read_batches(spark, root, "parsed", extract.REVIEW_PAGE_SCHEMA)
    usable = parsed.join(runs.select("page_id"), "page_id", "left_semi")
    return crawl_plan.accepted_reviews(crawl_plan.typed_catalogued_reviews(usable, catalog))


def page_stream(spark: SparkSession, folder: str, file_pattern: str = "*",
                max_files_per_trigger: int = batches.FILES_PER_BATCH) -> DataFrame:
    """Stored crawl pages arriving in ``folder`` (files matching ``file_pattern``) as a stream."""
    return (spark.readStream.schema(schemas.PAGES).option("maxFilesPerTrigger", max_files_per_trigger)
            .option("pathGlobFilter", file_pattern).parquet(folder))
