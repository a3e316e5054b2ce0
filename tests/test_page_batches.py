"""Pages reach the parser in small batches, whoever made the session."""

from __future__ import annotations

from pyspark.sql import functions as F

from crossrate.operators import extract
from crossrate.session import ARROW_BATCH_CONF, ARROW_BYTES_CONF, keep_arrow_batches_small


def test_pages_are_parsed_in_small_batches(spark):
    crawl = spark.createDataFrame([(1, "http://x.test/es/reviews/1/5.html", 200, "<p>")], "page_id long, url string, status int, html string")
    before = spark.conf.get(ARROW_BATCH_CONF)
    try:
        spark.conf.unset(ARROW_BATCH_CONF)
        assert extract.parse_answered_review_pages(crawl).count() == 1
        assert int(spark.conf.get(ARROW_BATCH_CONF)) <= 1000
        spark.conf.set(ARROW_BATCH_CONF, "77")
        extract.parse_answered_review_pages(crawl)
        assert spark.conf.get(ARROW_BATCH_CONF) == "77"
    finally:
        spark.conf.set(ARROW_BATCH_CONF, before)


def test_long_pages_come_a_few_at_a_time(spark):
    def sizes(batches):
        import pyarrow as pa
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    pages = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("x"), 1_000_000).alias("html"))
    before = spark.conf.get(ARROW_BYTES_CONF)
    try:
        spark.conf.unset(ARROW_BYTES_CONF)
        keep_arrow_batches_small(spark)
        read = [row["size"] for row in pages.mapInArrow(sizes, "size long").collect()]
        assert sum(read) >= 40_000_000 and max(read) < 12_000_000
    finally:
        spark.conf.set(ARROW_BYTES_CONF, before)
