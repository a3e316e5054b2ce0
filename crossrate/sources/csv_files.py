"""The CSV files the crawl and the profile job exchange.

* Catalogue: comma-separated, header ``movieId,name,rating,votes,year``,
  every field quoted; read back by position.
* Review export: pipe-separated, header of export field names, read back
  by header name whatever the column order.
* Country dimension: header ``nombre, iso2, iso3``, unquoted fields with
  optional padding; file order gives ``ord``.

Quotes inside fields are doubled on write and read (``escape='"'``), so
backslashes, pipes and quotes survive a round trip.  Types are declared:
no inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossrate import schemas

# Catalogue file columns in file order, with the table column each holds.
CATALOG_FILE_COLUMNS = [("movieId", "movie_id"), ("name", "name"), ("rating", "rating"),
                        ("votes", "votes"), ("year", "year")]
CATALOG_FILE_SCHEMA = "movieId string, name string, rating double, votes int, year int"

# Review export field names and the table column each holds.
REVIEW_EXPORT_FIELDS = [("id", "movie_id"), ("movieCountry", "movie_country"), ("rating", "rating"),
                        ("ratingUtility", "rating_utility"), ("review1", "review1"), ("review2", "review2"),
                        ("timestamp", "timestamp_ms"), ("user", "user_name"), ("userCity", "user_city"),
                        ("userCountry", "user_country"), ("userRating", "user_rating"), ("votes", "votes")]

ROWS_PER_FILE = 200_000
_QUOTING = {"quote": '"', "escape": '"'}
# In the catalogue an empty field is an empty text; a missing title or id is written as one, too.
_CATALOG_VALUES = {"nullValue": "", "emptyValue": ""}


def write_catalog_csv(catalog: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store the catalogue as quoted comma-separated text with a header."""
    (catalog.select(*[F.col(col).alias(field) for field, col in CATALOG_FILE_COLUMNS])
     .write.mode(mode).option("maxRecordsPerFile", ROWS_PER_FILE).option("header", True).option("quoteAll", True).options(**_QUOTING, **_CATALOG_VALUES)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored catalogue: skip the header, bind the five fields by position."""
    raw = (spark.read.schema(CATALOG_FILE_SCHEMA).option("header", True).option("enforceSchema", True)
           .options(**_QUOTING, **_CATALOG_VALUES).option("multiLine", True).option("mode", "PERMISSIVE").csv(path))
    named = raw.select(*[F.col(field).alias(col) for field, col in CATALOG_FILE_COLUMNS])
    return named.fillna("", subset=["movie_id", "name"]).select(*schemas.CATALOG_COLUMNS)


def write_reviews_csv(reviews: DataFrame, path: str, mode: str = "overwrite", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store review rows as the pipe-separated export, replacing earlier output.

    Fields keep their white space; those holding a pipe, a quote or a line
    break are quoted with inner quotes doubled.  A file holds at most
    ``rows_per_file`` rows, since files with line breaks in their fields are
    read by one task each.
    """
    (reviews.select(*[F.col(col).alias(field) for field, col in REVIEW_EXPORT_FIELDS])
     .write.mode(mode).option("maxRecordsPerFile", rows_per_file).option("header", True).option("sep", "|").options(**_QUOTING)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def read_reviews_csv(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a pipe-separated review export into the typed review table.

    Columns are bound by their header names (any order); every field is
    read as text and cast to its declared type, so nothing is inferred.
    Empty fields read as null.  Quoted fields may hold line breaks, which
    makes each file one task; an export known to have none can pass
    ``multi_line=False`` so that Spark splits large files.
    """
    raw = (spark.read.option("header", True).option("sep", "|").options(**_QUOTING)
           .option("inferSchema", False).option("multiLine", multi_line)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    types = {f.name: f.dataType for f in schemas.REVIEWS.fields}
    present = set(raw.columns)
    cols = []
    for field, col in REVIEW_EXPORT_FIELDS:
        value = F.col(f"`{field}`") if field in present else F.lit(None).cast("string")
        cols.append(value.try_cast(types[col]).alias(col))
    return raw.select(*cols).select(*schemas.REVIEW_COLUMNS)


def read_countries_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the comma-separated country dimension with file order as ``ord``.

    The dimension is a small file of fixed size, so each file is read whole
    (one row per file) to number its lines in order; fields are trimmed of
    leading and trailing spaces.
    """
    files = spark.read.text(path, wholetext=True)
    lines = files.select(F.posexplode(F.split(F.col("value"), "\r?\n")).alias("pos", "line"))
    data = lines.filter((F.col("pos") > 0) & (F.trim("line") != ""))
    fields = F.split(F.col("line"), ",")
    return data.select(
        F.col("pos").cast("int").alias("ord"),
        F.trim(F.get(fields, 0)).alias("name"),
        F.trim(F.get(fields, 1)).alias("iso2"),
        F.trim(F.get(fields, 2)).alias("iso3"))
