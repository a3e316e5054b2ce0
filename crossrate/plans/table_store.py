"""Tables kept up to date film by film, in hash buckets.

A table lives in a folder of its own.  Its rows are dealt into buckets by
``movie_id``.  A refresh lists the films it replaces in ``films/version=<n>``
and writes only their new rows, below ``data/version=<n>``; readers take each
film from the latest version that has it.  A bucket spread over several
versions is written whole again by the next refresh that changes it.  At last
one small list, ``commits/version=<n>``, says which versions hold each bucket.
Readers follow the latest complete list, so a refresh becomes visible in one
step, and one that fails changes nothing.  Its number is not used again.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from crossrate.operators.sizing import fits_broadcast
from crossrate.sources.tables import path_kind, subfolders

BUCKETS = 64
# Rows of one bucket are written by up to this many tasks, so a film with very many rows is no single task's work.
WRITERS_PER_BUCKET = 8
# Over how many versions a bucket may be spread: more save writing, fewer save readers from rows that were replaced since.
VERSIONS_PER_BUCKET = 4


def _versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(name.split("=")[1]) for name in subfolders(spark, folder) if name.startswith("version="))


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """The numbers of the completed refreshes."""
    folder = f"{root.rstrip('/')}/commits"
    return [n for n in _versions(spark, folder) if path_kind(spark, f"{folder}/version={n}/_SUCCESS")]


def _bucket_versions(spark: SparkSession, root: str) -> dict[int, list[int]]:
    """For each bucket that has rows, the versions that hold them, oldest first."""
    latest = committed_versions(spark, root)[-1]
    rows = spark.read.schema("bucket int, written int").json(f"{root.rstrip('/')}/commits/version={latest}").collect()
    buckets = defaultdict(list)
    for row in sorted(rows):
        buckets[row["bucket"]].append(row["written"])
    return dict(buckets)


def _read_versions(spark: SparkSession, folder: str, schema: StructType, parts: list[str]) -> DataFrame:
    """Some parts of a folder of versions, with the number of each row's ``version``."""
    return (spark.read.schema(StructType([*schema, StructField("version", IntegerType())])).option("basePath", folder)
            .parquet(*[f"{folder}/{part}" for part in parts]).select(*schema.names, "version"))


def _read_buckets(spark: SparkSession, root: str, schema: StructType, buckets: dict[int, list[int]]) -> DataFrame:
    """The rows of some buckets, each film's from the latest version that has it."""
    root = root.rstrip("/")
    if not buckets:
        return spark.createDataFrame([], schema)
    rows = _read_versions(spark, f"{root}/data", schema, [
        f"version={version}/bucket={bucket}" for bucket, versions in sorted(buckets.items()) for version in versions])
    later = sorted({version for versions in buckets.values() for version in versions[1:]})
    if later:
        replaced = (_read_versions(spark, f"{root}/films", StructType([schema["movie_id"]]), [f"version={n}" for n in later])
                    .groupBy("movie_id").agg(F.max("version").alias("latest")))
        rows = (rows.join(F.broadcast(replaced) if fits_broadcast(replaced) else replaced, "movie_id", "left")
                .filter(F.col("latest").isNull() | (F.col("version") >= F.col("latest"))))
    return rows.select(*schema.names)


def read_current(spark: SparkSession, root: str, schema: StructType, initial: DataFrame | None = None) -> DataFrame:
    """The table as the latest completed refresh left it, or ``initial`` before the first one."""
    if committed_versions(spark, root):
        return _read_buckets(spark, root, schema, _bucket_versions(spark, root))
    if initial is None:
        raise FileNotFoundError(f"no table is stored under {root}")
    return initial.select(*schema.names)


def without_films(rows: DataFrame, films: DataFrame) -> DataFrame:
    """The rows whose film is not among ``films`` (distinct ``movie_id``)."""
    return rows.join(F.broadcast(films) if fits_broadcast(films) else films, "movie_id", "left_anti").select(*rows.columns)


def refresh(spark: SparkSession, root: str, schema: StructType, new_rows: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Replace the stored rows of every film in ``new_rows`` by the new ones; all other rows stay as they are.

    The first refresh starts from ``initial`` and writes all buckets.
    ``new_rows`` is read twice and must be stored or cheap.
    """
    root = root.rstrip("/")
    bucket = F.pmod(F.xxhash64("movie_id"), F.lit(BUCKETS)).cast("int")
    number = 1 + max([0, *(n for part in ("films", "data", "commits") for n in _versions(spark, f"{root}/{part}"))])
    new_rows.select("movie_id").distinct().write.parquet(f"{root}/films/version={number}")
    films = spark.read.parquet(f"{root}/films/version={number}")
    if committed_versions(spark, root):
        held = _bucket_versions(spark, root)
        changed = {row[0] for row in films.select(bucket).distinct().collect()}
        if not changed:
            return read_current(spark, root, schema)
        spread = {b: held.pop(b) for b in changed & held.keys() if len(held[b]) >= VERSIONS_PER_BUCKET}
        current = _read_buckets(spark, root, schema, spread)
    else:
        held, current = {}, read_current(spark, root, schema, initial)
    merged = without_films(current, films).unionByName(new_rows.select(*schema.names)).withColumn("bucket", bucket)

    target = f"{root}/data/version={number}"
    writer = F.pmod(F.xxhash64(*schema.names), F.lit(WRITERS_PER_BUCKET))
    merged.repartition("bucket", writer).write.partitionBy("bucket").parquet(target)
    for name in subfolders(spark, target):
        if name.startswith("bucket="):
            held.setdefault(int(name.split("=")[1]), []).append(number)
    (spark.createDataFrame([(b, n) for b, versions in sorted(held.items()) for n in versions], "bucket int, written int")
     .coalesce(1).write.json(f"{root}/commits/version={number}"))
    return read_current(spark, root, schema)
