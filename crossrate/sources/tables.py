"""Load the stored Parquet tables of a data folder.

Each table lives at ``<folder>/<name>.parquet``.  Loading is lazy: Catalyst
prunes columns and pushes filters into the Parquet scan, so a job that needs
two columns of the page table never reads the HTML bodies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("crawl_pages", "film_catalog", "film_reviews", "country_names", "map_regions")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table of ``folder`` as a DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def crawl_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "crawl_pages")


def film_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "film_catalog")


def film_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "film_reviews")


def country_names(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_names")


def map_regions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "map_regions")


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``folder``, ``file`` or None for a path that does not exist, on any storage Spark reads."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not storage.exists(hadoop_path):
        return None
    return "folder" if storage.getFileStatus(hadoop_path).isDirectory() else "file"


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """The names of the folders in ``path``; none when it does not exist."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not storage.exists(hadoop_path):
        return []
    return [entry.getPath().getName() for entry in storage.listStatus(hadoop_path) if entry.isDirectory()]


def has_data_files(spark: SparkSession, folder: str) -> bool:
    """Whether an existing folder directly holds files that Spark reads: their names start with neither ``_`` nor a dot."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    storage = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return any(entry.isFile() and entry.getPath().getName()[0] not in "_." for entry in storage.listStatus(hadoop_path))


def replace_file(spark: SparkSession, source_folder: str, target: str) -> None:
    """Put the only data file of a folder that this run just wrote in the place of the file ``target``, in one step.

    The emptied folder is removed.
    """
    jvm = spark._jvm
    fs = jvm.org.apache.hadoop.fs
    context = fs.FileContext.getFileContext(fs.Path(target).toUri(), spark._jsc.hadoopConfiguration())
    storage = fs.Path(source_folder).getFileSystem(spark._jsc.hadoopConfiguration())
    written, = [e.getPath() for e in storage.listStatus(fs.Path(source_folder)) if e.getPath().getName().startswith("part-")]
    options = spark.sparkContext._gateway.new_array(fs.Options.Rename, 1)
    options[0] = fs.Options.Rename.OVERWRITE
    context.rename(context.makeQualified(written), context.makeQualified(fs.Path(target)), options)
    storage.delete(fs.Path(source_folder), True)


def stream_source(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Where a stream finds the files of a stored table: a folder and the pattern of their names.

    A table stored as a folder is streamed from that folder.  Spark does not
    stream from a single file, so such a table is picked out by its name.
    """
    path = table_path(folder, name)
    return (path, "*.parquet") if path_kind(spark, path) == "folder" else (folder, f"{name}.parquet")


def register_views(spark: SparkSession, **frames: DataFrame) -> None:
    """Expose DataFrames to Spark SQL as temporary views named by the keywords.

    Registering a name again replaces the view, so an encoded fact table can
    take the place of the raw one under the same name.
    """
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
