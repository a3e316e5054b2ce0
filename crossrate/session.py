"""Session helpers: a tuned SparkSession and a shared scratch area.

Jobs that must write intermediate results (stored catalogues, exports,
checkpoints) put them under the folder named by ``spark.checkpoint.dir``.
On a cluster that setting names shared storage; only when the session
leaves it unset (local runs and tests) is a local folder chosen instead.
"""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
LOCAL_ROOT_CONF = "crossrate.scratch.root"
SHIPPED_CONF = "crossrate.package.shipped"
ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
ARROW_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Runtime settings the jobs rely on.  AQE coalesces small shuffles and
# splits skewed join partitions; ANSI mode stays on, so every parse of
# untrusted text uses a ``try_*`` form.  Arrow batches are kept small, in rows
# and in bytes, because one row of the page table can hold a whole HTML document.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    ARROW_BATCH_CONF: "256",
    ARROW_BYTES_CONF: "8m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "crossrate",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of all executors, wherever it is installed here.

    ``build_session`` does this; call it once for a session made otherwise
    when the executors lack the package.
    """
    package = Path(__file__).parent
    if spark.conf.get(SHIPPED_CONF, None) is None:
        archive = Path(tempfile.mkdtemp(prefix="crossrate-")) / f"{package.name}.zip"
        with zipfile.ZipFile(archive, "w") as packed:
            for module in sorted(package.rglob("*.py")):
                packed.write(module, module.relative_to(package.parent))
        spark.sparkContext.addPyFile(str(archive))
        spark.conf.set(SHIPPED_CONF, "true")


def keep_arrow_batches_small(spark: SparkSession) -> None:
    """Hand rows with whole HTML documents to Python in small batches, also in a session that ``build_session`` did not make.

    Spark's own defaults are 10,000 rows and 64 MB a batch, which a worker
    must hold together.  Each value that the session sets itself stays.
    """
    for setting in (ARROW_BATCH_CONF, ARROW_BYTES_CONF):
        if spark.conf.get(setting, None) is None:
            spark.conf.set(setting, DEFAULT_CONF[setting])


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``.  When a local session has none, a
    fresh local folder is made once per session and used as checkpoint
    directory; a cluster session without the setting is an error, since a
    machine-local folder would not be visible to every executor.
    """
    root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if root:
        return root
    root = spark.conf.get(LOCAL_ROOT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="crossrate-")
        spark.conf.set(LOCAL_ROOT_CONF, root)
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name below the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df, purpose: str = "stage"):
    """Materialise ``df`` once as a Parquet table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes ``df``
    exactly once (an eager RDD checkpoint of an unpersisted plan computes it
    twice: once to count, once to write) and stores it columnar.  The result
    survives the loss of executors: it is read from shared storage.
    """
    spark = df.sparkSession
    path = scratch_dir(spark, purpose)
    made = _INTERMEDIATE.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


# The intermediate tables written so far, while someone waits to remove them.
_INTERMEDIATE: ContextVar[list[str] | None] = ContextVar("intermediate", default=None)


@contextmanager
def intermediate_tables_removed(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that ``checkpointed`` writes in this block when the block ends.

    DataFrames made in the block may read them, so write or collect results
    before it ends.
    """
    made: list[str] = []
    token = _INTERMEDIATE.set(made)
    try:
        yield
    finally:
        _INTERMEDIATE.reset(token)
        for name in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def commit_marker(path: str) -> str:
    """Where the commit marker of the dataset at ``path`` lives (a sibling folder)."""
    return path.rstrip("/") + ".committed"


def mark_committed(spark: SparkSession, path: str, **fields) -> None:
    """Record that the dataset at ``path`` was written completely.

    Called only after the data write returned, so the marker's presence is
    the commit point: readers ignore datasets without one.
    """
    row = {"path": path, **{k: str(v) for k, v in fields.items()}}
    spark.createDataFrame([row]).coalesce(1).write.mode("overwrite").json(commit_marker(path))


def read_commit_markers(spark: SparkSession, pattern: str):
    """The commit markers matching a path pattern (``path`` plus recorded fields), or None."""
    return read_if_there(lambda: spark.read.json(commit_marker(pattern)))


def read_if_there(read):
    """What ``read`` returns, or None when its path does not exist.  Any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
