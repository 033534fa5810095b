"""Where jobs keep files they write for themselves.

Scratch output goes below the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage visible to every
executor; when it is unset, below the session's warehouse folder
(``spark.sql.warehouse.dir``), the other place a cluster configures for
tables. Each run takes a fresh sub-folder, and tables that change over time
are kept as logged versions (``write_version``), so nothing is ever
overwritten or removed.
"""

from __future__ import annotations

import gc
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/loglens-work"
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder below the checkpoint root."""
    return f"{checkpoint_root(spark)}/loglens-{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the configured root."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh folder and return the
    table. Later readers share that one computation, and its lineage ends at
    the files, so a lost executor costs a re-read rather than a re-run."""
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of finished steps now. It does so once
    the driver's garbage collector finds their plans unused, which can take so
    long that the files of all steps of a job add up on disk."""
    gc.collect()  # plans that only Python still refers to
    spark.sparkContext._jvm.System.gc()


def write_version(spark: SparkSession, df: DataFrame, table_root: str, version: int,
                  partition_by: list[str] | None = None, **tags: int | str) -> str:
    """Write ``df`` as a new version of the table at ``table_root``.

    Each version goes to a fresh folder and is then recorded in the table's
    append-only log (``_log``); the log row is the commit. Nothing is ever
    overwritten or removed, so a write interrupted by a crash leaves only an
    unlogged folder behind, and a replayed write adds a second, equal version.
    ``tags`` are extra log columns (for example the bucket a version holds).
    """
    path = f"{table_root.rstrip('/')}/v{version:012d}-{uuid.uuid4().hex}"
    writer = df.write.partitionBy(*partition_by) if partition_by else df.write
    writer.parquet(path)
    names = ["version", "path", *tags]
    row = [(int(version), path, *tags.values())]
    types = ["BIGINT", "STRING"] + ["BIGINT" if isinstance(v, int) else "STRING"
                                    for v in tags.values()]
    schema = ", ".join(f"{n} {t}" for n, t in zip(names, types))
    spark.createDataFrame(row, schema).write.mode("append").parquet(f"{table_root}/_log")
    return path


def version_log(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The committed versions of a table: ``(version, path, *tags)``."""
    return read_parquet_or_none(spark, f"{table_root.rstrip('/')}/_log")


def read_latest(spark: SparkSession, table_root: str, before: int | None = None) -> DataFrame | None:
    """The newest committed version of the table (``before`` a version, if
    given), or None if there is none."""
    log = version_log(spark, table_root)
    if log is not None and before is not None:
        log = log.where(F.col("version") < before)
    newest = log and log.orderBy(F.col("version").desc(), F.col("path")).select("path").first()
    return newest and spark.read.parquet(newest["path"])


BROADCAST_ROWS = 1_000_000


def join_counted(big: DataFrame, small: DataFrame, on: list[str], how: str = "inner",
                 max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only when counting
    it shows at most ``max_rows`` rows; otherwise a sort-merge join, whose
    skewed partitions adaptive execution splits. ``small`` should be cheap to
    count (a catalog table or a written result)."""
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists (a folder, even an empty one, or a file)."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)
