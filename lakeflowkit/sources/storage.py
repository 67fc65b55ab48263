"""Shared-storage helpers: where jobs put their files, and small filesystem calls.

Every path is a Hadoop URI (``file:``, ``hdfs:``, ``s3a:`` ...), so the same code runs on a
laptop and on a cluster. Metadata calls (exists, mkdirs, touch) go through the JVM's Hadoop
``FileSystem``; data always moves through Spark readers and writers.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The folder on shared storage where jobs keep intermediate tables and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir`` (or the context's
    checkpoint directory). A local session that names none gets a folder below its table
    warehouse; on a cluster, where that may be a machine's own disk, this is an error.
    """
    d = spark.conf.get(CHECKPOINT_CONF, None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    if not d and not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines share")
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write below :func:`shared_dir`."""
    d = shared_dir(spark)
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/lakeflowkit/{label}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared folder and read it back, so that the steps
    that use it neither repeat its work nor read columns they do not need."""
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create (or truncate to) an empty file, as a ready marker."""
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def empty_file(spark: SparkSession, uri: str) -> None:
    """Leave nothing in a file, named as Spark's ``_metadata.file_path`` names it."""
    touch(spark, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        spark.sparkContext._jvm.java.net.URI(uri)).toString())


def move_new(spark: SparkSession, source: str, target: str) -> bool:
    """Move a folder to a place where nothing is yet, in one step; tell whether it was moved.

    If several programs do so at once, one of them succeeds. This needs a file system whose renames
    are atomic, such as HDFS.
    """
    jvm = spark.sparkContext._jvm
    fs, place = _fs(spark, target)
    fs.mkdirs(place.getParent())
    never_replace = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    never_replace[0] = jvm.org.apache.hadoop.fs.Options.Rename.NONE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        files.rename(_fs(spark, source)[1], place, never_replace)
        return True
    except Exception:
        if fs.exists(place):
            return False
        raise


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern."""
    fs, p = _fs(spark, pattern)
    return sorted(st.getPath().toString() for st in fs.globStatus(p) or [])


def mkdirs(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.mkdirs(p))


def arrow_can_open(uri: str) -> bool:
    """Whether executors can open files there with their own filesystem library."""
    try:
        import pyarrow.fs as pafs

        pafs.FileSystem.from_uri(uri)
        return True
    except Exception:  # unknown scheme or no native client for it
        return False


def arrow_uri(path: str) -> str:
    """The same location as a URI that ``pyarrow.fs.FileSystem.from_uri`` accepts."""
    if path.startswith("file:") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    if "://" not in path and path.startswith("/"):
        return "file://" + path
    return path
