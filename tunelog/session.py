"""Session helpers: the shared work folder and file-system access through Spark's Hadoop layer."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage all executors share")
    return base.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder, for one run's outputs."""
    return f"{shared_dir(spark)}/tunelog-{purpose}-{uuid.uuid4().hex[:12]}"


def materialise(df, purpose: str):
    """Write ``df`` as Parquet in a new folder under the shared folder and read it back.

    This cuts the lineage (a lost executor re-reads the files instead of
    recomputing from the raw input) and computes the plan exactly once.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; readers see it whole or not at all. Fails if the file exists."""
    fs, target = _fs(spark, path)
    _, draft = _fs(spark, f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}")  # Spark skips names that begin so
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.exists(target) or not fs.rename(draft, target):
        fs.delete(draft, False)
        raise FileExistsError(path)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the finished files in ``path`` (empty when it does not exist); drafts begin with ``_`` or a dot."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = (s.getPath().getName() for s in fs.listStatus(p) if s.isFile())
    return sorted(n for n in names if n[0] not in "_.")


def footprint(spark: SparkSession, path: str) -> tuple[int, int]:
    """(total bytes, latest modification time in ms) of a file or folder tree."""
    fs, p = _fs(spark, path)
    summary = fs.getContentSummary(p)
    latest = 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        latest = max(latest, int(it.next().getModificationTime()))
    return int(summary.getLength()), latest
