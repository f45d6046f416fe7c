"""Small file-system helpers over the cluster's Hadoop file system.

They go through the session's Hadoop configuration, so the same code works
on HDFS, object stores and local disks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created in the same job (staging data)."""
    p, fs = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting one left by a retry)."""
    p, fs = _path(spark, path)
    fs.create(p, True).close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (a metadata operation on HDFS-like stores);
    an error if the file system refuses."""
    p, fs = _path(spark, src)
    jvm = spark.sparkContext._jvm
    q = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(q.getParent())
    if not fs.rename(p, q):
        raise OSError(f"could not move {src} to {dst}")
