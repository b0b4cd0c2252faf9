"""Session helpers: the shared folder for lineage cuts and scratch tables, and file-system checks.

On a cluster, ``spark.checkpoint.dir`` names a folder every executor can reach (HDFS, S3, a shared
mount). The library reads it from the session and never falls back to a machine-local folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when the cluster names none."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = sc.getConf().get("spark.checkpoint.dir", None)
        if d:
            sc.setCheckpointDir(d)
            d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return d


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder (not created yet)."""
    return f"{shared_dir(spark).rstrip('/')}/seqdock/{name}-{uuid.uuid4().hex[:12]}"


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` made absolute with its file system's scheme (e.g. ``file:/abs/dir``)."""
    fs, hpath = _fs_and_path(spark, path)
    return str(fs.makeQualified(hpath).toString())


def stream_key(spark: SparkSession, checkpoint: str) -> str:
    """A short, stable name for a streaming query, from its checkpoint location: a restart
    with the same checkpoint gets the same key, another checkpoint another key."""
    return hashlib.sha1(qualified_path(spark, checkpoint).encode("utf-8")).hexdigest()[:12]


def complete_outputs(spark: SparkSession, path: str) -> list[str]:
    """The subfolders of ``path`` that hold a committed Spark write (a ``_SUCCESS`` marker),
    by name; none when ``path`` does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    out = []
    for st in fs.listStatus(hpath):
        if st.isDirectory() and fs.exists(hadoop_path(st.getPath(), "_SUCCESS")):
            out.append(str(st.getPath().toString()))
    return sorted(out)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def require_directory(spark: SparkSession, path: str) -> None:
    """Raise when ``path`` is missing or is not a folder."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        raise FileNotFoundError(f"input folder '{path}' does not exist")
    if not fs.getFileStatus(hpath).isDirectory():
        raise NotADirectoryError(f"input folder '{path}' is not a folder")



def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_path`` named and this run wrote."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
