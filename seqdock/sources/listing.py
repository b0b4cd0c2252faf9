"""Listing read files.

A folder is observed with Spark's ``binaryFile`` source, selecting only metadata so file contents
are never read. An observation table (path, length, modification_time) may also come from
elsewhere, e.g. a log of periodic listings; the same rules then decide which files are listed:

* the file name ends in ``.fastq.gz`` or ``.fq.gz`` (case-sensitive);
* no folder or file name of the path starts with ``_`` or ``.``;
* the latest observation of the path (greatest modification time, then greatest length) is not
  empty.

Repeated observations give one row; old modification times never drop a file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock.functions import has_hidden_part, is_read_file_name
from seqdock.session import require_directory


def observe_folder(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """One observation per file under ``root`` and its subfolders.

    Fails on a missing root or a root that is not a folder. ``content`` is never selected, so
    the scan reads metadata only. Spark's file index skips names starting with ``_`` or ``.``
    and zero-byte files give no row, which matches the listing rules.
    """
    require_directory(spark, root)
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(root).select(
        F.col("path"),
        F.col("length"),
        F.col("modificationTime").alias("modification_time"),
    )


def latest_observations(observations: DataFrame) -> DataFrame:
    """Per distinct path: the latest observation and the number of observations.

    The max of a (modification_time, length) struct picks the latest state with a partial
    aggregate, so a path observed very often costs no more than one observed once.
    """
    return observations.groupBy("path").agg(
        F.max(F.struct("modification_time", "length")).alias("latest"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def list_read_files(observations: DataFrame, root: str | None = None) -> DataFrame:
    """Listed read files: one row per path with the length and time of its latest observation.

    ``root`` is the folder the observations were listed under, if known; hidden names are then
    only looked for below it.
    """
    candidates = observations.filter(
        is_read_file_name("path") & ~has_hidden_part("path", root)
    ).select("path", "length", "modification_time")
    latest = candidates.groupBy("path").agg(
        F.max(F.struct("modification_time", "length")).alias("latest")
    )
    return latest.filter(F.col("latest.length") > 0).select(
        "path",
        F.col("latest.length").alias("length"),
        F.col("latest.modification_time").alias("modification_time"),
    )
