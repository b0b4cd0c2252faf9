"""The service's input tables, one Parquet dataset each in a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables: file observations, sheet lines, the stored registry, attempts, queued keys, the
# times when sheet lines were taken in.
TABLES = ("read_files", "manifest_rows", "sample_registry", "outcomes", "work_keys", "line_ingests")


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    if name not in TABLES:
        raise ValueError(f"unknown table {name!r}; expected one of {', '.join(TABLES)}")
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
