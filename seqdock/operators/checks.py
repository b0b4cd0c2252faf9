"""Data-quality checks: files discovery ignores, sheet lines registration would refuse, and
disagreements between sheets, the registry and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqdock.functions import (
    READ_FILE_PATTERN,
    fold_name,
    has_blank_edges,
    has_hidden_part,
    is_int_text,
    matches_read_pattern,
    strip_scheme,
)
from seqdock.sources.listing import latest_observations, list_read_files

# Reasons a sheet line is quarantined.
LINE_REASONS = ("null_sample", "blank_edges", "bad_genome_size", "repeated_in_sheet", "missing_path")


def unlisted_files(
    observations: DataFrame, pattern: str = READ_FILE_PATTERN, root: str | None = None
) -> DataFrame:
    """Paths discovery ignores, each with the first reason that applies:
    'hidden' (a folder or file name starts with '_' or '.'), 'empty' (latest observation has
    length 0, or no positive length), 'not_read_file' (does not match the pairing pattern). Paths that match and are
    listed give no row. ``n_rows`` counts the path's observations."""
    latest = latest_observations(observations)
    reason = (
        F.when(has_hidden_part("path", root), F.lit("hidden"))
        .when(~(F.col("latest.length") > 0) | F.col("latest.length").isNull(), F.lit("empty"))
        .when(~matches_read_pattern("path", pattern), F.lit("not_read_file"))
    )
    return (
        latest.select("path", reason.alias("reason"), "n_rows")
        .filter(F.col("reason").isNotNull())
    )


def duplicate_listings(observations: DataFrame) -> DataFrame:
    """Observations delivered two or more times with identical values."""
    return (
        observations.groupBy("path", "length", "modification_time")
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") > 1)
    )


def rewritten_files(observations: DataFrame) -> DataFrame:
    """Paths observed with two or more distinct (length, modification time) states: the number
    of states, the first and last times, and the length at the last time."""
    states = observations.select("path", "length", "modification_time").distinct()
    return (
        states.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_versions"),
            F.min("modification_time").alias("first_time"),
            F.max(F.struct("modification_time", "length")).alias("_last"),
        )
        .filter(F.col("n_versions") > 1)
        .select(
            "path",
            "n_versions",
            "first_time",
            F.col("_last.modification_time").alias("last_time"),
            F.col("_last.length").alias("last_length"),
        )
    )


def manifest_line_errors(lines: DataFrame) -> DataFrame:
    """Sheet lines with at least one problem, each with the sorted list of every reason."""
    same_name = Window.partitionBy("sheet", "sample")
    repeated = F.col("sample").isNotNull() & (F.count(F.lit(1)).over(same_name) > 1)
    checks = [
        (F.col("sample").isNull(), "null_sample"),
        (F.coalesce(has_blank_edges("sample"), F.lit(False)), "blank_edges"),
        (F.col("genome_size").isNotNull() & ~is_int_text("genome_size"), "bad_genome_size"),
        (repeated, "repeated_in_sheet"),
        (F.col("r1").isNull() | F.col("r2").isNull(), "missing_path"),
    ]
    reasons = F.array_sort(
        F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull())
    )
    return (
        lines.select("row_id", "sheet", "line_no", "sample", "genome_size", "r1", "r2")
        .select("row_id", "sheet", "line_no", "sample", reasons.alias("reasons"))
        .filter(F.size("reasons") > 0)
    )


def manifest_conflicts(lines: DataFrame) -> DataFrame:
    """Names delivered with two or more distinct value tuples (NULLs equal): lines, variants
    and the sheets involved. Exact repeats alone are not a conflict."""
    values = F.struct("runtype", "genome_size", "species", "r1", "r2", "extra")
    return (
        lines.filter(F.col("sample").isNotNull())
        .groupBy("sample")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct(values).alias("n_variants"),
            F.array_sort(F.collect_set("sheet")).alias("sheets"),
        )
        .filter(F.col("n_variants") > 1)
    )


def case_collisions(registry: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct registered or delivered names that fold (trim, lower-case) to the same value."""
    names = (
        registry.select("sample", F.lit(1).alias("_reg"))
        .unionByName(lines.select("sample", F.lit(0).alias("_reg")))
        .filter(F.col("sample").isNotNull())
        .groupBy("sample")
        .agg(F.max("_reg").alias("_reg"))
    )
    return (
        names.withColumn("folded", fold_name("sample"))
        .groupBy("folded")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.array_sort(F.collect_list("sample")).alias("names"),
            F.sum("_reg").cast("bigint").alias("in_registry"),
        )
        .filter(F.col("_n") > 1)
        .select("folded", "names", "in_registry")
    )


def registry_path_drift(registry: DataFrame, discovered: DataFrame) -> DataFrame:
    """Samples whose stored r1 or r2 differs (NULL-safe) from where discovery pairs them now."""
    found = discovered.select(
        "sample", F.col("r1").alias("found_r1"), F.col("r2").alias("found_r2")
    )
    stored = registry.select(
        "sample", F.col("r1").alias("stored_r1"), F.col("r2").alias("stored_r2")
    )
    return (
        stored.join(found, "sample")
        .filter(
            ~F.col("stored_r1").eqNullSafe(F.col("found_r1"))
            | ~F.col("stored_r2").eqNullSafe(F.col("found_r2"))
        )
        .select("sample", "stored_r1", "stored_r2", "found_r1", "found_r2")
    )


def registered_files_missing(
    registry: DataFrame, observations: DataFrame, root: str | None = None
) -> DataFrame:
    """Registry rows whose r1 or r2 is NULL or not a listed file (compared without 'file:').

    ``root`` is passed to :func:`list_read_files`. Listed paths are made distinct after the
    scheme is removed, so two spellings of one file never duplicate a registry row.
    """
    listed = list_read_files(observations, root).select(strip_scheme("path").alias("_path")).distinct()
    l1 = listed.select(F.col("_path").alias("r1"), F.lit(True).alias("_has1"))
    l2 = listed.select(F.col("_path").alias("r2"), F.lit(True).alias("_has2"))
    joined = (
        registry.select("sample", "processed", "r1", "r2")
        .join(l1, "r1", "left")
        .join(l2, "r2", "left")
    )
    return (
        joined.select(
            "sample",
            "processed",
            F.col("_has1").isNull().alias("r1_missing"),
            F.col("_has2").isNull().alias("r2_missing"),
        )
        .filter(F.col("r1_missing") | F.col("r2_missing"))
    )


def unsheeted_samples(discovered: DataFrame, lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Paired samples on disk that no sheet lists and the registry does not hold."""
    return (
        discovered.select("sample", "r1", "r2")
        .join(lines.select("sample"), "sample", "left_anti")
        .join(registry.select("sample"), "sample", "left_anti")
    )
