"""Pairing R1 and R2 read files into one row per sample.

Rule: a listed path matching ``([^/]+)_R([12])[.](fastq|fq)[.]gz$`` gives sample = group 1 and
mate = group 2; other files are ignored. Folders are not part of the identity. A sample is
``ambiguous`` if either mate has two or more distinct listed paths, ``paired`` if each mate has
exactly one, and ``incomplete`` otherwise.

Plan: listed paths are already distinct; the regex is a projection, and the grouping by sample
is a partial then final aggregate, so a name present in every run folder (``Undetermined``)
is combined map-side and costs one small row per task in the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.functions import READ_FILE_PATTERN, hours_between, read_mate, read_sample, strip_scheme


def parse_read_files(listed: DataFrame, pattern: str = READ_FILE_PATTERN) -> DataFrame:
    """Listed files that match the pairing pattern, with ``sample``, ``mate`` and the local
    path (``file:`` removed)."""
    return (
        listed.select(
            "path",
            "length",
            "modification_time",
            read_sample("path", pattern).alias("sample"),
            read_mate("path", pattern).alias("mate"),
        )
        .filter(F.col("sample").isNotNull())
        .withColumn("local_path", strip_scheme("path"))
    )


def mate_groups(listed: DataFrame, pattern: str = READ_FILE_PATTERN) -> DataFrame:
    """Per sample: r1/r2 (smallest path per mate), distinct path counts, the latest time of
    each mate's files, and the pairing status."""
    parsed = parse_read_files(listed, pattern)
    is1 = F.col("mate") == "1"
    is2 = F.col("mate") == "2"
    grouped = parsed.groupBy("sample").agg(
        F.min(F.when(is1, F.col("local_path"))).alias("r1"),
        F.min(F.when(is2, F.col("local_path"))).alias("r2"),
        F.count_if(is1).alias("n_r1"),
        F.count_if(is2).alias("n_r2"),
        F.max(F.when(is1, F.col("modification_time"))).alias("r1_time"),
        F.max(F.when(is2, F.col("modification_time"))).alias("r2_time"),
    )
    status = (
        F.when((F.col("n_r1") > 1) | (F.col("n_r2") > 1), F.lit("ambiguous"))
        .when((F.col("n_r1") == 1) & (F.col("n_r2") == 1), F.lit("paired"))
        .otherwise(F.lit("incomplete"))
    )
    return grouped.withColumn("pair_status", status)


def pair_reads(listed: DataFrame, pattern: str = READ_FILE_PATTERN) -> DataFrame:
    """One row per sample name: r1, r2 and the pairing status."""
    return mate_groups(listed, pattern).select("sample", "r1", "r2", "pair_status")


def discover_samples(
    listed: DataFrame,
    species: str | None = None,
    genome_size: int | None = None,
    runtype: str = "paired-end",
    pattern: str = READ_FILE_PATTERN,
) -> DataFrame:
    """Manifest rows of the paired samples: sample, runtype, genome_size, species, r1, r2, extra.

    Samples with a missing mate or several files for one mate give no row. Names keep case,
    blanks, leading zeros and Unicode exactly.
    """
    pairs = mate_groups(listed, pattern).filter(F.col("pair_status") == "paired")
    return pairs.select(
        "sample",
        F.lit(runtype).cast("string").alias("runtype"),
        F.lit(genome_size).cast("int").alias("genome_size"),
        F.lit(species).cast("string").alias("species"),
        "r1",
        "r2",
        F.lit(None).cast("string").alias("extra"),
    )


def ambiguous_samples(listed: DataFrame, pattern: str = READ_FILE_PATTERN) -> DataFrame:
    """Samples a mate of which has several files, with every candidate path (sorted).

    The status is settled first with counts only; the paths are then gathered for the ambiguous
    names alone, so the per-sample arrays are built only where they are reported.
    """
    groups = mate_groups(listed, pattern).filter(F.col("pair_status") == "ambiguous")
    parsed = parse_read_files(listed, pattern).join(
        groups.select("sample"), "sample", "left_semi"
    )
    paths = parsed.groupBy("sample").agg(
        F.array_sort(F.collect_set("local_path")).alias("paths")
    )
    return groups.select("sample", "n_r1", "n_r2").join(paths, "sample")


def incomplete_samples(listed: DataFrame, pattern: str = READ_FILE_PATTERN) -> DataFrame:
    """Samples with only one mate on disk: the missing mate, the present path and since when."""
    groups = mate_groups(listed, pattern).filter(F.col("pair_status") == "incomplete")
    has1 = F.col("n_r1") == 1
    return groups.select(
        "sample",
        F.when(has1, F.lit("2")).otherwise(F.lit("1")).alias("missing_mate"),
        F.when(has1, F.col("r1")).otherwise(F.col("r2")).alias("present_path"),
        F.when(has1, F.col("r1_time")).otherwise(F.col("r2_time")).alias("since"),
    )


def mate_arrival_gaps(listed: DataFrame, pattern: str = READ_FILE_PATTERN) -> DataFrame:
    """Per paired sample: when each mate's file was written and the hours between them.

    Mates of one sample often land hours apart; this shows how long a half-arrived sample
    waits, which sizes the watcher's trigger interval and the patience for incomplete samples.
    ``gap_hours`` is never negative; ``first_mate`` is '1', '2' or 'same' for equal times.
    """
    pairs = mate_groups(listed, pattern).filter(F.col("pair_status") == "paired")
    r2_after = hours_between("r1_time", "r2_time")
    return pairs.select(
        "sample",
        "r1",
        "r2",
        "r1_time",
        "r2_time",
        F.abs(r2_after).alias("gap_hours"),
        F.when(r2_after > 0, F.lit("1"))
        .when(r2_after < 0, F.lit("2"))
        .otherwise(F.lit("same"))
        .alias("first_mate"),
    )
