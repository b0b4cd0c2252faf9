"""Progress reports over the registry, the outcomes and the file listing.

Every report is a grouped aggregate with a partial (map-side) step, so a hot key adds one row
per task to the shuffle, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdock.functions import (
    hours_between,
    read_sample,
    run_folder,
    seconds_between,
    strip_scheme,
    utc_day,
)
from seqdock.operators.pairing import pair_reads, parse_read_files

ATTEMPT_COLUMNS = ("run_id", "sample", "success", "exit_code", "error", "started_at", "finished_at")


def distinct_attempts(outcomes: DataFrame) -> DataFrame:
    """Outcome rows equal in all columns are one attempt (a retried task may write twice)."""
    return outcomes.select(*ATTEMPT_COLUMNS).distinct()


def status_counts(registry: DataFrame) -> DataFrame:
    """Exactly two rows, 'Processed' then 'Unprocessed', with their counts; NULL flags count
    in neither and a zero count still gives its row (a global aggregate, then unpivot)."""
    totals = registry.agg(
        F.count_if(F.col("processed")).alias("p"),
        F.count_if(~F.col("processed")).alias("u"),
    )
    return totals.select(
        F.inline(
            F.array(
                F.struct(F.lit("Processed").alias("status"), F.col("p").alias("n_samples")),
                F.struct(F.lit("Unprocessed").alias("status"), F.col("u").alias("n_samples")),
            )
        )
    )


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Per run: distinct attempts, successes and failures (attempted = succeeded + failed)."""
    return (
        distinct_attempts(outcomes)
        .groupBy("run_id")
        .agg(
            F.count(F.lit(1)).alias("attempted"),
            F.count_if(F.col("success")).alias("succeeded"),
            F.count_if(~F.col("success")).alias("failed"),
        )
    )


def run_totals(outcomes: DataFrame) -> DataFrame:
    """One row of totals over the given attempts (one run's, typically); rows written twice
    count once."""
    return distinct_attempts(outcomes).agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(F.col("success")).alias("succeeded"),
        F.count_if(~F.col("success")).alias("failed"),
    )


def status_by_species(registry: DataFrame) -> DataFrame:
    """Processed, unprocessed and unknown-flag counts per stored species (NULL is a group)."""
    return registry.groupBy("species").agg(
        F.count_if(F.col("processed")).alias("n_processed"),
        F.count_if(~F.col("processed")).alias("n_unprocessed"),
        F.count_if(F.col("processed").isNull()).alias("n_unknown"),
    )


def daily_arrivals(listed: DataFrame) -> DataFrame:
    """Listed files, bytes and distinct parsed sample names per UTC modification date."""
    return (
        listed.select(
            utc_day("modification_time").alias("day"),
            "length",
            read_sample("path").alias("sample"),
        )
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("length").alias("n_bytes"),
            F.count_distinct("sample").alias("n_samples"),
        )
    )


def daily_successes(outcomes: DataFrame) -> DataFrame:
    """Per UTC start date: attempts, failures, and samples whose first success started then.

    A sample's first success is its success row with the least finished_at (least started_at on
    a tie).
    """
    attempts = distinct_attempts(outcomes)
    per_day = (
        attempts.withColumn("day", utc_day("started_at"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.count_if(~F.col("success")).alias("n_failed"),
        )
    )
    firsts = (
        attempts.filter(F.col("success"))
        .groupBy("sample")
        # NULL times sort last, as "least finished_at" means among known times first.
        .agg(
            F.min(F.struct(F.col("finished_at").isNull(), "finished_at", "started_at")).alias("first")
        )
        .select(utc_day(F.col("first.started_at")).alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("n_first_successes"))
    )
    return per_day.join(firsts, "day", "left").select(
        "day",
        "n_attempts",
        "n_failed",
        F.coalesce("n_first_successes", F.lit(0)).alias("n_first_successes"),
    )


def run_durations(outcomes: DataFrame) -> DataFrame:
    """Per run: wall-clock span, attempts, summed and longest attempt seconds, timeouts."""
    attempts = distinct_attempts(outcomes).withColumn(
        "_secs", seconds_between("started_at", "finished_at")
    )
    return attempts.groupBy("run_id").agg(
        F.min("started_at").alias("started"),
        F.max("finished_at").alias("finished"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.sum("_secs").alias("total_seconds"),
        F.max("_secs").alias("max_seconds"),
        F.count_if(~F.col("success") & F.col("exit_code").isNull()).alias("n_timeouts"),
    )


def approx_daily_distinct_samples(outcomes: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct sample names attempted per UTC start date.

    Each task keeps one mergeable HLL sketch per day (Apache DataSketches, 2^``lg_config_k``
    buckets, at most a few KB) instead of the names. Small days are counted in the sketch's
    exact list and set modes, where HyperLogLog++ register collisions would cost whole names
    (one lost name is 6 % of a 16-name day); large days have a relative standard error of
    about 1.04 / sqrt(2^14), under 1 %.
    """
    return (
        outcomes.select(utc_day("started_at").alias("day"), "sample")
        .groupBy("day")
        .agg(F.hll_sketch_agg("sample", lg_config_k).alias("_sketch"))
        .select("day", F.hll_sketch_estimate("_sketch").alias("n_samples"))
    )


def genome_size_quantiles(registry: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of genome sizes per species (rows with both values set).

    ``percentile_approx`` returns values present in the group with a rank error of at most
    1/``accuracy`` of the group size, from mergeable per-task summaries.
    """
    q = F.percentile_approx("genome_size", [0.25, 0.5, 0.75], accuracy)
    return (
        registry.filter(F.col("genome_size").isNotNull() & F.col("species").isNotNull())
        .groupBy("species")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "species",
            "n",
            F.col("_q")[0].alias("q25"),
            F.col("_q")[1].alias("q50"),
            F.col("_q")[2].alias("q75"),
        )
    )


def species_size_outliers(
    registry: DataFrame, fence: float = 1.5, accuracy: int = 10_000
) -> DataFrame:
    """Registered samples whose genome size lies outside their species' Tukey fences.

    The fences are ``q25 - fence * IQR`` and ``q75 + fence * IQR`` from the approximate
    quartiles of :func:`genome_size_quantiles`. Every species is judged; ``n`` says on how many
    sized samples. ``side`` is ``low`` or ``high``. Such rows are most often a wrong
    species or a size typed in the wrong unit.

    The quartiles are one row per species, built from mergeable per-task summaries, so a
    species holding most of the registry never gathers its sizes in one task; the join back to
    the samples is left to AQE, which broadcasts the small quartile side or splits a hot
    species' partition.
    """
    sized = registry.filter(F.col("genome_size").isNotNull() & F.col("species").isNotNull())
    quartiles = genome_size_quantiles(sized, accuracy)
    iqr = F.col("q75") - F.col("q25")
    fences = quartiles.select(
        "species",
        "n",
        "q25",
        "q75",
        (F.col("q25") - F.lit(fence) * iqr).alias("low_fence"),
        (F.col("q75") + F.lit(fence) * iqr).alias("high_fence"),
    )
    side = (
        F.when(F.col("genome_size") < F.col("low_fence"), F.lit("low"))
        .when(F.col("genome_size") > F.col("high_fence"), F.lit("high"))
    )
    return (
        sized.select("sample", "species", "genome_size")
        .join(fences, "species")
        .withColumn("side", side)
        .filter(F.col("side").isNotNull())
        .select(
            "sample", "species", "genome_size", "n", "q25", "q75", "low_fence", "high_fence", "side"
        )
    )


def _file_times(registry: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    """Per registry sample, the least or greatest time of its listed r1/r2 files.

    The two stored paths are unpivoted into rows so one equi-join on the path serves both
    (an OR condition would be a nested-loop join).
    """
    paths = registry.select(
        "sample", F.explode(F.array_distinct(F.array("r1", "r2"))).alias("local_path")
    ).filter(F.col("local_path").isNotNull())
    files = listed.select(
        strip_scheme("path").alias("local_path"), "modification_time"
    )
    agg = F.min if how == "min" else F.max
    return (
        paths.join(files, "local_path")
        .groupBy("sample")
        .agg(agg("modification_time").alias("file_time"))
    )


def backlog_age(registry: DataFrame, listed: DataFrame, as_of) -> DataFrame:
    """Pending samples by how long they have waited since their files were written.

    Waiting since: the least modification time of the listed files equal to the stored r1 or
    r2. Buckets '<1d', '1-7d', '7-30d', '>=30d' (lower bounds inclusive) and 'no_files'.
    ``as_of`` is a timestamp column or a value (``datetime`` or timestamp text).
    """
    if not isinstance(as_of, Column):
        as_of = F.lit(as_of).cast("timestamp")
    pending = registry.filter(~F.col("processed")).select("sample", "r1", "r2")
    since = _file_times(pending, listed, "min")
    age_days = hours_between(F.col("file_time"), as_of) / 24.0
    bucket = (
        F.when(F.col("file_time").isNull(), F.lit("no_files"))
        .when(age_days < 1, F.lit("<1d"))
        .when(age_days < 7, F.lit("1-7d"))
        .when(age_days < 30, F.lit("7-30d"))
        .otherwise(F.lit(">=30d"))
    )
    return (
        pending.select("sample")
        .join(since, "sample", "left")
        .groupBy(bucket.alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n_samples"))
    )


def time_to_first_success(
    registry: DataFrame, outcomes: DataFrame, listed: DataFrame, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Hours from a sample's files landing (latest listed r1/r2 time) to its first success.

    ``keep`` names registry columns to carry along (after ``sample``).
    """
    arrived = _file_times(registry.select("sample", "r1", "r2"), listed, "max")
    first = (
        outcomes.filter(F.col("success"))
        .groupBy("sample")
        .agg(F.min("finished_at").alias("first_success"))
    )
    return (
        registry.select("sample", *keep)
        .join(arrived, "sample")
        .join(first, "sample")
        .select(
            "sample",
            *keep,
            F.col("file_time").alias("arrived"),
            "first_success",
            hours_between("file_time", "first_success").alias("hours"),
        )
    )


def turnaround_by_species(
    registry: DataFrame, outcomes: DataFrame, listed: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Per species: how many processed samples have a known turnaround, and the approximate
    median and 90th percentile of the hours from their files landing to their first success.

    Built on :func:`time_to_first_success`; the percentiles come from mergeable per-task
    summaries, so a species holding most samples is never gathered in one task. Samples
    without a species form the group with species NULL.
    """
    hours = time_to_first_success(registry, outcomes, listed, keep=("species",))
    q = F.percentile_approx("hours", [0.5, 0.9], accuracy)
    return (
        hours.groupBy("species")
        .agg(F.count(F.lit(1)).alias("n_samples"), q.alias("_q"))
        .select(
            "species",
            "n_samples",
            F.col("_q")[0].alias("p50_hours"),
            F.col("_q")[1].alias("p90_hours"),
        )
    )


def run_folder_summary(listed: DataFrame, registry: DataFrame) -> DataFrame:
    """Per run folder: pairing status counts, and how many paired samples are registered and
    processed in the registry view.

    A sample belongs to every run folder, the first one under the incoming root, that holds one of its
    files, with its status over all folders. So 'Undetermined' counts once in each.
    """
    places = parse_read_files(listed).select("sample", run_folder("path").alias("run_folder")).distinct()
    located = places.filter(F.col("run_folder").isNotNull()).join(pair_reads(listed), "sample")
    reg = registry.select("sample", "processed", F.lit(True).alias("_registered"))
    paired = F.col("pair_status") == "paired"
    return (
        located.join(reg, "sample", "left")
        .groupBy("run_folder")
        .agg(
            F.count_if(paired).alias("n_paired"),
            F.count_if(F.col("pair_status") == "incomplete").alias("n_incomplete"),
            F.count_if(F.col("pair_status") == "ambiguous").alias("n_ambiguous"),
            F.count_if(paired & F.col("_registered").isNotNull()).alias("n_registered"),
            F.count_if(paired & F.col("processed")).alias("n_processed"),
        )
    )
