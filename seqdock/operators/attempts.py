"""Analytics over analysis attempts: per-sample history, failures, retries and orphans.

Outcome rows equal in all columns are one attempt. Deduplication hashes whole rows, which
spreads a much-retried sample over many tasks; the per-sample grouping that follows is a
partial aggregate, so the hot sample reaches the final step as one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.functions import first_line
from seqdock.operators.ranking import global_row_number
from seqdock.operators.reports import ATTEMPT_COLUMNS, distinct_attempts
from seqdock.schemas import REGISTRY_COLUMNS


def attempts_per_sample(outcomes: DataFrame) -> DataFrame:
    """Per sample: attempts, failures, first attempt, first success, last exit code.

    The last attempt is the one with the greatest started_at, then greatest finished_at, then a
    success before a failure (exit code breaks any remaining tie).
    """
    return (
        distinct_attempts(outcomes)
        .groupBy("sample")
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.count_if(~F.col("success")).alias("n_failed"),
            F.min("started_at").alias("first_attempt"),
            F.min(F.when(F.col("success"), F.col("finished_at"))).alias("first_success"),
            F.max(F.struct("started_at", "finished_at", "success", "exit_code")).alias("_last"),
        )
        .select(
            "sample",
            "n_attempts",
            "n_failed",
            "first_attempt",
            "first_success",
            F.col("_last.exit_code").alias("last_exit_code"),
        )
    )


def failure_history(outcomes: DataFrame) -> DataFrame:
    """Per sample with failures: failed attempts, the latest failure's error and start time."""
    return (
        distinct_attempts(outcomes)
        .filter(~F.col("success"))
        .groupBy("sample")
        .agg(
            F.count(F.lit(1)).alias("n_failed"),
            F.max(F.struct("started_at", "finished_at", "error")).alias("_last"),
        )
        .select(
            "sample",
            "n_failed",
            F.col("_last.error").alias("last_error"),
            F.col("_last.started_at").alias("last_failure"),
        )
    )


def chronic_failures(registry: DataFrame, outcomes: DataFrame, threshold: int = 5) -> DataFrame:
    """Pending samples of the registry view with ``threshold`` or more failed attempts."""
    pending = registry.filter(~F.col("processed")).select("sample", "species")
    return (
        pending.join(failure_history(outcomes), "sample")
        .filter(F.col("n_failed") >= threshold)
        .select("sample", "species", "n_failed", "last_error", "last_failure")
    )


def failure_reasons(outcomes: DataFrame) -> DataFrame:
    """Failed attempts per (exit code, first line of the error), NULLs being their own group."""
    return (
        distinct_attempts(outcomes)
        .filter(~F.col("success"))
        .groupBy("exit_code", first_line("error").alias("reason"))
        .agg(
            F.count(F.lit(1)).alias("n_attempts"),
            F.count_distinct("sample").alias("n_samples"),
        )
    )


def orphan_outcomes(outcomes: DataFrame, registry: DataFrame) -> DataFrame:
    """Attempts of names the registry does not hold, per name."""
    orphans = distinct_attempts(outcomes).join(registry.select("sample"), "sample", "left_anti")
    return orphans.groupBy("sample").agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.bool_or("success").alias("any_success"),
        F.min("started_at").alias("first_attempt"),
    )


def unmarked_successes(registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Registry rows with flag false or NULL that have a recorded success: the first success
    (least finished_at) and its run (least run_id on a tie)."""
    firsts = (
        outcomes.filter(F.col("success"))
        .groupBy("sample")
        # NULL times sort last, as "least finished_at" means among known times first.
        .agg(
            F.min(F.struct(F.col("finished_at").isNull(), "finished_at", "run_id")).alias("_first")
        )
    )
    return (
        registry.filter(~F.coalesce(F.col("processed"), F.lit(False)))
        .select("sample", F.col("processed").alias("stored_flag"))
        .join(firsts, "sample")
        .select(
            "sample",
            "stored_flag",
            F.col("_first.finished_at").alias("first_success"),
            F.col("_first.run_id").alias("run_id"),
        )
    )


def null_flag_samples(registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Registry rows whose flag is NULL, with whether a success is recorded and their attempts."""
    per_sample = (
        distinct_attempts(outcomes)
        .groupBy("sample")
        .agg(F.bool_or("success").alias("_any"), F.count(F.lit(1)).alias("_n"))
    )
    return (
        registry.filter(F.col("processed").isNull())
        .select("sample", "species")
        .join(per_sample, "sample", "left")
        .select(
            "sample",
            "species",
            F.coalesce("_any", F.lit(False)).alias("has_success"),
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_attempts"),
        )
    )


def duplicate_attempts(outcomes: DataFrame) -> DataFrame:
    """Full outcome rows written two or more times (NULLs equal), with their copy counts."""
    return (
        outcomes.groupBy(*ATTEMPT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .filter(F.col("n_copies") > 1)
        .select("run_id", "sample", "started_at", "n_copies")
    )


def resume_after_stop(registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """What a restarted run must still attempt: stored-pending samples with no success row,
    with their number of (failed) attempts so far."""
    successes = outcomes.filter(F.col("success")).select("sample")
    tried = distinct_attempts(outcomes).groupBy("sample").agg(F.count(F.lit(1)).alias("_n"))
    return (
        registry.filter(~F.col("processed"))
        .join(successes, "sample", "left_anti")
        .join(tried, "sample", "left")
        .select(
            *REGISTRY_COLUMNS,
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_failed_attempts"),
        )
    )


def retry_queue(registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Pending samples of the view in retry order: never tried first, then the least tried,
    then the longest untouched, then by name; ``rank`` is 1, 2, ... without gaps.

    The rank is a global row number computed without moving all rows to one task.
    """
    tried = (
        distinct_attempts(outcomes)
        .groupBy("sample")
        .agg(F.count(F.lit(1)).alias("_n"), F.max("started_at").alias("last_attempt"))
    )
    queue = (
        registry.filter(~F.col("processed"))
        .select("sample")
        .join(tried, "sample", "left")
        .select(
            "sample",
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("n_failed"),
            "last_attempt",
        )
    )
    ranked = global_row_number(
        queue,
        [F.col("n_failed").asc(), F.col("last_attempt").asc_nulls_first(), F.col("sample").asc()],
        "rank",
    )
    return ranked.select("sample", "n_failed", "last_attempt", "rank")
