"""Jobs over the service's tables.

Each function takes a session and the folder holding the input tables (``read_files``,
``manifest_rows``, ``sample_registry``, ``outcomes``, ``work_keys``; see
:mod:`seqdock.sources.tables`) and returns a DataFrame. They are the read-only reports and
checks a data team runs on the service's state, plus the jobs that only write an output of
their own (a sheet, a stage snapshot, a quarantine table); those write under
``spark.checkpoint.dir`` unless given a location.

Where a job takes one sheet, the default is the sheet delivered last: the sheet of the line
with the greatest ingest id (``row_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdock import operators as ops
from seqdock.functions import parse_int_strict
from seqdock.operators.registry import require_int_sizes
from seqdock.plans import registration
from seqdock.schemas import MANIFEST_COLUMNS, REGISTRY_SCHEMA
from seqdock.session import path_exists, scratch_path
from seqdock.sources import listing, manifest
from seqdock.sources.store import Store
from seqdock.sources.tables import load_table

# Folder the analysis writes to when none is given.
DEFAULT_OUTDIR = "./results"

# Functions below that return an input view rather than a report; the command line lists the
# others as jobs.
INPUT_VIEWS = ("observations", "listed_files", "stored_registry", "attempts", "registry_view", "sheet_lines")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File observations: path, length, modification_time."""
    return _t(spark, tables_dir, "read_files").select("path", "length", "modification_time")


def listed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed read files (latest observation per path, discovery rules applied)."""
    return listing.list_read_files(observations(spark, tables_dir))


def stored_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry as stored, flags as written."""
    return _t(spark, tables_dir, "sample_registry")


def attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recorded analysis attempt."""
    return _t(spark, tables_dir, "outcomes")


def registry_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored registry with the flag set for every sample with a recorded success."""
    return ops.mark_processed(stored_registry(spark, tables_dir), attempts(spark, tables_dir))


def latest_sheet(lines: DataFrame) -> str | None:
    """The sheet of the most recently ingested line."""
    return lines.agg(F.max_by("sheet", "row_id")).first()[0]


def sheet_lines(spark: SparkSession, tables_dir: str, sheet: str | None = None) -> DataFrame:
    """The lines of one sheet (default: the sheet delivered last)."""
    lines = _t(spark, tables_dir, "manifest_rows")
    chosen = sheet if sheet is not None else latest_sheet(lines)
    return lines.filter(F.col("sheet") == F.lit(chosen))


# -- listing and pairing -----------------------------------------------------------------------
def list_read_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed read files with the size and time of their latest observation."""
    return listed_files(spark, tables_dir)


def pair_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per sample name: r1, r2 and pairing status."""
    return ops.pair_reads(listed_files(spark, tables_dir))


def discover_samples(
    spark: SparkSession,
    tables_dir: str,
    species: str | None = None,
    genome_size: int | None = None,
    manifest_path: str | None = None,
) -> DataFrame:
    """Paired samples as manifest rows, written as a sheet (replacing the last one).

    The rows returned are the sheet read back, so using them never repeats the listing and
    pairing (a shuffle over every file observation); the round trip is exact.
    """
    path = manifest_path or scratch_path(spark, "manifest")
    manifest.write_manifest(
        ops.discover_samples(listed_files(spark, tables_dir), species, genome_size), path
    )
    return _sheet_rows(spark, path)


def write_manifest(
    spark: SparkSession, tables_dir: str, manifest_path: str | None = None
) -> DataFrame:
    """Write the discovered samples as a sheet and return the rows read back from it."""
    path = manifest_path or scratch_path(spark, "manifest")
    manifest.write_manifest(ops.discover_samples(listed_files(spark, tables_dir)), path)
    return _sheet_rows(spark, path)


def _sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    """A written sheet read back, with genome_size as an int again."""
    back = manifest.read_manifest(spark, path)
    return back.select(
        *[
            parse_int_strict("genome_size", "genome_size").alias(c) if c == "genome_size" else c
            for c in MANIFEST_COLUMNS
        ]
    )


def ambiguous_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples a mate of which has several files, with all candidate paths."""
    return ops.ambiguous_samples(listed_files(spark, tables_dir))


def mate_arrival_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per paired sample, the hours between its R1 and R2 files landing."""
    return ops.mate_arrival_gaps(listed_files(spark, tables_dir))


def incomplete_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with one mate on disk, and since when."""
    return ops.incomplete_samples(listed_files(spark, tables_dir))


def unlisted_files(
    spark: SparkSession, tables_dir: str, store_root: str | None = None
) -> DataFrame:
    """File observations discovery ignores, with the reason; kept as a quarantine table."""
    store = Store(spark, store_root or scratch_path(spark, "store"))
    return store.replace("quarantine/files", ops.unlisted_files(observations(spark, tables_dir)))


def duplicate_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations delivered more than once with identical values."""
    return ops.duplicate_listings(observations(spark, tables_dir))


def rewritten_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths whose observations disagree on size or time: first and latest state."""
    return ops.rewritten_files(observations(spark, tables_dir))


def daily_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed read files and bytes per day of modification."""
    return ops.daily_arrivals(listed_files(spark, tables_dir))


# -- sheets and registration -----------------------------------------------------------------
def conform_samples(spark: SparkSession, tables_dir: str, sheet: str | None = None) -> DataFrame:
    """Registry-typed rows of one sheet; fails on a genome size that is not an int."""
    return require_int_sizes(ops.conform_samples(sheet_lines(spark, tables_dir, sheet)))


def new_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheet lines (all sheets) whose name is not registered."""
    return ops.new_samples(_t(spark, tables_dir, "manifest_rows"), stored_registry(spark, tables_dir))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and repeated names among the new lines of all sheets."""
    return ops.key_violations(new_samples(spark, tables_dir))


def intake_counts(spark: SparkSession, tables_dir: str, sheet: str | None = None) -> DataFrame:
    """One row: how many samples the sheet adds and how many then wait."""
    return registration.intake_counts(
        stored_registry(spark, tables_dir), sheet_lines(spark, tables_dir, sheet)
    )


def pending_after_delivery(
    spark: SparkSession, tables_dir: str, sheet: str | None = None
) -> DataFrame:
    """Samples that need processing once the sheet is registered (nothing is written)."""
    return registration.pending_after_delivery(
        stored_registry(spark, tables_dir), sheet_lines(spark, tables_dir, sheet)
    )


def snapshot_stage(
    spark: SparkSession,
    tables_dir: str,
    sheet: str | None = None,
    name: str = "new",
    store_root: str | None = None,
) -> DataFrame:
    """Store the sheet's lines under a stage name, then replace them with its new lines."""
    store = Store(spark, store_root or scratch_path(spark, "store"))
    lines = sheet_lines(spark, tables_dir, sheet)
    registration.snapshot_stage(store, name, lines)
    return registration.snapshot_stage(
        store, name, ops.new_samples(lines, stored_registry(spark, tables_dir))
    )


def manifest_line_errors(
    spark: SparkSession, tables_dir: str, store_root: str | None = None
) -> DataFrame:
    """Sheet lines that would break registration, with every reason; kept as the quarantine
    table that :func:`seqdock.plans.register_clean_lines` also writes and registers around."""
    store = Store(spark, store_root or scratch_path(spark, "store"))
    return store.replace(
        "quarantine/lines", ops.manifest_line_errors(_t(spark, tables_dir, "manifest_rows"))
    )


def manifest_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names delivered with different values on several lines."""
    return ops.manifest_conflicts(_t(spark, tables_dir, "manifest_rows"))


def case_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered or delivered names that differ only in case or edge blanks."""
    return ops.case_collisions(stored_registry(spark, tables_dir), _t(spark, tables_dir, "manifest_rows"))


def unsheeted_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples paired on disk that no sheet lists and the registry lacks."""
    return ops.unsheeted_samples(
        ops.discover_samples(listed_files(spark, tables_dir)),
        _t(spark, tables_dir, "manifest_rows"),
        stored_registry(spark, tables_dir),
    )


# -- registry --------------------------------------------------------------------------------
def pending_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose flag is false."""
    return ops.pending_samples(stored_registry(spark, tables_dir))


def processed_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose flag is true."""
    return ops.processed_samples(stored_registry(spark, tables_dir))


def mark_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The registry with the flag set for every sample that has a successful attempt."""
    return registry_view(spark, tables_dir)


def select_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored pending rows whose name is a queued work key."""
    keys = _t(spark, tables_dir, "work_keys").select("sample")
    return ops.pending_samples(stored_registry(spark, tables_dir)).join(keys, "sample", "left_semi")


def build_invocations(
    spark: SparkSession, tables_dir: str, outdir: str = DEFAULT_OUTDIR
) -> DataFrame:
    """The analysis command of each stored pending sample (a dry run)."""
    return ops.build_invocations(pending_samples(spark, tables_dir), outdir)


def registry_path_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered samples whose stored paths differ from where discovery pairs them now."""
    return ops.registry_path_drift(
        stored_registry(spark, tables_dir), ops.discover_samples(listed_files(spark, tables_dir))
    )


def registered_files_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered samples whose stored read files are no longer listed."""
    return ops.registered_files_missing(stored_registry(spark, tables_dir), observations(spark, tables_dir))


# -- reports -----------------------------------------------------------------------------------
def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored flags: 'Processed' and 'Unprocessed' counts."""
    return ops.status_counts(stored_registry(spark, tables_dir))


def status_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The status chart's two bars, over the registry view; two zeros without a registry."""
    if not path_exists(spark, f"{tables_dir.rstrip('/')}/sample_registry.parquet"):
        return ops.status_counts(spark.createDataFrame([], REGISTRY_SCHEMA))
    return ops.status_counts(registry_view(spark, tables_dir))


def status_by_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed and unprocessed counts of the registry view per species."""
    return ops.status_by_species(registry_view(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts, successes and failures per processing run."""
    return ops.run_summary(attempts(spark, tables_dir))


def run_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wall-clock span and attempt times of each processing run."""
    return ops.run_durations(attempts(spark, tables_dir))


def daily_successes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples first succeeding on each day, and the attempts made that day."""
    return ops.daily_successes(attempts(spark, tables_dir))


def approx_daily_distinct_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct sample names attempted per day."""
    return ops.approx_daily_distinct_samples(attempts(spark, tables_dir))


def genome_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate genome-size quartiles per species."""
    return ops.genome_size_quantiles(stored_registry(spark, tables_dir))


def species_size_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored samples whose genome size is far outside their species' quartile range."""
    return ops.species_size_outliers(stored_registry(spark, tables_dir))


def backlog_age(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Pending samples of the view by wait since their files were written, as of ``as_of``
    (default: the latest file observation, i.e. the time of the last listing)."""
    obs = observations(spark, tables_dir)
    if as_of is None:
        as_of = obs.agg(F.max("modification_time")).first()[0]
    return ops.backlog_age(registry_view(spark, tables_dir), listing.list_read_files(obs), F.lit(as_of))


def run_folder_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run folder: pairing status counts, registered and processed samples."""
    return ops.run_folder_summary(listed_files(spark, tables_dir), registry_view(spark, tables_dir))


def time_to_first_success(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from a sample's files landing to its first successful analysis."""
    return ops.time_to_first_success(
        stored_registry(spark, tables_dir), attempts(spark, tables_dir), listed_files(spark, tables_dir)
    )


def turnaround_by_species(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile hours from files landing to first success,
    per species."""
    return ops.turnaround_by_species(
        stored_registry(spark, tables_dir), attempts(spark, tables_dir), listed_files(spark, tables_dir)
    )


# -- attempts ----------------------------------------------------------------------------------
def attempts_per_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: attempts, failures and the first success."""
    return ops.attempts_per_sample(attempts(spark, tables_dir))


def chronic_failures(spark: SparkSession, tables_dir: str, threshold: int = 5) -> DataFrame:
    """Pending samples with at least ``threshold`` failed attempts."""
    return ops.chronic_failures(registry_view(spark, tables_dir), attempts(spark, tables_dir), threshold)


def failure_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed attempts by exit status and first line of the error."""
    return ops.failure_reasons(attempts(spark, tables_dir))


def orphan_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempts recorded for names the registry does not hold."""
    return ops.orphan_outcomes(attempts(spark, tables_dir), stored_registry(spark, tables_dir))


def unmarked_successes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered samples with a recorded success that the stored flag misses."""
    return ops.unmarked_successes(stored_registry(spark, tables_dir), attempts(spark, tables_dir))


def null_flag_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered samples whose flag is NULL (never pending, never run)."""
    return ops.null_flag_samples(stored_registry(spark, tables_dir), attempts(spark, tables_dir))


def duplicate_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attempt rows written more than once."""
    return ops.duplicate_attempts(attempts(spark, tables_dir))


def resume_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a restarted run must still attempt, given the outcomes written before the stop."""
    return ops.resume_after_stop(stored_registry(spark, tables_dir), attempts(spark, tables_dir))


def retry_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending samples of the view, never-tried first, then the least tried."""
    return ops.retry_queue(registry_view(spark, tables_dir), attempts(spark, tables_dir))


# -- through time ------------------------------------------------------------------------------
def peak_parallel_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the most analyses running at one moment and the hours they took."""
    return ops.peak_parallel_attempts(attempts(spark, tables_dir))


def failure_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of time in which every attempt failed, whatever the sample."""
    return ops.failure_outages(attempts(spark, tables_dir))


def backlog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, samples delivered, done and still waiting at its end."""
    lines, ingests = (_t(spark, tables_dir, t) for t in ("manifest_rows", "line_ingests"))
    return ops.backlog_history(lines, ingests, stored_registry(spark, tables_dir), attempts(spark, tables_dir))


def sheet_delivery_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours between the landing of a run folder's files and the arrival of its sheets."""
    lines, ingests = (_t(spark, tables_dir, t) for t in ("manifest_rows", "line_ingests"))
    return ops.sheet_delivery_lag(listed_files(spark, tables_dir), lines, ingests)


# -- over all tables -----------------------------------------------------------------------------
def trace_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far every sample name known anywhere has come."""
    lines, keys = (_t(spark, tables_dir, t) for t in ("manifest_rows", "work_keys"))
    return ops.trace_samples(
        listed_files(spark, tables_dir), lines, stored_registry(spark, tables_dir), keys, attempts(spark, tables_dir)
    )


def archivable_read_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read files that no unfinished sample needs any more (nothing is deleted)."""
    return ops.archivable_read_files(
        listed_files(spark, tables_dir), registry_view(spark, tables_dir), attempts(spark, tables_dir)
    )


def renamed_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sample names that share read files, so that one sample would be analysed under several names."""
    lines = _t(spark, tables_dir, "manifest_rows")
    return ops.renamed_samples(listed_files(spark, tables_dir), lines, stored_registry(spark, tables_dir))


def balance_pending_load(spark: SparkSession, tables_dir: str, workers: int = 16) -> DataFrame:
    """The pending samples divided among workers so that each reads about the same volume."""
    return ops.balance_load(ops.pending_samples(registry_view(spark, tables_dir)), listed_files(spark, tables_dir), workers)
