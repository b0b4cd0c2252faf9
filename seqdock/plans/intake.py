"""The end-to-end intake run: discover, write the sheet, register, process, mark, report.

A repeat run over the same input registers nothing and retries only the failures, because new
samples are an anti join with the registry and pending samples are read from the view, which
already shows every recorded success (a run restarted after a stop repeats no success).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from seqdock.functions import READ_FILE_PATTERN
from seqdock.operators.checks import unlisted_files
from seqdock.operators.pairing import discover_samples
from seqdock.operators.processing import DEFAULT_PROGRAM
from seqdock.operators.registry import mark_processed, pending_samples
from seqdock.plans.processing import TASK_SAMPLES, new_run_id, process_pending_samples, run_outcomes
from seqdock.plans.registration import register_new_samples
from seqdock.schemas import REGISTRY_SCHEMA
from seqdock.session import qualified_path
from seqdock.sources.listing import latest_observations, list_read_files
from seqdock.sources.manifest import read_manifest, write_manifest
from seqdock.sources.store import Store

INTAKE_SUMMARY_SCHEMA = (
    "n_paired bigint, n_inserted bigint, attempted bigint, succeeded bigint, failed bigint, "
    "n_pending_after bigint"
)


def run_intake(
    store: Store,
    observations: DataFrame,
    manifest_path: str,
    processor: Callable,
    species: str | None = None,
    genome_size: int | None = None,
    run_id: str | None = None,
    timeout: float | None = None,
    parallelism: int | None = None,
    outdir: str | None = None,
    program: Sequence[str] = DEFAULT_PROGRAM,
    root: str | None = None,
    pattern: str = READ_FILE_PATTERN,
    task_samples: int = TASK_SAMPLES,
) -> DataFrame:
    """One intake run over file observations (see :func:`seqdock.sources.observe_folder`).

    ``root`` is the folder the observations were listed under, if any; hidden names are then
    only looked for below it. ``pattern`` names the sample (group 1) and mate (group 2) in a file name.
    Tasks of about ``task_samples`` samples store their outcomes as they end.

    Steps: quarantine the files discovery ignores; pair the listed read files; write the sheet
    to ``manifest_path`` (replacing the last one) and register its unseen samples from the sheet
    read back; process every pending sample of the view; report one row of counts.
    """
    spark = store.spark
    run_id = run_id or new_run_id()
    store.create_registry()
    root = qualified_path(spark, root) if root else None
    # The quarantine and the listing both start from each file's latest observation, so it's kept until both
    # are stored. Spark finds it again inside unlisted_files; kept by path, it needs no shuffle to be listed.
    latest = latest_observations(observations).persist(StorageLevel.DISK_ONLY)
    try:
        store.replace("quarantine/files", unlisted_files(observations, pattern, root))
        states = latest.select("path", "latest.length", "latest.modification_time")
        discovered = discover_samples(list_read_files(states, root), species, genome_size, pattern=pattern)
        write_manifest(discovered, manifest_path)
    finally:
        latest.unpersist()
    sheet, n_paired = store.snapshot_counted("discovered", read_manifest(spark, manifest_path))

    inserted = register_new_samples(store, sheet, snapshot_lines=False)
    n_inserted = inserted.count()

    # Registration has just stored the pending samples; only this run's successes change them.
    pending = store.read_stage("pending", REGISTRY_SCHEMA)
    totals = process_pending_samples(
        store, processor, run_id, timeout, parallelism, outdir, program, task_samples, pending
    ).first()
    n_pending_after = pending_samples(mark_processed(pending, run_outcomes(store, run_id))).count()
    row = Row(
        n_paired=n_paired,
        n_inserted=n_inserted,
        attempted=totals["attempted"],
        succeeded=totals["succeeded"],
        failed=totals["failed"],
        n_pending_after=n_pending_after,
    )
    return spark.createDataFrame([tuple(row)], INTAKE_SUMMARY_SCHEMA).select(
        *[F.col(c) for c in row.__fields__]
    )
