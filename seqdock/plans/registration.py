"""Registering the samples of a sheet.

Order of work, chosen so that a bad batch leaves the registry untouched:

1. create the registry if it is absent;
2. the new lines: an anti join of the sheet's lines with the registry keys;
3. conform them (strict int cast of ``genome_size``) and materialize them as the stage table
   ``new``; a bad value fails this write, before anything is appended;
4. check the staged rows for NULL or repeated names (refuse the batch, naming them);
5. append the staged rows to the registry by column name, only if there are any.

Materializing first matters: the anti join would be empty if re-evaluated after the append.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.functions import INSTRUMENT_PATTERN, is_int_text
from seqdock.operators.checks import manifest_line_errors
from seqdock.operators.pairing import discover_samples
from seqdock.operators.registry import (
    conform_samples,
    new_samples,
    pending_samples,
    require_int_sizes,
    require_unique_keys,
)
from seqdock.schemas import REGISTRY_COLUMNS, REGISTRY_SCHEMA
from seqdock.sources.manifest import read_manifest, write_manifest
from seqdock.sources.store import Store


def ensure_registry(store: Store) -> DataFrame:
    """Create the registry when absent and return exactly the stored rows. Calling it again
    creates nothing and returns the same rows."""
    store.create_registry()
    return store.samples()


def validated_new_rows(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry-typed rows of the sheet lines whose name is not registered.

    Lazy: evaluating it fails on a value that does not cast. Key checks are separate
    (:func:`seqdock.operators.registry.require_unique_keys`).
    """
    return conform_samples(new_samples(lines, registry))


def register_new_samples(
    store: Store,
    lines: DataFrame,
    snapshot_lines: bool = True,
    snapshot_pending: bool = True,
    names_unique: bool = False,
) -> DataFrame:
    """Append the unseen samples of ``lines`` to the store's registry; return the rows added.

    Lines whose name is registered are dropped even if repeated, and their values never change
    the registry (first registration wins). The whole batch is refused, and nothing appended,
    on a NULL or repeated new name or a genome size that is not a 32-bit integer. The lines,
    the new rows and the pending rows after the append are kept as stage snapshots.

    ``names_unique`` skips the key check for input that has one non-NULL name per row by
    construction, such as pairing output (grouped by name).
    """
    store.create_registry()
    if snapshot_lines:
        # Later steps read the snapshot, so the sheet is parsed once.
        lines = store.snapshot("discovered", lines)
    registry = store.samples()
    staged, n_new = store.snapshot_counted("new", validated_new_rows(lines, registry))
    if n_new > 0:
        if not names_unique:
            require_unique_keys(staged)
        store.append("samples", staged.select(*REGISTRY_COLUMNS))
    if snapshot_pending:
        store.snapshot("pending", pending_samples(store.registry()))
    return store.read_stage("new", REGISTRY_SCHEMA)


def register_clean_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Quarantine the sheet lines that would break registration and register the rest.

    The problem lines (see :func:`seqdock.operators.manifest_line_errors`), with every reason,
    replace the table ``quarantine/lines``. When ``lines`` span several sheets, a new name may
    also come on lines of different sheets: the earliest delivered line (least ``row_id``)
    is kept, as if the sheets were registered in order, and the later ones are quarantined
    with the reason ``later_delivery``. The other lines are registered as in
    :func:`register_new_samples`; unlike that job, a bad line does not refuse the rest.
    ``lines`` must carry the provenance columns ``row_id``, ``sheet`` and ``line_no``.
    Returns the rows appended.
    """
    problems = manifest_line_errors(lines)
    clean = lines.join(problems.select("row_id"), "row_id", "left_anti")
    new = new_samples(clean, store.samples())
    # The earliest line per name by a partial aggregate, so a name on many lines is never
    # gathered in one task.
    earliest = new.groupBy("sample").agg(F.min("row_id").alias("row_id"))
    later = new.join(earliest, ["sample", "row_id"], "left_anti").select(
        "row_id", "sheet", "line_no", "sample", F.array(F.lit("later_delivery")).alias("reasons")
    )
    quarantined = store.replace("quarantine/lines", problems.unionByName(later))
    return register_new_samples(
        store, clean.join(quarantined.select("row_id"), "row_id", "left_anti")
    )


def _append_new(store: Store, rows: DataFrame) -> DataFrame:
    """Append registry rows with one new name each; returns them."""
    staged, n_new = store.snapshot_counted("new", rows.select(*REGISTRY_COLUMNS))
    if n_new:
        store.append("samples", staged)
    return staged


def register_all_sheets(store: Store, lines: DataFrame) -> DataFrame:
    """Register the samples of all delivered sheet lines at once; returns the rows appended.

    Lines with a problem (see :func:`seqdock.operators.manifest_line_errors`) are kept in the table
    ``quarantine/lines`` and stop no other line; their names can still come from another sheet. Of
    several good lines of a new name the earliest (least ``row_id``) counts.
    """
    store.create_registry()
    problems = store.replace("quarantine/lines", manifest_line_errors(lines))
    clean = lines.join(problems.select("row_id"), "row_id", "left_anti")
    new = new_samples(clean, store.samples())
    earliest = new.groupBy("sample").agg(F.min("row_id").alias("row_id"))
    return _append_new(store, conform_samples(new.join(earliest, ["sample", "row_id"], "left_semi")))


def intake_instrument_files(store: Store, listed: DataFrame, manifest_path: str, pattern: str = INSTRUMENT_PATTERN) -> DataFrame:
    """Register the samples whose read files carry the sequencer's own names; returns the rows appended.

    The sample's number and lane aren't part of its identity, so a sample with files from several
    lanes is ambiguous and left out. All pairs found are written to a sheet first.
    """
    store.create_registry()
    write_manifest(discover_samples(listed, pattern=pattern), manifest_path)
    found = read_manifest(store.spark, manifest_path)
    return _append_new(store, conform_samples(new_samples(found, store.samples())))


def intake_with_sheets(store: Store, listed: DataFrame, lines: DataFrame) -> DataFrame:
    """Register the samples that are paired on disk and have a sheet line with a usable genome size;
    returns the rows appended.

    Paths come from the files found, species, genome size and extra from the sample's earliest such
    line. Samples that lack either wait without holding up others.
    """
    store.create_registry()
    usable = lines.where(F.col("sample").isNotNull() & (F.col("genome_size").isNull() | is_int_text("genome_size")))
    told = usable.groupBy("sample").agg(F.min_by(F.struct("genome_size", "species", "extra"), "row_id").alias("told"))
    found = new_samples(discover_samples(listed), store.samples()).drop("genome_size", "species", "extra")
    return _append_new(store, conform_samples(found.join(told, "sample").select(*found.columns, "told.*")))


def register_samples(store: Store, lines: DataFrame) -> DataFrame:
    """Register the sheet and return the whole registry after the append (stored rows).

    Registering the same sheet twice gives the same registry as registering it once.
    """
    register_new_samples(store, lines)
    return store.samples()


def registry_after_delivery(registry: DataFrame, lines: DataFrame) -> DataFrame:
    """The stored registry plus the sheet's new rows, without writing anything.

    Evaluating it fails where registration would: bad values fail the cast, and NULL or
    repeated new names raise an error naming them before the plan is returned.
    """
    new_rows = require_int_sizes(validated_new_rows(lines, registry))
    require_unique_keys(new_samples(lines, registry).select("sample"))
    return registry.select(*REGISTRY_COLUMNS).unionByName(new_rows)


def pending_after_delivery(registry: DataFrame, lines: DataFrame) -> DataFrame:
    """Every sample that still needs processing once the sheet is registered."""
    return pending_samples(registry_after_delivery(registry, lines))


def intake_counts(registry: DataFrame, lines: DataFrame) -> DataFrame:
    """One row: how many samples the sheet adds and how many then wait for processing.

    One aggregate over the stored flags and the new rows together. A bad genome size fails
    the call, however the result is read.
    """
    new_rows = require_int_sizes(validated_new_rows(lines, registry))
    require_unique_keys(new_samples(lines, registry).select("sample"))
    stored = registry.select("processed", F.lit(False).alias("_new"))
    added = new_rows.select("processed", F.lit(True).alias("_new"))
    return stored.unionByName(added).agg(
        F.count_if(F.col("_new")).alias("n_inserted"),
        F.count_if(~F.col("processed")).alias("n_pending"),
    )


def snapshot_stage(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Keep ``df`` as the stage table ``name``, replacing the last write; returns the rows read
    back, which survive a new session."""
    return store.snapshot(name, df)
