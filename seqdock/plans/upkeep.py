"""Correcting the stored registry.

The registry is never overwritten while it is read: each correction writes all of it as a new
version, which replaces the one before once it is complete. A stop at any point leaves a readable
registry, and a correction that finds nothing to change writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.functions import is_int_text, parse_int_strict, strip_scheme
from seqdock.operators.pairing import discover_samples
from seqdock.schemas import REGISTRY_COLUMNS
from seqdock.sources.store import Store


def path_repairs(registry: DataFrame, listed: DataFrame) -> DataFrame:
    """Registered samples of which a stored read file is missing or not listed, and that discovery
    pairs: ``sample``, ``old_r1``, ``old_r2``, ``new_r1`` and ``new_r2``."""
    found = discover_samples(listed).select("sample", F.col("r1").alias("new_r1"), F.col("r2").alias("new_r2"))
    moved = registry.select("sample", F.col("r1").alias("old_r1"), F.col("r2").alias("old_r2")).distinct().join(found, "sample")
    moved = moved.where("not (old_r1 <=> new_r1 and old_r2 <=> new_r2)")
    for mate in ("old_r1", "old_r2"):
        on_disk = listed.select(strip_scheme("path").alias(mate), F.lit(True).alias(f"has_{mate}"))
        moved = moved.join(on_disk, mate, "left")
    broken = F.col("has_old_r1").isNull() | F.col("has_old_r2").isNull()
    return moved.where(broken).select("sample", "old_r1", "old_r2", "new_r1", "new_r2")


def repair_registry_paths(store: Store, listed: DataFrame) -> DataFrame:
    """Point samples whose stored read files are gone to the pair that discovery finds now, and return
    the whole registry.

    Rows whose two files are both listed never change, nor do those of samples that discovery
    doesn't pair. Old and new paths are added to the table ``path_repairs`` first.
    """
    store.create_registry()
    repairs, n = store.snapshot_counted("repairs", path_repairs(store.samples(), listed))
    if not n:
        return store.samples()
    store.append("path_repairs", repairs)
    same = F.expr("s.sample = f.sample and s.r1 <=> f.old_r1 and s.r2 <=> f.old_r2")
    joined = store.samples().alias("s").join(repairs.alias("f"), same, "left")
    new = {c: F.when(F.col("f.sample").isNotNull(), F.col(f"f.new_{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in ("r1", "r2")}
    return store.rewrite_registry(joined.select(*(new.get(c, F.col(f"s.{c}")) for c in REGISTRY_COLUMNS)))


def refreshed(view: DataFrame, lines: DataFrame) -> DataFrame:
    """The registry view with missing species and genome sizes from the earliest sheet line that gives
    one; ``changed`` says which rows differ from the view."""
    size = F.when(is_int_text("genome_size"), F.col("row_id"))
    known = lines.where("sample is not null").groupBy("sample").agg(
        F.min_by("species", F.when(F.col("species").isNotNull(), F.col("row_id"))).alias("line_species"),
        F.min_by("genome_size", size).alias("size_text"), F.min(size).alias("size_line"),
    )
    line_size = F.when(F.col("size_line").isNotNull(), parse_int_strict("size_text", "genome_size"))
    filled = {"species": F.coalesce("species", "line_species").alias("species"), "genome_size": F.coalesce("genome_size", line_size).alias("genome_size")}
    gained = lambda old, new: F.col(old).isNull() & new.isNotNull()
    changed = gained("species", F.col("line_species")) | gained("genome_size", F.col("size_line"))
    return view.join(known, "sample", "left").select(*(filled.get(c, F.col(c)) for c in REGISTRY_COLUMNS), changed.alias("changed"))


def refresh_registry(store: Store, lines: DataFrame) -> DataFrame:
    """Fold the recorded successes into the stored flags, fill missing species and genome sizes from the
    sheets, and return the whole registry.

    Stored values never change, and of the sheets' values the earliest usable one counts. Later
    registry views read only the outcomes recorded since. No processing run may be under way.
    """
    store.create_registry()
    rows, n = store.snapshot_counted("refreshed", refreshed(store.registry(), lines))
    marked = rows.where("processed").select("sample").join(store.samples().where("processed"), "sample", "left_anti")
    if rows.where("changed").isEmpty() and marked.isEmpty():
        return store.samples()
    return store.rewrite_registry(rows, folded=True)
