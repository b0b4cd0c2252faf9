"""Where samples and their files stand, over all tables of the service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqdock.functions import strip_scheme
from seqdock.operators.components import connected_components
from seqdock.operators.pairing import discover_samples, pair_reads
from seqdock.operators.reports import distinct_attempts

#: What each table tells of a sample.
_FACTS = {
    "pair_status": "string", "sheets": "long", "stored": "int", "flag": "boolean", "queued": "int",
    "attempts": "long", "failed": "long", "succeeded": "int", "last_attempt": "timestamp",
}


def trace_samples(listed: DataFrame, lines: DataFrame, registry: DataFrame, keys: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per sample name found anywhere: how its files pair, the sheets that list it, whether it is
    registered, queued and processed, and its attempts.

    The five tables are stacked, each telling what it knows, and joined by a single aggregate, so
    a name that is common in one of them is summed up before the shuffle.
    """

    def facts(rows: DataFrame, **known: Column) -> DataFrame:
        return rows.select("sample", *(known.get(c, F.lit(None)).cast(t).alias(c) for c, t in _FACTS.items()))

    one, failed = F.lit(1), ~F.col("success")
    told = facts(pair_reads(listed), pair_status=F.col("pair_status"))
    for rows in (
        facts(lines.select("sample", "sheet").distinct(), sheets=one),
        facts(registry, stored=one, flag=F.col("processed")),
        facts(keys, queued=one),
        facts(distinct_attempts(outcomes), attempts=one, failed=failed.cast("int"), succeeded=F.col("success").cast("int"), last_attempt=F.col("started_at")),
    ):
        told = told.union(rows)
    n = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    found = told.where("sample is not null").groupBy("sample").agg(
        F.max("pair_status").alias("pair_status"), n("sheets"), n("stored"), F.max("flag").alias("flag"), n("queued"),
        n("attempts"), n("failed"), n("succeeded"), F.max("last_attempt").alias("last_attempt"),
    )
    registered = F.col("stored") > 0
    return found.select(
        "sample", "pair_status", F.col("sheets").alias("n_sheets"), registered.alias("registered"), (F.col("queued") > 0).alias("queued"),
        F.when(registered, F.when(F.col("succeeded") > 0, F.lit(True)).otherwise(F.col("flag"))).alias("processed"),
        F.col("attempts").alias("n_attempts"), F.col("failed").alias("n_failed"), "last_attempt",
    )


def archivable_read_files(listed: DataFrame, view: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Listed files that registered samples name, all of them processed: path, length, and the latest
    success of these samples (NULL if none is recorded).

    A file that an unfinished sample names too is still needed, as is one with a NULL flag. Files that
    no sample names aren't listed: nobody knows whether they are needed.
    """
    succeeded = outcomes.where("success").groupBy("sample").agg(F.max("finished_at").alias("succeeded"))
    named = view.select("sample", "processed", F.explode(F.array_distinct(F.array("r1", "r2"))).alias("local_path"))
    users = named.where("local_path is not null").join(succeeded, "sample", "left").groupBy("local_path").agg(
        F.min(F.coalesce("processed", F.lit(False))).alias("finished"), F.max("succeeded").alias("last_success")
    )
    files = listed.select("path", "length", strip_scheme("path").alias("local_path"))
    return files.join(users.where("finished"), "local_path").select("path", "length", "last_success")


def _named_files(rows: DataFrame) -> DataFrame:
    """``sample`` and ``local_path`` of each read file that ``rows`` name, each pair once."""
    named = rows.select("sample", F.explode(F.array("r1", "r2")).alias("local_path"))
    return named.where("sample is not null and local_path is not null").distinct()


def renamed_samples(listed: DataFrame, lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Names that share read files with another name, directly or through further names: ``sample``,
    ``group_name`` (the least name of its group), ``n_names`` and ``registered``.

    Each name of a file is linked to the file's least name only, so a file that very many samples
    name gives one link for each of them rather than one for each pair.
    """
    named = _named_files(lines.select("sample", "r1", "r2")).union(_named_files(registry)).union(_named_files(discover_samples(listed)))
    least = named.groupBy("local_path").agg(F.min("sample").alias("b"), F.max("sample").alias("last")).where("b < last")
    groups = connected_components(named.join(least, "local_path").select(F.col("sample").alias("a"), "b"))
    sizes = groups.groupBy("root").agg(F.count(F.lit(1)).alias("n_names"))
    stored = registry.select(F.col("sample").alias("node"), F.lit(True).alias("stored")).distinct()
    return groups.join(sizes, "root").join(stored, "node", "left").select(
        F.col("node").alias("sample"), F.col("root").alias("group_name"), "n_names", F.coalesce("stored", F.lit(False)).alias("registered")
    )


def stale_samples(registry: DataFrame, outcomes: DataFrame, listed: DataFrame) -> DataFrame:
    """Registered samples with a read file that changed after their last successful analysis began:
    ``sample``, ``analysed_at`` (when that began) and ``changed_at`` (when a file last changed).

    A sample without a recorded success or without a listed file isn't stale.
    """
    analysed = outcomes.where("success").groupBy("sample").agg(F.max("started_at").alias("analysed_at"))
    times = listed.select(strip_scheme("path").alias("local_path"), "modification_time")
    changed = _named_files(registry.join(analysed, "sample", "left_semi")).join(times, "local_path").groupBy("sample").agg(
        F.max("modification_time").alias("changed_at")
    )
    return analysed.join(changed, "sample").where("changed_at > analysed_at")
