"""Registry operators: conform sheet lines, find new samples, check keys, select by flag, mark.

The sample name is the only identity and compares exactly: case, blanks and Unicode count, and
a NULL name matches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.functions import parse_int_strict
from seqdock.schemas import REGISTRY_COLUMNS, REGISTRY_SCHEMA
from seqdock.session import scratch_path

# Columns a sheet line may carry besides the registry's: its provenance.
LINE_PROVENANCE = ("row_id", "sheet", "line_no")


def conform_samples(lines: DataFrame, provenance: tuple[str, ...] = LINE_PROVENANCE) -> DataFrame:
    """Sheet lines (text) to registry-typed rows, the projection implied by the insert.

    Columns bind by name. ``genome_size`` is cast strictly to int: NULL stays NULL, and any
    value that is not a 32-bit decimal integer fails the query. A missing ``processed`` becomes
    false and other missing columns NULL. An unknown column, or no ``sample`` column, is an
    error. Names are not trimmed or case-folded; repeated lines are kept.
    """
    present = [c for c in lines.columns if c not in provenance]
    unknown = sorted(set(present) - set(REGISTRY_COLUMNS))
    if unknown:
        raise ValueError(f"unknown column(s) for the registry: {', '.join(unknown)}")
    if "sample" not in present:
        raise ValueError("sample sheet has no 'sample' column")
    out = []
    for field in REGISTRY_SCHEMA.fields:
        c = field.name
        if c == "genome_size" and c in present:
            out.append(parse_int_strict(F.col(c).cast("string"), "genome_size").alias(c))
        elif c == "processed" and c not in present:
            out.append(F.lit(False).alias(c))
        elif c in present:
            out.append(F.col(c).cast(field.dataType).alias(c))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(c))
    return lines.select(*out)


def require_int_sizes(rows: DataFrame) -> DataFrame:
    """``rows`` as they are, after reading every ``genome_size`` once: a value that fails its cast
    raises here, even if the column is never read later."""
    rows.agg(F.count("genome_size")).collect()
    return rows


def new_samples(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Lines whose sample equals no registry sample, whatever its flag.

    A hash anti join on the name; the registry side is reduced to its key column. NULL names
    never match, so NULL-name lines are kept; repeated names and lines are all kept.
    """
    keys = registry.select("sample")
    return lines.join(keys, "sample", "left_anti").select(*lines.columns)


def key_violations(rows: DataFrame) -> DataFrame:
    """NULL and repeated names: one row per such name with the number of its rows.

    All NULL names form one row. Registration refuses a batch that has any.
    """
    counts = rows.groupBy("sample").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.filter(F.col("sample").isNull() | (F.col("n_rows") > 1))


def require_unique_keys(rows: DataFrame, shown: int = 20) -> int:
    """Raise when ``rows`` hold a NULL or repeated sample name; otherwise return the number of rows.

    One aggregate pass in the common case. Where there is something to refuse, all such names
    are written to a table; the error gives their number, the first ``shown`` and the path."""
    per_key = rows.groupBy("sample").agg(F.count(F.lit(1)).alias("n_rows"))
    totals = per_key.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n"),
        F.count_if(F.col("sample").isNull() | (F.col("n_rows") > 1)).alias("bad"),
    ).first()
    if totals["bad"]:
        path = scratch_path(rows.sparkSession, "refused-names")
        key_violations(rows).write.parquet(path)
        bad = rows.sparkSession.read.parquet(path).orderBy("sample").limit(shown).collect()
        names = ", ".join("NULL" if r["sample"] is None else repr(r["sample"]) for r in bad)
        more = ", ..." if totals["bad"] > shown else ""
        raise ValueError(
            f"registration refused: NULL or repeated sample names: {names}{more} "
            f"({totals['bad']} in all, listed in {path})"
        )
    return int(totals["n"])


def pending_samples(registry: DataFrame) -> DataFrame:
    """Rows whose flag is false. A NULL flag is neither pending nor processed."""
    return registry.filter(~F.col("processed"))


def processed_samples(registry: DataFrame) -> DataFrame:
    """Rows whose flag is true."""
    return registry.filter(F.col("processed"))


def mark_processed(registry: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The registry with the flag set for every sample that has a successful attempt.

    Only the flag changes, and only from false or NULL to true; no row is added, so outcomes of
    unknown names have no effect, and repeated outcomes change nothing. The successful names are
    made distinct (a partial aggregate) before the left join, so the join never multiplies
    registry rows and ships one key per sample.
    """
    hits = (
        outcomes.filter(F.col("success"))
        .select("sample")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = registry.join(hits, "sample", "left")
    return joined.select(
        *[
            F.when(F.col("_hit"), F.lit(True)).otherwise(F.col("processed")).alias("processed")
            if c == "processed"
            else F.col(c)
            for c in REGISTRY_COLUMNS
        ]
    )


def registry_view(samples: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The registry as users see it: stored rows marked by the recorded successes."""
    return mark_processed(samples, outcomes)
