"""Path rules for read files.

A listed path looks like ``file:/data/seq/incoming/<run>/<project>/<sample>_R1.fastq.gz``. The
sample name is the bare file-name stem before ``_R1``/``_R2``; folders are not part of the
identity, so the same name in two folders is the same sample.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Read-file name rule: group 1 is the sample name, group 2 the mate (1 or 2). Case-sensitive and
# anchored at the end of the path. Other patterns are applied to the file name.
READ_FILE_PATTERN = r"([^/]+)_R([12])[.](fastq|fq)[.]gz$"

# The names that sequencers give: sample, its number, lane and mate.
INSTRUMENT_PATTERN = r"^(.+)_S[0-9]+_L[0-9]{3}_R([12])_001[.](fastq|fq)[.]gz$"

# Glob for the same suffixes, used to narrow a folder listing.
READ_FILE_GLOB = "*.{fastq,fq}.gz"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_scheme(path: Column | str) -> Column:
    """The path without a leading ``file:`` scheme, as local programs need it."""
    p = _c(path)
    return F.when(p.startswith("file:"), F.substring(p, 6, 1 << 30)).otherwise(p)


def file_name(path: Column | str) -> Column:
    """The part of the path after the last '/'."""
    return F.substring_index(_c(path), "/", -1)


# A URI scheme with the slashes after it, e.g. ``file:`` or ``hdfs://``.
_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:/*"


def below_root(path: Column | str, root: str) -> Column:
    """The part of ``path`` below the folder ``root``, schemes and leading slashes compared
    loosely (``file:/x`` and ``file:///x`` are the same place); the whole path (without its
    scheme) when it does not lie under ``root``."""
    p = F.regexp_replace(_c(path), _SCHEME, "/")
    prefix = re.sub(_SCHEME, "/", root).rstrip("/") + "/"
    return F.when(p.startswith(prefix), F.substring(p, len(prefix) + 1, 1 << 30)).otherwise(p)


def has_hidden_part(path: Column | str, root: str | None = None) -> Column:
    """True when a folder or file name of the path starts with ``_`` or ``.``; such files are
    ignored by discovery, as Hadoop-style listings ignore them.

    With ``root`` (the listed folder), only names below it count, as in Spark's own listing, so
    a root such as ``/home/u/.data/incoming`` hides nothing by itself.
    """
    p = strip_scheme(path) if root is None else below_root(path, root)
    return (
        p.startswith("_") | p.startswith(".") | p.contains("/_") | p.contains("/.")
    )


def is_read_file_name(path: Column | str) -> Column:
    """True when the file name ends in ``.fastq.gz`` or ``.fq.gz`` (case-sensitive)."""
    p = _c(path)
    return p.endswith(".fastq.gz") | p.endswith(".fq.gz")


def _default_parts(path: Column | str) -> tuple[Column, Column]:
    name = file_name(path)
    n = F.length(name)
    stem = (
        F.when(name.endswith(".fastq.gz"), F.substring(name, F.lit(1), n - 9))
        .when(name.endswith(".fq.gz"), F.substring(name, F.lit(1), n - 6))
    )
    m = F.length(stem)
    tag = F.substring(stem, m - 2, 3)
    ok = (m > 3) & ((tag == "_R1") | (tag == "_R2"))
    sample = F.when(ok, F.substring(stem, F.lit(1), m - 3))
    mate = F.when(ok, F.substring(stem, m, 1))
    return sample, mate


def read_sample(path: Column | str, pattern: str = READ_FILE_PATTERN) -> Column:
    """Sample name parsed from a read-file path; NULL when the path does not match."""
    if pattern == READ_FILE_PATTERN:
        return _default_parts(path)[0]
    name = file_name(path)
    return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 1))


def read_mate(path: Column | str, pattern: str = READ_FILE_PATTERN) -> Column:
    """Mate ('1' or '2') parsed from a read-file path; NULL when the path does not match."""
    if pattern == READ_FILE_PATTERN:
        return _default_parts(path)[1]
    name = file_name(path)
    return F.when(name.rlike(pattern), F.regexp_extract(name, pattern, 2))


def matches_read_pattern(path: Column | str, pattern: str = READ_FILE_PATTERN) -> Column:
    """True when the path is a read file under the pairing rule."""
    return read_sample(path, pattern).isNotNull()


def run_folder(path: Column | str, incoming_prefix: str = "file:/data/seq/incoming/") -> Column:
    """First folder under the incoming root, i.e. the sequencing run folder of a file.

    ``path`` may carry the ``file:`` scheme or not; it is compared with the prefix after adding
    the scheme back. NULL when the path is not under the prefix.
    """
    p = _c(path)
    with_scheme = F.when(p.startswith("file:"), p).otherwise(F.concat(F.lit("file:"), p))
    rest = F.substring(with_scheme, len(incoming_prefix) + 1, 1 << 30)
    return F.when(
        with_scheme.startswith(incoming_prefix) & rest.contains("/"),
        F.substring_index(rest, "/", 1),
    )
