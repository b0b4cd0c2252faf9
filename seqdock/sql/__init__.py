"""Reference SQL (DuckDB dialect) for the table jobs whose result SQL can state exactly.

Each ``<job>.sql`` reads the input tables as views named ``read_files``, ``manifest_rows``,
``sample_registry``, ``outcomes`` and ``work_keys``, and returns the rows the job of the same
name in :mod:`seqdock.jobs` returns with its defaults. The tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
