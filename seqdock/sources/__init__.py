"""Sources and sinks: folder listings, tab-separated sheets, the Parquet store and the service's
input tables."""

from seqdock.sources.listing import latest_observations, list_read_files, observe_folder
from seqdock.sources.store import Store
from seqdock.sources.tables import TABLES, load_table

__all__ = [
    "Store",
    "TABLES",
    "latest_observations",
    "list_read_files",
    "load_table",
    "observe_folder",
]
