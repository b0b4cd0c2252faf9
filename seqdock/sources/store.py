"""The store: a folder of Parquet tables that holds the service's state.

| table        | written by                        | mode      |
| ------------ | --------------------------------- | --------- |
| samples      | registration (first registration) | append    |
| versions/<version> | corrections of the registry | once; the latest complete one replaces ``samples`` |
| outcomes     | processing runs                   | append    |
| outcomes-since/<number> | processing runs after successes were folded into the registry | append |
| run_requests | single-sample runs that were asked for | append |
| reanalyses   | repeated analyses of samples whose files changed | append |
| marks        | the outcome stream                | per batch |
| seen_files   | the folder watcher                | per batch |
| open_files   | the folder watcher: files of samples not yet registered | per batch |
| waiting_files | the folder watcher: files of unregistered samples | every few batches |
| work_keys    | enqueueing                        | append    |
| stage/<name> | snapshots of stage results        | overwrite |
| stage/runs/<run id>/<stage> | the input of one processing run | once per run |
| quarantine/<name> | lines and files left out     | overwrite |

Parquet tables have no keys and no in-place update, so the registry a user sees is a view:
the stored samples with the flag set for every sample whose success is recorded. Nothing is
ever rewritten from itself, and a flag can never go back to false. A correction writes the whole
registry to a new folder, which counts from the moment it is complete; readers of the version
before keep their files. A stop while Spark commits
an append can leave part of its rows, so resuming compares rows, not whole runs. One writer per
store is assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seqdock.schemas import OUTCOME_SCHEMA, REGISTRY_COLUMNS, REGISTRY_SCHEMA, WORK_KEY_SCHEMA
from seqdock.session import complete_outputs, path_exists

MARK_SCHEMA = T.StructType([T.StructField("sample", T.StringType())])


class Store:
    """Tables of one intake store under ``root`` (any Hadoop-compatible folder)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- locations -------------------------------------------------------------------------
    def path(self, table: str) -> str:
        """Where a table lies; for the registry and the outcomes, where new rows go."""
        if table in ("samples", "outcomes"):
            version, folds = self._version()
            if table == "samples" and version:
                table = f"versions/{version}"
            elif table == "outcomes" and folds:
                table = f"outcomes-since/{folds:06d}"
        return f"{self.root}/{table}"

    def _version(self) -> tuple[str | None, int]:
        """The current version of the registry (none: as first created), and how often successes
        were folded in."""
        done = complete_outputs(self.spark, f"{self.root}/versions")
        name = done[-1].rsplit("/", 1)[-1] if done else None
        return name, int(name.split("-")[1]) if name else 0

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    # -- generic reads and writes ------------------------------------------------------------
    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The table's rows, or no rows with ``schema`` when it does not exist yet."""
        if self.exists(table):
            return self.spark.read.schema(schema).parquet(self.path(table))
        return self.spark.createDataFrame([], schema)

    def append(self, table: str, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path(table))

    def append_by_task(self, table: str, df: DataFrame) -> None:
        """Append each task's rows as soon as the task ends, so that a stop keeps those of all tasks
        that ended before. A repeated task replaces nothing: it only adds what it failed to add."""
        df.write.mode("append").option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(self.path(table))

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back.

        ``df`` must not read the table it replaces; stage inputs never do.
        """
        return self.replace_counted(table, df)[0]

    def replace_counted(self, table: str, df: DataFrame) -> tuple[DataFrame, int]:
        """Like :meth:`replace`, also returning the number of rows written. The count is
        observed during the write itself, so it costs no second pass."""
        written = Observation(f"rows_written_{uuid.uuid4().hex[:8]}")
        df.observe(written, F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(
            self.path(table)
        )
        back = self.spark.read.schema(df.schema).parquet(self.path(table))
        return back, int(written.get["n"])

    # -- registry ----------------------------------------------------------------------------
    def create_registry(self) -> None:
        """Create the empty registry table when it is absent; an existing one is untouched."""
        if not self.exists("samples"):
            self.spark.createDataFrame([], REGISTRY_SCHEMA).write.mode("ignore").parquet(
                self.path("samples")
            )

    def samples(self) -> DataFrame:
        """Registry rows as stored (flags as first registered)."""
        return self.read("samples", REGISTRY_SCHEMA).select(*REGISTRY_COLUMNS)

    def rewrite_registry(self, rows: DataFrame, folded: bool = False) -> DataFrame:
        """Store ``rows`` as the next version of the registry and return them. ``folded`` says that their
        flags hold every success recorded so far, so that the view only reads later outcomes. No
        processing run may be under way then."""
        version, folds = self._version()
        number = 1 + (int(version.split("-")[0]) if version else 0)
        name = f"{number:06d}-{folds + folded:06d}-{uuid.uuid4().hex[:8]}"
        rows.select(*REGISTRY_COLUMNS).write.parquet(f"{self.root}/versions/{name}")
        return self.samples()

    def outcomes(self, since: int = 0) -> DataFrame:
        """Recorded attempts, all or those ``since`` successes were folded in that often."""
        folds = self._version()[1]
        paths = [f"{self.root}/outcomes-since/{n:06d}" if n else f"{self.root}/outcomes" for n in range(since, folds + 1)]
        held = [p for p in paths if path_exists(self.spark, p)]
        if not held:
            return self.spark.createDataFrame([], OUTCOME_SCHEMA)
        return self.spark.read.schema(OUTCOME_SCHEMA).parquet(*held)

    def marks(self) -> DataFrame:
        return self.read("marks", MARK_SCHEMA)

    def work_keys(self) -> DataFrame:
        return self.read("work_keys", WORK_KEY_SCHEMA)

    def registry(self) -> DataFrame:
        """The registry view: stored rows, flag set where a success is recorded."""
        from seqdock.operators.registry import mark_processed

        success_keys = self.outcomes(since=self._version()[1]).filter(F.col("success")).select("sample")
        if self.exists("marks"):
            success_keys = success_keys.unionByName(self.marks().select("sample"))
        return mark_processed(self.samples(), success_keys.withColumn("success", F.lit(True)))

    # -- stages ------------------------------------------------------------------------------
    def stage(self, name: str) -> str:
        return f"stage/{name}"

    def snapshot(self, name: str, df: DataFrame) -> DataFrame:
        """Keep ``df`` as the stage table ``name``, replacing the previous snapshot."""
        return self.replace(self.stage(name), df)

    def snapshot_counted(self, name: str, df: DataFrame) -> tuple[DataFrame, int]:
        """:meth:`snapshot` that also returns the number of rows kept."""
        return self.replace_counted(self.stage(name), df)

    def read_stage(self, name: str, schema: T.StructType) -> DataFrame:
        return self.read(self.stage(name), schema)
