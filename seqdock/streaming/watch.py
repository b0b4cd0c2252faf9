"""Watching the incoming folder as a stream.

Mates can land in different micro-batches, so a batch is never paired alone. Each batch:

1. stores its observations as ``seen_files/stream=<key>/batch_id=<id>`` (overwritten on a
   replay, so a replayed batch adds nothing; the key comes from the checkpoint location, so
   streams sharing a store never overwrite each other);
2. pairs the names that it brought files for, with all their files so far, by the discovery
   rules; no other name can have changed;
3. registers the paired names the registry does not hold (the anti join makes this
   idempotent), and optionally processes them at once;
4. stores its files whose samples still aren't registered as ``open_files/stream=<key>/batch_id=<id>``.

A sample is registered at the first batch end at which it is paired; later files never undo or
change it. So of earlier batches only the open files are read. Every ``FOLD_BATCHES`` batches, the
latest observation of each file whose sample isn't registered yet is written to
``waiting_files/stream=<key>/through=<id>``, in buckets by sample name. Later batches read the buckets
of their own names there, and the open files of the few batches since. So no batch rewrites what
others brought, and what is read doesn't grow with the stream's history. A fold counts once it is
complete, and only for later batches, so a stop or a replay finds its input intact.

The checkpoint lets a restarted query resume without losing or repeating a batch. There is no
watermark or state store: the tables are the state, on shared storage that survives executor
and driver loss.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seqdock.functions import READ_FILE_PATTERN, read_sample
from seqdock.operators.pairing import discover_samples
from seqdock.operators.processing import DEFAULT_PROGRAM
from seqdock.plans.processing import run_selected_samples
from seqdock.plans.registration import validated_new_rows
from seqdock.schemas import REGISTRY_COLUMNS, REGISTRY_SCHEMA
from seqdock.sources.listing import list_read_files
from seqdock.session import path_exists, qualified_path, stream_key
from seqdock.sources.store import Store

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SEEN_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("sample", T.StringType()),
    ]
)


def folder_stream(
    spark: SparkSession,
    root: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = "36500d",
) -> DataFrame:
    """File observations of ``root`` and its subfolders as a stream (metadata only).

    ``max_file_age`` is far out by default: files copied with old modification times must
    still count. The file source keeps every path younger than that in the driver's memory and
    its checkpoint log, so a folder that receives millions of files may set a shorter age (at
    least the oldest copy it expects to receive). Producers should move finished files into
    place, since each file is seen once.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", max_file_age)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(root).select(
        "path", "length", F.col("modificationTime").alias("modification_time")
    )


WAITING_SCHEMA = T.StructType([*SEEN_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])

FOLD_BATCHES = 32
BUCKETS = 256


def _seen(store: Store, stream: str, batch_id: int) -> str:
    return store.path(f"seen_files/stream={stream}/batch_id={batch_id}")


def _open(store: Store, stream: str, batch_id: int) -> str:
    return store.path(f"open_files/stream={stream}/batch_id={batch_id}")


def _with_bucket(files: DataFrame) -> DataFrame:
    return files.withColumn("bucket", F.pmod(F.xxhash64("sample"), F.lit(BUCKETS)).cast("int"))


def _waiting(store: Store, stream: str, end: int) -> str:
    return store.path(f"waiting_files/stream={stream}/through={end}")


def _last_fold(store: Store, stream: str, batch_id: int) -> int:
    """The last batch in the latest complete fold of the batches before this one; -1 if there is none."""
    for end in range(batch_id // FOLD_BATCHES * FOLD_BATCHES - 1, -1, -FOLD_BATCHES):
        if path_exists(store.spark, f"{_waiting(store, stream, end)}/_SUCCESS"):
            return end
    return -1


def _files_so_far(store: Store, stream: str, batch_id: int, names: DataFrame | None = None) -> DataFrame:
    """Observations of the files of samples that may be unregistered, up to this batch. With ``names``,
    those of other samples may be missing."""
    spark = store.spark
    end = _last_fold(store, stream, batch_id)
    since = []
    for n in range(end + 1, batch_id + 1):  # a batch without complete open files is read whole
        left, seen = _open(store, stream, n), _seen(store, stream, n)
        since += [left] if path_exists(spark, f"{left}/_SUCCESS") else [seen] if path_exists(spark, seen) else []
    files = spark.read.schema(SEEN_SCHEMA).parquet(*since)
    if end >= 0:
        waiting = spark.read.schema(WAITING_SCHEMA).parquet(_waiting(store, stream, end))
        if names is not None:
            buckets = [r["bucket"] for r in _with_bucket(names).select("bucket").distinct().collect()]
            waiting = waiting.where(F.col("bucket").isin(buckets))
        files = files.union(waiting.drop("bucket"))
    return files.where("sample is not null")


def _keep_open_files(store: Store, stream: str, batch_id: int, registered: DataFrame) -> None:
    """Store the batch's files whose samples aren't among the ``registered`` ones, unless that was done before."""
    target = _open(store, stream, batch_id)
    if not path_exists(store.spark, f"{target}/_SUCCESS"):
        files = store.spark.read.schema(SEEN_SCHEMA).parquet(_seen(store, stream, batch_id)).where("sample is not null")
        left = files.join(registered.select("sample"), "sample", "left_anti").select(*SEEN_SCHEMA.fieldNames())
        left.write.mode("overwrite").parquet(target)


def _fold_waiting_files(store: Store, stream: str, batch_id: int) -> None:
    """After every ``FOLD_BATCHES`` batches, keep the latest observation of each file whose sample isn't
    registered, unless that was done before."""
    target = _waiting(store, stream, batch_id)
    if (batch_id + 1) % FOLD_BATCHES or path_exists(store.spark, f"{target}/_SUCCESS"):
        return
    latest = _files_so_far(store, stream, batch_id).groupBy("path", "sample").agg(
        F.max(F.struct("modification_time", "length")).alias("latest")
    ).select("path", "latest.length", "latest.modification_time", "sample")
    waiting = _with_bucket(latest.join(store.samples().select("sample"), "sample", "left_anti").select(*SEEN_SCHEMA.fieldNames()))
    # Rebalancing gives each bucket few files, and splits that of a very common name.
    waiting.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(target)


def register_batch(
    store: Store,
    batch: DataFrame,
    batch_id: int,
    species: str | None = None,
    genome_size: int | None = None,
    root: str | None = None,
    stream: str = "default",
    pattern: str = READ_FILE_PATTERN,
) -> DataFrame:
    """Handle one micro-batch of observations; returns the rows registered by it.

    ``root`` is the watched folder (hidden names are looked for below it); ``stream`` names
    the query, so that streams sharing a store keep their own seen and waiting files.
    """
    spark = store.spark
    current = _seen(store, stream, batch_id)
    batch.select(
        "path", "length", "modification_time", read_sample("path", pattern).alias("sample")
    ).write.mode("overwrite").parquet(current)

    # The rows this batch registers are decided once and kept under the batch's own folder
    # before anything is appended. A replay reuses that decision and appends only what the
    # registry still lacks, so a stop anywhere between deciding, appending and processing
    # neither loses nor repeats a registration.
    decided_path = store.path(f"stream_new/stream={stream}/batch_id={batch_id}")
    if path_exists(spark, f"{decided_path}/_SUCCESS"):
        decided = spark.read.schema(REGISTRY_SCHEMA).parquet(decided_path)
        missing = decided.join(store.samples().select("sample"), "sample", "left_anti")
        if missing.limit(1).count() > 0:
            store.append("samples", missing.select(*REGISTRY_COLUMNS))
        _keep_open_files(store, stream, batch_id, store.samples())
        _fold_waiting_files(store, stream, batch_id)
        return decided
    names = spark.read.schema(SEEN_SCHEMA).parquet(current).where("sample is not null").select("sample").distinct()
    # The registry is read once: all that matters of it is which of the batch's names it holds.
    known = store.samples().select("sample").join(names, "sample", "left_semi").persist(StorageLevel.DISK_ONLY)
    try:
        files = _files_so_far(store, stream, batch_id, names).join(names, "sample", "left_semi").drop("sample")
        paired = discover_samples(list_read_files(files, root), species, genome_size, pattern=pattern)
        # Pairing output has one non-NULL name per row, so no key check is needed.
        written = Observation(f"decided_{stream}_{batch_id}")
        validated_new_rows(paired, known).observe(
            written, F.count(F.lit(1)).alias("n")
        ).write.mode("overwrite").parquet(decided_path)
        decided = spark.read.schema(REGISTRY_SCHEMA).parquet(decided_path)
        # Before the append, after which Spark would read the known names anew.
        _keep_open_files(store, stream, batch_id, known.union(decided.select("sample")))
    finally:
        known.unpersist()
    if written.get["n"] > 0:
        store.append("samples", decided.select(*REGISTRY_COLUMNS))
    _fold_waiting_files(store, stream, batch_id)
    return decided


def batch_run_id(stream: str, batch_id: int) -> str:
    """The processing run of one micro-batch's new samples; the same on a replay."""
    return f"stream-{stream}-b{batch_id:09d}"


def handle_batch(
    store: Store,
    batch: DataFrame,
    batch_id: int,
    stream: str = "default",
    species: str | None = None,
    genome_size: int | None = None,
    root: str | None = None,
    processor: Callable | None = None,
    timeout: float | None = None,
    parallelism: int | None = None,
    outdir: str | None = None,
    program: Sequence[str] = DEFAULT_PROGRAM,
    pattern: str = READ_FILE_PATTERN,
) -> DataFrame:
    """One micro-batch of the watcher: register (see :func:`register_batch`), then, with a
    ``processor``, process the batch's new samples that have no outcome of its run yet (all of
    them normally, the rest after a stop). Returns the batch's new rows."""
    new_rows = register_batch(store, batch, batch_id, species, genome_size, root, stream, pattern)
    if processor is None:
        return new_rows
    run_id = batch_run_id(stream, batch_id)
    done = store.outcomes().filter(F.col("run_id") == run_id).select("sample")
    todo = new_rows.select("sample").join(done, "sample", "left_anti")
    if todo.limit(1).count() > 0:
        run_selected_samples(store, todo, processor, run_id, timeout, parallelism, outdir, program)
    return new_rows


def watch_folder(
    store: Store,
    observations: DataFrame,
    checkpoint: str,
    species: str | None = None,
    genome_size: int | None = None,
    processor: Callable | None = None,
    trigger: dict | None = None,
    timeout: float | None = None,
    parallelism: int | None = None,
    outdir: str | None = None,
    program: Sequence[str] = DEFAULT_PROGRAM,
    query_name: str | None = None,
    root: str | None = None,
    pattern: str = READ_FILE_PATTERN,
) -> StreamingQuery:
    """Start the watcher over a stream of observations (e.g. :func:`folder_stream`).

    ``trigger`` is passed to ``DataStreamWriter.trigger``, e.g. ``{"processingTime": "5
    minutes"}`` for a standing job or ``{"availableNow": True}`` to drain what is there.
    With a ``processor``, each batch's new samples are processed right after registration,
    under the run id :func:`batch_run_id`; a replayed batch processes those still without an
    outcome of that run.
    ``root`` is the watched folder, if the observations come from one (see
    :func:`folder_stream`); hidden names are then only looked for below it.
    ``pattern`` names the sample (group 1) and mate (group 2) in a file name; keep it for as long as
    the checkpoint is used.
    """
    store.create_registry()
    stream = stream_key(store.spark, checkpoint)
    root = qualified_path(store.spark, root) if root else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        handle_batch(
            store, batch, batch_id, stream, species, genome_size, root,
            processor, timeout, parallelism, outdir, program, pattern,
        )

    writer = (
        observations.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 minute"}))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
