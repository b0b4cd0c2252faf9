"""The folder watcher and the outcome-stream marker: split mates, replays, restarts."""

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqdock.operators import mark_processed
from seqdock.schemas import FILE_SCHEMA, OUTCOME_SCHEMA, REGISTRY_SCHEMA
from seqdock.sources import Store
from seqdock.streaming import register_batch, stream_mark_processed, watch, watch_folder

T0 = dt.datetime(2025, 1, 1)


def obs(spark, rows):
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_mates_in_different_batches_register_once(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.create_registry()
    b0 = obs(spark, [("file:/in/a_R1.fastq.gz", 10, T0), ("file:/in/Undetermined_R1.fastq.gz", 5, T0)])
    b1 = obs(spark, [("file:/in/a_R2.fastq.gz", 10, T0 - dt.timedelta(days=30)),
                     ("file:/in/L2/Undetermined_R1.fastq.gz", 5, T0)])
    assert register_batch(store, b0, 0).count() == 0
    assert [r["sample"] for r in register_batch(store, b1, 1).collect()] == ["a"]
    # A replay returns the batch's decision again and adds nothing to the registry.
    assert [r["sample"] for r in register_batch(store, b1, 1).collect()] == ["a"]
    assert store.samples().count() == 1
    b2 = obs(spark, [("file:/in/rerun/a_R1.fastq.gz", 10, T0)])
    register_batch(store, b2, 2)
    rows = store.samples().collect()
    assert [r["sample"] for r in rows] == ["a"] and rows[0]["processed"] is False


def test_stream_result_matches_batch_pairing(spark, tmp_path):
    files = [(f"file:/in/r{i % 3}/s{i}_R{m}.fastq.gz", 7, T0 + dt.timedelta(hours=i)) for i in range(40) for m in (1, 2)]
    files += [("file:/in/s41_R1.fastq.gz", 7, T0), ("file:/in/notes.txt", 1, T0)]
    src = tmp_path / "src"
    spark.createDataFrame(files, FILE_SCHEMA).coalesce(1).write.option("maxRecordsPerFile", 7).parquet(str(src))
    store = Store(spark, str(tmp_path / "store"))
    store.create_registry()
    store.append("samples", spark.createDataFrame(
        [("s0", None, None, None, None, None, True, None)], REGISTRY_SCHEMA))
    stream = spark.readStream.schema(FILE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(src))
    checkpoint = str(tmp_path / "ckpt")
    watch_folder(store, stream, checkpoint, trigger={"availableNow": True}).awaitTermination()
    names = sorted(r["sample"] for r in store.samples().collect())
    assert names == sorted(["s0"] + [f"s{i}" for i in range(1, 40)])
    # A restart with the same checkpoint finds nothing new and adds nothing.
    watch_folder(store, stream, checkpoint, trigger={"availableNow": True}).awaitTermination()
    assert store.samples().count() == 40


def test_stream_mark_processed_equals_batch_marking(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.create_registry()
    registry = spark.createDataFrame(
        [(f"s{i}", None, None, None, None, None, flag, None) for i, flag in enumerate([False, True, None, False, False])],
        REGISTRY_SCHEMA,
    )
    store.append("samples", registry)
    rows = [
        ("r1", "s0", True, 0, None, T0, T0), ("r1", "s0", True, 0, None, T0, T0),
        ("r1", "s1", False, 1, "x", T0, T0), ("r2", "s2", True, 0, None, T0, T0),
        ("r2", "s3", False, None, "timeout", T0, T0), ("r2", "ghost", True, 0, None, T0, T0),
    ]
    outcomes = spark.createDataFrame(rows, OUTCOME_SCHEMA)
    src = tmp_path / "src"
    outcomes.coalesce(1).write.option("maxRecordsPerFile", 2).parquet(str(src))
    stream = spark.readStream.schema(OUTCOME_SCHEMA).option("maxFilesPerTrigger", 1).parquet(str(src))
    stream_mark_processed(store, stream, str(tmp_path / "ckpt"), trigger={"availableNow": True}).awaitTermination()
    got = sorted(map(tuple, store.registry().collect()), key=repr)
    want = sorted(map(tuple, mark_processed(registry, outcomes).collect()), key=repr)
    assert got == want
    assert {r["sample"] for r in store.registry().filter(F.col("processed")).collect()} == {"s0", "s1", "s2"}


def pair(spark, name, mates=(1, 2), folder="in", length=10):
    return obs(spark, [(f"file:/{folder}/{name}_R{m}.fastq.gz", length, T0) for m in mates])


def waiting_paths(store, end):
    return sorted(r["path"] for r in store.spark.read.parquet(store.path(f"waiting_files/stream=default/through={end}")).collect())


def test_mates_meet_across_folds_whether_complete_or_not(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(watch, "FOLD_BATCHES", 2)
    store = Store(spark, str(tmp_path / "store"))
    store.create_registry()
    register_batch(store, pair(spark, "a", [1]).union(pair(spark, "b", [1])), 0)
    register_batch(store, pair(spark, "c", [1]), 1)
    assert waiting_paths(store, 1) == [f"file:/in/{s}_R1.fastq.gz" for s in "abc"]
    assert [r["sample"] for r in register_batch(store, pair(spark, "a", [2]), 2).collect()] == ["a"]
    # A stop while a fold is written leaves it without its marker; the batches are read themselves then.
    (tmp_path / "store" / "waiting_files" / "stream=default" / "through=1" / "_SUCCESS").unlink()
    assert [r["sample"] for r in register_batch(store, pair(spark, "b", [2]), 3).collect()] == ["b"]
    assert waiting_paths(store, 3) == ["file:/in/c_R1.fastq.gz"]
    # A replay makes up for a missing fold and registers nothing again.
    (tmp_path / "store" / "waiting_files" / "stream=default" / "through=3" / "_SUCCESS").unlink()
    register_batch(store, pair(spark, "b", [2]), 3)
    assert waiting_paths(store, 3) == ["file:/in/c_R1.fastq.gz"] and store.samples().count() == 2
    assert [r["sample"] for r in register_batch(store, pair(spark, "c", [2]), 4).collect()] == ["c"]


def test_later_batches_read_only_files_of_unregistered_names(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    known = [(s, None, None, None, None, None, flag, None) for s, flag in (("old", True), ("old", True), ("asked", None))]
    store.append("samples", spark.createDataFrame(known, REGISTRY_SCHEMA))
    came = [pair(spark, "a"), pair(spark, "old"), pair(spark, "asked", [1]), pair(spark, "b", [1]), pair(spark, "b", [1]), pair(spark, "c", [1])]
    came.append(obs(spark, [("file:/in/notes.txt", 1, T0)]))
    assert [r["sample"] for r in register_batch(store, functools.reduce(DataFrame.union, came), 0).collect()] == ["a"]
    assert {r["path"] for r in watch._files_so_far(store, "default", 0).collect()} == {"file:/in/b_R1.fastq.gz", "file:/in/c_R1.fastq.gz"}
    # A sample that was registered by other means meanwhile isn't registered again.
    store.append("samples", spark.createDataFrame([("c", None, None, None, None, None, False, None)], REGISTRY_SCHEMA))
    later = pair(spark, "b", [2]).union(pair(spark, "c", [2])).union(pair(spark, "asked", [2]))
    assert [r["sample"] for r in register_batch(store, later, 1).collect()] == ["b"]


def test_batches_without_open_files_are_read_whole(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.create_registry()
    first = pair(spark, "a").union(pair(spark, "b", [1]))
    register_batch(store, first, 0)
    marker = tmp_path / "store" / "open_files" / "stream=default" / "batch_id=0" / "_SUCCESS"
    marker.unlink()  # as after a stop while they were written
    assert [r["sample"] for r in register_batch(store, pair(spark, "b", [2]), 1).collect()] == ["b"]
    register_batch(store, first, 0)  # a replay makes up for them
    assert marker.exists() and store.samples().count() == 2


def test_registered_names_leave_the_waiting_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(watch, "FOLD_BATCHES", 1)
    store = Store(spark, str(tmp_path / "store"))
    store.create_registry()
    assert [r["sample"] for r in register_batch(store, pair(spark, "a").union(pair(spark, "c", [1])), 0).collect()] == ["a"]
    assert register_batch(store, pair(spark, "a", [1], "in/x"), 1).count() == 0
    assert waiting_paths(store, 1) == ["file:/in/c_R1.fastq.gz"]


def test_file_emptied_later_makes_a_sample_paired(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.create_registry()
    b0 = obs(spark, [("file:/in/d_R1.fastq.gz", 10, T0), ("file:/in/x/d_R1.fastq.gz", 10, T0),
                     ("file:/in/d_R2.fastq.gz", 10, T0)])
    assert register_batch(store, b0, 0).count() == 0  # ambiguous
    # The second R1 is rewritten empty, so it leaves the listing; a replay of the old,
    # non-empty observation does not bring it back.
    b1 = obs(spark, [("file:/in/x/d_R1.fastq.gz", 0, T0 + dt.timedelta(hours=1)),
                     ("file:/in/x/d_R1.fastq.gz", 10, T0)])
    rows = register_batch(store, b1, 1).collect()
    assert [(r["sample"], r["r1"]) for r in rows] == [("d", "/in/d_R1.fastq.gz")]


def test_watch_a_real_folder_and_process_new_samples(spark, tmp_path):
    import gzip
    import os

    from seqdock.streaming import folder_stream

    root = tmp_path / "incoming"
    old = (T0 - dt.timedelta(days=400)).timestamp()
    for rel in ["run1/a_R1.fastq.gz", "run1/a_R2.fastq.gz", "run1/b_R1.fq.gz", "run2/b_R2.fq.gz",
                "run2/c_R1.fastq.gz", "run2/notes.txt"]:
        p = root / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_bytes(gzip.compress(b"@r\nACGT\n+\nIIII\n"))
        os.utime(p, (old, old))  # copied with an old modification time

    def fails_on_b(argv):
        return 1 if argv[argv.index("--sample") + 1] == "b" else 0

    store = Store(spark, str(tmp_path / "store"))
    checkpoint = str(tmp_path / "ckpt")
    watch_folder(store, folder_stream(spark, str(root)), checkpoint, species="E", processor=fails_on_b,
                 trigger={"availableNow": True}, parallelism=2).awaitTermination()
    assert sorted(r["sample"] for r in store.samples().collect()) == ["a", "b"]
    flags = {r["sample"]: r["processed"] for r in store.registry().collect()}
    assert flags == {"a": True, "b": False}
    assert store.outcomes().count() == 2
    # A restart over the same checkpoint sees no new file and repeats nothing.
    watch_folder(store, folder_stream(spark, str(root)), checkpoint, processor=fails_on_b,
                 trigger={"availableNow": True}).awaitTermination()
    assert store.samples().count() == 2 and store.outcomes().count() == 2


def test_two_mark_streams_keep_each_others_marks(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.create_registry()
    store.append("samples", spark.createDataFrame(
        [(s, None, None, None, None, None, False, None) for s in ("a", "b")], REGISTRY_SCHEMA))
    for name, sample in [("one", "a"), ("two", "b")]:
        src = tmp_path / f"src-{name}"
        spark.createDataFrame([("r", sample, True, 0, None, T0, T0)], OUTCOME_SCHEMA).write.parquet(str(src))
        stream = spark.readStream.schema(OUTCOME_SCHEMA).parquet(str(src))
        # Each stream's only batch is batch 0; the second must not overwrite the first's marks.
        stream_mark_processed(store, stream, str(tmp_path / f"ckpt-{name}"),
                              trigger={"availableNow": True}).awaitTermination()
    assert {r["sample"]: r["processed"] for r in store.registry().collect()} == {"a": True, "b": True}


def test_a_stop_between_registering_and_processing_is_made_up_on_replay(spark, tmp_path):
    from seqdock.streaming import batch_run_id, handle_batch

    store = Store(spark, str(tmp_path / "store"))
    store.create_registry()
    b0 = obs(spark, [("file:/in/a_R1.fastq.gz", 10, T0), ("file:/in/a_R2.fastq.gz", 10, T0),
                     ("file:/in/b_R1.fastq.gz", 10, T0), ("file:/in/b_R2.fastq.gz", 10, T0)])
    # The first attempt registers, then stops before processing.
    assert sorted(r["sample"] for r in register_batch(store, b0, 0).collect()) == ["a", "b"]
    def ok(argv):
        return 0

    # The replay registers nothing new and processes both samples under the batch's run.
    handle_batch(store, b0, 0, processor=ok)
    assert store.samples().count() == 2
    runs = store.outcomes().collect()
    assert sorted(r["sample"] for r in runs) == ["a", "b"]
    assert {r["run_id"] for r in runs} == {batch_run_id("default", 0)}
    # A second replay finds every sample done and runs nothing.
    handle_batch(store, b0, 0, processor=ok)
    assert store.outcomes().count() == 2
