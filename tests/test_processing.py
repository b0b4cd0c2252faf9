"""Processing: argument lists, child processes, once-per-sample calls, waves and retries."""

import datetime as dt
import os
import time
import zlib

import pytest
from pyspark.sql import functions as F

from seqdock import plans
from seqdock.operators import  pending_samples
from seqdock.operators.reports import run_summary
from seqdock.schemas import OUTCOME_SCHEMA, REGISTRY_SCHEMA
from seqdock.sources import Store
from seqdock.streaming.watch import register_batch


def registry_rows(n, flag=False):
    return [
        (f"s{i:03d}", "paired-end", 1000 + i, "Escherichia coli", f"/in/s{i:03d}_R1.fq.gz", f"/in/s{i:03d}_R2.fq.gz", flag, None)
        for i in range(n)
    ]


def fails_on_multiples_of_seven(argv):
    sample = argv[argv.index("--sample") + 1]
    return 1 if int(sample[1:]) % 7 == 0 else 0


def test_other_file_name_patterns_reach_the_registry(spark, tmp_path):
    names = [f"file:/in/{s}_S1_L001_R{m}_001.fastq.gz" for s in ("a", "b") for m in (1, 2)]
    seen = spark.createDataFrame([(n, 9) for n in names], "path string, length long").withColumn(
        "modification_time", F.lit("2024-01-01").cast("timestamp")
    )
    pattern = r"^(.+)_S[0-9]+_L[0-9]{3}_R([12])_001[.]fastq[.]gz$"
    store = Store(spark, str(tmp_path / "store"))
    counts = plans.run_intake(store, seen, str(tmp_path / "sheet"), lambda argv: 0, parallelism=2, pattern=pattern).first()
    assert (counts["n_paired"], counts["n_inserted"], counts["succeeded"]) == (2, 2, 2)
    assert store.read("quarantine/files", "path string").count() == 0
    watched = Store(spark, str(tmp_path / "watched"))
    watched.create_registry()
    assert {r["sample"] for r in register_batch(watched, seen, 0, pattern=pattern).collect()} == {"a", "b"}


def backlog(spark, path, n):
    store = Store(spark, str(path))
    store.append("samples", spark.createDataFrame(registry_rows(n), REGISTRY_SCHEMA))
    return store


def tasks_of(outcomes):
    """How many tasks stored these outcomes: each writes one file."""
    return outcomes.select(F.input_file_name()).distinct().count()


def test_an_intake_of_many_samples_shares_tasks(spark, tmp_path):
    names = spark.range(900).selectExpr("format_string('s%03d', id) AS sample", "explode(array(1, 2)) AS mate")
    seen = names.selectExpr("concat('/in/', sample, '_R', mate, '.fastq.gz') AS path", "9L AS length", "timestamp'2024-01-01' AS modification_time")
    store = Store(spark, str(tmp_path / "store"))
    counts = plans.run_intake(store, seen, str(tmp_path / "sheet"), fails_on_multiples_of_seven).first()
    assert (counts["n_inserted"], counts["attempted"], counts["n_pending_after"]) == (900, 900, 129)
    assert tasks_of(store.outcomes()) < 60


def test_an_intake_reads_its_observations_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def read(row):
        reads.add(1)
        return row

    day = dt.datetime(2024, 1, 1)
    rows = [(f"/in/{name}.fastq.gz", n, day) for name, n in (("a_R1", 5), ("a_R1", 5), ("a_R2", 5), ("b_R1", 0), ("b_R1", 0), ("notes", 1))]
    seen = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 2).map(read), "path string, length long, modification_time timestamp"
    )
    store = Store(spark, str(tmp_path / "store"))
    assert plans.run_intake(store, seen, str(tmp_path / "sheet"), lambda argv: 0).first()["n_paired"] == 1
    assert reads.value == len(rows)
    left_out = spark.read.parquet(store.path("quarantine/files"))
    assert {tuple(r) for r in left_out.collect()} == {("/in/b_R1.fastq.gz", "empty", 2), ("/in/notes.fastq.gz", "not_read_file", 1)}


def test_an_intake_counts_what_waits_as_the_view_does(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    flags = [("open", False), ("twice", False), ("twice", False), ("fails", False), ("fails", False), ("unknown", None), ("done", True), ("unmarked", False)]
    registered = [(name, "paired-end", None, None, "/r1", "/r2", flag, None) for name, flag in flags]
    store.append("samples", spark.createDataFrame(registered, REGISTRY_SCHEMA))
    at = dt.datetime(2024, 1, 1)
    store.append("outcomes", spark.createDataFrame([("old", "unmarked", True, 0, None, at, at), ("old", "fails", False, 1, "x", at, at)], OUTCOME_SCHEMA))
    none = spark.createDataFrame([], "path string, length long, modification_time timestamp")
    counts = plans.run_intake(store, none, str(tmp_path / "sheet"), lambda argv: int("fails" in argv)).first()
    assert counts["n_pending_after"] == pending_samples(store.registry()).count() == 2
