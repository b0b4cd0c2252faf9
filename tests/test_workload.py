"""Dividing samples among workers, names that share files, and repeated analyses."""

import os
import random

import pytest
from pyspark.sql import functions as F

import seqdock.jobs as jobs
from seqdock import operators as ops
from seqdock.schemas import  REGISTRY_SCHEMA


def registry(spark, rows):
    """Rows of (sample, genome size, r1, r2)."""
    return spark.createDataFrame([(s, "pe", size, None, r1, r2, False, None) for s, size, r1, r2 in rows], REGISTRY_SCHEMA)


def files(spark, rows):
    """Rows of (path, length, time as text)."""
    return spark.createDataFrame(rows, "path string, length long, at string").select(
        "path", "length", F.col("at").cast("timestamp").alias("modification_time")
    )


def loads(rows, workers):
    total = [0] * workers
    for r in rows:
        total[r["worker"]] += r["n_bytes"]
    return total


@pytest.mark.parametrize("workers", [1, 3, 16])
def test_loads_differ_by_one_sample_at_most(spark, workers):
    rnd = random.Random(workers)
    sizes = {f"s{i:03d}": rnd.choice([0, 7, 7, 10**rnd.randrange(9), 10**12]) for i in range(rnd.randrange(150, 250))}
    listed = files(spark, [(f"file:/in/{s}", n, "2024-01-01") for s, n in sizes.items()])
    rows = ops.balance_load(registry(spark, [(s, None, f"/in/{s}", f"/in/{s}") for s in sizes]), listed, workers).collect()
    assert {r["sample"]: r["n_bytes"] for r in rows} == sizes and len(rows) == len(sizes)
    total = loads(rows, workers)
    assert max(total) - min(total) <= max(sizes.values())


def test_balances_samples_without_files(spark):
    listed = files(spark, [("file:/a", 5, "2024-01-01"), ("/b", 6, "2024-01-01")])
    rows = [("both", None, "/a", "/b"), ("none", None, None, None), ("gone", None, "/x", None)]
    got = ops.balance_load(registry(spark, rows), listed, 2).collect()
    assert {r["sample"]: r["n_bytes"] for r in got} == {"both": 11, "none": 0, "gone": 0}
    assert ops.balance_load(registry(spark, []), listed, 2).count() == 0
    with pytest.raises(ValueError):
        ops.balance_load(registry(spark, []), listed, 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_balances_the_pending_samples_of_the_tables(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    rows = jobs.balance_pending_load(spark, tables).collect()
    done = {r["sample"] for r in jobs.attempts(spark, tables).collect() if r["success"]}
    pending = [r["sample"] for r in jobs.stored_registry(spark, tables).collect() if r["processed"] is False and r["sample"] not in done]
    length = {r["path"].removeprefix("file:"): r["length"] for r in jobs.listed_files(spark, tables).collect()}
    stored = {r["sample"]: {r["r1"], r["r2"]} for r in jobs.stored_registry(spark, tables).collect()}
    assert sorted(r["sample"] for r in rows) == sorted(pending)
    assert all(r["n_bytes"] == sum(length.get(p, 0) for p in stored[r["sample"]]) for r in rows)
    total = loads(rows, 16)
    assert max(total) - min(total) <= max(r["n_bytes"] for r in rows)


def test_names_that_share_files_chain(spark):
    stored = registry(spark, [("d", None, "/3", "/4"), ("c", None, "/2", "/3"), (" c", None, "/9", None), ("alone", None, "/8", "/8")])
    lines = stored.limit(0).union(registry(spark, [("b", None, "/1", "/2"), ("b", None, "/1", "/2"), ("a", None, None, "/4"), (None, None, "/8", "/9")]))
    pair = files(spark, [("file:/in/z_R1.fastq.gz", 1, "2024-01-01"), ("file:/in/z_R2.fastq.gz", 1, "2024-01-01")])
    many = registry(spark, [(f"n{i:04d}", None, "/hot", f"/own{i}") for i in range(1500)] + [("y", None, None, "/in/z_R2.fastq.gz")])
    got = {tuple(r) for r in ops.renamed_samples(pair, lines, stored.union(many)).collect()}
    chain = {(s, "a", 4, s in "cd") for s in "abcd"}
    assert got == chain | {("y", "y", 2, True), ("z", "y", 2, False)} | {(f"n{i:04d}", "n0000", 1500, True) for i in range(1500)}
    assert ops.renamed_samples(pair, lines.limit(0), stored.limit(0)).count() == 0


def needs_size(argv):
    return 0 if "--genome_size" in argv else 1
