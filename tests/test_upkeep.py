"""Corrections of the stored registry."""

import pytest
from pyspark.sql import functions as F

from seqdock import plans
from seqdock.schemas import OUTCOME_SCHEMA, REGISTRY_SCHEMA
from seqdock.sources.store import Store

ROWS = [
    ("kept", "pe", 1, None, "/in/kept_R1.fastq.gz", "/in/kept_R2.fastq.gz", False, None),
    ("moved", "pe", None, "A", "/old/moved_R1.fastq.gz", "/in/moved_R2.fastq.gz", None, "x"),
    ("no path", "pe", None, None, None, None, True, None),
    ("lost", "pe", None, None, "/old/lost_R1.fastq.gz", None, False, None),
]
SHEET = [(2, "kept", "7", "B"), (1, "kept", "abc", None), (3, "moved", "oops", "C"), (4, "moved", " 12 ", None), (5, "lost", None, None), (6, "unknown", "1", "D")]


@pytest.fixture
def store(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.append("samples", spark.createDataFrame(ROWS, REGISTRY_SCHEMA))
    return store


def listed(spark):
    names = [f"{s}_R{m}" for s in ("kept", "moved", "no path") for m in (1, 2)] + ["lost_R1"]
    return spark.createDataFrame([(f"file:/in/{n}.fastq.gz", 1) for n in names], "path string, length long").withColumn(
        "modification_time", F.lit("2024-01-01").cast("timestamp")
    )


def rows(df):
    return {r["sample"]: r for r in df.collect()}


def success(spark, sample):
    time = "2024-05-01"
    return spark.createDataFrame([("r", sample, True, 0, None, None, None)], OUTCOME_SCHEMA).withColumn("finished_at", F.lit(time).cast("timestamp"))


def test_repairs_lost_paths_once(spark, store):
    reader = store.samples()
    got = rows(plans.repair_registry_paths(store, listed(spark)))
    assert len(got) == 4 and got["moved"]["r1"] == "/in/moved_R1.fastq.gz" and got["no path"]["r2"] == "/in/no path_R2.fastq.gz"
    assert [tuple(got[s]) for s in ("kept", "lost")] == [ROWS[0], ROWS[3]]
    assert rows(reader)["moved"]["r1"] == "/old/moved_R1.fastq.gz"  # a reader of the version before keeps it
    version = store.path("samples")
    assert rows(plans.repair_registry_paths(store, listed(spark))) == got and store.path("samples") == version
    assert store.read("path_repairs", "sample string, old_r1 string").count() == 2


def test_a_stopped_correction_leaves_the_version_before(spark, store):
    broken = store.samples().withColumn("species", F.when(F.col("sample") == "lost", F.raise_error(F.lit("stopped"))).otherwise(F.col("species")))
    with pytest.raises(Exception, match="stopped"):
        store.rewrite_registry(broken)
    assert sorted(map(tuple, store.samples().collect())) == sorted(ROWS)


def test_folds_successes_and_fills_gaps(spark, store):
    store.append("outcomes", success(spark, "moved"))
    sheet = spark.createDataFrame(SHEET, "row_id long, sample string, genome_size string, species string")
    got = rows(plans.refresh_registry(store, sheet))
    assert [(got[s]["genome_size"], got[s]["species"], got[s]["processed"]) for s in ("kept", "moved", "lost")] == [
        (1, "B", False), (12, "A", True), (None, None, False)
    ]
    version = store.path("samples")
    assert rows(plans.refresh_registry(store, sheet)) == got and store.path("samples") == version
    store.append("outcomes", success(spark, "lost"))
    assert store.outcomes().count() == 2 and store.outcomes(since=1).count() == 1
    assert rows(store.registry())["lost"]["processed"] and rows(store.registry())["moved"]["processed"]
    plans.repair_registry_paths(store, listed(spark))
    assert rows(store.registry())["lost"]["processed"]
