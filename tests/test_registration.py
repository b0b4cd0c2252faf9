"""Registering sheets into a store: new samples only, whole-batch refusal, idempotence."""

import pytest
from pyspark.sql import functions as F

from seqdock import plans
from seqdock.operators import key_violations, new_samples, pending_samples, status_counts
from seqdock.schemas import MANIFEST_TEXT_SCHEMA, REGISTRY_COLUMNS, REGISTRY_SCHEMA
from seqdock.sources import Store


def sheet(spark, rows):
    full = [
        (s, "paired-end", g, sp, f"/in/{s}_R1.fastq.gz", f"/in/{s}_R2.fastq.gz", e)
        for s, g, sp, e in rows
    ]
    return spark.createDataFrame(full, MANIFEST_TEXT_SCHEMA)


@pytest.fixture
def store(spark, tmp_path):
    s = Store(spark, str(tmp_path / "store"))
    s.create_registry()
    s.append(
        "samples",
        spark.createDataFrame(
            [
                ("a", "paired-end", 5000000, "Escherichia coli", "/in/a_R1.fastq.gz", "/in/a_R2.fastq.gz", True, None),
                ("b", "paired-end", 2800000, "Staphylococcus aureus", "/old/b_R1.fastq.gz", "/in/b_R2.fastq.gz", False, None),
                ("z", "paired-end", None, None, None, None, None, None),
            ],
            REGISTRY_SCHEMA,
        ),
    )
    return s


CASE_B = [
    ("a", "5000000", "Escherichia coli", None),
    ("b", "2800000", "Staphylococcus aureus", None),
    ("007", None, None, None),
    ("NA", "4800000", "Salmonella enterica", "note"),
]


def test_first_and_second_registration(spark, store):
    lines = sheet(spark, CASE_B)
    added = plans.register_new_samples(store, lines)
    assert sorted(r["sample"] for r in added.collect()) == ["007", "NA"]
    assert all(r["processed"] is False for r in added.collect())
    assert sorted(r["sample"] for r in pending_samples(store.registry()).collect()) == ["007", "NA", "b"]
    again = plans.register_new_samples(store, lines)
    assert again.count() == 0
    assert store.samples().count() == 5
    assert store.samples().select("sample").distinct().count() == 5
    b = store.samples().filter(F.col("sample") == "b").first()
    assert b["r1"] == "/old/b_R1.fastq.gz"  # first registration wins
    counts = {r["status"]: r["n_samples"] for r in status_counts(store.registry()).collect()}
    assert counts == {"Processed": 1, "Unprocessed": 3}  # z is in neither


@pytest.mark.parametrize(
    "rows,match",
    [
        ([("n1", "1", None, None), ("n1", "2", None, None)], "n1"),
        ([(None, "1", None, None)], "NULL"),
        ([("n2", "abc", None, None)], "abc"),
        ([("n3", "3000000000", None, None)], "3000000000"),
    ],
)
def test_bad_batch_appends_nothing(spark, store, rows, match):
    before = store.samples().count()
    with pytest.raises(Exception, match=match):
        plans.register_new_samples(store, sheet(spark, rows + [("ok", "1", None, None)]))
    assert store.samples().count() == before


def test_registered_names_may_repeat(spark, store):
    lines = sheet(spark, [("a", "abc", None, None), ("a", "1", None, None), ("new", "7", None, None)])
    added = plans.register_new_samples(store, lines)
    assert [r["sample"] for r in added.collect()] == ["new"]


def test_header_only_sheet_on_an_empty_store(spark, tmp_path):
    store = Store(spark, str(tmp_path / "fresh"))
    added = plans.register_new_samples(store, spark.createDataFrame([], MANIFEST_TEXT_SCHEMA))
    assert added.count() == 0
    assert store.samples().columns == REGISTRY_COLUMNS
    counts = {r["status"]: r["n_samples"] for r in status_counts(store.registry()).collect()}
    assert counts == {"Processed": 0, "Unprocessed": 0}


def test_new_samples_and_key_violations_compare_exactly(spark):
    registry = spark.createDataFrame([("ab", None, None, None, None, None, False, None)], REGISTRY_SCHEMA)
    lines = sheet(spark, [("AB", "1", None, None), ("ab ", "1", None, None), ("ab", "1", None, None),
                          (None, "1", None, None), (None, "1", None, None), ("AB", "1", None, None)])
    new = new_samples(lines, registry)
    assert sorted((r["sample"] or "~") for r in new.collect()) == ["AB", "AB", "ab ", "~", "~"]
    bad = {r["sample"]: r["n_rows"] for r in key_violations(new).collect()}
    assert bad == {"AB": 2, None: 2}


def test_pending_after_delivery_and_intake_counts(spark, store):
    lines = sheet(spark, CASE_B)
    pending = plans.pending_after_delivery(store.samples(), lines)
    assert sorted(r["sample"] for r in pending.collect()) == ["007", "NA", "b"]
    counts = plans.intake_counts(store.samples(), lines).first()
    assert (counts["n_inserted"], counts["n_pending"]) == (2, 3)
    bad = sheet(spark, [("q", "4.8e6", None, None)])
    with pytest.raises(Exception, match="4.8e6"):
        plans.intake_counts(store.samples(), bad).collect()


def test_ensure_registry_is_idempotent_and_survives_a_new_session(spark, store):
    first = sorted(map(tuple, plans.ensure_registry(store).collect()), key=repr)
    second = sorted(map(tuple, plans.ensure_registry(Store(spark, store.root)).collect()), key=repr)
    assert first == second and len(first) == 3


def test_snapshot_stage_replaces(spark, store):
    lines = sheet(spark, CASE_B)
    plans.snapshot_stage(store, "new", lines)
    back = plans.snapshot_stage(store, "new", new_samples(lines, store.samples()))
    assert sorted(r["sample"] for r in Store(spark, store.root).read_stage("new", back.schema).collect()) == ["007", "NA"]


def test_register_clean_lines_quarantines_bad_lines(spark, store):
    from seqdock.schemas import MANIFEST_COLUMNS

    def line(row_id, sample, size):
        return (row_id, "s.tsv", row_id, sample, "paired-end", size, "E", f"/in/{sample}_R1.fastq.gz",
                f"/in/{sample}_R2.fastq.gz", None)

    schema = "row_id bigint, sheet string, line_no int, " + ", ".join(f"{c} string" for c in MANIFEST_COLUMNS)
    lines = spark.createDataFrame(
        [line(1, "ok1", "5000000"), line(2, "bad_size", "4.8e6"), line(3, None, "1"),
         line(4, "twice", "1"), line(5, "twice", "1"), line(6, " padded", "1"), line(7, "b", "1")],
        schema,
    )
    added = plans.register_clean_lines(store, lines)
    assert sorted(r["sample"] for r in added.collect()) == ["ok1"]  # b is already registered
    quarantined = spark.read.parquet(store.path("quarantine/lines"))
    assert sorted(r["row_id"] for r in quarantined.collect()) == [2, 3, 4, 5, 6]


def test_register_clean_lines_across_sheets_keeps_the_earliest(spark, store):
    from seqdock.schemas import MANIFEST_COLUMNS

    schema = "row_id bigint, sheet string, line_no int, " + ", ".join(f"{c} string" for c in MANIFEST_COLUMNS)
    lines = spark.createDataFrame(
        [(10, "s1.tsv", 1, "m", "paired-end", "1", "E", "/in/m_R1.fq.gz", "/in/m_R2.fq.gz", None),
         (20, "s2.tsv", 1, "m", "paired-end", "2", "E", "/archive/m_R1.fq.gz", "/archive/m_R2.fq.gz", None),
         (21, "s2.tsv", 2, "k", "paired-end", "3", "E", "/in/k_R1.fq.gz", "/in/k_R2.fq.gz", None)],
        schema,
    )
    added = {r["sample"]: r["genome_size"] for r in plans.register_clean_lines(store, lines).collect()}
    assert added == {"m": 1, "k": 3}
    quarantined = spark.read.parquet(store.path("quarantine/lines")).collect()
    assert [(r["row_id"], list(r["reasons"])) for r in quarantined] == [(20, ["later_delivery"])]
