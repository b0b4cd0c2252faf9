"""Listing and pairing real files in a folder (any non-empty gzip content will do)."""

import gzip

import pytest

from seqdock.operators import ambiguous_samples, discover_samples, incomplete_samples, pair_reads
from seqdock.sources import list_read_files, observe_folder


def touch(root, rel, empty=False):
    p = root / rel
    p.parent.mkdir(parents=True, exist_ok=True)
    if empty:
        p.write_bytes(b"")
    else:
        p.write_bytes(gzip.compress(b"@r\nACGT\n+\nIIII\n"))


@pytest.fixture
def folder(tmp_path):
    root = tmp_path / "incoming"
    for rel in [
        "a_R1.fastq.gz", "a_R2.fastq.gz",
        "run 2/x/b_1_R1.fq.gz", "run 2/x/b_1_R2.fq.gz",
        "007_R1.fastq.gz", "007_R2.fastq.gz",
        "c_R1.fastq.gz", "d_R2.fastq.gz",
        "e_R1.fastq.gz", "e_R2.fastq.gz", "rerun/e_R1.fastq.gz",
        "notes.txt", "_f_R1.fastq.gz", "_tmp/h_R1.fastq.gz", "x/i_S1_L001_R1_001.fastq.gz",
    ]:
        touch(root, rel)
    touch(root, "g_R1.fastq.gz", empty=True)
    return root


def test_pairing_of_a_folder(spark, folder):
    listed = list_read_files(observe_folder(spark, str(folder)))
    status = {r["sample"]: r["pair_status"] for r in pair_reads(listed).collect()}
    assert status == {
        "a": "paired", "b_1": "paired", "007": "paired",
        "c": "incomplete", "d": "incomplete", "e": "ambiguous",
    }
    found = {r["sample"]: r for r in discover_samples(listed, "Escherichia coli", 5000000).collect()}
    assert set(found) == {"a", "b_1", "007"}
    assert found["b_1"]["r1"] == f"{folder}/run 2/x/b_1_R1.fq.gz"
    assert found["007"]["genome_size"] == 5000000 and found["a"]["extra"] is None
    amb = ambiguous_samples(listed).first()
    assert (amb["sample"], amb["n_r1"], amb["n_r2"]) == ("e", 2, 1)
    assert amb["paths"] == sorted(amb["paths"])
    inc = {r["sample"]: r["missing_mate"] for r in incomplete_samples(listed).collect()}
    assert inc == {"c": "2", "d": "1"}


def test_listing_never_reads_contents(spark, folder):
    plan = observe_folder(spark, str(folder))._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.split("ReadSchema")[-1].split("\n")[0]


def test_missing_or_file_root_fails(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        observe_folder(spark, str(tmp_path / "nope"))
    f = tmp_path / "file.txt"
    f.write_text("x")
    with pytest.raises(NotADirectoryError):
        observe_folder(spark, str(f))


def test_latest_observation_decides(spark):
    import datetime as dt

    t0 = dt.datetime(2024, 1, 1)
    rows = [
        ("file:/in/a_R1.fastq.gz", 10, t0),
        ("file:/in/a_R1.fastq.gz", 10, t0),  # delivered twice
        ("file:/in/a_R2.fastq.gz", 5, t0),
        ("file:/in/a_R2.fastq.gz", 0, t0 + dt.timedelta(days=1)),  # rewritten empty
        ("file:/in/old_R1.fastq.gz", 3, t0 - dt.timedelta(days=400)),  # old copy still counts
    ]
    obs = spark.createDataFrame(rows, "path string, length bigint, modification_time timestamp")
    listed = {r["path"]: r["length"] for r in list_read_files(obs).collect()}
    assert listed == {"file:/in/a_R1.fastq.gz": 10, "file:/in/old_R1.fastq.gz": 3}


def _fails_on_007(argv):
    sample = argv[argv.index("--sample") + 1]
    return 1 if sample == "007" else 0


def test_intake_of_a_folder_twice(spark, folder, tmp_path):
    from seqdock.plans import run_intake
    from seqdock.sources import Store

    store = Store(spark, str(tmp_path / "store"))
    sheet = str(tmp_path / "sheet")
    first = run_intake(store, observe_folder(spark, str(folder)), sheet, _fails_on_007,
                       species="Escherichia coli", run_id="i1").first().asDict()
    # Paired: a, b_1, 007; e is ambiguous, c and d are incomplete.
    assert first == {"n_paired": 3, "n_inserted": 3, "attempted": 3, "succeeded": 2, "failed": 1,
                     "n_pending_after": 1}
    again = run_intake(store, observe_folder(spark, str(folder)), sheet, _fails_on_007,
                       run_id="i2").first().asDict()
    assert again == {"n_paired": 3, "n_inserted": 0, "attempted": 1, "succeeded": 0, "failed": 1,
                     "n_pending_after": 1}
    assert {r["species"] for r in store.samples().collect()} == {"Escherichia coli"}


def test_intake_of_an_empty_folder_reports_zeros(spark, tmp_path):
    from seqdock.plans import run_intake
    from seqdock.sources import Store

    empty = tmp_path / "empty"
    empty.mkdir()
    store = Store(spark, str(tmp_path / "store"))
    row = run_intake(store, observe_folder(spark, str(empty)), str(tmp_path / "sheet"),
                     _fails_on_007, run_id="i0").first().asDict()
    assert set(row.values()) == {0}
    assert store.exists("samples") and store.samples().count() == 0


def test_a_root_under_a_hidden_folder_still_lists(spark, tmp_path):
    from seqdock.plans import run_intake
    from seqdock.sources import Store

    root = tmp_path / ".cache" / "incoming"
    for rel in ["a_R1.fastq.gz", "a_R2.fastq.gz", "_tmp/b_R1.fastq.gz", "_tmp/b_R2.fastq.gz"]:
        touch(root, rel)
    observed = observe_folder(spark, str(root))
    # Without the root every path has a hidden part; with it only names below it count.
    assert list_read_files(observed).count() == 0
    assert sorted(r["path"].rsplit("/", 1)[1] for r in list_read_files(observed, str(root)).collect()) == [
        "a_R1.fastq.gz", "a_R2.fastq.gz"]
    store = Store(spark, str(tmp_path / "store"))
    row = run_intake(store, observed, str(tmp_path / "sheet"), _fails_on_007, run_id="h1", root=str(root)).first()
    assert (row["n_paired"], row["n_inserted"], row["succeeded"]) == (1, 1, 1)
