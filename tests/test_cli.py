"""The command line: listing jobs, running one over the tables, and a dry run of an intake."""

import os

from seqdock.__main__ import main, table_jobs


def test_every_table_job_is_listed(capsys):
    assert main(["jobs"]) == 0
    listed = {line.split("\t")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"pair_reads", "status_report", "species_size_outliers", "retry_queue"} <= listed
    assert listed == set(table_jobs())
    assert not listed & {"observations", "listed_files", "sheet_lines"}  # input views, not jobs


def test_job_writes_its_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "status")
    assert main(["job", "status_report", os.path.join(data_dir, "sf0.001"), "--output", out], spark) == 0
    assert sorted(r["status"] for r in spark.read.parquet(out).collect()) == ["Processed", "Unprocessed"]
    assert main(["job", "no_such_job", os.path.join(data_dir, "sf0.001")], spark) == 2


def test_intake_dry_run_on_an_empty_store(spark, tmp_path, capsys):
    folder = tmp_path / "in"
    folder.mkdir()
    args = ["intake", "--folder", str(folder), "--store", str(tmp_path / "store"),
            "--sheet", str(tmp_path / "sheet"), "--dry-run"]
    assert main(args, spark) == 0
    assert "argv" in capsys.readouterr().out


def test_single_steps_of_an_intake(spark, tmp_path, capsys):
    from seqdock.sources import Store

    folder, store, sheet = (str(tmp_path / name) for name in ("in", "store", "sheet"))
    os.mkdir(folder)
    for name in ("a_R1", "a_R2", "b_R1", "b_R2", "c_R1"):
        (tmp_path / "in" / f"{name}.fastq.gz").write_bytes(b"made up")
    assert main(["discover", "--folder", folder, "--sheet", sheet, "--species", "E. coli"], spark) == 0
    for _ in range(2):  # the second time finds nothing new
        assert main(["register", "--store", store, "--sheet", sheet], spark) == 0
    assert {(r["sample"], r["species"]) for r in Store(spark, store).samples().collect()} == {("a", "E. coli"), ("b", "E. coli")}
    # The analysis isn't installed where the tests run, so every attempt fails and stays pending.
    assert main(["process", "--store", store, "--sample", "b", "--sample", "c", "--parallelism", "1"], spark) == 0
    assert [r["sample"] for r in Store(spark, store).outcomes().collect()] == ["b"]
    assert main(["process", "--store", store, "--parallelism", "1"], spark) == 0
    assert sorted(r["sample"] for r in Store(spark, store).outcomes().collect()) == ["a", "b", "b"]
    assert main(["reanalyse", "--folder", folder, "--store", store], spark) == 0
    assert Store(spark, store).outcomes().count() == 3  # nothing succeeded before
    assert "E. coli" in capsys.readouterr().out


def test_watch_trigger_is_accepted_by_spark(spark):
    from seqdock.__main__ import every_minutes

    writer = spark.readStream.format("rate").load().writeStream
    for minutes in (1, 1.0, 0.5, 2.25, 20000, 0.0001, 1234.5678):
        writer.trigger(**every_minutes(minutes))
    assert every_minutes(1.0) == {"processingTime": "60 seconds"}
    assert every_minutes(20000) == {"processingTime": "1200000 seconds"}
    assert every_minutes(0.0001) == {"processingTime": "0.006 seconds"}
