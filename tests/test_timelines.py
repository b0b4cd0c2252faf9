"""Reports that follow the service through time."""

import datetime as dt

from pyspark.sql import functions as F

from seqdock.operators import timelines

ROOT = "file:/data/seq/incoming"


def at(hour):
    return dt.datetime(2024, 1, 1, hour)


def delivery_lag(spark, files, lines, ingests):
    listed = spark.createDataFrame(files, "path string, modification_time timestamp").withColumn("length", F.lit(1))
    sheets = spark.createDataFrame(lines, "row_id long, sheet string")
    taken_in = spark.createDataFrame(ingests, "row_id long, ingested_at timestamp")
    return timelines.sheet_delivery_lag(listed, sheets, taken_in)


def test_sheet_delivery_lag(spark):
    files = [(f"{ROOT}/even/p/{n}", at(n)) for n in range(4)]  # half of them were written at 1
    files += [(f"{ROOT}/even2/p/{n}", at(5)) for n in range(30)] + [(f"{ROOT}/even2/p/late", at(9))]
    files += [(f"{ROOT}/one/x", at(3)), (f"{ROOT}/no-folder", at(1)), ("file:/elsewhere/even/x", at(0))]
    lines = [(1, "sheets/even/a.tsv"), (2, "sheets/even/a.tsv"), (3, "sheets/even/b.tsv"), (4, "sheets/gone/a.tsv"), (5, "other.tsv"), (5, "sheets/even2/a.tsv")]
    ingests = [(1, at(2)), (1, at(8)), (2, at(4)), (4, at(7)), (5, at(4)), (9, at(9))]
    assert {tuple(r) for r in delivery_lag(spark, files, lines, ingests).collect()} == {
        ("even", "sheets/even/a.tsv", at(1), at(4), 0, 3.0),
        ("even", "sheets/even/b.tsv", at(1), None, 1, None),
        ("even2", "sheets/even2/a.tsv", at(5), at(4), 0, -1.0),
        ("gone", "sheets/gone/a.tsv", None, at(7), 0, None),
        ("one", None, at(3), None, 0, None),
    }


def test_sheet_delivery_lag_without_rows(spark):
    assert delivery_lag(spark, [], [], []).count() == 0


def test_paths_are_not_sorted_for_the_delivery_lag(spark, monkeypatch):
    sorted_columns = []

    def number(df, order, name):
        sorted_columns.extend(f.dataType.typeName() for f in df.schema if f.name != "run_folder")
        return timelines_number(df, order, name)

    timelines_number = timelines.global_row_number
    monkeypatch.setattr(timelines, "global_row_number", number)
    delivery_lag(spark, [(f"{ROOT}/run/x", at(1))], [(1, "sheets/run/a.tsv")], [(1, at(2))])
    assert sorted(sorted_columns) == ["integer", "timestamp"]
